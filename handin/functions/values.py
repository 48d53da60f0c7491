"""Value checks, canonical value text and the order-free row checksum.

Submission values are checked by the rules the service publishes:

* ints are optionally signed ASCII digits within the 32-bit range;
* doubles are finite ASCII decimal or exponent numbers without spaces
  (``NaN``, infinities, ``1e400``, ``0,5``, `` 0.5 `` and full-width digits fail);
* an empty value is null, whatever the column type.

Receipts hash each row from canonical text, so that two files that carry the
same values in different spellings (``+007`` and ``7``, ``0.500000`` and ``0.5``)
get the same checksum: ints in plain decimal, doubles as the shortest plain
decimal that reads back as the same double, with ``.0`` when whole.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_PATTERN = "^[+-]?[0-9]+\\z"
DOUBLE_PATTERN = "^[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\z"
_MAX_DOUBLE = 1.7976931348623157e308

_BAD = [T.StructField("bad_int", T.IntegerType()), T.StructField("bad_double", T.IntegerType())]
_TYPED = T.StructType([T.StructField("values", T.ArrayType(T.StringType())), *_BAD])
_HASHED = T.StructType([T.StructField("row_hash", T.LongType()), *_BAD])
_TYPED_AND_HASHED = T.StructType([_TYPED["values"], *_HASHED.fields])

#: A row hash has 60 bits; they are summed in two halves of this many.
_HALF = 30


def is_int_text(v: Column) -> Column:
    """True for a valid non-empty int text (signed ASCII digits, 32-bit)."""
    return v.rlike(INT_PATTERN) & v.try_cast("int").isNotNull()


def is_double_text(v: Column) -> Column:
    """True for a valid non-empty double text (finite, ASCII, no spaces)."""
    return v.rlike(DOUBLE_PATTERN) & F.coalesce(F.abs(v.try_cast("double")) <= F.lit(_MAX_DOUBLE), F.lit(False))


def value_ok(v: Column, type_name: Column) -> Column:
    """Whether one field value passes its column type; empty values always pass."""
    return (
        (v == "")
        | (type_name == "string")
        | ((type_name == "int") & is_int_text(v))
        | ((type_name == "double") & is_double_text(v))
    )


@F.pandas_udf(T.StringType())
def _shortest_plain(d: pd.Series) -> pd.Series:
    """Shortest round-trip digits of each double, positional, ``.0`` when whole (nulls kept)."""
    out = pd.Series(None, index=d.index, dtype=object)
    present = d.notna()
    out[present] = [np.format_float_positional(x, unique=True, trim="0") for x in d[present]]
    return out


def double_text(d: Column) -> Column:
    """Shortest plain decimal text that reads back as the same double.

    The JVM's own rendering (``Double.toString``) has the shortest digits when
    it is plain with at most 15 significant digits, the common case, and is
    used as it is inside generated code. Java 17 can add a digit to longer
    renderings, so the other values (about one in fifty of the submitted
    doubles) are rendered by numpy's shortest round-trip formatting in an
    Arrow-batched pandas UDF; every other row passes it a null.
    """
    java = d.cast("string")
    short_plain = (~java.contains("E") & (F.length(java) <= 16)) | (d == 0)
    return F.when(short_plain, java).otherwise(_shortest_plain(F.when(~short_plain, d)))


def _double_texts(numbers: pa.Array) -> pa.Array:
    """What ``double_text`` gives for each of an Arrow batch's doubles."""
    text = pc.cast(numbers, pa.string())
    scaled = pc.match_substring(text, "e")
    plain = [np.format_float_positional(x, unique=True, trim="0") for x in numbers.filter(scaled).to_pylist()]
    text = pc.replace_with_mask(text, scaled, pa.array(plain, pa.string()))
    return pc.if_else(pc.match_substring(text, "."), text, pc.binary_join_element_wise(text, ".0", ""))


def _typed_ints(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Plain decimal text of each int, and which texts are valid ints."""
    digits = pc.replace_substring_regex(text, r"^(?:\+|(-))?0*([0-9])", r"\1\2")
    ok = pc.and_(pc.match_substring_regex(text, r"^[+-]?[0-9]+\z"), pc.less_equal(pc.binary_length(digits), 11))
    number = pc.cast(pc.if_else(ok, digits, "0"), pa.int64())
    ok = pc.and_(ok, pc.and_(pc.greater_equal(number, -(2**31)), pc.less(number, 2**31)))
    return pc.cast(number, pa.string()), ok.to_numpy(zero_copy_only=False)


def _typed_doubles(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Canonical text of each double, and which texts are valid doubles."""
    ok = pc.match_substring_regex(text, DOUBLE_PATTERN)
    number = pc.cast(pc.if_else(ok, text, "0"), pa.float64())
    ok = pc.and_(ok, pc.is_finite(number))
    return _double_texts(pc.if_else(ok, number, 0.0)), ok.to_numpy(zero_copy_only=False)


def _kind_of_cells(kinds: pa.Array, row: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The letter of ``type_letters`` for each field, by its record and its place there; ``s`` beyond them."""
    coded = kinds.fill_null("").dictionary_encode()
    names = coded.dictionary.to_pylist()
    width = max(map(len, names), default=0) + 1
    letters = np.array([list(name.ljust(width, "s")) for name in names], dtype="U1").reshape(-1, width)
    return letters[coded.indices.to_numpy()[row], np.minimum(place, width - 1)]


def _typed_records(fields: pa.Array, kinds: pa.Array) -> list[pa.Array]:
    """The columns of ``typed_values``. All fields of a batch are parsed together."""
    lengths = pc.list_value_length(fields).fill_null(0).to_numpy().astype(np.int64)
    ends = np.cumsum(lengths)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(row)) - (ends - lengths)[row]
    text = fields.flatten()
    filled = pc.not_equal(text, "").to_numpy(zero_copy_only=False)
    values = pc.if_else(pa.array(filled), text, None)
    kind = _kind_of_cells(kinds, row, place)
    bad = []
    for letter, typed in (("i", _typed_ints), ("d", _typed_doubles)):
        mask = filled & (kind == letter)
        parsed, ok = typed(text.filter(pa.array(mask)))
        values = pc.replace_with_mask(values, pa.array(mask), parsed)
        failed = np.flatnonzero(mask)[~ok]
        rows, first = np.unique(row[failed], return_index=True)
        places = np.full(len(lengths), -1, np.int32)
        places[rows] = place[failed][first]
        bad.append(pa.array(places, mask=places < 0))
    offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, values), *bad]


def _row_hashes(values: pa.ListArray) -> pa.Array:
    """What ``row_hash`` gives for each of an Arrow batch's rows."""
    cells = values.values
    prefixed = pc.binary_join_element_wise(pc.cast(pc.utf8_length(cells), pa.string()), cells, ":").fill_null("N")
    rows = pc.binary_join(pa.ListArray.from_arrays(values.offsets, prefixed), "").cast(pa.binary()).to_pylist()
    starts = b"".join([hashlib.md5(row).digest()[:8] for row in rows])
    return pa.array((np.frombuffer(starts, ">u8") >> 4).astype(np.int64))


@F.arrow_udf(_TYPED)
def typed_values(fields: pa.Array, kinds: pa.Array) -> pa.Array:
    """The canonical ``values`` of each record's fields, and the places of the first invalid int and double.

    ``kinds`` are the ``type_letters`` of the record's columns. An empty field is null and
    always valid. The places count from 0 and are null when there is none; the values of a
    record that has one mean nothing.
    """
    return pa.StructArray.from_arrays(_typed_records(fields, kinds), _TYPED.names)


@F.arrow_udf(_HASHED)
def hashed_typed_values(fields: pa.Array, kinds: pa.Array) -> pa.Array:
    """``typed_values`` with the ``row_hash`` of the values in their place, for jobs that need no values."""
    values, *bad = _typed_records(fields, kinds)
    return pa.StructArray.from_arrays([_row_hashes(values), *bad], _HASHED.names)


@F.arrow_udf(_TYPED_AND_HASHED)
def typed_values_with_hash(fields: pa.Array, kinds: pa.Array) -> pa.Array:
    """``typed_values`` with the ``row_hash`` of the values, for jobs that need both."""
    values, *bad = _typed_records(fields, kinds)
    return pa.StructArray.from_arrays([values, _row_hashes(values), *bad], _TYPED_AND_HASHED.names)


@F.arrow_udf(T.StructType(_BAD))
def invalid_values(fields: pa.Array, kinds: pa.Array) -> pa.Array:
    """The places that ``typed_values`` gives, without any values, for jobs that only check them."""
    return pa.StructArray.from_arrays(_typed_records(fields, kinds)[1:], [f.name for f in _BAD])


#: Spark copies a deterministic function into each filter on its result, and would check every record twice.
invalid_values = invalid_values.asNondeterministic()


@F.arrow_udf(T.LongType())
def hashed_values(values: pa.Array) -> pa.Array:
    """``row_hash`` in Arrow batches, several times faster for many rows; every row must have values."""
    return _row_hashes(values)


def type_letters(types: Column) -> Column:
    """One letter for each column type: ``i`` for int, ``d`` for double, ``s`` for any other."""
    letter = lambda t: F.when(t == "int", F.lit("i")).when(t == "double", F.lit("d")).otherwise(F.lit("s"))
    return F.array_join(F.transform(types, letter), "")


def int_text(v: Column) -> Column:
    """Plain decimal text of a valid int value (``+007`` becomes ``7``)."""
    return v.try_cast("int").cast("string")


def parsed_text(v: Column, type_name: Column) -> Column:
    """The value after parsing, as text; null for an empty value. Doubles have the JVM's text."""
    return (
        F.when(v == "", F.lit(None).cast("string"))
        .when(type_name == "int", int_text(v))
        .when(type_name == "double", v.try_cast("double").cast("string"))
        .otherwise(v)
    )


def canonical_value(v: Column, type_name: Column) -> Column:
    """The value after parsing, as text; null for an empty value."""
    return F.when(type_name == "double", double_text(v.try_cast("double"))).otherwise(parsed_text(v, type_name))


def length_prefixed(v: Column) -> Column:
    """``<character length>:<text>``, or ``N`` for null."""
    return F.when(v.isNull(), F.lit("N")).otherwise(F.concat(F.length(v).cast("string"), F.lit(":"), v))


def row_hash(values: Column) -> Column:
    """Hash of one row's canonical values (array<string>), a long of 60 bits.

    The fields are length-prefixed and concatenated, so ``("ab", "c")`` and
    ``("a", "bc")`` differ; the hash is the first 15 hex digits of the MD5.
    """
    joined = F.array_join(F.transform(values, length_prefixed), "")
    return F.conv(F.substring(F.md5(joined), 1, 15), 16, 10).cast("long")


def hash_sum(row_hashes: Column) -> Column:
    """Aggregate: the exact sum of row hashes as decimal(38,0), null without any.

    Each half of the bits is summed as a long, which holds up to 2^33 rows and
    is many times faster than a sum of decimals.
    """
    high = F.sum(F.shiftright(row_hashes, _HALF)).cast("decimal(19,0)")
    low = F.sum(row_hashes.bitwiseAND(F.lit((1 << _HALF) - 1)))
    return (high * F.lit(1 << _HALF).cast("decimal(10,0)") + low.cast("decimal(19,0)")).cast("decimal(38,0)")


def checksum_text(hash_sum: Column) -> Column:
    """Exact decimal text of a summed row hash; ``0`` for no rows."""
    return F.coalesce(hash_sum, F.lit(0).cast("decimal(38,0)")).cast("string")
