"""The service's CSV dialect as Spark column expressions (JVM-side, no UDF).

Records are split on commas. A field that starts with ``"`` is quoted: it runs
to the next single ``"``, may hold commas and line breaks, and ``""`` inside
stands for one ``"``. Text after the closing quote, up to the next comma, is
kept as it is. A field that does not start with ``"`` is kept as it is, spaces
and stray quotes included. An empty record has no fields, and a record of n
commas has n+1 fields. A quote left open makes the record unreadable.

All patterns use ``\\z`` (true end of input) rather than ``$``, which in Java
also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

# One quoted field: opening quote, runs of non-quotes or doubled quotes, closing
# quote, then any unquoted text up to the next comma. Possessive quantifiers keep
# the regex engine from backtracking or recursing over long values.
_QUOTED = '"(?:[^"]++|"")*+"[^,]*+'
# One unquoted field: empty, or not starting with a quote.
_PLAIN = '(?:[^,"][^,]*+)?'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"

# Every field of a record, each match starting at the record start or after a comma.
FIELD_PATTERN = f"(?<=^|,)(?:{_QUOTED}|[^,]*+)"
# A record whose quotes are all closed.
RECORD_PATTERN = f"^{_FIELD}(?:,{_FIELD})*+\\z"
# The quoted part of a quoted field, and the text after its closing quote.
_INNER_PATTERN = '(?s)^"((?:[^"]++|"")*+)"'
_REST_PATTERN = '(?s)^"(?:[^"]++|"")*+"(.*)\\z'


def drop_trailing_cr(text: Column) -> Column:
    """The record without one trailing carriage return."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def has_bom(text: Column) -> Column:
    return text.startswith(BOM)


def drop_bom(text: Column) -> Column:
    """The text without one leading byte-order mark."""
    return F.when(has_bom(text), text.substr(F.lit(2), F.length(text))).otherwise(text)


def record_ok(text: Column) -> Column:
    """True when every quote of the record is closed."""
    return text.rlike(RECORD_PATTERN)


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, _INNER_PATTERN, 1)
    rest = F.regexp_extract(field, _REST_PATTERN, 1)
    unquoted = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(text: Column) -> Column:
    """The record's fields after unquoting; null when a quote is left open.

    Records without any quote, the common case, are split on commas directly;
    only records with quotes go through the field pattern and unquoting.
    """
    raw = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), F.lit(0))
    return (
        F.when(text == "", F.array().cast("array<string>"))
        .when(~text.contains('"'), F.split(text, ",", -1))
        .when(~record_ok(text), F.lit(None).cast("array<string>"))
        .otherwise(F.transform(raw, _unquote))
    )


def split_plain(text: Column) -> Column:
    """Split on every comma, with no quote handling (header records hold no quotes)."""
    return F.split(text, ",", -1)
