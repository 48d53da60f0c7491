import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from handin.functions import csv_dialect as csv
from handin.functions import values as val
from tests import brute_force as bf

# Records made up for the test, including deliberately malformed ones.
RECORDS = [
    "",
    ",",
    ",,",
    "a",
    "a,b",
    "a,,b",
    "a,",
    '"a,b",c',
    '"x""y"z,w',
    '"ab"c"d,e',
    '"open,x',
    '"',
    '""',
    '"",""',
    ' "a",b',
    'a\n"b\nc",d',
    '"line\nbreak",1',
    "한글,😀",
    '"a""",b',
    'a"b,c',
]


def _split_all(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", csv.split_fields(F.col("t")).alias("f")).collect()
    return {r.i: r.f for r in rows}


def test_dialect_matches_character_parser(spark):
    got = _split_all(spark, RECORDS)
    for i, text in enumerate(RECORDS):
        assert got[i] == bf.parse_record(text), text


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet='a,"\n ', max_size=12), min_size=20, max_size=20))
def test_dialect_random_records(spark, texts):
    got = _split_all(spark, texts)
    for i, text in enumerate(texts):
        assert got[i] == bf.parse_record(text), repr(text)


def test_long_quoted_field_does_not_overflow(spark):
    text = '"' + ("x" * 200_000) + '",1'
    assert _split_all(spark, [text])[0] == ["x" * 200_000, "1"]


def test_drop_cr_and_bom(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("﻿id,x\r",), ("a",)], "t string")
    rows = df.select(csv.drop_trailing_cr(F.col("t")).alias("c"), csv.drop_bom(csv.drop_trailing_cr(F.col("t"))).alias("b")).collect()
    assert [r.c for r in rows] == ["a", "a\r", "﻿id,x", "a"]
    assert rows[2].b == "id,x"


# Values made up for the test, including deliberately invalid ones.
VALUES = ["1", "+7", "-0", "007", "2147483647", "2147483648", "-2147483648", "-2147483649", " 1", "1 ", "1.0",
          "abc", "NaN", "nan", "inf", "Infinity", "1e400", "-1e400", "1e-400", "0,5", " 0.5 ", "０", "１２",
          ".5", "5.", "+.5e3", "1e5", "1E+5", "1.5d", "0x10", "1_000", "-", "+", "", "1\n"]


def test_int_and_double_checks_match_model(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v string")
    rows = df.select("v", val.is_int_text(F.col("v")).alias("i"), val.is_double_text(F.col("v")).alias("d")).collect()
    for r in rows:
        assert bool(r.i) == (r.v != "" and bf.int_ok(r.v)), r.v
        assert bool(r.d) == (r.v != "" and bf.double_ok(r.v)), r.v


SPECIAL = [0.0, -0.0, 0.5, 1.0, 1e-7, 1e20, 1e16, 1e15, 123456789.0, 0.050835, 5e-324, 2e23, 2.82879384806159e17,
           0.1 + 0.2, 1e7, 1e-3, 9.999e-4, 1.7976931348623157e308, 2.2250738585072014e-308, -1.5e-10, 100.0, 1e22]


def _render(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, d double")
    return {r.i: r.s for r in df.select("i", val.double_text(F.col("d")).alias("s")).collect()}


def test_double_text_special_values(spark):
    got = _render(spark, SPECIAL)
    for i, x in enumerate(SPECIAL):
        assert got[i] == bf.double_text(x), repr(x)


def test_double_text_random_values(spark):
    rnd = random.Random(7)
    xs = []
    for _ in range(5000):
        kind = rnd.randrange(4)
        if kind == 0:
            xs.append(rnd.random())
        elif kind == 1:
            xs.append(round(rnd.random(), 6))
        elif kind == 2:
            xs.append(rnd.uniform(-1, 1) * 10 ** rnd.randrange(-30, 30))
        else:
            xs.append(math.ldexp(rnd.random(), rnd.randrange(-1070, 1020)))
    got = _render(spark, xs)
    bad = [(x, got[i], bf.double_text(x)) for i, x in enumerate(xs) if got[i] != bf.double_text(x)]
    assert not bad, bad[:5]


def test_row_hash_separates_fields(spark):
    df = spark.createDataFrame([(["ab", "c"],), (["a", "bc"],), ([None, "x"],)], "v array<string>")
    hashes = [r.h for r in df.select(val.row_hash(F.col("v")).alias("h")).collect()]
    assert hashes[0] != hashes[1]
    assert int(hashes[0]) == bf.row_hash(["ab", "c"])
    assert int(hashes[2]) == bf.row_hash([None, "x"])


@pytest.mark.parametrize("v,t,expected", [("+007", "int", "7"), ("-0", "int", "0"), ("0.500000", "double", "0.5"),
                                          ("1e-7", "double", "0.0000001"), ("", "double", None), ("x", "string", "x")])
def test_canonical_value(spark, v, t, expected):
    df = spark.createDataFrame([(v, t)], "v string, t string")
    assert df.select(val.canonical_value(F.col("v"), F.col("t"))).first()[0] == expected
