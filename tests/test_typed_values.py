"""Whole records parsed together give what the rules for single values give."""

from pyspark.sql import functions as F

from handin.functions import values as val

# Made-up field texts, valid and invalid.
TEXTS = [
    "", "0", "-0", "+007", "2147483647", "2147483648", "-2147483648", "00000000000000000012", "7 ", "７", "1.", ".5", "-.50",
    "0.30000000000000004", "1e-7", "1E22", "1e400", "1e-400", "NaN", "Infinity", "0,5", "1\n", "123456789012345678", "-0.0", "8.41E21", "2e-3",
]


def test_records_match_single_values(spark):
    records = [(i, [text, text, "a", text], ["double", "int", "string"]) for i, text in enumerate(TEXTS)]
    records += [(-1, None, ["int"]), (-2, [], ["int"]), (-3, ["1", "x", "y"], None)]
    df = spark.createDataFrame(records, "i int, fields array<string>, types array<string>").coalesce(1)
    got = {r.i: r.t for r in df.select("i", val.typed_values("fields", val.type_letters(F.col("types"))).alias("t")).collect()}
    cells = df.select("i", "types", F.posexplode("fields").alias("place", "v")).withColumn(
        "type", F.coalesce(F.get("types", F.col("place")), F.lit("string"))
    )
    single = cells.select("i", "place", "type", val.value_ok(F.col("v"), F.col("type")).alias("ok"), val.canonical_value(F.col("v"), F.col("type")).alias("value"))
    for r in single.collect():
        bad = {"int": got[r.i].bad_int, "double": got[r.i].bad_double}.get(r.type)
        assert (bad is None) == r.ok, r
        if r.ok:
            assert got[r.i]["values"][r.place] == r.value, r
        else:
            assert bad == r.place, r


def test_records_are_checked_together(spark, small_dir, capsys):
    from handin.operators.intake import Intake

    Intake(spark, small_dir).records.select("reason", "row_hash").explain()
    plan = capsys.readouterr().out
    assert "typed_values" in plan and plan.count("ArrowEvalPython") == 1


def test_only_first_records_are_compared_with_the_header(spark, small_dir, capsys):
    from handin.operators.intake import Intake

    Intake(spark, small_dir).records.select("is_header").explain()
    plan = capsys.readouterr().out
    assert "transform(CASE WHEN (record_no" in plan and "transform(header" not in plan and "substr(text" not in plan


def test_hashes_come_with_the_checks(spark):
    records = [(i, [text, text, "a", "é"], "disi") for i, text in enumerate(TEXTS)] + [(-1, None, "i"), (-2, [], "i")]
    df = spark.createDataFrame(records, "i int, fields array<string>, kinds string").coalesce(1)
    full, hashed = val.typed_values("fields", "kinds"), val.hashed_typed_values("fields", "kinds")
    rows = df.select(full.alias("t"), hashed.alias("h")).select("t", "h", val.row_hash(F.col("t.values")).alias("want")).collect()
    for r in rows:
        assert (r.h.bad_int, r.h.bad_double) == (r.t.bad_int, r.t.bad_double)
        assert r.h.row_hash == r.want or r.want is None


def test_sum_of_hashes_is_exact(spark):
    top = (1 << 60) - 1
    df = spark.range(1000).select(F.lit(top).alias("h"))
    assert int(df.agg(val.hash_sum(F.col("h"))).first()[0]) == 1000 * top
    assert df.filter("h = 0").agg(val.hash_sum(F.col("h"))).first()[0] is None


def test_validation_moves_no_values(spark, small_dir, capsys):
    from handin.operators.intake import Intake

    Intake(spark, small_dir).checks.explain()
    plan = capsys.readouterr().out
    assert "hashed_typed_values" in plan and "md5" not in plan and " typed_values" not in plan and "[typed_values" not in plan
