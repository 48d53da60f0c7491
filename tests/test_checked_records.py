"""Jobs that read every record check it once, and for no more than they need."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from handin.functions import values as val
from handin.operators.intake import Intake
from handin.sources.tables import SCHEMAS

DAY = datetime(2024, 5, 1)

#: Made up for the test: one upload with a record of every kind, one without errors.
FILES = {
    1: ["ID,Target,Label", "a,0.50,+07", "b,x,1", "c,1,1e3", " ,1,1", "d,1", '"e,""f",2,', "", 'g,"1,2'],
    2: ["\ufeffid,target,label\r", "a,1,2\r", "b,,3\r"],
}


@pytest.fixture
def log_dir(spark, work_dir):
    tables = {
        "contests": [("c", "C", ["id", "target", "label"], ["string", "double", "int"], DAY, DAY)],
        "teams": [(1, "c", "team", DAY)],
        "uploads": [(i, "c", 1, f"s{i}", None, "f.csv", DAY, DAY) for i in FILES],
        "upload_records": [(i, n, text) for i, texts in FILES.items() for n, text in enumerate(texts)],
        "contest_metrics": [("c", "rmse")],
        "answers": [("c", "a", "1")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{work_dir}/{name}.parquet")
    return work_dir


def plan_of(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_bad_records_are_found_with_one_check(spark, log_dir, capsys):
    bad = Intake(spark, log_dir).checked_records().filter(F.col("reason").isNotNull())
    plan = plan_of(bad.select("upload_id", "record_no", "reason", "column"), capsys)
    assert plan.count("ArrowEvalPython") == 1
    assert re.findall(r"\w*_values\w*(?=\()", plan) == ["invalid_values"]


def test_reasons_and_columns(spark, log_dir):
    bad = Intake(spark, log_dir).checked_records().filter(F.col("reason").isNotNull())
    assert {(r.upload_id, r.record_no, r.reason, r.column) for r in bad.collect()} == {
        (1, 2, "bad_double", "target"),
        (1, 3, "bad_int", "label"),
        (1, 4, "empty_id", "id"),
        (1, 5, "field_count", None),
        (1, 8, "field_count", None),
    }


def test_values_and_hashes_come_from_one_parse(spark, log_dir, capsys):
    records = Intake(spark, log_dir).checked_records(values=True, row_hash=True)
    plan = plan_of(records.select("upload_id", "reason", "values", "row_hash"), capsys)
    assert re.findall(r"\w*_values\w*(?=\()", plan) == ["typed_values_with_hash"]


@pytest.mark.parametrize("wanted", [(), ("values",), ("row_hash",), ("values", "row_hash")])
def test_checked_records_equal_records(spark, log_dir, wanted):
    columns = ["upload_id", "record_no", "is_header", "is_data", "reason", "column", *wanted]
    checked = Intake(spark, log_dir).checked_records(**{name: True for name in wanted}).select(*columns)
    records = Intake(spark, log_dir).records.select(*columns)
    assert checked.exceptAll(records).isEmpty() and records.exceptAll(checked).isEmpty()


def test_stored_values_are_hashed_in_batches(spark):
    rows = spark.createDataFrame([(["ab", "c"],), (["a", "bc"],), ([None, "é"],), ([],)], "v array<string>")
    hashes = rows.select(val.hashed_values("v").alias("fast"), val.row_hash(F.col("v")).alias("plain")).collect()
    assert all(r.fast == r.plain for r in hashes) and len({r.fast for r in hashes}) == 4
