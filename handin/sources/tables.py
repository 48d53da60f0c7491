"""Readers for the service's log tables, always with an explicit schema.

The tables are Parquet files named ``<table>.parquet`` in one folder. Reading
with a fixed schema keeps ID columns such as ``contest_id`` as strings (``007``
must never become ``7``) and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONTESTS = T.StructType(
    [
        T.StructField("contest_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("column_types", T.ArrayType(T.StringType())),
        T.StructField("opens_at", T.TimestampType()),
        T.StructField("closes_at", T.TimestampType()),
    ]
)

SAMPLE_IDS = T.StructType(
    [
        T.StructField("contest_id", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("position", T.LongType()),
    ]
)

TEAMS = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("contest_id", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("contest_id", T.StringType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("submission_id", T.StringType()),
        T.StructField("memo", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

UPLOAD_RECORDS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

CONTEST_METRICS = T.StructType(
    [
        T.StructField("contest_id", T.StringType()),
        T.StructField("metric", T.StringType()),
    ]
)

ANSWERS = T.StructType(
    [
        T.StructField("contest_id", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("target", T.StringType()),
    ]
)

SCHEMAS = {
    "contests": CONTESTS,
    "sample_ids": SAMPLE_IDS,
    "teams": TEAMS,
    "uploads": UPLOADS,
    "upload_records": UPLOAD_RECORDS,
    "contest_metrics": CONTEST_METRICS,
    "answers": ANSWERS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one log table from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """The tables of one data folder, read lazily by attribute."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
