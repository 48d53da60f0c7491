"""Removing repeated log rows and records stored twice.

The log writes about 1% of its rows twice and chunked uploads store some
records twice; the copies are identical. Both steps are hash aggregations on
the row's key, so Spark combines copies map-side before the shuffle. Record
keys are (upload_id, record_no), which spreads even the largest upload over
many tasks. Copies are identical, so every column is a grouping key: the
aggregation buffers are fixed-width counts and Spark plans hash aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPLOAD_COLUMNS = [
    "contest_id",
    "team_id",
    "submission_id",
    "memo",
    "file_name",
    "submitted_at",
    "logged_at",
]


def uploads_once(uploads: DataFrame, columns: Sequence[str] = UPLOAD_COLUMNS) -> DataFrame:
    """One row per upload_id with ``columns`` unchanged and ``n_logged`` copies.

    Name only the columns a job needs: grouping keys cannot be pruned later,
    and the scan reads exactly these.
    """
    return uploads.groupBy("upload_id", *columns).agg(F.count(F.lit(1)).alias("n_logged"))


def records_once(records: DataFrame) -> DataFrame:
    """One row per (upload_id, record_no) with its text and ``n_copies``."""
    return records.groupBy("upload_id", "record_no", "text").agg(F.count(F.lit(1)).alias("n_copies"))
