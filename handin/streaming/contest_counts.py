"""Per contest and UTC submission hour, uploads and active teams, kept current from a stream.

The upload log is read as a stream in arrival order. Repeated log rows are
dropped with streaming deduplication on upload_id (its state lives in the
query checkpoint, so a restart does not count a row twice), and a streaming
aggregation keeps per (contest, hour, team) counts. No row is dropped as late:
there is no watermark, so the counts equal the same counts over the table
read as a batch. State holds one entry per upload and per (contest, hour,
team); on a cluster, use the RocksDB state store provider for large state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from handin.functions import calendar as cal
from handin.streaming.common import batch_writer, latest_updates, read_stream

_KEY = ["contest_id", "hour", "team_id"]
_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("contest_id", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def start(spark: SparkSession, source_dir: str, root: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start (or resume) the counting query over the upload files in ``source_dir``."""
    uploads = read_stream(spark, source_dir, "uploads", files_per_batch)
    counts = (
        uploads.dropDuplicates(["upload_id"])
        .withColumn("hour", cal.utc_hour(F.col("submitted_at")))
        .groupBy(*_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(batch_writer(root))
        .trigger(availableNow=True)
        .start()
    )


def current(spark: SparkSession, root: str) -> DataFrame:
    """The counts as of the last processed batch: one row per (contest_id, hour)."""
    per_team = latest_updates(spark, root, _KEY, _UPDATE_SCHEMA)
    return per_team.groupBy("contest_id", "hour").agg(
        F.sum("n").alias("n_uploads"), F.count(F.lit(1)).alias("n_teams")
    )
