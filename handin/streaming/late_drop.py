"""Hourly upload counts over the streamed log, with a watermark that drops late rows.

Event time is ``submitted_at``. The watermark trails the latest submission time
seen by ``delay``; log rows whose submission time is older than the watermark
when they arrive are discarded, and the state of hours older than the watermark
is released, so state stays bounded however long the stream runs. Repeated log
rows are dropped within the watermark. Counts are emitted in update mode; the
current count of an hour is the latest one written. How much is dropped depends
on how late rows arrive, which ``approx_delay_quantiles`` measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from handin.streaming.common import batch_writer, latest_updates, read_stream

DEFAULT_DELAY = "1 hour"
_KEY = ["contest_id", "hour"]
_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("contest_id", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("n_uploads", T.LongType()),
    ]
)


def start(
    spark: SparkSession, source_dir: str, root: str, delay: str = DEFAULT_DELAY, files_per_batch: int = 1
) -> StreamingQuery:
    """Start (or resume) the watermarked hourly counts over upload files in ``source_dir``."""
    uploads = read_stream(spark, source_dir, "uploads", files_per_batch).withWatermark("submitted_at", delay)
    counts = (
        uploads.dropDuplicatesWithinWatermark(["upload_id"])
        .groupBy("contest_id", F.window("submitted_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_uploads"))
        .select("contest_id", F.col("w.start").alias("hour"), "n_uploads")
    )
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(batch_writer(root))
        .trigger(availableNow=True)
        .start()
    )


def current(spark: SparkSession, root: str) -> DataFrame:
    """Per contest and hour, the latest count written by the stream."""
    return latest_updates(spark, root, _KEY, _UPDATE_SCHEMA).drop("batch")
