"""Connected components of a graph whose edges are rows.

Alternates two star operations: every node links its larger neighbours to the
smallest node it knows, then its smaller neighbours and itself. Both are a grouped
minimum and a join, so hubs are pre-aggregated and no neighbourhood is ever
gathered in one row. The number of rounds grows with the logarithm of the longest
chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handin.llm.documents import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each linked node but the roots.

    ``links`` has two long columns without nulls; direction, repetition and self
    links do not matter. No links give an empty result.
    """
    one, other = (F.col(c) for c in links.columns[:2])
    edges = checkpointed(
        links.filter(one != other)
        .select(F.greatest(one, other).alias("node"), F.least(one, other).alias("root"))
        .distinct()
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.min("near").alias("low"))
        stars = (
            both.filter("near > node")
            .join(lowest, "node")
            .select(F.col("near").alias("node"), F.least("low", "node").alias("root"))
            .distinct()
        )
        lowest = stars.groupBy("node").agg(F.min("root").alias("low"))
        edges = checkpointed(
            stars.join(lowest, "node")
            .select(F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"), "low")
            .union(lowest)
            .distinct()
            .toDF("node", "root")
        )
    return edges


def _state(edges: DataFrame) -> tuple:
    mixed = F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count("*"), mixed).first())
