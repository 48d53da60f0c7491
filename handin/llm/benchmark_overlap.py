"""Find benchmark items inside documents, however long, by MinHash containment.

An item counts as leaked into a document when the document holds at least 80% of
the item's five-word shingles. Comparing whole documents by similarity would miss
this: a short item is a tiny part of a long document. So the size of a document
decides how many minima represent it. Documents are partitioned by their number of
shingles, in powers of two; the hash range is cut into a number of bins that grows
with the partition's largest size, and the smallest shingle hash of each bin
represents the document. Each shingle of an item then has the same chance, at any
document size, to be one of the minima, and the bins are made fine enough for the
shortest item to be missed less than once in a billion.

Items look up all their shingles among the minima. Candidates are verified on the
shingles themselves, counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handin.llm.documents import KEY, computed_once, keyed, read_documents, source_columns

SHINGLE_WORDS = 5
CONTAINMENT = 0.8

#: Accepted chance that a leaked item shares no minimum with its document.
MISS = 1e-9

#: A table of item shingles is broadcast up to this many rows, 16 bytes each.
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits, so case and punctuation do not hide a copy."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, of_words) -> Column:
    """``of_words`` applied to every run of five words, or to all words if there are fewer."""
    each = F.transform(words, lambda _, i: of_words(F.slice(words, i + 1, SHINGLE_WORDS)))
    return F.slice(each, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.least(F.size(words), F.lit(1))))


def _hashes(rows: DataFrame, *columns: str) -> DataFrame:
    """The distinct shingle hashes of each text, as array ``hashes``."""
    words = rows.select(*columns, _words(F.col("text")).alias("words"))
    return words.select(*columns, F.array_distinct(_shingles(F.col("words"), F.xxhash64)).alias("hashes"))


def bins_per_shingle(shingles_found: int) -> float:
    """Bins per document shingle so that ``shingles_found`` contained shingles leave a minimum.

    With a shingles to a bin, one is its bin's minimum with probability (1 - e^-a) / a.
    """
    wanted = 1 - MISS ** (1 / max(1, shingles_found))
    fill = 8.0
    while fill > 1e-12 and -math.expm1(-fill) / fill < wanted:
        fill /= 2
    return 1 / fill


def _minima(hashes: DataFrame, density: float) -> DataFrame:
    """The documents' hashes with only the smallest of each bin left.

    Bins are ranges of the leading bits. The number of bits follows from the power
    of two that bounds the document's size.
    """
    bits = F.ceil(F.log2(F.greatest(F.size("hashes"), F.lit(1)))) + math.ceil(math.log2(density))
    ordered = hashes.select(*KEY, F.sort_array("hashes").alias("ordered"), F.greatest(F.lit(1), F.least(F.lit(63), bits)).cast("int").alias("bits"))
    bin_of = lambda h: F.call_function("shiftright", h, 64 - F.col("bits"))
    first = lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("ordered", i - 1)))
    return ordered.select(*KEY, F.filter("ordered", first).alias("minima"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: float = CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it.

    Returns the document's id and key, ``item_id``, ``item_shingles``,
    ``found_shingles`` and ``containment``. Texts without words match nothing; an
    item of fewer than five words matches only a text of the same words. Items that
    repeat id and text count once. An empty table on either side gives no rows.
    """
    items = (
        keyed(benchmark, item_id_col, item_text_col)
        .select(F.col("doc").getField(item_id_col).alias("item_id"), F.struct(*KEY).alias("item"), "text")
        .dropDuplicates(["item"])
    )
    item_hashes = computed_once(_hashes(items, "item", "item_id").withColumn("item_shingles", F.size("hashes")))
    size = item_hashes.filter("item_shingles > 0").agg(F.min("item_shingles"), F.sum("item_shingles")).first()
    shortest, total = size[0] or 1, size[1] or 0
    small = F.broadcast if total <= BROADCAST_ROWS else lambda df: df

    wanted = item_hashes.select("item", "item_id", "item_shingles", F.explode_outer("hashes").alias("hash"))
    rows = keyed(docs, id_col, text_col)
    minima = _minima(_hashes(rows, *KEY), bins_per_shingle(math.ceil(containment * shortest)))
    candidates = (
        minima.select(*KEY, F.explode_outer("minima").alias("hash"))
        .join(small(wanted.select("hash").distinct()), "hash", "left_semi")
        .select(*KEY)
        .distinct()
    )

    # Verified on the shingles' text: among candidates, few documents are left.
    shingle = lambda words: F.array_join(words, " ")
    texts = lambda df, *columns: df.select(*columns, _words(F.col("text")).alias("words")).select(
        *columns, F.array_distinct(_shingles(F.col("words"), shingle)).alias("shingles")
    )
    item_texts = texts(items, "item", "item_id").select(
        "item", "item_id", F.size("shingles").alias("item_shingles"), F.explode_outer("shingles").alias("shingle")
    )
    suspects = rows.select(*KEY, F.col("doc").getField(id_col).alias(id_col), "text").join(candidates, KEY, "left_semi")
    found = F.count("*")
    return (
        texts(suspects.dropDuplicates(KEY), *KEY, id_col)
        .select(*KEY, id_col, F.explode_outer("shingles").alias("shingle"))
        .join(small(item_texts), "shingle")
        .groupBy(*KEY, id_col, "item", "item_id", "item_shingles")
        .agg(found.alias("found_shingles"))
        .withColumn("containment", F.col("found_shingles") / F.col("item_shingles"))
        .filter(F.col("containment") >= containment)
        .drop("item")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = find_leaks(docs, benchmark, id_col=id_col, text_col=text_col).select(*KEY)
    return keyed(docs, id_col, text_col).join(leaks, KEY, "left_anti").select(*source_columns(docs))


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus that holds a benchmark item, with the item."""
    return find_leaks(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark")).drop(*KEY)
