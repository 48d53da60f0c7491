"""Group near-identical documents by SimHash fingerprints and Golay-code keys.

A document's fingerprint has 64 bits, each the majority vote of that bit over the
hashes of all its shingles. Documents link when their fingerprints differ in at
most two bits; groups are the connected components of the links.

Candidates come from fuzzy hashing with the perfect binary Golay code, in which
every 23-bit word lies within three bits of exactly one of 4,096 codewords. A
segment's keys are the codewords nearest to it and to its neighbours one bit
away. Two segments that differ in at most two bits have a neighbour in common,
hence a key. The fingerprint is cut into three segments; two differing bits leave
one of them untouched, so a pair shares the exact value of one segment and a
fuzzy key of the next.

Work is on distinct fingerprints: exact copies collapse before anything is
joined. Small buckets compare their members pairwise. Members of larger ones are
linked through the 65 fingerprints within one bit of each: two fingerprints differ
in at most two bits exactly if they share one. That costs a fixed number of rows
per member, whatever the size of the bucket, and loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handin.llm.components import connected_components
from handin.llm.documents import KEY, keyed, read_documents, source_columns, staged

HASH_SEED = 42

#: Bits of the three segments, lowest first.
SEGMENTS = (22, 21, 21)

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code of length 23.
GOLAY_POLYNOMIAL = 0b101011100011

#: Buckets up to this size are compared pairwise.
PAIRWISE = 32


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), dtype="<u8"
    )
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, document key and ``fingerprint`` (a signed long holding the 64 bits) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], dtype=np.uint64)
            columns = [batch["id"], batch[KEY[0]], batch[KEY[1]], pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", *KEY, "fingerprint"])

    rows = keyed(docs, id_col, text_col).select(F.col("doc").getField(id_col).alias("id"), *KEY, "text")
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, {KEY[0]} long, {KEY[1]} int, fingerprint long")


@lru_cache(maxsize=1)
def _nearest_codeword() -> np.ndarray:
    """For each 23-bit word the index of the one codeword within three bits."""
    messages = np.arange(4096, dtype=np.int64)
    words = np.zeros(4096, dtype=np.int64)
    for bit in range(12):
        words ^= np.where(messages >> bit & 1, GOLAY_POLYNOMIAL << bit, 0)
    table = np.empty(1 << 23, dtype=np.int16)
    for n_errors in range(4):
        for flipped in combinations(range(23), n_errors):
            table[words ^ sum(1 << b for b in flipped)] = messages
    return table


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys of unsigned 64-bit fingerprints: (index of the fingerprint, key), without repeats."""
    nearest, parts, low = _nearest_codeword(), [], 0
    for width in SEGMENTS:
        parts.append((prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64))
        low += width
    found = []
    for i, exact in enumerate(parts):
        j = (i + 1) % len(parts)
        flips = np.array([0, *(1 << b for b in range(SEGMENTS[j]))])
        codes = np.sort(nearest[parts[j][:, None] ^ flips].astype(np.int64), axis=1)
        new = np.ones(codes.shape, dtype=bool)
        new[:, 1:] = codes[:, 1:] != codes[:, :-1]
        row, column = np.nonzero(new)
        found.append((row, i << 40 | exact[row] << 12 | codes[row, column]))
    return np.concatenate([r for r, _ in found]), np.concatenate([k for _, k in found])


def fingerprint_links(prints: DataFrame, pairwise: int = PAIRWISE) -> DataFrame:
    """Links that connect all distinct fingerprints differing in one or two bits.

    ``prints`` has one column ``fingerprint`` without repeats or nulls.
    """

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(zero_copy_only=False)
            row, key = golay_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[row])], names=["bucket", "fingerprint"])

    members = staged(prints.mapInArrow(bucket, "bucket long, fingerprint long"), "near-copy-keys")
    sizes = members.groupBy("bucket").count().filter("count > 1")
    shared = members.join(sizes, "bucket")

    near = lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= 2
    pairs = (
        shared.filter(F.col("count") <= pairwise)
        .groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("all"))
        .select(F.explode("all").alias("a"), "all")
        .select("a", F.explode(F.filter("all", lambda b: (b < F.col("a")) & near(b, F.col("a")))).alias("b"))
    )
    one_bit = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), b) for b in range(64)))
    between = (
        shared.filter(F.col("count") > pairwise)
        .select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(one_bit).alias("flip"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    )
    hubs = between.groupBy("middle").agg(F.min("fingerprint").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    return pairs.union(between.join(hubs, "middle").filter("fingerprint <> hub").select("fingerprint", "hub")).distinct()


def near_copy_groups(
    docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: ``id_col``, the document key, ``fingerprint``, ``root`` and ``component_id``.

    ``root`` is the fingerprint that stands for the group, and unique to it. ``component_id`` is the smallest id of the group, the row's own if it is alone.
    Texts without words all have fingerprint zero and so form one group. Rows with
    a null id take part; a group of nothing but null ids has a null component, and
    groups that share a repeated id may have the same one.
    """
    rows = staged(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(fingerprint_links(prints.select("fingerprint")))
    of_print = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    components = of_print.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = of_print.join(components, "root").select("fingerprint", "root", "component_id")
    return rows.join(labels, "fingerprint").select(
        F.col("id").alias(id_col), *KEY, "fingerprint", "root", "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays.

    Of rows that repeat that id with the same text one stays.
    """
    groups = near_copy_groups(docs, shingle_words, id_col, text_col)
    first = (
        groups.filter(F.col(id_col).eqNullSafe(F.col("component_id")))
        .groupBy("root")
        .agg(F.min(F.struct(*KEY)).alias("kept"))
        .select("kept.*")
    )
    kept = keyed(docs, id_col, text_col).select(*KEY, "doc").join(first, KEY, "left_semi")
    return kept.dropDuplicates(KEY).select(*source_columns(docs))


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the group it belongs to."""
    groups = near_copy_groups(read_documents(spark, data_dir).select("doc_id", "text"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
