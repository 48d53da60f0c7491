"""Remove passages of words that occur more than once in a corpus.

This is relative Lempel-Ziv factoring with the corpus as its own reference: the
reference is indexed in blocks, each document is parsed into factors copied from
blocks that the index also holds elsewhere, and factors long enough are duplicate
spans. To find every span exactly and without comparing documents with each other:

* Blocks are cut by content. Every window of ``window_words`` consecutive words
  picks the ten-word phrase in it with the smallest hash as its anchor; successive
  windows with the same anchor form one block. Equal passages are therefore cut
  into equal blocks wherever they stand, and a block is found by hash.
* A block that occurs twice is a copied factor as a whole.
* At the ends of factors, blocks share an anchor but differ in part. Only these are
  checked window by window.

Hashes and positions are grouped, never the texts, and a passage that a third of
all documents share is counted by partial sums before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handin.llm.documents import KEY, frequent_keys, keyed, read_documents, source_columns, staged

#: Words in an anchor phrase.
ANCHOR_WORDS = 10

#: An odd number, so that its powers have inverses modulo 2^64.
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` successive values, the place of the first smallest one.

    Places for short runs are combined into those for runs up to twice as long.
    """
    places, length = np.arange(len(values)), 1
    while length < width:
        step = min(length, width - length)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        length += step
    return places


class WordRuns:
    """Hashes of any run of a text's words in constant time, from running sums modulo 2^64."""

    def __init__(self, text: str | None):
        words = (text or "").encode().split()
        self.n = len(words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=self.n)
        size = 1 << max(12, self.n.bit_length())
        self.inverse = _powers(pow(BASE, -1, 1 << 64), size)
        self.sums = np.zeros(self.n + 1, dtype=np.uint64)
        np.cumsum(hashes * _powers(BASE, size)[: self.n], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.inverse[start]
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return (x ^ x >> np.uint64(32)).view(np.int64)

    def blocks(self, window: int) -> tuple[np.ndarray, ...]:
        """Anchor hash, content hash, first window and number of windows of each block."""
        anchor = min(ANCHOR_WORDS, window)
        if self.n < window:
            return (np.zeros(0, dtype=np.int64),) * 4
        phrases = np.arange(self.n - anchor + 1)
        phrase_hashes = self.hashes(phrases, phrases + anchor)
        chosen = first_smallest(phrase_hashes, window - anchor + 1)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        return phrase_hashes[chosen[first]], self.hashes(first, last + window), first, last - first + 1


def _arrays(columns: list[list[np.ndarray]], types: list[type]) -> list[pa.Array]:
    return [pa.array(np.concatenate(c) if c else np.zeros(0), t) for c, t in zip(columns, types)]


def _blocks(rows: DataFrame, text_col: str, window: int) -> DataFrame:
    names = [*KEY, "anchor", "content", "first", "n_windows"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [WordRuns(t.as_py()).blocks(window) for t in batch["text"]]
            source = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            parts = _arrays(list(zip(*found)), [pa.int64(), pa.int64(), pa.int32(), pa.int32()])
            columns = [*(batch[k].take(source) for k in KEY), *parts]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"{KEY[0]} long, {KEY[1]} int, anchor long, content long, first int, n_windows int"
    return rows.select(*KEY, F.col("doc").getField(text_col).alias("text")).mapInArrow(run, schema)


def _windows(rows: DataFrame, text_col: str, window: int) -> DataFrame:
    """The windows of the listed blocks: one row each, with the anchor and the window's hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, anchors, starts, hashes, copies = [], [], [], [], []
            for i, (text, blocks) in enumerate(zip(batch["doc"].field(text_col), batch["blocks"])):
                runs = WordRuns(text.as_py())
                table = np.array([list(b.values()) for b in blocks.as_py()], dtype=np.int64)
                n = table[:, 2]
                start = np.repeat(table[:, 1] - np.cumsum(n) + n, n) + np.arange(n.sum())
                source.append(np.full(len(start), i))
                starts.append(start)
                hashes.append(runs.hashes(start, start + window))
                anchors.append(np.repeat(table[:, 0], n))
                copies.append(np.repeat(table[:, 3], n))
            at, *parts = _arrays(
                [source, anchors, hashes, starts, copies], [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            )
            yield pa.RecordBatch.from_arrays(
                [*(batch[k].take(at) for k in KEY), *parts], names=[*KEY, "anchor", "hash", "first", "copies"]
            )

    return rows.mapInArrow(run, f"{KEY[0]} long, {KEY[1]} int, anchor long, hash long, first int, copies long")


def repeated_spans(rows: DataFrame, text_col: str, window: int) -> DataFrame:
    """``KEY`` and an array of ``spans`` (first and end word) for documents with repeated windows.

    ``rows`` has ``KEY`` and the source row ``doc``. Joins take exactly these columns, so
    that Spark shuffles the texts once for all of them.
    """
    # Nearly all anchors occur once. Only repeated ones are stored with their blocks.
    blocks = _blocks(rows, text_col, window)
    anchors = frequent_keys(blocks.groupBy("anchor").count(), 2, "passage-anchors")
    repeated = staged(blocks.join(anchors, "anchor", "left_semi"), "passage-blocks")

    contents = repeated.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"),
        *(F.first(c).alias(c) for c in (*KEY, "first", "n_windows")),
    )
    contents = staged(contents, "passage-contents")
    copied = repeated.join(contents.filter("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")

    # Where blocks of one anchor differ, compare one block of each content by windows.
    several = frequent_keys(contents.groupBy("anchor").count(), 2, "differing-anchors")
    differing = contents.join(several, "anchor", "left_semi")
    listed = differing.groupBy(*KEY).agg(
        F.collect_list(F.struct("anchor", "first", "n_windows", "copies")).alias("blocks")
    )
    windows = _windows(rows.join(listed, KEY), text_col, window)
    found = frequent_keys(windows.groupBy("anchor", "hash").agg(F.sum("copies").alias("count")), 2, "repeated-windows")
    single = windows.filter("copies = 1").join(found, ["anchor", "hash"], "left_semi")

    spans = (
        copied.select(*KEY, "first", "n_windows")
        .union(single.select(*KEY, "first", F.lit(1)))
        .select(*KEY, F.struct("first", (F.col("first") + F.col("n_windows") + window - 1).alias("end")).alias("span"))
    )
    return spans.groupBy(*KEY).agg(F.collect_list("span").alias("spans"))


def drop_repeated_passages(
    docs: DataFrame, window_words: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without the words of any passage of ``window_words`` that also starts elsewhere.

    Elsewhere includes other places of the same document and rows that repeat it. A
    text that loses words keeps the rest joined by single spaces; other texts are
    unchanged. Adds ``n_words`` and ``n_removed``, which replace columns of these
    names. A null or empty text has no words and stays as it is.
    """
    rows = keyed(docs, id_col, text_col).select(*KEY, "doc")
    # A row that repeats id and text shares its key; its spans come once for each copy.
    texts = rows.join(repeated_spans(rows, text_col, window_words), KEY, "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, spans in zip(batch["doc"].field(text_col), batch["spans"]):
                words = (text.as_py() or "").encode().split()
                change = np.zeros(len(words) + 1, dtype=np.int64)
                for span in spans.as_py() or ():
                    change[span["first"]] += 1
                    change[span["end"]] -= 1
                stays = np.cumsum(change[:-1]) == 0
                n_words.append(len(words))
                n_removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(w for w, s in zip(words, stays.tolist()) if s).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=["doc", "kept", "n_words", "n_removed"],
            )

    doc_type = rows.schema["doc"].dataType.simpleString()
    result = texts.mapInArrow(
        run, f"doc {doc_type}, kept string, n_words long, n_removed long"
    )
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("doc").getField(text_col))
    return result.select(
        *source_columns(docs, text_col, "n_words", "n_removed"), text.alias(text_col), "n_words", "n_removed"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many were removed, and a digest of the kept ones."""
    kept = drop_repeated_passages(read_documents(spark, data_dir).select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
