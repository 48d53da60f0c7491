"""Pack token sequences of any length into training sequences of fixed capacity.

Texts longer than the capacity are cut into full pieces and a remainder. Packing
looks only at the histogram of piece lengths, which has as many entries as the
capacity whatever the size of the corpus. Lengths are placed longest first, each
onto the packs with the most room left, many alike packs at a time; what comes out
is a short list of packing patterns with counts.

Patterns go back to the pieces by rank: the n-th piece of a length takes the n-th
place that the patterns offer for that length. Each task numbers its own pieces of a
length, and a table of counts tells how many come before them. So pieces need not be
sorted or moved to be ranked, even if a third of them have one length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from handin.llm.documents import read_documents, staged
from handin.llm.tokens import default_vocabulary, encoder

CAPACITY = 2048

#: Id appended to every text when packing for training.
END_ID = 1

#: Id that fills up training sequences. It may occur in texts too; the pieces tell where a sequence ends.
PAD_ID = 0

#: The task that numbered a piece, and the piece's number among those of its length there.
RANK = ["piece_task", "piece_number"]


class PieceNumbers:
    """Numbers the pieces of each length in the order in which a task meets them."""

    def __init__(self):
        self.task, self.met = TaskContext.get().partitionId(), defaultdict(count)

    def columns(self, lengths: list[int]) -> list[pa.Array]:
        """The columns ``RANK``."""
        numbers = [next(self.met[n]) for n in lengths]
        return [pa.array([self.task] * len(numbers), pa.int32()), pa.array(numbers, pa.int64())]


def small_ids(ids: np.ndarray) -> bytes:
    """Unsigned ids of 16 bits each if all fit, which also compresses better, else of 32."""
    return ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4").tobytes()


def stored_ids(data: bytes, length: int) -> np.ndarray:
    """The ids that ``small_ids`` wrote."""
    return np.frombuffer(data, dtype=f"<u{len(data) // length}")


def token_pieces(
    docs: DataFrame,
    vocabulary: str,
    end_id: int = END_ID,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text, append ``end_id`` and cut the ids into pieces of at most ``capacity``.

    One row per piece: ``id_col``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``ids`` and ``RANK``. The checksum is of little-endian unsigned 32-bit integers; ``ids``
    has 16 bits each where they fit, else 32, compressed with Zstandard, as Spark's usual
    codecs hardly shrink them. A null or empty text has the end id alone. Other columns
    are dropped.
    """
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "ids", *RANK]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, step = encoder(vocabulary).encode, np.array([end_id], dtype="<u4").tobytes(), 4 * capacity
        compress, numbers = zstandard.ZstdCompressor(level=3).compress, PieceNumbers()
        for batch in batches:
            source, rows, ids = [], [], []
            for i, text in enumerate(batch[1]):
                data = encode(text.as_py()) + end
                for at in range(0, len(data), step):
                    piece = data[at : at + step]
                    source.append(i)
                    rows.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(data) // 4))
                    ids.append(compress(small_ids(np.frombuffer(piece, dtype="<u4"))))
            figures = np.array(rows, dtype=np.int64).reshape(-1, 4)
            columns = [batch[0].take(pa.array(source, pa.int64())), *(pa.array(c) for c in figures.T)]
            columns += [pa.array(ids, pa.binary()), *numbers.columns([row[1] for row in rows])]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    schema += f", {RANK[0]} int, {RANK[1]} long"
    return texts.mapInArrow(run, schema)


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Patterns of lengths that fit the capacity, each with the number of packs that use it."""
    room: list[tuple[int, int, int, list[int]]] = []  # most room first: (-room, number, packs, lengths)
    number = 0

    def add(free: int, packs: int, lengths: list[int]) -> None:
        nonlocal number
        heapq.heappush(room, (-free, number := number + 1, packs, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if room and -room[0][0] >= length:
                free, _, packs, lengths = heapq.heappop(room)
                used = min(packs, left)
                if used < packs:
                    add(-free, packs - used, lengths)
                add(-free - length, used, [*lengths, length])
                left -= used
            else:
                each = min(left, capacity // length)
                add(capacity - each * length, left // each, [length] * each)
                left %= each
    return [(packs, lengths) for _, _, packs, lengths in sorted(room, key=lambda pack: pack[1])]


def _places(patterns: list[tuple[int, list[int]]]) -> np.ndarray:
    """Places in the packs, one column per run of alike places.

    Rows: length, rank of the first piece that goes there, first sequence, offset.
    Sorted by length and rank.
    """
    runs, taken, sequence = [], {}, 0
    for packs, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            runs.append((length, rank, sequence, offset))
            taken[length] = rank + packs
            offset += length
        sequence += packs
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 4).T


def numbered(pieces: DataFrame, length_col: str = "length") -> DataFrame:
    """The pieces with the columns ``RANK``, as a stored table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = PieceNumbers()
        for batch in batches:
            columns = [*batch.columns, *numbers.columns(batch[length_col].to_pylist())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *RANK])

    plain = pieces.drop(*RANK)
    return staged(plain.mapInArrow(run, StructType([*plain.schema.fields, StructField(RANK[0], IntegerType()), StructField(RANK[1], LongType())])), "numbered-pieces")


def pack(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    Pieces of a sequence follow each other without gaps from offset 0. All columns
    are kept, but for earlier ones of these two names and for ``RANK``. Lengths must lie
    between 1 and ``capacity``; any other length, null too, raises an error. An empty table
    gives an empty result.

    Pieces with the columns ``RANK``, as ``token_pieces`` gives them, are read more than once
    and must be a stored table; others are numbered and stored first.
    """
    if not set(RANK) <= set(pieces.columns):
        pieces = numbered(pieces, length_col)
    task, number, length = F.col(RANK[0]), F.col(RANK[1]), F.col(length_col).cast("long")
    counts = staged(pieces.groupBy(task.alias("task"), length.alias("length")).count(), "piece-counts")
    sums = counts.groupBy("length").agg(F.sum("count").alias("count")).limit(capacity + 2)
    histogram = {r["length"]: r["count"] for r in sums.collect()}
    if bad := [n for n in histogram if n is None or not 1 <= n <= capacity]:
        raise ValueError(f"piece lengths must be between 1 and {capacity}, found {bad[:5]}")

    # One short row per task and length. Stored, it has a known size, by which Spark chooses the join.
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    ranks = staged(counts.select("task", "length", before.alias("before")), "piece-ranks")
    places = _places(packing_patterns(histogram, capacity))

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        run = np.searchsorted(places[0] << 48 | places[1], length << 48 | rank, side="right") - 1
        found = [places[2][run] + rank - places[1][run], places[3][run]]
        return pa.StructArray.from_arrays([pa.array(c) for c in found], names=["sequence_id", "offset"])

    piece = pieces.select(F.struct("*").alias("piece"), task.alias("task"), number.alias("number"), length.alias("length"))
    placed = piece.join(ranks, ["task", "length"]).select(
        "piece", place("length", F.col("before") + F.col("number")).alias("place")
    )
    kept = [F.col("piece").getField(c).alias(c) for c in pieces.columns if c not in ("sequence_id", "offset", *RANK)]
    return placed.select(*kept, "place.sequence_id", "place.offset")


def training_sequences(packed: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per sequence: its ``pieces`` in order and ``capacity`` ``ids``, the last ones padding.

    ``ids`` is binary, as for ``token_pieces`` but not compressed: unsigned little-endian integers
    of 16 bits each if all of the sequence fit, else of 32. ``packed`` is the result of ``pack`` on
    pieces with their ids. ``pieces`` has its other columns, but for the checksum, which can be
    taken from the sequence.
    """
    piece = F.struct(*(c for c in packed.columns if c not in ("sequence_id", "ids", "ids_crc32")))
    parts = F.sort_array(F.collect_list(F.struct("offset", piece.alias("piece"), "ids")))
    rows = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    rows = rows.select("sequence_id", F.col("parts.piece").alias("pieces"), F.col("parts.ids").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            lengths, sequences = pc.struct_field(batch["pieces"].flatten(), "length").to_pylist(), []
            parts, at = map(expand, batch["ids"].flatten().to_pylist()), 0
            for n in batch["ids"].value_lengths().to_pylist():
                ids, end = np.full(capacity, PAD_ID, dtype="<u4"), 0
                for length in lengths[at : at + n]:
                    ids[end : end + length] = stored_ids(next(parts), length)
                    end += length
                sequences.append(small_ids(ids))
                at += n
            columns = [batch["sequence_id"], batch["pieces"], pa.array(sequences, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["sequence_id", "pieces", "ids"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields[:2], StructField("ids", BinaryType())]))


def sequence_pieces(sequences: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of ``training_sequences``, each with the ``ids_crc32`` of the ids at its place.

    The checksum is of the ids as little-endian unsigned 32-bit integers.
    """
    fields = sequences.schema["pieces"].dataType.elementType.fields
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch["pieces"]
            sequence, columns = pc.list_parent_indices(pieces), pieces.flatten().flatten()
            places = zip(*(columns[names.index(c)].to_pylist() for c in ("offset", "length")))
            sums = []
            for data, n in zip(batch["ids"].to_pylist(), pieces.value_lengths().to_pylist()):
                ids = stored_ids(data, capacity).astype("<u4")
                sums += [zlib.crc32(ids[at : at + length]) for at, length in islice(places, n)]
            columns += [batch["sequence_id"].take(sequence), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "sequence_id", "ids_crc32"])

    return sequences.mapInArrow(run, StructType([*fields, StructField("sequence_id", LongType()), StructField("ids_crc32", LongType())]))


def packed_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Write the training sequences of all documents; where every piece lies in them, read back from there."""
    pieces = staged(token_pieces(docs, vocabulary or default_vocabulary(), capacity=capacity), "token-pieces")
    packed = pack(pieces, capacity)
    sequences = staged(training_sequences(packed, capacity), "training-sequences", compression="zstd")
    return sequence_pieces(sequences, capacity).select(*(c for c in packed.columns if c != "ids"))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return packed_documents(read_documents(spark, data_dir))
