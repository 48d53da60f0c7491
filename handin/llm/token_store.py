"""Store a corpus as token ids, compressed by planes, and read it back.

The ids of a whole corpus are written in ascending document order. Each row of the
store is a chunk: consecutive documents whose ids are cut into blocks of fixed
size. A block is transposed: bit 0 of all its ids, then bit 1, and so on (or byte by
byte), and each plane is compressed with Zstandard by itself. High planes of small
ids are nearly constant and almost vanish.

Chunks are rows of a Parquet table rather than loose files, so they work on any
storage that Spark can reach, a lost executor's files are replaced as a whole, and
the chunk index (shard, number, documents, block positions) can be filtered without
reading the planes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from handin.llm.documents import read_documents
from handin.llm.tokens import default_vocabulary, encoder
from handin.session import new_work_dir

#: Ids in a block.
BLOCK_IDS = 1 << 16

#: A chunk is closed once it holds this many ids; a longer document has a chunk of its own.
CHUNK_IDS = 1 << 20

#: Id appended to every document.
END_ID = 2

CHUNK_SCHEMA = (
    "shard int, chunk int, doc_ids array<long>, doc_tokens array<int>, "
    "plane_bits int, block_ids int, block_starts array<int>, planes binary"
)


def pack_block(ids: np.ndarray, plane_bits: int = 1) -> bytes:
    """Compress one block of unsigned 32-bit ids, plane by plane.

    Each plane is stored as its compressed length, four bytes, and its data.
    """
    if plane_bits == 8:
        planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    else:
        bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
        planes = np.packbits(bits.T, axis=1)
    compress = zstandard.ZstdCompressor(level=1).compress
    packed = [compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]
    return b"".join(len(p).to_bytes(4, "little") + p for p in packed)


def unpack_block(data: bytes, n_ids: int, plane_bits: int = 1) -> np.ndarray:
    planes, at, expand = [], 0, zstandard.ZstdDecompressor().decompress
    while at < len(data):
        size = int.from_bytes(data[at : at + 4], "little")
        planes.append(np.frombuffer(expand(data[at + 4 : at + 4 + size]), dtype=np.uint8))
        at += 4 + size
    table = np.stack(planes)
    if plane_bits == 8:
        return np.ascontiguousarray(table.T).view("<u4").ravel()
    bits = np.unpackbits(table, axis=1, count=n_ids)
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u4").ravel()


def write_tokens(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int = END_ID,
    plane_bits: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text, append ``end_id``, and write all ids to ``path`` in ascending id order.

    ``id_col`` holds whole numbers; documents with a null id come first. A null text
    has the end id alone. ``plane_bits`` is 1 for bit planes, 8 for byte planes.
    """
    if plane_bits not in (1, 8):
        raise ValueError("plane_bits must be 1 or 8")
    names = [field.split()[0] for field in CHUNK_SCHEMA.split(", ")]
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.binary()]

    def chunk(shard: int, number: int, ids: list[int | None], parts: list[bytes]) -> pa.RecordBatch:
        tokens = np.frombuffer(b"".join(parts), dtype="<u4")
        blocks = [pack_block(tokens[i : i + BLOCK_IDS], plane_bits) for i in range(0, len(tokens), BLOCK_IDS)]
        starts = np.cumsum([0, *map(len, blocks)])[:-1].tolist()
        row = (shard, number, ids, [len(p) // 4 for p in parts], plane_bits, BLOCK_IDS, starts, b"".join(blocks))
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, np.array([end_id], dtype="<u4").tobytes()
        shard, number, ids, parts, held = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids.append(doc_id.as_py())
                parts.append(encode(text.as_py()) + end)
                held += len(parts[-1]) // 4
                if held >= CHUNK_IDS:
                    yield chunk(shard, number, ids, parts)
                    number, ids, parts, held = number + 1, [], [], 0
        if ids:
            yield chunk(shard, number, ids, parts)

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(run, CHUNK_SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``."""
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    # The number of ids before each shard and chunk; the index has one short row per chunk.
    sizes = chunks.select("shard", "chunk", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda n, x: n + x).alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before_shard"))
    within = F.sum("n").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n")
    index = sizes.withColumn("within", within).join(shards, "shard")
    index = index.select("shard", "chunk", (F.col("before_shard") + F.col("within")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                c = {name: batch[name][row].as_py() for name in batch.schema.names}
                lengths, starts, data = np.array(c["doc_tokens"]), c["block_starts"], c["planes"]
                total, size = int(lengths.sum()), c["block_ids"]
                ids = np.concatenate([
                    unpack_block(data[a:b], min(size, total - i * size), c["plane_bits"])
                    for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(data)]))
                ])
                ends = np.cumsum(lengths)
                texts = [ids[e - n : e] for n, e in zip(lengths.tolist(), ends.tolist())]
                columns = [
                    pa.array([c["shard"]] * len(texts), pa.int32()),
                    pa.array([c["chunk"]] * len(texts), pa.int32()),
                    pa.array(c["doc_ids"], pa.int64()),
                    pa.array(ends - lengths, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array([zlib.crc32(t.tobytes()) for t in texts], pa.int64()),
                    *[pa.array([t.view("<i4") for t in texts], pa.list_(pa.int32()))] * with_ids,
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["shard", "chunk", "doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    found = chunks.mapInArrow(
        run, "shard int, chunk int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    )
    start = (F.col("start") + F.col("before")).alias("start")
    return found.join(index, ["shard", "chunk"]).select("doc_id", start, *names[4:])


def token_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as ids and list what the store holds, read back from it."""
    path = new_work_dir(spark, "token-store")
    write_tokens(read_documents(spark, data_dir), path, default_vocabulary())
    return read_tokens(spark, path, with_ids=False)
