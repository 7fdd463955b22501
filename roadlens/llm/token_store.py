"""Token ids on disk as patched frame-of-reference blocks.

A store is a Parquet folder with one row per segment: whole documents, about ``SEGMENT_IDS``
ids together. ``shard_start`` says how many ids of its shard (the output of one task) come before
a segment. Shards are numbered in document order, so the rows ordered by shard and start hold
all ids in ascending document order. Spark's own writer commits the files, which makes retried tasks
harmless on any storage.

``payload`` holds the ids in blocks of 128. From every id of a block its smallest id is taken
away; the rest is packed at the width that 90 % of the block needs. The few larger values
(the patches) lie in exception lists. All numbers are little-endian:

    u32 ids, u32 blocks
    per block: u32 smallest id, u32 start of its packed bits (the index), u32 exceptions before it
    per block: u8 width
    packed bits (lowest bit first, 16 x width bytes a block)
    exceptions: u32 value less the smallest id, for all blocks
    exceptions: u8 place in the block, for all blocks
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.encoding import encoder

BLOCK, PERCENTILE = 128, 0.9
SEGMENT_IDS = 1 << 16

SEGMENT_SCHEMA = "shard int, shard_start long, doc_ids array<long>, doc_tokens array<long>, n_ids long, payload binary"


def _whole_bits(width: int) -> tuple[int, str]:
    """Bits and type of the smallest whole number that holds ``width`` bits."""
    return (16, "<u2") if width <= 16 else (32, "<u4")


def pack_blocks(ids: np.ndarray) -> bytes:
    """Ids as patched frame-of-reference blocks."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.zeros(2, "<u4").tobytes()
    padded = np.full(blocks * BLOCK, ids[-1], np.uint32)
    padded[: len(ids)] = ids
    padded = padded.reshape(blocks, BLOCK)
    least = padded.min(axis=1)
    rest = padded - least[:, None]
    usual = np.partition(rest, int(BLOCK * PERCENTILE), axis=1)[:, int(BLOCK * PERCENTILE)]
    width = np.frexp(usual.astype(float))[1].astype(np.int64)  # bits that the value needs
    block, place = np.nonzero(rest >> width.astype(np.uint32)[:, None])
    starts = np.cumsum(width * (BLOCK // 8)) - width * (BLOCK // 8)
    packed = np.zeros(int(width.sum()) * (BLOCK // 8), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        size, kind = _whole_bits(w)
        bits = np.unpackbits(rest[own].astype(kind).view(np.uint8).ravel(), bitorder="little").reshape(-1, size)
        taken = np.packbits(bits[:, :w].ravel(), bitorder="little").reshape(len(own), -1)
        packed[starts[own][:, None] + np.arange(w * BLOCK // 8)] = taken
    before = np.searchsorted(block, np.arange(blocks))
    head = np.stack([least, starts, before], axis=1)
    return b"".join(
        [
            np.array([len(ids), blocks], "<u4").tobytes(), head.astype("<u4").tobytes(), width.astype(np.uint8).tobytes(),
            packed.tobytes(), rest[block, place].astype("<u4").tobytes(), place.astype(np.uint8).tobytes(),
        ]
    )


def unpack_blocks(payload: bytes, first: int = 0, count: int | None = None) -> np.ndarray:
    """The ids of ``count`` blocks from block ``first`` on (all by default), found by the index."""
    n_ids, blocks = np.frombuffer(payload, "<u4", 2).tolist()
    last = blocks if count is None else min(blocks, first + count)
    if first >= last:
        return np.empty(0, "<u4")
    head = np.frombuffer(payload, "<u4", 3 * blocks, 8).reshape(blocks, 3)
    width = np.frombuffer(payload, np.uint8, blocks, 8 + 12 * blocks)
    at = 8 + 13 * blocks
    n_packed = int(head[-1, 1]) + int(width[-1]) * BLOCK // 8
    n_exceptions = (len(payload) - at - n_packed) // 5
    packed = np.frombuffer(payload, np.uint8, n_packed, at)
    values = np.frombuffer(payload, "<u4", n_exceptions, at + n_packed)
    places = np.frombuffer(payload, np.uint8, n_exceptions, at + n_packed + 4 * n_exceptions)
    rest = np.zeros((last - first, BLOCK), "<u4")
    for w in np.unique(width[first:last]).tolist():
        if not w:
            continue
        own = np.flatnonzero(width[first:last] == w)
        taken = packed[head[first:last, 1][own].astype(np.int64)[:, None] + np.arange(w * BLOCK // 8)]
        size, kind = _whole_bits(w)
        bits = np.zeros((len(own) * BLOCK, size), np.uint8)
        bits[:, :w] = np.unpackbits(taken.ravel(), bitorder="little").reshape(-1, w)
        rest[own] = np.packbits(bits.ravel(), bitorder="little").view(kind).reshape(len(own), BLOCK)
    bounds = np.append(head[:, 2], n_exceptions).astype(np.int64)
    patches = slice(bounds[first], bounds[last])
    rest[np.repeat(np.arange(last - first), np.diff(bounds[first : last + 1])), places[patches]] = values[patches]
    ids = (rest + head[first:last, :1]).astype("<u4").ravel()
    return ids[: n_ids - first * BLOCK]


def write_tokens(
    docs: DataFrame, path: str, model: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode whole texts and write them as a token store at ``path``, in ascending id order.

    ``model`` is the JSON text of a tokenizer; ``end_id`` closes every document. A null or
    empty text is stored as ``end_id`` alone. Documents with a null id come first; repeated
    rows are all stored; an empty table gives a store without ids; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, shard_start = encoder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        held: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = {
                "shard": shard, "shard_start": shard_start, "doc_ids": doc_ids, "doc_tokens": [len(x) for x in held],
                "n_ids": len(ids), "payload": pack_blocks(ids),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1))):
                doc_ids.append(doc_id)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(ids) + 1
                if size >= SEGMENT_IDS:
                    yield close()
                    doc_ids, held, size, shard_start = [], [], 0, shard_start + size
        if held:
            yield close()

    longs = pa.list_(pa.int64())
    schema = pa.schema(
        [("shard", pa.int32()), ("shard_start", pa.int64()), ("doc_ids", longs), ("doc_tokens", longs), ("n_ids", pa.int64()), ("payload", pa.binary())]
    )
    (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(encode, SEGMENT_SCHEMA)
        .write.option("compression", "none")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it), n_tokens, ids.

    Starts come from one running sum over the shards' totals. There is one shard for each task
    of the writing job, so that small table is broadcast. ``ids`` are little-endian unsigned
    32-bit integers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    totals = segments.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, counts, payload = (column[row].as_py() for column in batch.columns)
                ids, ends = unpack_blocks(payload), np.cumsum(counts)
                begins = ends - counts
                texts = [ids[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(begins + start), pa.array(counts, pa.int64()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return (
        segments.join(F.broadcast(shards), "shard")
        .select((F.col("earlier") + F.col("shard_start")).alias("start"), "doc_ids", "doc_tokens", "payload")
        .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
    )
