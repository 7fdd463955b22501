"""Packing documents into fixed-length training sequences by multiway differencing.

A document's ids are cut into full windows while they last. What remains is cut into pieces
of at most ``PIECE`` ids, and batches of pieces are spread over the windows of the batch by
the Karmarkar-Karp method: the two most uneven partial partitions are merged, the fullest
window of one with the emptiest of the other, until one partition is left. Its windows are
nearly equal. If one of them exceeds the capacity, the batch gets another window.

Batches are formed inside the tasks that read the documents, so nothing is shuffled and no
task holds more than one batch.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.encoding import encoder

#: Longest piece that shares a window, windows of one batch, and the share of a batch's room
#: that is filled (the rest absorbs what stays uneven).
PIECE, BATCH_WINDOWS, FILL = 1024, 96, 0.998
#: Words that the encoder remembers. Packing sorts and shuffles nothing, which leaves room for more than usual.
MEMORY_WORDS = 1_200_000

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def multiway_differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item, so that the windows' sums are nearly equal."""
    if windows == 1 or not len(sizes):
        return np.zeros(len(sizes), np.int64)
    parent = np.arange(len(sizes))
    heap = []
    for item, size in enumerate(sizes.tolist()):
        sums, members = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[-1], members[-1] = size, item
        heap.append((-size, item, sums, members))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, members = heapq.heappop(heap)
        _, _, other_sums, other_members = heap[0]
        sums, other_members = sums + other_sums[::-1], other_members[::-1]
        both = (members >= 0) & (other_members >= 0)
        parent[other_members[both]] = members[both]
        rank = np.argsort(sums, kind="stable")
        sums, members = sums[rank], np.maximum(members, np.where(both, -1, other_members))[rank]
        heapq.heapreplace(heap, (int(sums[0] - sums[-1]), order, sums, members))
    while (parent[parent] != parent).any():
        parent = parent[parent]
    window_of = np.empty(len(sizes), np.int64)
    members = heap[0][3]
    window_of[members[members >= 0]] = np.flatnonzero(members >= 0)
    return window_of[parent]


def _spread(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """The window of each item with no window above capacity, and the number of windows."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window_of = multiway_differencing(sizes, windows)
        if np.bincount(window_of, sizes, windows).max() <= capacity:
            return window_of, windows
        windows += 1


def _cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full windows, then near-equal short pieces."""
    full = length // capacity
    pieces = [(k * capacity, capacity) for k in range(full)]
    if rest := length - full * capacity:
        bounds = np.linspace(full * capacity, length, -(-rest // min(PIECE, capacity)) + 1).astype(int).tolist()
        pieces += [(a, b - a) for a, b in zip(bounds, bounds[1:])]
    return pieces


def pack_documents(
    docs: DataFrame, model: str, end_id: int, capacity: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, with its ids.

    ``model`` is the JSON text of a tokenizer; ``end_id`` closes every document. ``ids`` are
    little-endian unsigned 32-bit integers. A null or empty text gives one piece that holds
    only ``end_id``; repeated rows are packed as often as they occur; a null id stays null; an
    empty table gives no rows; other columns are ignored. ``sequence_id`` is unique but not
    gapless: its high bits are the number of the task that made the sequence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value, MEMORY_WORDS).encode
        sequence = TaskContext.get().partitionId() << 36
        waiting: list[tuple] = []
        room = int(capacity * BATCH_WINDOWS * FILL)

        def emit(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        def spread(pieces: list[tuple]) -> list[tuple]:
            nonlocal sequence
            window_of, windows = _spread(np.array([p[2] for p in pieces]), capacity)
            filled, rows = [0] * windows, []
            for piece, window in zip(pieces, window_of.tolist()):
                rows.append((*piece, sequence + window, filled[window]))
                filled[window] += piece[2]
            sequence += windows
            return rows

        held = 0
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start, length in _cut(len(ids), capacity):
                    piece = (doc_id, start, length, ids[start : start + length].tobytes(), len(ids))
                    if length == capacity:
                        rows.append((*piece, sequence, 0))
                        sequence += 1
                        continue
                    if held + length > room:
                        rows += spread(waiting)
                        waiting, held = [], 0
                    waiting.append(piece)
                    held += length
                if len(rows) >= 2000:
                    yield emit(rows)
                    rows = []
            if rows:
                yield emit(rows)
        if waiting:
            yield emit(spread(waiting))

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(pack, SCHEMA)
