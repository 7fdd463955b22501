"""Finding benchmark passages in training documents by a set of normalised word n-grams.

Every run of ten benchmark words (and every shorter item as a whole) is put into a hash set
that is broadcast to the tasks, which look up each run of words of each document. The words
behind a matching hash are compared before it counts. A benchmark over ``BLOCK_CHARS``
characters is handled in blocks, one after the other, so no task ever holds more than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import stored, unused_name

#: Characters of benchmark text whose n-grams are broadcast at a time (about 20 times as many bytes).
BLOCK_CHARS = 8_000_000

#: ASCII letters lower-cased; ASCII letters, digits and everything beyond ASCII belong to words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

_RESULT = "struct<n_words: long, n_hit: long, hits: binary, items: array<string>>"


def split_words(text: bytes | None) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return (text or b"").translate(_WORD_BYTES).split()


class PassageIndex:
    """The word windows of some benchmark items, and which items hold each."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set]] = {}
        for item, text in items:
            words = split_words(text)
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.uint32)
            size = min(window, len(words))
            for k in range(len(words) - size + 1 if size else 0):
                self.items.setdefault(size, {}).setdefault(ids[k : k + size].tobytes(), set()).add(item)
        self.hashes = {
            size: np.sort(self._hash(np.frombuffer(b"".join(own), np.uint32), np.arange(len(own)) * size, size))
            for size, own in self.items.items()
        }

    @staticmethod
    def _hash(ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        total = np.zeros(len(starts), np.uint64)
        for k in range(size):
            total = (total ^ ids[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        return total

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in an occurrence of a window, and the items of those windows."""
        hits, items = np.zeros(len(words), bool), set()
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint32, len(words))
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        for size, own in self.items.items():
            starts = np.flatnonzero(known[size:] - known[:-size] == size)
            if len(starts):
                hashes, there = self._hash(ids, starts, size), self.hashes[size]
                starts = starts[there[np.minimum(np.searchsorted(there, hashes), len(there) - 1)] == hashes]
            for start in starts.tolist():
                if found := own.get(ids[start : start + size].tobytes()):
                    hits[start : start + size] = True
                    items |= found
        return hits, items


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str | None, bytes | None]]]:
    """The distinct items, in parts of about ``BLOCK_CHARS`` characters."""
    items = benchmark.select(F.col(id_column).cast("string"), F.col(text_column).cast("string").cast("binary")).distinct()
    item, text = items.columns
    chars = items.agg(F.sum(F.length(text))).first()[0] or 0
    parts = -(-chars // BLOCK_CHARS) or 1
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64(item, text), F.lit(parts)) == part).collect()
        yield [(row[0], row[1] and bytes(row[1])) for row in rows]


def with_passages(
    docs: DataFrame, benchmark: DataFrame, name: str, window: int = 10,
    text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """``docs`` with a column ``name``: n_words, n_hit (words in
    benchmark passages), hits (one bit a word) and items (ids of the items found, as text).

    A null, empty or wordless text has no words and no hits. Items without words match nothing;
    equal items are all reported; an item without an id marks words but isn't reported. Empty
    tables and further columns are fine, but ``docs`` must not have a column called ``name``.
    """
    context = docs.sparkSession.sparkContext

    def finder(shared) -> Column:
        @F.arrow_udf(_RESULT)
        def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
            index, rows = shared.value, []
            for text, before in zip(texts.cast(pa.binary()), earlier):
                words, before = split_words(text.as_py()), before.as_py()
                hits, items = index.find(words)
                if before:
                    hits |= np.unpackbits(np.frombuffer(before["hits"], np.uint8), count=len(words)).astype(bool)
                    items |= set(before["items"])
                rows.append((len(words), int(hits.sum()), np.packbits(hits).tobytes(), sorted(items - {None})))
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.string())]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            return pa.StructArray.from_arrays(columns, ["n_words", "n_hit", "hits", "items"])

        return find

    found, earlier = docs, F.lit(None).cast(_RESULT)
    for number, items in enumerate(_blocks(benchmark, item_column, item_text_column)):
        if number:
            found, earlier = stored(found, "passages"), F.col(name)
        find = finder(context.broadcast(PassageIndex(items, window)))
        found = found.withColumn(name, find(F.col(text_column).cast("string"), earlier))
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, columns unchanged."""
    name = unused_name(docs, "passages")
    found = with_passages(docs, benchmark, name, window, text_column)
    return found.filter(F.col(name)["n_hit"] == 0).select(docs.columns)
