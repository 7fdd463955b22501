"""Frequent phrases of a corpus and how strongly their words belong together.

Counting every phrase of up to five words exactly would need a counter for nearly every
position of the corpus. Two passes avoid that:

1. Every phrase is hashed to one of many partitions, and each partition keeps a Misra-Gries
   summary: a bounded number of counters that are all lowered together when they run out
   (Misra and Gries, 1982; Agarwal et al., "Mergeable summaries", 2012). A summary of k
   counters over m phrases lowers them by at most m / (k + 1), so with more counters than
   m / ``min_count`` every phrase that occurs ``min_count`` times survives.
2. Survivors are counted exactly. Tasks know them by a bitmap of fixed size. A false hit
   costs a counter for a while, never a wrong result.

Rare words are counted first. No frequent phrase holds one, so they part phrases like a full
stop does. Phrases are counted in each block of text before they are sent anywhere, so a
phrase that fills a third of the corpus is one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.tables import stored

LONGEST = 5
#: Bytes of text read at a time, and phrases that one summary should cover.
STEP_BYTES, SUMMARY_PHRASES = 4_000_000, 1 << 23
#: Counters per phrase that could be frequent. More counters let fewer rare phrases through.
SLACK = 4
#: Bits of the bitmaps of frequent words and phrases (16 MB each, whatever the corpus).
BITMAP_BITS = 27
#: A surviving phrase sets one bit for each factor, so that few others find all of theirs set.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_ENDS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(_ENDS + b"\t", b"\n" * len(_ENDS) + b" ")
_WORD_ROWS = "language string, phrase string, words int, n long"


class Block:
    """Words of one language in text order: distinct words, each word's number, each word's piece."""

    def __init__(self, language: str, text: bytes) -> None:
        self.language = language
        tokens = pc.split_pattern(pa.array([text.replace(b"\n", b" \n ").decode()], pa.large_string()), " ").flatten().dictionary_encode()
        self.words, numbers = tokens.dictionary, tokens.indices.to_numpy()
        end = pc.equal(self.words, "\n").to_numpy(zero_copy_only=False)[numbers]
        kept = ~end & (pc.binary_length(self.words).to_numpy() > 0)[numbers]
        self.numbers, self.pieces = numbers[kept], np.cumsum(end)[kept]

    def hashes(self) -> np.ndarray:
        """64-bit hash of every distinct word; equal to Spark's ``xxhash64(language, word)``."""
        from xxhash import xxh64_intdigest

        seed = xxh64_intdigest(self.language.encode(), 42)
        return np.fromiter((xxh64_intdigest(word, seed) for word in self.words.to_pylist()), np.uint64, len(self.words))

    def part_at_rare_words(self, frequent: np.ndarray) -> np.ndarray:
        """Drop the words that aren't ``frequent`` and part the pieces there; returns the hash of every word left."""
        hashes = self.hashes()
        known = _is_set(frequent, hashes)[self.numbers]
        self.numbers, self.pieces = self.numbers[known], (self.pieces + np.cumsum(~known))[known]
        return hashes[self.numbers]

    def phrase_hashes(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length from two words: the length, the phrases' first places and their hashes."""
        joined = hashes
        for length in range(2, LONGEST + 1):
            joined = joined[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[length - 1 :]
            places = np.flatnonzero(self.pieces[: len(joined)] == self.pieces[length - 1 :])
            mixed = joined[places]
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            yield length, places, mixed ^ mixed >> np.uint64(32)


def _spread(hashes: np.ndarray, factor: int) -> np.ndarray:
    """Another hash of the part of a phrase's hash that summaries keep."""
    return (hashes >> np.uint64(28)) * np.uint64(factor)


def _is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The texts of (language, text) rows as blocks of one language, cut only between pieces."""
    for batch in batches:
        for language in pc.unique(batch.column(0)).to_pylist():
            own = batch.filter(pc.equal(batch.column(0), language)).column(1).cast(pa.large_binary())
            size, texts = 0, []
            for row, text in enumerate(own, 1):
                texts.append(text.as_py())
                size += len(texts[-1])
                if size < STEP_BYTES and row < len(own):
                    continue
                whole, start = b"\n".join(texts).lower().translate(_PLAIN), 0
                while start < len(whole):
                    end = whole.find(b"\n", start + STEP_BYTES)
                    end = len(whole) if end < 0 else end
                    yield Block(language, whole[start:end])
                    start = end
                size, texts = 0, []


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap of the first bits of a column of hashes; at most 2 ** BITMAP_BITS bits reach the driver."""
    bit = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - BITMAP_BITS)
    # Spark's bitmap functions count positions from 1
    rows = hashes.select((bit + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")))
    whole = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    for bucket, bits in rows.toLocalIterator():
        start = (bucket - 1) * len(bits)
        whole[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    return whole


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        counts = np.bincount(block.numbers, minlength=len(block.words))
        used = np.flatnonzero(counts)
        words = pa.concat_arrays([block.words.take(used).cast(pa.string()), pa.nulls(1, pa.string())])
        yield _rows(block.language, words, 1, np.append(counts[used], counts.sum()))


def _rows(language: str, phrases: pa.Array, words: int, counts) -> pa.RecordBatch:
    n = len(phrases)
    columns = [pa.repeat(language, n), phrases.cast(pa.string()), pa.repeat(pa.scalar(words, pa.int32()), n), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["language", "phrase", "words", "n"])


def _pack(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones and so on, which Spark's shuffle compresses well."""
    return values.view(np.uint8).reshape(-1, 4).T.tobytes()


def _pack_ascending(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=values.dtype.type(0)))


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


class Summary:
    """A Misra-Gries summary of counted keys that keeps every key counted ``min_count`` times.

    It holds ``capacity`` counters and takes more only where lowering them all would lose such a key.
    """

    def __init__(self, capacity: int, min_count: int) -> None:
        self.capacity, self.min_count, self.lowered, self.waiting = capacity, min_count, 0, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge in keys with their counts."""
        self.parts.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > 4 * self.capacity:
            self._merge()

    def _merge(self) -> None:
        keys, counts = (np.concatenate(part) for part in zip(*self.parts))
        order = np.argsort(keys, kind="stable")
        keys, first = np.unique(keys[order], return_index=True)
        counts = np.add.reduceat(counts[order].astype(np.int64), first)
        if len(keys) > self.capacity:
            least = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            if self.lowered + least < self.min_count:
                self.lowered += least
                keys, counts = keys[counts > least], counts[counts > least] - least
            else:
                self.capacity *= 2
        self.parts, self.waiting = [(keys, counts)], 0

    def survivors(self) -> np.ndarray:
        """All keys that may have been counted ``min_count`` times."""
        self._merge()
        keys, counts = self.parts[0]
        return keys[counts + self.lowered >= self.min_count]


def partition_bits(n_words: int) -> int:
    """Phrases are dealt to 2 ** bits partitions by the first bits of their hash."""
    return min(16, max(4, ((LONGEST - 1) * n_words // SUMMARY_PHRASES).bit_length()))


def surviving_phrases(texts: DataFrame, frequent_words: np.ndarray, n_words: int, min_count: int) -> DataFrame:
    """Three hashes (see ``_spread``) of every phrase that may occur ``min_count`` times.

    ``texts`` has the columns language and text, ``n_words`` is their number of words.
    """
    bits = partition_bits(n_words)
    capacity = SLACK * ((LONGEST - 1) * n_words // (min_count << bits) + 1000)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = [h for _, _, h in block.phrase_hashes(block.part_at_rare_words(frequent_words))]
            hashes, counts = np.unique(np.concatenate(found) >> np.uint64(32 - bits), return_counts=True)
            if not len(hashes):
                continue
            partition = (hashes >> np.uint64(32)).astype(np.int32)
            numbers, first = np.unique(partition, return_index=True)
            bounds = np.append(first, len(hashes))
            keys, counts = hashes.astype("<u4"), counts.astype("<u4")
            packed = [pa.array([pack(column[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary()) for pack, column in ((_pack_ascending, keys), (_pack, counts))]
            yield pa.RecordBatch.from_arrays([pa.array(numbers), *packed], ["partition", "keys", "counts"])

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for number, keys, counts in zip(*(column.to_pylist() for column in batch.columns)):
                summaries.setdefault(number, Summary(capacity, min_count)).add(np.cumsum(_unpack(keys), dtype="<u4"), _unpack(counts))
        for number, summary in summaries.items():
            hashes = (np.uint64(number) << np.uint64(32) | summary.survivors().astype(np.uint64)) << np.uint64(32 - bits)
            for factor in FACTORS:
                yield pa.RecordBatch.from_arrays([pa.array(_spread(hashes, factor).view(np.int64))], ["hash"])

    parts = texts.mapInArrow(dealt, "partition int, keys binary, counts binary")
    return parts.repartition("partition").mapInArrow(summarised, "hash long")


def _packed(block: Block, length: int, places: np.ndarray, partition: np.ndarray) -> pa.RecordBatch:
    """Counts of the phrases at some places: one row per partition, which holds all its phrases."""
    order = np.argsort(partition, kind="stable")
    numbers, first = np.unique(partition[order], return_index=True)
    words = [block.words.take(pa.array(block.numbers[places[order] + k])) for k in range(length)]
    phrases = pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())).cast(pa.string())
    counts = [pc.value_counts(phrases[a:b]) for a, b in zip(first, [*first[1:], len(phrases)])]
    columns = [
        pa.array(numbers, pa.int32()), pa.repeat(block.language, len(numbers)), pa.repeat(pa.scalar(length, pa.int32()), len(numbers)),
        pa.array([part.field("values") for part in counts], pa.list_(pa.string())), pa.array([part.field("counts") for part in counts], pa.list_(pa.int64())),
    ]
    return pa.RecordBatch.from_arrays(columns, ["partition", "language", "words", "phrases", "counts"])


def _summed(parts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(parts).group_by("phrase").aggregate([("n", "sum")]).rename_columns(["phrase", "n"])


def count_phrases(docs: DataFrame, min_count: int = 100, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Exact counts of all phrases of 1 to 5 words that occur ``min_count`` times in their language.

    Columns language, phrase, words, n; the row with a null phrase has the number of all words.
    """
    texts = docs.select(
        F.coalesce(F.col(language_column).cast("string"), F.lit("und")).alias("language"), F.col(text_column).cast("string").alias("text")
    ).filter("text IS NOT NULL")
    total = F.sum("n").alias("n")
    words = texts.mapInArrow(_word_counts, _WORD_ROWS).groupBy("language", "phrase", "words").agg(total)
    words = stored(words.filter((F.col("n") >= min_count) | F.col("phrase").isNull()), "frequent-words")
    n_words = words.filter("phrase IS NULL").agg(F.sum("n")).first()[0] or 0
    frequent_words = _bitmap(words.filter("phrase IS NOT NULL").select(F.xxhash64("language", "phrase")))
    context = docs.sparkSession.sparkContext
    survivors = context.broadcast((frequent_words, _bitmap(surviving_phrases(texts, frequent_words, n_words, min_count))))

    bits = partition_bits(n_words)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, surviving = survivors.value
        for block in blocks(batches):
            for length, places, hashes in block.phrase_hashes(block.part_at_rare_words(frequent)):
                for factor in FACTORS:
                    hit = _is_set(surviving, _spread(hashes, factor))
                    places, hashes = places[hit], hashes[hit]
                yield _packed(block, length, places, (hashes >> np.uint64(64 - bits)).astype(np.int32))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[tuple[str, int], list[pa.Table]] = {}
        for batch in batches:
            for language, length, phrases, counts in zip(*batch.columns[1:]):
                parts = waiting.setdefault((language.as_py(), length.as_py()), [])
                parts.append(pa.table({"phrase": phrases.values, "n": counts.values}))
                if len(parts) == 1000:
                    parts[:] = [_summed(parts)]
        for (language, length), parts in waiting.items():
            whole = _summed(parts).filter(pc.field("n") >= min_count).combine_chunks()
            for part in whole.to_batches():
                yield _rows(language, part["phrase"], length, part["n"])

    packed = texts.mapInArrow(counted, "partition int, language string, words int, phrases array<string>, counts array<long>")
    phrases = packed.repartition("partition").mapInArrow(summed, _WORD_ROWS)
    return words.union(stored(phrases, "frequent-phrases"))


def _part(first: Column, words: Column | int) -> Column:
    """``words`` words of a phrase from place ``first`` on."""
    return F.array_join(F.slice("parts", first + 1, words), " ")


def _runs(size: int) -> Column:
    """All runs of ``size`` words in a phrase."""
    return F.transform(F.sequence(F.lit(0), F.col("words") - size), lambda first: _part(first, size))


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Score of every phrase of ``count_phrases`` from two words on: language, phrase, a, l, r, n, score.

    A cut parts a phrase after its first words. With l and r occurrences of the two parts its
    score is floor(1000 * a * n / (l * r)): how much likelier the phrase is than its parts
    side by side by chance. The weakest cut counts; of equal ones the first. Phrases that
    occur only inside a longer phrase are left out.
    """
    known = counts.filter("phrase IS NOT NULL")
    phrases = known.filter("words > 1").withColumn("parts", F.split("phrase", " "))
    totals = counts.filter("phrase IS NULL").select("language", F.col("n").alias("all_words"))

    inner = [F.when(F.col("words") > size, _runs(size)) for size in range(2, LONGEST)]
    held = phrases.select("language", F.col("n").alias("outer_n"), F.explode(F.flatten(F.array_compact(F.array(*inner)))).alias("phrase"))
    covered = held.groupBy("language", "phrase").agg(F.max("outer_n").alias("outer_n"))

    cuts = phrases.select("language", "phrase", F.col("n").alias("a"), "words", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("language", "phrase", "a", "cut", _part(F.lit(0), F.col("cut")).alias("left"), _part(F.col("cut"), F.col("words") - F.col("cut")).alias("right"))
    side = lambda name, count: known.select("language", F.col("phrase").alias(name), F.col("n").alias(count))
    both = cuts.join(side("left", "l"), ["language", "left"]).join(side("right", "r"), ["language", "right"]).join(F.broadcast(totals), "language")
    exact = {name: F.col(name).cast("decimal(15,0)") for name in ("a", "l", "r", "all_words")}
    both = both.withColumn("product", exact["a"] * exact["all_words"] * F.lit(1000).cast("decimal(4,0)")).withColumn("chance", exact["l"] * exact["r"])
    weakest = F.min(F.struct(F.expr("product div chance").alias("score"), "cut", "l", "r", F.col("all_words").alias("n"))).alias("weakest")
    scored = both.groupBy("language", "phrase", "a").agg(weakest).select("language", "phrase", "a", "weakest.l", "weakest.r", "weakest.n", "weakest.score")
    return scored.join(covered, ["language", "phrase"], "left").filter("outer_n IS NULL OR outer_n < a").drop("outer_n")


def best_collocations(docs: DataFrame, top: int = 2000, min_count: int = 100, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by score: language, rank, phrase, a, l, r, n, score.

    ASCII letters are lower-cased, spaces and tabs part words, and no phrase reaches over a
    line break or one of ``.,;:!?``. Equal scores are ordered by count, then by phrase. Null
    texts count as empty, a null language as ``und``; repeated rows all count; an empty table
    gives no rows; other columns are ignored.
    """
    scored = scored_phrases(count_phrases(docs, min_count, text_column, language_column))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # first within 64 groups of each language, so that no task ranks all phrases of one language
    grouped = scored.withColumn("deal", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for by in (["language", "deal"], ["language"]):
        grouped = grouped.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*best))).filter(F.col("rank") <= top)
    return grouped.select("language", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
