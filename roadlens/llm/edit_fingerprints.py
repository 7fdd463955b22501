"""Fingerprints of whole documents that stay alike when a text is edited.

A shared random walk goes over the characters of every text (Chakraborty, Goldenberg and
Koucky, "Streaming algorithms for embedding and computing edit distance", 2016). At each
step it writes down what it stands on and then either stays or moves on by one character; the
step's number and the character decide which. What it writes is the character with the three before it. Two walks that drifted apart at an insertion
or deletion soon meet again and go on together, so texts at a small edit distance become
strings at a small Hamming distance.

Those strings are sampled at steps that are the same for every text: the first 64 steps, then
64 of the next 64, 64 of the next 128 and so on. A fingerprint holds one hexadecimal digit per
sampled step, so it covers the whole text and grows with the logarithm of its length. The
likeness of two fingerprints is the share of steps at which they agree, each digit counting
for the steps it stands for.

``near_copies`` finds alike documents among all. Fingerprints that agree in a few sampled
digits (a band) become candidates, and their likeness is verified. Within a band every
document is compared with one leader, another one in each band, rather than with all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import connected_components
from roadlens.llm.tables import stored

#: The walk's choices repeat after so many steps and depend on the class of a character, one of
#: four. Walks that drifted apart by a whole period would never meet, so it is long. Three
#: characters are walked at a time by one look-up.
PERIOD, CLASSES, STRIDE = 1024, 4, 3
#: Sampled steps in each range of steps; every range is as long as all before it.
SAMPLES = 64
#: Bands for each of a text's last two full ranges, and digits in a band.
BANDS, BAND_DIGITS = 8, 6
#: Documents of one band and leader are spread over so many groups.
SALTS = 16


def _random_bytes(name: str, count: int) -> np.ndarray:
    """The same random bytes on every machine."""
    blocks = (hashlib.sha256(f"{name} {number}".encode()).digest() for number in range(-(-count // 32)))
    return np.frombuffer(b"".join(blocks), np.uint8)[:count]


def _walk_tables() -> tuple[np.ndarray, list[list]]:
    """Where the walk goes: the step after leaving a character, by step and class, and the same for three characters.

    Each state of the second table has the next state for every three classes, then its own number.
    """
    moves = np.unpackbits(_random_bytes("walk", PERIOD * CLASSES // 8)).reshape(PERIOD, CLASSES)
    later = np.zeros((PERIOD, CLASSES), np.uint16)
    after = moves.argmax(axis=0) + 1
    for step in reversed(range(PERIOD)):
        after = np.where(moves[step], step + 1, after)
        later[step] = after % PERIOD
    groups = np.arange(CLASSES**STRIDE)
    reached = np.repeat(np.arange(PERIOD)[:, None], len(groups), axis=1)
    for place in range(STRIDE):
        reached = later[reached, groups // CLASSES**place % CLASSES]
    states: list[list] = [[] for _ in range(PERIOD)]
    for number, state in enumerate(states):
        state.extend(states[next_state] for next_state in reached[number].tolist())
        state.append(number)
    return later, states


def _sampled_steps() -> tuple[np.ndarray, np.ndarray]:
    """Sampled steps in order, and how many steps each stands for."""
    steps, widths = [np.arange(SAMPLES)], [np.ones(SAMPLES)]
    for level in range(36):
        width = 1 << level
        drawn = _random_bytes(f"steps {level}", 8 * SAMPLES).view("<u8") % np.uint64(width)
        steps.append(width * (SAMPLES + np.arange(SAMPLES)) + drawn.astype(np.int64))
        widths.append(np.full(SAMPLES, float(width)))
    return np.concatenate(steps), np.concatenate(widths)


LATER, STATES = _walk_tables()
STEPS, WIDTHS = _sampled_steps()
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def _classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (points ^ points >> 8 ^ points >> 16).astype(np.uint8)


class WalkedText:
    """A text with the step at which the walk leaves each character; about 10 bytes a character."""

    def __init__(self, text: str) -> None:
        self.text, self.chars, self.ends = text, _classes(text), np.empty(0, np.int64)
        self._walk(0)
        self.fingerprint = self._digits()

    def _walk(self, known: int) -> None:
        """Walk on from the character after the first ``known`` ones."""
        start = int(self.ends[known - 1]) if known else 0
        count = len(self.chars) - known
        classes = np.zeros(-(-count // STRIDE) * STRIDE, np.uint8)
        classes[:count] = self.chars[known:] * np.uint8(0x9D) >> 6
        classes = classes.reshape(-1, STRIDE)
        groups = (classes << np.arange(0, 2 * STRIDE, 2, np.uint8)).sum(axis=1, dtype=np.uint8)
        states = accumulate(groups.tobytes(), getitem, initial=STATES[start % PERIOD])
        steps = np.empty((len(groups) + 1, STRIDE), np.uint16)
        steps[:, 0] = np.fromiter(map(itemgetter(len(STATES[0]) - 1), states), np.uint16, len(groups) + 1)
        for place in range(1, STRIDE):
            steps[:-1, place] = LATER[steps[:-1, place - 1], classes[:, place - 1]]
        steps = steps.ravel()[: count + 1]
        spent = np.cumsum((steps[1:] - steps[:-1]) % PERIOD, dtype=np.int64)
        self.ends = np.concatenate([self.ends[:known], start + spent])

    def _digits(self) -> str:
        steps = STEPS[: np.searchsorted(STEPS, self.ends[-1])] if len(self.ends) else STEPS[:0]
        padded = np.concatenate([np.zeros(3, np.uint8), self.chars])
        places = np.searchsorted(self.ends, steps, "right")
        seen = sum(padded[places + k].astype(np.uint32) << np.uint32(8 * k) for k in range(4))
        return _DIGITS[(seen * np.uint32(0x9E3779B1)) >> np.uint32(28)].tobytes().decode()

    def with_ending(self, ending: str) -> WalkedText:
        """This text with its last characters, a third of them, replaced by ``ending``; its start isn't walked again."""
        kept = len(self.chars) - len(self.chars) // 3
        other = WalkedText.__new__(WalkedText)
        other.text = self.text[:kept] + ending
        other.chars, other.ends = np.concatenate([self.chars[:kept], _classes(ending)]), self.ends
        other._walk(kept)
        other.fingerprint = other._digits()
        return other


def likeness(a: str, b: str) -> float:
    """Share of the longer text's steps at which two fingerprints agree: 1 for equal texts, near 0 for unrelated ones."""
    shorter, longer = sorted((a.encode(), b.encode()), key=len)
    if not longer:
        return 1.0
    same = np.frombuffer(shorter, np.uint8) == np.frombuffer(longer, np.uint8)[: len(shorter)]
    return float(WIDTHS[: len(shorter)][same].sum() / WIDTHS[: len(longer)].sum())


def _before_next(docs: DataFrame, parts: int) -> DataFrame:
    """Documents in runs of descending id, each run followed by the first document of the next one.

    Columns run, guest (whether the row belongs to the next run), key, doc_id, text. The last
    run is followed by the first document of all. Only one id per run reaches the driver.
    """
    bounds = docs.agg(F.percentile_approx("key", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0]
    bounds = F.array(*map(F.lit, sorted(set(bounds or []))))
    runs = docs.withColumn("run", F.size(F.filter(bounds, lambda bound: bound > F.col("key"))))
    firsts = sorted(runs.groupBy("run").agg(F.max("key")).collect())
    guests = F.lit(None).cast("int")
    if firsts:
        before = [firsts[-1][0], *(run for run, _ in firsts)]
        first = F.create_map(*(F.lit(x) for row in firsts for x in row))
        previous = F.create_map(*(F.lit(x) for (run, _), other in zip(firsts, before) for x in (run, other)))
        guests = F.when(F.col("key") == first[F.col("run")], previous[F.col("run")])
    places = F.array(F.struct(F.col("run"), F.lit(False).alias("guest")), F.struct(guests.alias("run"), F.lit(True).alias("guest")))
    return runs.select(F.explode(places).alias("place"), "key", "doc_id", "text").select("place.*", "key", "doc_id", "text").filter("run IS NOT NULL")


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint of every text, and its likeness to an edited text and to the next document.

    Documents are taken in descending order of whole-number ids; after the last comes the
    first. The edited text has its last third replaced by as much of the next text's start.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. A null text counts as empty and has an empty fingerprint. Rows with one id are
    ordered by their text, null ids come last; repeated rows all stay; an empty table gives no
    rows; other columns are ignored.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last document whose next one is still to come
        for batch in batches:
            rows = []
            for guest, doc_id, text in zip(*(batch[name] for name in ("guest", "doc_id", "text"))):
                guest = guest.as_py()
                if guest and waiting is None:
                    continue
                here = WalkedText(text.as_py())
                if waiting:
                    known, own = waiting
                    edited = own.with_ending(here.text[: len(own.text) // 3])
                    digest = hashlib.sha256(edited.text.encode()).hexdigest()
                    near = likeness(own.fingerprint, edited.fingerprint), likeness(own.fingerprint, here.fingerprint)
                    rows.append((known, len(own.text), digest, own.fingerprint, edited.fingerprint, *near))
                waiting = None if guest else (doc_id.as_py(), here)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    doc_id = F.col(id_column).cast("long")
    keyed = docs.select(F.coalesce(doc_id, F.lit(-(2**63))).alias("key"), doc_id.alias("doc_id"), text.alias("text"))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = _before_next(keyed, parts).repartition("run").sortWithinPartitions("run", "guest", F.desc("key"), "text")
    return runs.select("guest", "doc_id", "text").mapInArrow(
        compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; empty for null and empty texts."""

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([WalkedText(text.as_py() or "").fingerprint for text in texts], pa.string())

    return fingerprints(text.cast("string"))


def _bands(print_column: str) -> Column:
    """Hashes of digits drawn from the last two full ranges of a fingerprint; of all digits if it is short."""
    full = F.floor(F.length(print_column) / SAMPLES).cast("int")
    hashes = []
    for back in (1, 2):
        start = (full - back) * SAMPLES
        for band in range(BANDS):
            drawn = np.argsort(_random_bytes(f"band {band}", SAMPLES), kind="stable")[:BAND_DIGITS].tolist()
            digits = [F.substr(F.col(print_column), start + place + 1, F.lit(1)) for place in drawn]
            hashes.append(F.when(start >= 0, F.xxhash64(F.lit(band), start, *digits)))
    return F.when(full > 0, F.array_compact(F.array(*hashes))).otherwise(F.array(F.xxhash64(print_column)))


def _join_unique(many: DataFrame, unique: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Join rows to a table with unique keys; rows with one key are dealt over ``SALTS`` groups."""
    salted = many.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)))
    copies = unique.withColumn("salt", F.explode(F.array(*(F.lit(k).cast("long") for k in range(SALTS)))))
    return salted.join(copies, [key, "salt"]).drop("salt")


def near_copies(docs: DataFrame, least_likeness: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents with alike fingerprints: doc_id, fingerprint, component_id (smallest id in the group).

    Texts of under about 30 characters are only grouped if their fingerprints are equal. Null
    texts count as empty. Repeated rows stay; rows with a null id take their group's id, if it
    has one; an empty table gives no rows; other columns are ignored.
    """
    prints = stored(docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column)).alias("fingerprint")), "edit-fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).filter("node IS NOT NULL"), "edit-nodes")
    banded = nodes.select("node", F.explode(_bands("fingerprint")).alias("band"))
    leaders = banded.groupBy("band").agg(F.min(F.struct(F.xxhash64("node", "band"), "node")).alias("leader"), F.count("*").alias("n"))
    leaders = leaders.filter("n > 1").select("band", F.col("leader.node").alias("leader"))
    pairs = _join_unique(banded, leaders, "band", "node").filter("node != leader").select("node", "leader").distinct()
    own = nodes.select("node", "fingerprint")
    led = own.join(pairs.select(F.col("leader").alias("node")).distinct(), "node", "left_semi").toDF("leader", "leader_fingerprint")

    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())

    links = _join_unique(pairs.join(own, "node"), led, "leader", "node").filter(alike("fingerprint", "leader_fingerprint") >= least_likeness)
    groups = connected_components(links.select("node", "leader"))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
