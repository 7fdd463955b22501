"""Quality rules for documents, run as a short-circuit cascade.

A document is kept if no rule rejects it, so the order of the rules changes the cost but never
the verdict. The order is measured: on a small sample each rule's running time and share of
rejections are taken, and the rules with most rejections per second come first.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import smallest_hashes

SYMBOLS = b"#*$%&|<>"
RESULT = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,"
    " base_failed: boolean, kept: boolean>"
)


class Text:
    """A UTF-8 text with its measures, each taken when first asked for. Words lie between ASCII white space."""

    def __init__(self, text: bytes | None) -> None:
        self.text = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def numbers(self) -> np.ndarray:
        """Each word's number in order of first appearance."""
        known: dict[bytes, int] = {}
        return np.fromiter((known.setdefault(word, len(known)) for word in self.words), np.int64, len(self.words))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur at least twice."""
        n = len(self.words)
        if n < 4:
            return 0
        ids = self.numbers
        pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
        _, window, count = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
        repeated = np.concatenate([[False, False], count[window] > 1, [False, False]])
        return int((repeated[2:] | repeated[1:-1] | repeated[:-2]).sum())


def base_failed(text: Text) -> bool:
    """Too short (under 50 words) or mostly repetition (over half of the words)."""
    return len(text.words) < 50 or 100 * text.n_repeat_words > 50 * len(text.words)


def many_symbols(text: Text) -> bool:
    """Markup, menus and noise: over 5 % of the characters are symbols."""
    return 20 * text.n_symbols > text.word_chars


def mostly_capitals(text: Text) -> bool:
    """Over half of the ASCII letters are capitals."""
    capitals = len(text.text) - len(text.text.translate(None, bytes(range(65, 91))))
    small = len(text.text) - len(text.text.translate(None, bytes(range(97, 123))))
    return capitals > small


def repeated_lines(text: Text) -> bool:
    """Over 30 % of the lines repeat an earlier one."""
    return 10 * text.n_dup_lines > 3 * len(text.lines)


def one_word_over_and_over(text: Text) -> bool:
    """Over 20 % of the words equal the word before them."""
    return 5 * int((text.numbers[1:] == text.numbers[:-1]).sum()) > len(text.words)


def odd_word_lengths(text: Text) -> bool:
    """Words of under 2 or over 25 characters on average: digits, keys or addresses, not prose."""
    return not 2 * len(text.words) <= text.word_chars <= 25 * len(text.words)


RULES = (many_symbols, mostly_capitals, repeated_lines, one_word_over_and_over, odd_word_lengths)

Rule = Callable[[Text], bool]


def order_rules(texts: list[bytes | None], rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """The rules by rejections per second on sample texts, best first."""
    worth = {}
    for rule in rules:
        fresh = [Text(text) for text in texts]
        began = time.perf_counter()
        rejected = sum(map(rule, fresh))
        worth[rule] = rejected / max(time.perf_counter() - began, 1e-9)
    return tuple(sorted(rules, key=worth.get, reverse=True))


def sample_texts(docs: DataFrame, text_column: str = "text", rows: int = 300, chars: int = 20_000) -> list[bytes | None]:
    """Texts to measure the rules on, chosen by their hashes and each cut to ``chars``.

    The hashes are chosen first, so only the chosen texts leave their tasks. Copies count once.
    """
    hashed = docs.select(F.xxhash64(F.col(text_column).cast("string")).alias("hash"), F.col(text_column).cast("string").alias("text"))
    chosen = [row.hash for row in smallest_hashes(hashed.select("hash").distinct(), F.col("hash"), rows).collect()]
    starts = hashed.filter(F.col("hash").isin(chosen)).groupBy("hash").agg(F.first(F.substring("text", 1, chars).cast("binary")).alias("start"))
    return [row.start and bytes(row.start) for row in starts.orderBy("hash").collect()]


def judge(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Measures and verdict of each whole text, as a struct; see ``RESULT`` for its fields.

    A null, empty or blank text has no words, fails the base checks and is not kept. Documents
    that fail the base checks never reach the rules.
    """

    @F.arrow_udf(RESULT)
    def judged(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts.cast(pa.binary()):
            text = Text(value.as_py())
            failed = base_failed(text)
            kept = not failed and not any(rule(text) for rule in rules)
            rows.append((len(text.words), text.word_chars, text.n_symbols, text.n_dup_lines, text.n_repeat_words, failed, kept))
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return judged(text.cast("string"))
