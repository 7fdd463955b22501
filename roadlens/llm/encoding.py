"""Fast, exact encoding of whole texts with a ``tokenizers`` model.

A byte-pair model works on the pieces that its split pattern cuts a text into. No piece of
the supported models reaches over a space that a visible character follows, over a single
line break, or from a letter or digit to a comma or full stop. A text can be cut there and
the ids of each part remembered: natural text repeats its words all the time. Cutting,
counting and joining are done by Arrow for many texts at once.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered by one Python worker (about 200 bytes each), and bytes of text encoded at a
#: time. Results depend on neither figure.
MEMORY_WORDS, STEP_BYTES = 800_000, 8_000_000

_SPACE = r"[\s\v\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: Where the finer cuts (at line breaks and marks) or the cuts at spaces would not be exact.
_NO_FINE_CUTS = rf"[^\pL\pN][.,]|{_SPACE}{_SPACE}"
_NO_CUTS = rf" {_SPACE}|\x00"


def _marked(texts: pa.Array) -> pa.Array:
    """The texts with a zero character wherever they may be cut."""
    spaced = pc.replace_substring(texts, " ", "\0 ")
    fine = spaced
    for mark, cut in (("\n", "\0\n\0"), (",", "\0,"), (".", "\0.")):
        fine = pc.replace_substring(fine, mark, cut)
    return pc.if_else(pc.match_substring_regex(texts, _NO_FINE_CUTS), spaced, fine)


class WordEncoder:
    """Encodes texts to ids, remembering the packed ids of every part met."""

    def __init__(self, model: str, memory_words: int = MEMORY_WORDS) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.memory: dict[str, bytes] = {}
        self.memory_words = memory_words

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text (null counts as empty) as little-endian unsigned 32-bit integers."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + STEP_BYTES, "right")))
            yield from self._encode(texts[start:stop])
            start = stop

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        whole = pc.match_substring_regex(texts, _NO_CUTS)
        parts = pc.split_pattern(_marked(pc.if_else(whole, "", texts)), "\0")
        words = parts.flatten().dictionary_encode()
        ids = pa.array(self._look_up(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        data = np.frombuffer(ids.buffers()[2] or b"", "<u4")
        bounds = np.frombuffer(ids.buffers()[1], np.int64)[parts.offsets.to_numpy() - parts.offsets[0].as_py()] // 4
        for row, (start, end) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
            if whole[row].as_py():
                yield np.array(self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids, "<u4")
            else:
                yield data[start:end]

    def _look_up(self, words: list[str]) -> list[bytes]:
        found = list(map(self.memory.get, words))
        new = [word for word, ids in zip(words, found) if ids is None]
        for word, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.memory[word] = array("I", encoded.ids).tobytes()
        found = [self.memory[word] if ids is None else ids for word, ids in zip(words, found)]
        if len(self.memory) > self.memory_words:  # go on with the words of this step, the usual ones among them
            self.memory = dict(zip(words, found))
        return found


@functools.lru_cache(maxsize=2)
def encoder(model: str, memory_words: int = MEMORY_WORDS) -> WordEncoder:
    """The encoder of a model's JSON text; one per Python worker."""
    import os

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return WordEncoder(model, memory_words)


def read_model(path: str) -> str:
    """The JSON text of a tokenizer file, to be broadcast, so that only the driver needs the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
