"""A quality classifier for whole documents: a byte-level convolutional network in numpy.

The network reads raw UTF-8 bytes, so it needs neither a tokenizer nor a language. Learned
filters look at eight bytes at every second position. One more input tells whether the bytes
at a position repeat bytes shortly before it, which no fixed filter could see. A chunk's
response to a filter is the mean over its positions; chunks overlap by half and cover the whole
document; the strongest chunk counts for each filter, and the filters' maxima are combined
into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import smallest_hashes

WIDTH, STRIDE, FILTERS = 8, 2, 8
#: Positions of half a chunk, and how far back repetition is looked for, in bytes.
HALF, REACH = 128, 40
#: Halves of chunks scored at a time, which bounds the memory for a very long text.
STEP = 512


def _inputs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes at each position and filter place, and whether four bytes there repeat earlier ones."""
    padded = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(WIDTH, np.uint8)])
    grams = np.ndarray(len(padded) - 3, "<u4", padded.tobytes(), 0, (1,))
    count = -(-len(data) // STRIDE)
    here = grams[REACH : REACH + STRIDE * count : STRIDE]
    repeats = np.zeros(count, bool)
    for back in range(3, REACH + 1):
        repeats |= here == grams[REACH - back : REACH - back + STRIDE * count : STRIDE]
    places = [padded[REACH + k : REACH + k + STRIDE * count : STRIDE] for k in range(WIDTH)]
    return np.stack(places), repeats.astype(np.float32)


@dataclass
class QualityModel:
    """Learned weights: filters by place and byte, repetition and bias of each, and their combination."""

    filters: np.ndarray
    repetition: np.ndarray
    offset: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def respond(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's response at each position, with the inputs."""
        places, repeats = _inputs(data)
        total = self.filters[0][places[0]]
        for k in range(1, WIDTH):
            total += self.filters[k][places[k]]
        total += repeats[:, None] * self.repetition + self.offset
        return np.maximum(total, 0, out=total), places, repeats

    def pool(self, data: np.ndarray) -> np.ndarray:
        """The strongest chunk's response to each filter, over the whole text."""
        best, carried = np.zeros(FILTERS, np.float32), None
        size = STEP * HALF * STRIDE
        for first in range(0, max(1, len(data)), size):
            # bytes before and after a step let its filters see over the border
            before, positions = min(first, REACH), -(-min(size, len(data) - first) // STRIDE)
            responses = self.respond(data[first - before : first + size + WIDTH])[0][before // STRIDE :][:positions]
            sums, counts = _halves(responses)
            if carried is not None:
                sums, counts = np.vstack([carried[0], sums]), np.append(carried[1], counts)
            best = np.maximum(best, _chunks(sums, counts).max(axis=0))
            carried = sums[-1:], counts[-1:]
        return best

    def score(self, text: bytes | None) -> float:
        """Probability that a text is good."""
        pooled = self.pool(np.frombuffer(text or b"", np.uint8))
        return float(1 / (1 + np.exp(-(pooled @ self.weights + self.bias[0]))))


def _halves(responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(0, max(1, len(responses)), HALF)
    if not len(responses):
        return np.zeros((1, FILTERS), np.float32), np.ones(1)
    return np.add.reduceat(responses, starts), np.minimum(HALF, len(responses) - starts)


def _chunks(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean responses of the chunks, each made of two neighbouring halves (or of the only one)."""
    if len(sums) > 1:
        sums, counts = sums[:-1] + sums[1:], counts[:-1] + counts[1:]
    return sums / counts[:, None]


def fit(texts: list[bytes | None], good: list[int], epochs: int = 8, rate: float = 0.02, seed: int = 1) -> QualityModel:
    """Learn a model from labelled texts by stochastic gradient descent (Adam) on the log loss."""
    draw = np.random.default_rng(seed)
    model = QualityModel(
        draw.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), draw.normal(0, 0.5, FILTERS).astype(np.float32),
        np.full(FILTERS, 0.1, np.float32), draw.normal(0, 0.5, FILTERS).astype(np.float32), np.zeros(1, np.float32),
    )
    if len(set(good)) < 2:  # nothing to tell apart: every text gets the same score
        model.weights[:], model.bias[:] = 0, 4 if not good or good[0] else -4
        return model
    parts = [model.filters, model.repetition, model.offset, model.weights, model.bias]
    steps, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    data, count, batch = [np.frombuffer(text or b"", np.uint8) for text in texts], 0, 16
    for epoch in range(epochs):
        order = draw.permutation(len(data))
        for first in range(0, len(order), batch):
            slopes = [np.zeros_like(p) for p in parts]
            for i in order[first : first + batch]:
                _add_slopes(model, data[i], good[i], slopes)
            count += 1
            pace = rate * (1 - epoch / epochs)
            for part, slope, step, square in zip(parts, slopes, steps, squares):
                slope /= batch
                step += 0.1 * (slope - step)
                square += 0.01 * (slope**2 - square)
                part -= pace * (step / (1 - 0.9**count)) / (np.sqrt(square / (1 - 0.99**count)) + 1e-6)
    return model


def _add_slopes(model: QualityModel, data: np.ndarray, good: int, slopes: list[np.ndarray]) -> None:
    """Add one text's gradients; only the strongest chunk of each filter has any."""
    responses, places, repeats = model.respond(data)
    chunks = _chunks(*_halves(responses))
    strongest = chunks.argmax(axis=0)
    pooled = chunks[strongest, np.arange(FILTERS)]
    error = 1 / (1 + np.exp(-(pooled @ model.weights + model.bias[0]))) - good
    slopes[3] += error * pooled
    slopes[4] += error
    for f, chunk in enumerate(strongest.tolist()):
        own = slice(chunk * HALF, (chunk + 2) * HALF)
        active = responses[own, f] > 0
        if active.any():
            slope = error * model.weights[f] / len(active)
            slopes[1][f] += slope * repeats[own][active].sum()
            slopes[2][f] += slope * active.sum()
            for k in range(WIDTH):
                slopes[0][k, :, f] += slope * np.bincount(places[k, own][active], minlength=256)


def fit_on(
    docs: DataFrame, labels: DataFrame, rows: int = 1500, max_chars: int = 100_000,
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
) -> QualityModel:
    """Fit on a bounded sample of labelled documents: those with the ``rows`` smallest id hashes.

    Rows without an id, label or text, and texts of over ``max_chars`` characters, teach nothing.
    """
    known = labels.filter(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    chosen = smallest_hashes(known.select(id_column, F.col(label_column).cast("int").alias("label")), F.col(id_column), rows)
    text = F.col(text_column).cast("string")
    sample = (
        docs.filter(F.length(text) <= max_chars)
        .select(id_column, text.cast("binary").alias("data"))
        .join(F.broadcast(chosen), id_column)
        .orderBy(F.xxhash64(id_column), "label")
        .select("data", "label")
        .collect()
    )
    return fit([bytes(row[0]) for row in sample], [row[1] for row in sample])


def score(docs: DataFrame, model: QualityModel, text_column: str = "text") -> Column:
    """Probability that each whole text is good; null and empty texts are scored as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array((shared.value.score(text.as_py()) for text in texts.cast(pa.binary())), pa.float64())

    return scores(F.col(text_column).cast("string"))
