"""The quality network on held-out texts, and the rules against plain counting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import TEXTS, documents

from roadlens.llm import quality_model, quality_rules, tables


def made_up_texts(seed, n):
    """Made up: prose of random words, and four kinds of junk."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("aeinorstlu", k=draw.randint(2, 9))) for _ in range(500)]
    rows = []
    for k in range(n):
        words = draw.choices(vocabulary, k=draw.randint(20, 400))
        junk = [" ".join(w + "***" for w in words), " | ".join(words), " ".join(words).upper() + "!!", " ".join(w for w in words[:20] for _ in range(12))]
        rows.append((junk[k % 4], 0) if k % 3 == 0 else (" ".join(words) + ".", 1))
    return rows


@pytest.fixture(scope="module")
def model():
    texts, good = zip(*made_up_texts(1, 400))
    return quality_model.fit([t.encode() for t in texts], list(good))


def test_model_tells_held_out_junk(model):
    rows = made_up_texts(2, 300)
    right = sum((model.score(text.encode()) >= 0.5) == bool(good) for text, good in rows)
    assert right >= 0.95 * len(rows)


def test_long_texts_are_scored_whole_and_in_steps(model, monkeypatch):
    data = np.frombuffer(" ".join(t for t, good in made_up_texts(3, 60) if good).encode(), np.uint8)
    whole = model.pool(data)
    monkeypatch.setattr(quality_model, "STEP", 5)
    assert np.allclose(model.pool(data), whole, atol=1e-6)
    junk = np.concatenate([data, np.frombuffer(b"*** " * 1000, np.uint8)])
    assert not np.allclose(model.pool(junk), whole, atol=0.02)


def test_every_document_gets_a_score(spark, model):
    docs = documents(spark)
    rows = docs.select("doc_id", quality_model.score(docs, model).alias("p")).collect()
    assert len(rows) == len(TEXTS) and all(0 <= row.p <= 1 for row in rows)


def test_fit_ignores_unlabelled_rows_and_survives_none(spark):
    labels = spark.createDataFrame([(1, None), (None, 1), (999, 1)], "doc_id long, quality int")
    model = quality_model.fit_on(documents(spark), labels)
    assert 0 <= model.score(b"text") <= 1


def plain_measures(text):
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_equal_plain_counting(spark):
    rows = TEXTS + [(100 + k, text) for k, (text, _) in enumerate(made_up_texts(4, 60))] + [(99, "a b c a b c \x1c d\xa0e a b")]
    judged = documents(spark, rows).select("doc_id", quality_rules.judge(F.col("text")).alias("j")).select("doc_id", "j.*")
    found = {row.doc_id: tuple(row)[1:] for row in judged.collect()}
    assert {i: values[:6] for i, values in found.items()} == {i: plain_measures(text) for i, text in rows}
    assert not any(values[5] and values[6] for values in found.values())


def test_order_changes_the_cost_but_not_the_verdict(spark):
    texts = [text.encode() for text, _ in made_up_texts(5, 200)]
    ordered = quality_rules.order_rules(texts)
    assert set(ordered) == set(quality_rules.RULES)
    rejects = [any(rule(quality_rules.Text(t)) for rule in ordered) for t in texts]
    assert rejects == [any(rule(quality_rules.Text(t)) for rule in reversed(ordered)) for t in texts]
    assert quality_rules.order_rules([]) and quality_rules.sample_texts(documents(spark).limit(0)) == []


def test_sample_holds_each_text_once_and_ignores_partitions(spark):
    docs = spark.range(3000).selectExpr("concat('text ', id % 1000) AS text", "id")
    sample = quality_rules.sample_texts(docs, rows=20)
    assert len(set(sample)) == 20 and sample == quality_rules.sample_texts(docs.repartition(7), rows=20)
    assert quality_rules.sample_texts(docs.limit(0)) == []
    same = docs.selectExpr("'copy' AS text", "id")
    assert tables.smallest_hashes(same, same.text, 50).count() == 50
