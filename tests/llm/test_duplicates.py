"""SimHash groups and benchmark passages against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rows import PROSE, TEXTS, documents

from roadlens.llm import components, decontamination, simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """The smallest linked id of each id, by comparing all pairs."""
    root = {node: node for node in prints}

    def top(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance and top(a) != top(b):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {node: top(node) for node in prints}


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, 63), max_size=4))
def test_some_table_hides_any_choice_of_bits(bits):
    changed = sum(1 << bit for bit in bits)
    for distance in (2, 4):
        if len(bits) <= distance:
            assert any(not mask & changed for mask in simhash.covering_masks(distance))


def test_fingerprint_of_long_texts_is_counted_in_steps(monkeypatch):
    text = " ".join(random.Random(5).choices("alpha beta gamma delta epsilon".split(), k=500))
    monkeypatch.setattr(simhash, "STEP", 7)
    assert simhash.text_fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_groups_equal_brute_force(spark):
    draw = random.Random(11)
    prints, value = {}, 0
    for node in range(400):
        # made up: chains of close fingerprints, copies, and lone ones
        value = draw.getrandbits(64) if node % 23 == 0 else value ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3)))
        prints[node] = value
    rows = {}
    for node, value in prints.items():
        rows.setdefault(value, node)
    nodes = spark.createDataFrame([(v - 2**64 if v >> 63 else v, n) for v, n in rows.items()], "fingerprint long, node long")
    found = dict(components.connected_components(simhash.fingerprint_links(nodes)).collect())
    expected = plain_groups(prints, 2)
    assert {node: found.get(node, node) for node in rows.values()} == {node: expected[node] for node in rows.values()}


def test_odd_documents_are_grouped_like_others(spark):
    docs = documents(spark)
    rows = simhash.near_duplicates(docs.union(docs)).collect()
    assert len(rows) == 2 * len(TEXTS)
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in TEXTS if doc_id}
    groups = plain_groups(prints, 2)
    for row in rows:
        if row.doc_id:
            assert (row.fingerprint % 2**64, row.component_id) == (prints[row.doc_id], groups[row.doc_id])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {None, *groups.values()}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_every_group_stays(spark):
    # made up: copies under one id, two texts under one id, copies without an id
    other = "An entirely different text about ships, harbours and the weather of the northern coast in winter."
    rows = [(1, PROSE), (1, PROSE), (2, PROSE), (2, other), (None, PROSE), (None, "alone"), (None, "alone"), (5, other), (5, "five")]
    kept = simhash.without_near_duplicates(documents(spark, rows).repartition(3))
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(
        str(spark_row) for spark_row in documents(spark, [(1, PROSE), (2, other), (None, "alone"), (5, "five")]).select("doc_id", "text").collect()
    )


def test_odd_distances_are_refused(spark):
    with pytest.raises(ValueError, match="even"):
        simhash.fingerprint_links(spark.createDataFrame([(1, 1)], "fingerprint long, node long"), 3)


def test_long_chains_have_one_component(spark):
    links = spark.range(300).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    rows = components.connected_components(links).collect()
    assert len(rows) == 300 and {row.component for row in rows} == {0}


ITEMS = [(1, PROSE), (2, "Short item, six words in all."), (10, PROSE), (4, None), (5, ""), (None, "an item that has no id but quite enough words to be found")]


def plain_hits(text, items, window=10):
    split = lambda t: "".join(c.lower() if c.isascii() and c.isalnum() or ord(c) > 127 else " " for c in t or "").split(" ")
    words = [w for w in split(text) if w]
    hits, found = set(), set()
    for item, own in items:
        own = [w for w in split(own) if w]
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[k : k + size]:
                    hits |= set(range(at, at + size))
                    found.add(item)
    return len(words), len(hits), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("block", [8_000_000, 60])
def test_passages_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    words = PROSE.split()
    rows = [
        *(row for row in TEXTS if row[0] != 11),
        (20, "before " + " ".join(words[3:13]) + " after"),
        (21, " ".join(words[3:12]) + " other"),
        (22, "x SHORT-item six;words in all x short item six words in all"),
        (23, "so: an item that has no id but quite enough words"),
    ]
    benchmark = spark.createDataFrame(ITEMS * 2, "item_id long, text string")
    found = decontamination.with_passages(documents(spark, rows), benchmark, "found").select("doc_id", "found.*").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {i: plain_hits(text, ITEMS) for i, text in rows}
    kept = decontamination.without_contaminated(documents(spark, rows), benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, text in rows if not plain_hits(text, ITEMS)[1]}


def test_empty_benchmark_finds_nothing(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.without_contaminated(documents(spark), benchmark).count() == len(TEXTS)
