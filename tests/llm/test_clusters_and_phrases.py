"""Vector clusters, edit fingerprints and collocations against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import PROSE, TEXTS, documents

from roadlens.llm import clustering, collocations, edit_fingerprints

NAN, INFINITE = float("nan"), float("inf")


def plain_clusters(rows, count, rounds):
    """Cluster and squared distance of each (id, vector) by comparing with every centroid."""
    whole = [(i, tuple(math.floor(1024 * x) for x in v)) for i, v in rows]
    named = [(i is None, i is not None and hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in whole]
    centroids = [v for *_, v in sorted(named)[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in whole:
            members[nearest(v)[1]].append(v)
        for number, own in members.items():
            centroids[number] = tuple(sum(x) // len(own) for x in zip(*own))
    return Counter((i, nearest(v)[1], nearest(v)[0]) for i, v in whole)


def test_clusters_equal_brute_force(spark):
    draw = random.Random(4)
    good = [(i, [draw.gauss(i % 5, 0.4), draw.gauss(0, 1), -0.5]) for i in range(300)]
    good += [(7, [1.0, 1.0, 1.0])] * 40 + [(None, [2.0, 0.0, 0.0])]
    odd = [(1, None), (2, []), (3, [1.0, 2.0]), (4, [1.0, None, 2.0]), (5, [NAN, 1.0, 1.0]), (6, [1.0, -INFINITE, 1.0])]
    schema = "vec_id long, embedding array<float>, cluster string, distance string"
    whole = [(i, np.float32(v).tolist()) for i, v in good]
    vectors = spark.createDataFrame([(*row, None, "x") for row in good + odd], schema)
    rows = clustering.cluster_vectors(vectors, 3, clusters=6, rounds=4).collect()
    assert Counter((r.vec_id, r.cluster, r.distance) for r in rows) == plain_clusters(whole, 6, 4)
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    own = Counter()
    for r in rows:
        own[r.cluster] += r.distance
    assert all(r.cluster_inertia == own[r.cluster] for r in rows)
    assert len({(r.cluster, r.centroid_sha256) for r in rows}) == len({r.cluster for r in rows})
    assert clustering.cluster_vectors(vectors.filter("vec_id = 3"), 2).collect()[0].distance == 0
    assert clustering.cluster_vectors(vectors.limit(0), 3).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 12), st.integers(0, 2**32))
def test_search_finds_the_nearest_centroid(count, seed):
    draw = np.random.default_rng(seed)
    points, centroids = draw.integers(-4, 5, (50, 3)), draw.integers(-4, 5, (count, 3))
    apart = ((points[:, None] - centroids) ** 2).sum(axis=2)
    cluster, distance = clustering.nearest(points, centroids)
    assert (cluster == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_too_large_components_are_refused(spark):
    vectors = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        clustering.cluster_vectors(vectors, 2).collect()


def plain_comparisons(rows):
    """Length and edited text of every row, by the definition."""
    ordered = sorted((i is None, -(i or 0), text or "", i) for i, text in rows)
    found = Counter()
    for place, (_, _, text, i) in enumerate(ordered):
        following = ordered[(place + 1) % len(ordered)][2]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        found[i, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    return found


@pytest.mark.parametrize("copies", [1, 3])
def test_comparisons_with_the_next_document_equal_brute_force(spark, copies):
    rows = TEXTS * copies
    found = edit_fingerprints.compare_with_next(documents(spark, rows).repartition(5)).collect()
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == plain_comparisons(rows)
    texts = dict(TEXTS)
    for row in found:
        assert row.fingerprint == edit_fingerprints.WalkedText(texts[row.doc_id] or "").fingerprint
        assert 0 <= row.near_next <= 1 and row.near_edited == edit_fingerprints.likeness(row.fingerprint, row.edited_fingerprint)
    assert edit_fingerprints.compare_with_next(documents(spark).limit(0)).count() == 0
    alone = edit_fingerprints.compare_with_next(documents(spark).filter("doc_id = 1")).first()
    assert alone.near_next == 1


def plain_steps(chars):
    """The step at which the walk leaves each character, one step at a time."""
    step, ends = 0, []
    for char in chars:
        step += (int(edit_fingerprints.LATER[step % edit_fingerprints.PERIOD, char * 0x9D % 256 >> 6]) - step) % edit_fingerprints.PERIOD
        ends.append(step)
    return ends


def made_up_text(draw, words):
    return " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(words))


def test_fingerprints_follow_edits():
    draw = random.Random(8)
    for words in (1, 3, 40, 700):
        text = made_up_text(draw, words)
        walked = edit_fingerprints.WalkedText(text)
        assert walked.ends.tolist() == plain_steps(text.encode())
        ending = made_up_text(draw, words)[: len(text) // 3]
        assert walked.with_ending(ending).fingerprint == edit_fingerprints.WalkedText(text[: len(text) - len(text) // 3] + ending).fingerprint
    inserted = edit_fingerprints.WalkedText(text[:1000] + "z" + text[1000:])
    other = edit_fingerprints.WalkedText(made_up_text(draw, 700))
    assert edit_fingerprints.likeness(walked.fingerprint, inserted.fingerprint) > 0.9
    assert edit_fingerprints.likeness(walked.fingerprint, other.fingerprint) < 0.2
    assert 0.6 < edit_fingerprints.likeness(walked.fingerprint, walked.with_ending(ending).fingerprint) < 0.75


def test_near_copies_are_grouped(spark):
    draw = random.Random(9)
    originals = [made_up_text(draw, 300) for _ in range(30)]
    rows = [(k, text) for k, text in enumerate(originals)]
    rows += [(100 + k, text[:-60] + made_up_text(draw, 60)[:60]) for k, text in enumerate(originals)]
    rows += [(200 + k, originals[0][: 1900 - k]) for k in range(60)]
    rows += [(300, originals[1]), (301, None), (302, ""), (None, originals[2])]
    groups = {r.doc_id: r.component_id for r in edit_fingerprints.near_copies(documents(spark, rows)).collect()}
    assert all(groups[k] == k for k in range(30))
    assert all(groups[100 + k] == k for k in range(30))
    assert all(groups[200 + k] == 0 for k in range(60))
    assert (groups[300], groups[302], groups[None]) == (1, 301, 2)
    assert edit_fingerprints.near_copies(documents(spark).limit(0)).count() == 0


def plain_collocations(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for text, language in rows:
        language = "und" if language is None else language
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[language] += len(words)
            counts[language].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for language, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, cut = min((1000 * a * total[language] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((language, rank, phrase.decode(), -a, left, right, total[language], -score))
    return sorted(found)


#: Made up for the tests: repeats, marks between words, odd white space and characters.
PHRASES = [
    (PROSE, "en"), (PROSE.upper(), "en"), (PROSE, None), (None, "en"), ("", "de"), (" .,;\n", "de"), ("ja ja ja ja ja ja", "de"),
    ("new york, new york\tcity\x1fhall \x85 é É", "en"), ("\x00 a b " * 9, "fr"), ("x\vy\fz\r" * 5, ""), ("word " * 3000, "en"),
]


@pytest.mark.parametrize("small", [False, True])
def test_collocations_equal_brute_force(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(collocations, "STEP_BYTES", 50)
    draw = random.Random(2)
    rows = PHRASES + [(" ".join(draw.choices("the old mill river town sea , .".split(), k=200)), draw.choice(["en", "de"])) for _ in range(40)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n long, phrase string")
    for min_count, top in ((3, 50), (20, 2000)):
        found = sorted(map(tuple, collocations.best_collocations(docs, top, min_count).collect()))
        assert found == plain_collocations(rows, min_count, top)
    assert collocations.best_collocations(docs.limit(0)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9)), min_size=1, max_size=300), st.integers(1, 12), st.integers(1, 40))
def test_summaries_keep_every_frequent_key(pairs, capacity, min_count):
    summary, counts = collocations.Summary(capacity, min_count), Counter()
    for start in range(0, len(pairs), 7):
        part = Counter()
        for key, count in pairs[start : start + 7]:
            part[key] += count
        counts += part
        summary.add(np.array(list(part), np.uint32), np.array(list(part.values()), np.uint32))
    assert {key for key, count in counts.items() if count >= min_count} <= set(summary.survivors().tolist())
