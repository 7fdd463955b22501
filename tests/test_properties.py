"""Property checks on generated small tables: hashing range, encode/decode, count laws."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.functions import keyed_uniform
from roadlens.operators.categories import decode, encode, fit_frequency_index
from roadlens.operators.evaluation import confusion_counts
from roadlens.operators.ranking import global_index

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
codes = st.text(alphabet="AB c", min_size=0, max_size=3)


@SETTINGS
@given(st.lists(st.tuples(st.text(max_size=6), st.integers(-5, 5)), min_size=1, max_size=30))
def test_keyed_uniform_in_unit_interval_and_repeatable(spark, rows):
    df = spark.createDataFrame(rows, "k string, r int")
    u = df.select(keyed_uniform("p", 42, "k", "r").alias("u")).collect()
    again = df.repartition(3).select("k", "r", keyed_uniform("p", 42, "k", "r").alias("u")).collect()
    assert all(0.0 <= r["u"] < 1.0 for r in u)
    by_key = {(r["k"], r["r"]): r["u"] for r in again}
    assert sorted(by_key[(k, r)] for k, r in rows) == sorted(x["u"] for x in u)


@SETTINGS
@given(st.lists(st.one_of(codes, st.none()), min_size=1, max_size=30), st.lists(st.one_of(codes, st.none()), max_size=10))
def test_decode_inverts_encode(spark, train_values, test_values):
    train = spark.createDataFrame([(v,) for v in train_values], "v string")
    test = spark.createDataFrame([(v,) for v in test_values], "v string")
    d = fit_frequency_index(train, ["v"])
    seen = {v for v in train_values if v is not None}
    idx = sorted(r["idx"] for r in d.collect())
    assert idx == [float(i) for i in range(len(seen))]
    out = decode(encode(test, d, "v", "n", index_name="v"), d, "n", "back", index_name="v").collect()
    for r in out:
        if r["v"] in seen:
            assert r["back"] == r["v"]
        else:
            assert r["back"] == "__unknown" and r["n"] == float(len(seen))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([0, 1, 2, None]), st.sampled_from([0.0, 1.0, None])), max_size=40))
def test_confusion_counts_add_up(spark, rows):
    df = spark.createDataFrame(rows, "label int, prediction double")
    c = confusion_counts(df).first()
    both = sum(1 for y, p in rows if y in (0, 1) and p in (0.0, 1.0))
    assert c["tp"] + c["tn"] + c["fp"] + c["fn"] == both


@SETTINGS
@given(st.lists(st.integers(0, 50), min_size=0, max_size=60))
def test_global_index_is_consecutive_in_order(spark, values):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int").repartition(4)
    out = global_index(df, [F.col("v"), F.col("i")], "n").orderBy("n").collect()
    assert [r["n"] for r in out] == list(range(len(values)))
    assert [(r["v"], r["i"]) for r in out] == sorted((v, i) for i, v in enumerate(values))


def test_keyed_uniform_matches_md5_definition(spark):
    import hashlib

    # Made-up keys, including non-ASCII text and blanks, which hash as UTF-8.
    rows = [("2015E10001", 3, 7), (" k ", -1, 0), ("Żółw", 12, 1), ("", 0, 0)]
    df = spark.createDataFrame(rows, "k string, a int, b int")
    got = [r[0] for r in df.select(keyed_uniform("sample", 42, "k", "a", "b")).collect()]
    for (k, a, b), u in zip(rows, got):
        text = f"sample:42:{k}:{a}:{b}".encode("utf-8")
        assert u == int(hashlib.md5(text).hexdigest()[:8], 16) / 2**32
