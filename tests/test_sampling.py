"""Sampling and splitting: keyed draws are layout-independent, random draws stay in bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from roadlens.operators.sampling import keyed_sample, keyed_split, random_split, uniform_sample
from roadlens.plans import modelling


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_keyed_sample_ignores_partitioning(spark):
    df = spark.createDataFrame([(f"K{i % 97}", i, i % 2) for i in range(2000)], "k string, r int, label int")
    cols = ["k", "r", "label"]
    a = keyed_sample(df, "label", {1: 0.9, 0: 0.1}, ["k", "r"])
    b = keyed_sample(df.repartition(7).orderBy(F.rand(3)), "label", {1: 0.9, 0: 0.1}, ["k", "r"])
    assert _rows(a, cols) == _rows(b, cols)


def test_repeated_rows_share_their_fate(spark):
    df = spark.createDataFrame([("A", 1, 1)] * 5 + [("B", 2, 0)] * 5, "k string, r int, label int")
    kept = keyed_sample(df, "label", {1: 0.5, 0: 0.5}, ["k", "r"]).groupBy("k").count().collect()
    assert all(r["count"] == 5 for r in kept)


def test_keyed_split_keeps_entities_together(spark):
    df = spark.createDataFrame([(f"K{i % 50}", i) for i in range(1000)], "k string, r int")
    parts = keyed_split(df, 0.6, ["k"])
    assert parts.count() == 1000
    assert parts.groupBy("k").agg(F.countDistinct("part").alias("n")).filter("n > 1").count() == 0


def test_random_split_is_complete_and_disjoint(spark):
    df = spark.range(5000).withColumnRenamed("id", "i")
    parts = random_split(df, 0.6, seed=1)
    assert parts.count() == 5000 and parts.select("i").distinct().count() == 5000
    t = parts.filter(F.col("part") == "train").count()
    assert abs(t - 3000) <= 5 * math.sqrt(0.24 * 5000) + 1


def test_uniform_sample_bounds(spark):
    n = 4000
    kept = uniform_sample(spark.range(n), 0.5, seed=11).count()
    assert abs(kept - 0.5 * n) <= 5 * math.sqrt(0.25 * n) + 1


def test_rebalance_bounds_on_tables(spark, small_dir):
    m = modelling.build_modelling_table(spark, small_dir)
    n = {r["label"]: r["count"] for r in m.groupBy("label").count().collect()}
    k = {r["label"]: r["count"] for r in modelling.rebalance_sample(spark, small_dir).groupBy("label").count().collect()}
    for label, frac in ((1, 0.9), (0, 0.1)):
        assert abs(k.get(label, 0) - frac * n[label]) <= 5 * math.sqrt(0.09 * n[label]) + 1


def test_rebalance_is_sub_multiset(spark, small_dir):
    cols = ["Accident_Index", "Casualty_Reference", "Vehicle_Reference_vehicles", "label"]
    m = modelling.build_modelling_table(spark, small_dir).select(*cols)
    s = modelling.rebalance_sample(spark, small_dir)
    assert s.exceptAll(m).count() == 0


def test_train_test_split_bounds(spark, small_dir):
    out = modelling.train_test_split(spark, small_dir)
    s = modelling.rebalanced(modelling.build_modelling_table(spark, small_dir))
    n = s.count()
    assert out.count() == n
    t = out.filter(F.col("part") == "train").count()
    assert abs(t - 0.6 * n) <= 5 * math.sqrt(0.24 * n) + 1


def test_train_only_rebalance_keeps_natural_test_ratio(spark, data_root):
    # Quality is checked at sf0.01: with a few hundred training rows the unregularised
    # linear SVM overfits its 59 features.
    small_dir = f"{data_root}/sf0.01"
    m = modelling.build_modelling_table(spark, small_dir)
    test_rows = keyed_split(m, 0.6, ["Accident_Index"]).filter(F.col("part") == "test").count()
    from roadlens.plans.learning import train_only_rebalance_comparison

    report = train_only_rebalance_comparison(spark, small_dir).collect()
    assert [r["ModelName"] for r in report] == ["DecisionTree", "RandomForest", "LinearSVM"]
    assert all(r["test_rows"] == test_rows for r in report)
    assert all(r["recall"] > 0.5 for r in report)


def test_random_draws_repeat_for_a_fixed_seed(spark, small_dir):
    for job in (modelling.rebalance_sample, modelling.uniform_sample, modelling.train_test_split):
        a, b = job(spark, small_dir), job(spark, small_dir)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_uniform_sample_bound_per_label(spark, data_root):
    d = f"{data_root}/sf0.01"
    m = modelling.build_modelling_table(spark, d)
    n = {r["label"]: r["count"] for r in m.groupBy("label").count().collect()}
    k = {r["label"]: r["count"] for r in modelling.uniform_sample(spark, d).groupBy("label").count().collect()}
    for label, total in n.items():
        assert abs(k.get(label, 0) - 0.5 * total) <= 5 * math.sqrt(0.25 * total) + 1
