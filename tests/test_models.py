"""Model jobs: every test row scored once, quality above the majority class, model laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadlens.plans import learning, modelling
from roadlens.schemas import FEATURES

ROW = ["Accident_Index", "Casualty_Reference", "Vehicle_Reference_vehicles", "label"]


@pytest.fixture(scope="module")
def mid_dir(data_root):
    # Quality claims are checked at sf0.01: a few hundred training rows are too few for
    # an unregularised linear SVM over 59 features.
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def test_rows(spark, mid_dir):
    _, e = modelling.train_test(spark, mid_dir)
    rows = e.select(*ROW)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    return rows, max(counts.values()) / sum(counts.values())


def _accuracy(pred):
    row = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    return row["a"]


@pytest.mark.parametrize(
    "job",
    ["decision_tree_severity", "random_forest_severity", "linear_svm_severity", "gaussian_naive_bayes_severity"],
)
def test_classifier_scores_every_test_row_and_beats_majority(spark, mid_dir, test_rows, job):
    rows, majority = test_rows
    pred = getattr(learning, job)(spark, mid_dir).cache()
    assert pred.select(*ROW).exceptAll(rows).count() == 0
    assert rows.exceptAll(pred.select(*ROW)).count() == 0
    assert set(r[0] for r in pred.select("prediction").distinct().collect()) <= {0.0, 1.0}
    assert _accuracy(pred) > majority


def test_svm_prediction_follows_margin(spark, mid_dir):
    pred = learning.linear_svm_severity(spark, mid_dir)
    assert pred.filter((F.col("prediction") == 1.0) != (F.col("margin") > 0)).count() == 0


def test_tree_is_repeatable(spark, small_dir):
    a = learning.decision_tree_severity(spark, small_dir)
    b = learning.decision_tree_severity(spark, small_dir)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_saved_model_gives_same_predictions(spark, small_dir):
    out = learning.saved_model_scoring(spark, small_dir)
    assert out.filter(~F.col("same")).count() == 0
    _, e = modelling.train_test(spark, small_dir)
    assert out.count() == e.count()


def test_forest_importances(spark, small_dir):
    imp = learning.forest_feature_importance(spark, small_dir).collect()
    assert [r["feature"] for r in sorted(imp, key=lambda r: r["position"])] == FEATURES
    assert all(r["importance"] >= 0 for r in imp)
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)


def test_kmeans_laws(spark, small_dir):
    model, centres, assigned = learning.kmeans_clusters(spark, small_dir)
    t, _ = learning.assembled_parts(spark, small_dir)
    n = t.count()
    rows = centres.collect()
    assert len(rows) == 2 * len(FEATURES)
    sizes = {r["cluster"]: r["cluster_size"] for r in rows}
    assert sum(sizes.values()) == n
    assert assigned.count() == n
    by_cluster = {r["cluster"]: r["count"] for r in assigned.groupBy("cluster").count().collect()}
    assert by_cluster == sizes
    train, _ = modelling.train_test(spark, small_dir)
    bounds = train.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(FEATURES)],
                       *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(FEATURES)]).first()
    for r in rows:
        assert bounds[f"lo{r['position']}"] - 1e-9 <= r["centre"] <= bounds[f"hi{r['position']}"] + 1e-9


def test_kmeans_cost_by_k(spark, small_dir):
    rows = learning.kmeans_cost_by_k(spark, small_dir).collect()
    t, _ = learning.assembled_parts(spark, small_dir)
    n = t.count()
    train, _ = modelling.train_test(spark, small_dir)
    total = train.agg(*[F.var_pop(F.col(c).cast("double")).alias(c) for c in FEATURES]).first()
    spread = sum(total[c] for c in FEATURES) * n
    assert [r["k"] for r in rows] == list(range(2, 9))
    for r in rows:
        assert 0 <= r["cost"] <= spread * (1 + 1e-9)
        assert r["smallest_cluster"] <= n / r["k"]


def test_scaled_kmeans_sizes(spark, small_dir):
    rows = learning.kmeans_scaled_clusters(spark, small_dir).collect()
    t, _ = learning.assembled_parts(spark, small_dir)
    sizes = {r["cluster"]: r["cluster_size"] for r in rows}
    assert sum(sizes.values()) == t.count()


def test_multinomial_naive_bayes_rejects_negative_features(spark):
    from roadlens.operators.features import assemble_features
    from roadlens.operators.models import fit_naive_bayes

    df = spark.createDataFrame([(1, -1.0), (0, 2.0)], "label int, x double")
    with pytest.raises(Exception):
        fit_naive_bayes(assemble_features(df, ["x"]))


def test_four_model_comparison(spark, mid_dir, test_rows):
    rows, majority = test_rows
    report = learning.four_model_comparison(spark, mid_dir).collect()
    assert [r["ModelName"] for r in report] == ["DecisionTree", "RandomForest", "LinearSVM", "NaiveBayes"]
    n = rows.count()
    assert all(r["test_rows"] == n for r in report)
    assert all(r["accuracy"] > majority for r in report if r["ModelName"] != "NaiveBayes")


def test_kmeans_assigns_each_row_to_its_nearest_centre(spark, small_dir):
    from pyspark.ml.functions import vector_to_array

    model, centres, assigned = learning.kmeans_clusters(spark, small_dir)
    parts = learning.AssembledParts(spark, small_dir)
    rows = (
        parts.train.select(*ROW, vector_to_array("features").alias("x"))
        .join(assigned, ROW[:3] + ["label"]).select("x", "cluster").collect()
    )
    parts.release()
    c = model.clusterCenters()
    for r in rows:
        d = [sum((a - b) ** 2 for a, b in zip(r["x"], centre)) for centre in c]
        assert d[r["cluster"]] <= min(d) * (1 + 1e-9) + 1e-9
