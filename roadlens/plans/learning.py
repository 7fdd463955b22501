"""Model jobs: clustering, four classifiers, scaling, importances and model persistence.

Training rows T and test rows E come from :mod:`roadlens.plans.modelling`. The
assembled training set is persisted for the iterative fits and released afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import models as ml
from roadlens.operators.evaluation import compare_scored_tables, precision_recall_curve, report_columns
from roadlens.operators.features import (
    assemble_features,
    feature_array,
    fit_standardization,
    standardized_array,
)
from roadlens.operators.sampling import keyed_sample, keyed_split
from roadlens.plans.modelling import (
    REBALANCE,
    SAMPLE_KEY,
    SEED,
    SPLIT_KEY,
    TRAIN_RATIO,
    build_modelling_table,
    rebalanced,
    split,
    train_test,
)
from roadlens.schemas import FEATURES, LABEL, NON_NEGATIVE_FEATURES, ROW_ID
from roadlens.session import fresh_path

OUT = [*ROW_ID, LABEL]


def _with(columns) -> list[str]:
    """The output columns plus ``columns``, each once."""
    return list(dict.fromkeys([*OUT, *columns]))


class AssembledParts:
    """T and E with a ``features`` vector, taken from one persisted, assembled sample.

    The joins, sampling and assembly run once; the iterative fits read T from the cache
    and scoring reads E from it. Call :meth:`release` when the results are written.
    """

    def __init__(self, spark: SparkSession, data_dir: str, columns=FEATURES):
        m = build_modelling_table(spark, data_dir)
        parts = split(rebalanced(m)).select(*_with(columns), "part")
        self.cached = assemble_features(parts, columns).persist(StorageLevel.MEMORY_AND_DISK)
        self.train = self.cached.filter(F.col("part") == "train").drop("part")
        self.test = self.cached.filter(F.col("part") == "test").drop("part")

    def release(self) -> None:
        self.cached.unpersist()


def _written(spark: SparkSession, df: DataFrame, name: str, parts: AssembledParts) -> DataFrame:
    """Write a job's result as a table, release the cached sample and return the table."""
    path = fresh_path(spark, name)
    df.write.parquet(path)
    parts.release()
    return spark.read.parquet(path)


def assembled_parts(spark: SparkSession, data_dir: str, columns=FEATURES) -> tuple[DataFrame, DataFrame]:
    """(T, E) with a ``features`` vector, computed lazily (not cached)."""
    train, test = train_test(spark, data_dir)
    t = assemble_features(train.select(*_with(columns)), columns)
    e = assemble_features(test.select(*_with(columns)), columns)
    return t, e


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of M with its 59 features as an array of doubles, in vector order."""
    m = build_modelling_table(spark, data_dir)
    return m.select(*OUT, feature_array(FEATURES).alias("features"))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """E scaled with T's mean and sample standard deviation per feature (0.0 when std is 0)."""
    train, test = train_test(spark, data_dir)
    stats = fit_standardization(train, FEATURES)
    return test.select(*OUT, standardized_array(FEATURES, stats).alias("scaled"))


def tree_predictions(spark: SparkSession, data_dir: str):
    """(fitted depth-5 entropy tree, predictions on E)."""
    parts = AssembledParts(spark, data_dir)
    model = ml.fit_decision_tree(parts.train)
    return model, _written(spark, ml.score(model, parts.test, OUT), "tree_predictions", parts)


def decision_tree_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 entropy decision tree fitted on T; one prediction per row of E."""
    return tree_predictions(spark, data_dir)[1]


def forest_predictions(spark: SparkSession, data_dir: str):
    """(fitted default random forest, predictions on E)."""
    parts = AssembledParts(spark, data_dir)
    model = ml.fit_random_forest(parts.train)
    return model, _written(spark, ml.score(model, parts.test, OUT), "forest_predictions", parts)


def random_forest_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-tree Gini random forest (depth 5) fitted on T; one prediction per row of E."""
    return forest_predictions(spark, data_dir)[1]


def svm_predictions(spark: SparkSession, data_dir: str):
    """(fitted linear SVM, predictions with margins on E)."""
    parts = AssembledParts(spark, data_dir)
    model = ml.fit_linear_svm(parts.train)
    return model, _written(spark, ml.score(model, parts.test, OUT, margin=True), "svm_predictions", parts)


def linear_svm_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised hinge-loss linear classifier on T; prediction and margin per row of E."""
    return svm_predictions(spark, data_dir)[1]


def svm_precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the linear SVM on E at every possible threshold."""
    return precision_recall_curve(linear_svm_severity(spark, data_dir))


def _require_non_negative(df: DataFrame, columns) -> DataFrame:
    """Fail the job, lazily and inside the scan, when any listed feature is negative."""
    negative = None
    for c in columns:
        cond = F.col(c) < 0
        negative = cond if negative is None else (negative | cond)
    guard = F.when(negative, F.raise_error(F.lit("multinomial naive Bayes needs non-negative features")))
    return df.filter(guard.isNull())


def naive_bayes_predictions(spark: SparkSession, data_dir: str):
    """(multinomial naive Bayes with smoothing 1 on eight non-negative features, predictions on E)."""
    train, test = train_test(spark, data_dir)
    train = _require_non_negative(train.select(*_with(NON_NEGATIVE_FEATURES)), NON_NEGATIVE_FEATURES)
    test = _require_non_negative(test.select(*_with(NON_NEGATIVE_FEATURES)), NON_NEGATIVE_FEATURES)
    t = assemble_features(train, NON_NEGATIVE_FEATURES)
    model = ml.fit_naive_bayes(t, model_type="multinomial", smoothing=1.0)
    return model, ml.score(model, assemble_features(test, NON_NEGATIVE_FEATURES), OUT)


def naive_bayes_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on eight count and code features; one prediction per row of E."""
    return naive_bayes_predictions(spark, data_dir)[1]


def gaussian_naive_bayes_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on all 59 signed features; one prediction per row of E."""
    train, test = train_test(spark, data_dir)
    model = ml.GaussianNaiveBayes.fit(train, FEATURES, LABEL)
    return test.select(*OUT, model.prediction().alias("prediction"))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's impurity-decrease importance of each of the 59 features."""
    model, _ = forest_predictions(spark, data_dir)
    return ml.feature_importance_table(spark, model, FEATURES)


def four_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree, forest, linear SVM and naive Bayes on the same test rows, one report."""
    parts = AssembledParts(spark, data_dir)
    t, e = parts.train, parts.test
    scored = {
        "DecisionTree": ml.score(ml.fit_decision_tree(t), e, OUT),
        "RandomForest": ml.score(ml.fit_random_forest(t), e, OUT),
        "LinearSVM": ml.score(ml.fit_linear_svm(t), e, OUT),
    }
    scored["NaiveBayes"] = naive_bayes_predictions(spark, data_dir)[1]
    report = report_columns(compare_scored_tables(scored), legacy_accuracy=False, test_rows=True)
    return _written(spark, report, "four_model_comparison", parts)


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 2):
    """(fitted k-means on unscaled T, centre table, each training row's cluster)."""
    parts = AssembledParts(spark, data_dir)
    model = ml.fit_kmeans(parts.train, k=k)
    centres = ml.cluster_table(spark, model, FEATURES)
    return model, centres, _written(spark, ml.assign_clusters(model, parts.train, OUT), "training_clusters", parts)


def kmeans_two_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both centres of a two-cluster k-means on unscaled T, with cluster sizes."""
    return kmeans_clusters(spark, data_dir)[1]


def kmeans_scaled_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-cluster k-means on T standardised with its own statistics (centres in scaled units)."""
    train, _ = train_test(spark, data_dir)
    stats = fit_standardization(train, FEATURES)
    scaled = train.select(*OUT, array_to_vector(standardized_array(FEATURES, stats)).alias("features"))
    scaled = scaled.persist(StorageLevel.MEMORY_AND_DISK)
    model = ml.fit_kmeans(scaled, k=2)
    centres = ml.cluster_table(spark, model, FEATURES)
    scaled.unpersist()
    return centres


def kmeans_cost_by_k(spark: SparkSession, data_dir: str, ks=range(2, 9)) -> DataFrame:
    """Cost (sum of squared distances) and smallest cluster of k-means for k = 2..8."""
    parts = AssembledParts(spark, data_dir)
    rows = []
    for k in ks:
        model = ml.fit_kmeans(parts.train, k=k)
        rows.append((int(k), ml.clustering_cost(model, parts.train), int(min(model.summary.clusterSizes))))
    parts.release()
    return spark.createDataFrame(rows, "k int, cost double, smallest_cluster bigint")


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted tree, load it back and score E; ``same`` compares both predictions."""
    parts = AssembledParts(spark, data_dir)
    e = parts.test
    model = ml.fit_decision_tree(parts.train)
    path = fresh_path(spark, "decision_tree")
    ml.save_model(model, path)
    loaded = ml.load_decision_tree(path)
    by_loaded = loaded.transform(e).select(*OUT, "features", F.col("prediction").alias("__loaded"))
    both = model.transform(by_loaded)
    out = both.select(
        *OUT,
        F.col("__loaded").cast("double").alias("prediction"),
        (F.col("__loaded") == F.col("prediction")).alias("same"),
    )
    return _written(spark, out, "saved_model_scoring", parts)


def train_only_rebalance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split M by accident first, rebalance only T, and test on E at its natural class ratio."""
    m = build_modelling_table(spark, data_dir)
    parts = keyed_split(m, TRAIN_RATIO, SPLIT_KEY, seed=SEED)
    train = keyed_sample(parts.filter(F.col("part") == "train"), LABEL, REBALANCE, SAMPLE_KEY, seed=SEED)
    test = parts.filter(F.col("part") == "test")
    t = assemble_features(train.select(*_with(FEATURES)), FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    e = assemble_features(test.select(*_with(FEATURES)), FEATURES)
    scored = {
        "DecisionTree": ml.score(ml.fit_decision_tree(t), e, OUT),
        "RandomForest": ml.score(ml.fit_random_forest(t), e, OUT),
        "LinearSVM": ml.score(ml.fit_linear_svm(t), e, OUT),
    }
    t.unpersist()
    return report_columns(compare_scored_tables(scored), legacy_accuracy=False, test_rows=True)
