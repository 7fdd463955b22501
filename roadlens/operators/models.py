"""Clustering and classification on assembled feature vectors, with MLlib estimators.

Every fit returns the fitted model to the caller; scoring keeps the caller's identifying
columns next to the prediction. Fits are distributed by MLlib: trees aggregate split
statistics per partition, linear models aggregate gradients, k-means aggregates centre
sums, so only model-sized results reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LinearSVC,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.profiling import long_values

DEFAULT_SEED = 42


def _labelled(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("__label", F.col(label).cast("double"))


def fit_decision_tree(
    train: DataFrame, label: str = "label", features: str = "features", impurity: str = "entropy",
    max_depth: int = 5, max_bins: int = 32, min_instances: int = 1, seed: int = DEFAULT_SEED,
) -> DecisionTreeClassificationModel:
    """A decision tree; all features are treated as continuous."""
    est = DecisionTreeClassifier(
        featuresCol=features, labelCol="__label", impurity=impurity, maxDepth=max_depth,
        maxBins=max_bins, minInstancesPerNode=min_instances, seed=seed,
    )
    return est.fit(_labelled(train, label))


def fit_random_forest(
    train: DataFrame, label: str = "label", features: str = "features", num_trees: int = 20,
    max_depth: int = 5, max_bins: int = 32, impurity: str = "gini", subset: str = "auto", seed: int = DEFAULT_SEED,
):
    """A bootstrap random forest; ``auto`` picks about sqrt(#features) per split."""
    est = RandomForestClassifier(
        featuresCol=features, labelCol="__label", numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
        impurity=impurity, featureSubsetStrategy=subset, bootstrap=True, seed=seed,
    )
    return est.fit(_labelled(train, label))


def fit_linear_svm(
    train: DataFrame, label: str = "label", features: str = "features", max_iter: int = 100,
    reg_param: float = 0.0, tol: float = 1e-6, standardize: bool = True, threshold: float = 0.0,
):
    """A hinge-loss linear classifier with intercept; predicts 1 when the margin exceeds ``threshold``."""
    est = LinearSVC(
        featuresCol=features, labelCol="__label", maxIter=max_iter, regParam=reg_param, tol=tol,
        fitIntercept=True, standardization=standardize, threshold=threshold,
    )
    return est.fit(_labelled(train, label))


def fit_naive_bayes(
    train: DataFrame, label: str = "label", features: str = "features", model_type: str = "multinomial",
    smoothing: float = 1.0,
):
    """Naive Bayes. ``multinomial`` needs non-negative features; ``gaussian`` takes any sign."""
    est = NaiveBayes(featuresCol=features, labelCol="__label", modelType=model_type, smoothing=smoothing)
    return est.fit(_labelled(train, label))


def score(model, df: DataFrame, keep: Sequence[str], margin: bool = False) -> DataFrame:
    """Apply a classifier; keep the ``keep`` columns and add ``prediction`` (and ``margin``)."""
    scored = model.transform(df)
    cols = [F.col(c) for c in keep] + [F.col("prediction").cast("double").alias("prediction")]
    if margin:
        cols.append(vector_to_array(F.col("rawPrediction")).getItem(1).alias("margin"))
    return scored.select(*cols)


def fit_kmeans(
    train: DataFrame, k: int = 2, features: str = "features", seed: int = 1234, max_iter: int = 20, tol: float = 1e-4
) -> KMeansModel:
    """k-means with Euclidean distance and the parallel k-means++ start."""
    return KMeans(featuresCol=features, k=k, seed=seed, maxIter=max_iter, tol=tol).fit(train)


def cluster_table(spark: SparkSession, model: KMeansModel, feature_names: Sequence[str]) -> DataFrame:
    """Every centre as rows (cluster, position, feature, centre, cluster_size).

    Sizes are the training rows nearest to each centre (ties to the lower cluster). The
    table has k x features rows, the size of the model itself.
    """
    sizes = model.summary.clusterSizes
    rows = [
        (int(ci), int(pos), feature_names[pos], float(value), int(sizes[ci]))
        for ci, centre in enumerate(model.clusterCenters())
        for pos, value in enumerate(centre)
    ]
    schema = T.StructType([
        T.StructField("cluster", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("centre", T.DoubleType()),
        T.StructField("cluster_size", T.LongType()),
    ])
    return spark.createDataFrame(rows, schema)


def clustering_cost(model: KMeansModel, df: DataFrame, features: str = "features") -> float:
    """Sum over all rows of the squared distance to the nearest of the model's final centres.

    The cost in the training summary belongs to the centres before the last update.
    """
    row = vector_to_array(F.col(features))
    distances = [
        F.aggregate(
            F.zip_with(row, F.array(*(F.lit(float(x)) for x in centre)), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0), lambda total, x: total + x,
        )
        for centre in model.clusterCenters()
    ]
    return float(df.agg(F.sum(F.array_min(F.array(*distances)))).first()[0] or 0.0)


def assign_clusters(model: KMeansModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Each row's nearest centre as ``cluster``."""
    return model.transform(df).select(*keep, F.col("prediction").cast("int").alias("cluster"))


def feature_importance_table(spark: SparkSession, model, feature_names: Sequence[str]) -> DataFrame:
    """A tree ensemble's normalised importances as rows (feature, position, importance)."""
    values = model.featureImportances.toArray()
    rows = [(feature_names[i], i, float(values[i])) for i in range(len(feature_names))]
    return spark.createDataFrame(rows, "feature string, position int, importance double")


def save_model(model, path: str) -> None:
    """Write a fitted model to a new folder (an existing folder is an error)."""
    model.write().save(path)


def load_decision_tree(path: str) -> DecisionTreeClassificationModel:
    """Read a decision tree written by :func:`save_model`."""
    return DecisionTreeClassificationModel.load(path)


class GaussianNaiveBayes:
    """Gaussian naive Bayes fitted with one grouped aggregation.

    Per class: its share of the rows and, per feature, the mean and population variance.
    Each variance gets a floor of ``var_floor`` times that feature's overall variance (or
    ``var_floor`` itself for a constant feature), so no feature divides by zero and no
    large-scale feature inflates the floor of the others. Scoring is a built-in column
    expression over the feature columns, so it stays inside generated code.
    """

    def __init__(self, classes, priors, means, variances, features):
        self.classes = classes
        self.priors = priors
        self.means = means
        self.variances = variances
        self.features = list(features)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], label: str = "label", var_floor: float = 1e-9):
        x = F.col("x")
        labelled = df.filter(F.col(label).isNotNull()).withColumn("__class", F.col(label).cast("double"))
        # One row per (class, feature), from the unpivoted values: the size of the model itself.
        per_class = long_values(labelled, features, "__class").filter(F.col("__class").isNotNull()).groupBy("__class", "position").agg(
            F.count(F.lit(1)).alias("rows"), F.count(x).alias("n"), F.avg(x).alias("m"), F.var_pop(x).alias("v"),
            F.min(x).alias("least"), F.max(x).alias("most"),
        ).collect()
        counts = {r["__class"]: r["rows"] for r in per_class}
        overall = {}
        for i in range(len(features)):
            known = [r for r in per_class if r["position"] == i and r["n"]]
            size = sum(r["n"] for r in known)
            mean = sum(r["n"] * r["m"] for r in known) / max(size, 1)
            constant = len({value for r in known for value in (r["least"], r["most"])}) < 2
            overall[i] = 0.0 if constant else sum(r["n"] * (r["v"] + (r["m"] - mean) ** 2) for r in known) / max(size, 1)
        classes = sorted(counts)
        total = sum(counts.values())
        stats = {(r["__class"], r["position"]): (r["m"], r["v"]) for r in per_class}
        n = len(features)
        floors = [var_floor * (overall.get(i) or 0.0) or var_floor for i in range(n)]
        return cls(
            classes=classes,
            priors=[counts[c] / total for c in classes],
            means=[[stats.get((c, i), (0.0, 0.0))[0] or 0.0 for i in range(n)] for c in classes],
            variances=[[(stats.get((c, i), (0.0, 0.0))[1] or 0.0) + floors[i] for i in range(n)] for c in classes],
            features=features,
        )

    def log_posterior(self, k: int):
        """Unnormalised log posterior of class index ``k`` as a column expression."""
        import math

        expr = F.lit(math.log(self.priors[k]))
        for c, m, v in zip(self.features, self.means[k], self.variances[k]):
            d = F.col(c).cast("double") - F.lit(m)
            expr = expr - F.lit(0.5 * math.log(2 * math.pi * v)) - d * d / F.lit(2 * v)
        return expr

    def prediction(self):
        """The class with the largest posterior; ties go to the lowest class."""
        best_value = self.log_posterior(0)
        best_class = F.lit(float(self.classes[0]))
        for k in range(1, len(self.classes)):
            value = self.log_posterior(k)
            better = value > best_value
            best_class = F.when(better, F.lit(float(self.classes[k]))).otherwise(best_class)
            best_value = F.greatest(best_value, value)
        return best_class
