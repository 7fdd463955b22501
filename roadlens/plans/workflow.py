"""The whole severity job: three CSV exports to a table comparing three classifiers.

Steps: read the exports with explicit schemas (keys stay text); drop incomplete rows per
table; join on the accident key; label casualty severity; rebalance by label and split
60/40 by accident (both keyed, so repeatable on any layout); fit category dictionaries
on the training rows and apply them to both parts; profile Longitude and the class
balance; assemble the 59 features; cluster the training rows with k-means; fit a
depth-5 entropy tree, a default random forest and a linear SVM; score the test rows;
write the comparison report as a headered CSV folder with a leading row number.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from roadlens.operators import models as ml
from roadlens.operators.cleaning import drop_incomplete
from roadlens.operators.evaluation import compare_scored_tables
from roadlens.operators.features import assemble_features
from roadlens.operators.profiling import describe_numeric, value_counts
from roadlens.plans.categories import encode_parts
from roadlens.plans.exports import REPORT_SCHEMA
from roadlens.plans.modelling import modelling_rows, rebalanced, split
from roadlens.schemas import FEATURES, LABEL, ROW_ID, SCHEMAS, SEVERITY, TABLES
from roadlens.session import fresh_path
from roadlens.sources import read_csv, read_report_csv, stored, write_report_csv

REPORT_COLUMNS = ["ModelName", "recall", "accuracy", "f_one_score", "precision", "legacy_accuracy"]


@dataclass
class WorkflowResult:
    """Everything the job produces; all tables are DataFrames, models are fitted MLlib models.

    ``train`` and ``test`` have all columns of the modelling table with the category numbers of
    the text columns; ``plans.categories.without_text`` drops the text.
    """

    report: DataFrame
    longitude_profile: DataFrame
    label_counts: DataFrame
    cluster_centres: DataFrame
    training_clusters: DataFrame
    train: DataFrame
    test: DataFrame
    dictionary: DataFrame
    models: dict = field(default_factory=dict)


def run_severity_workflow(
    spark: SparkSession, accidents_csv: str, casualties_csv: str, vehicles_csv: str, report_dir: str,
    features: list[str] | None = None,
) -> WorkflowResult:
    """Run the whole job on three headered CSV folders; writes the report to ``report_dir``.

    ``features`` defaults to the 59 report features. The label and the casualty severity
    it is derived from are rejected as features; other columns can still act as proxies
    for the label (the accident's own severity does), which the correlation and
    importance jobs help to spot.
    """
    features = list(features or FEATURES)
    leaking = {LABEL, SEVERITY} & set(features)
    if leaking:
        raise ValueError(f"features may not include the label or its source: {sorted(leaking)}")
    folders = dict(zip(TABLES, (accidents_csv, casualties_csv, vehicles_csv)))
    # The join reads its tables twice, once for the keys alone, and text is slow to read.
    tables = {name: stored(drop_incomplete(read_csv(spark, path, SCHEMAS[name])), f"complete-{name}") for name, path in folders.items()}

    # The labelled, split sample is written once: every later step reads that table
    # instead of re-reading and re-joining the exports.
    sample_path = fresh_path(spark, "workflow_sample")
    split(rebalanced(modelling_rows(tables))).write.parquet(sample_path)
    sample = spark.read.parquet(sample_path)
    # No model uses the category numbers, so the fits below read the sample without them.
    train, test = (sample.filter(F.col("part") == part).drop("part") for part in ("train", "test"))
    encoded, dictionary = encode_parts(sample)

    longitude = describe_numeric(train, "Longitude")
    labels = value_counts(sample, LABEL)

    keep = [*ROW_ID, LABEL]
    # The vectors are stored, not persisted: each fit keeps the rows in a form of its own while it
    # needs them, which is quicker to read in every round, and so has the memory for itself.
    vectors = stored(assemble_features(sample, features).select(*keep, "part", "features"), "workflow-features")
    t, e = (vectors.filter(F.col("part") == part).drop("part") for part in ("train", "test"))

    kmeans = ml.fit_kmeans(t, k=2, seed=1234)
    centres = ml.cluster_table(spark, kmeans, features)
    models = {
        "DecisionTree": ml.fit_decision_tree(t),
        "RandomForest": ml.fit_random_forest(t),
        "LinearSVM": ml.fit_linear_svm(t),
    }
    scored = {name: ml.score(model, e, keep) for name, model in models.items()}
    # numbering the rows reads the report more than once, which would score the test rows each time
    report = stored(compare_scored_tables(scored, legacy_accuracy=True), "comparison")
    write_report_csv(report, report_dir, ["model_order"], REPORT_COLUMNS)
    models["KMeans"] = kmeans
    return WorkflowResult(
        report=read_report_csv(spark, report_dir, StructType([*REPORT_SCHEMA, StructField("legacy_accuracy", DoubleType())])),
        longitude_profile=longitude,
        label_counts=labels,
        cluster_centres=centres,
        training_clusters=ml.assign_clusters(kmeans, t, keep),
        train=encoded.filter(F.col("part") == "train").drop("part"),
        test=encoded.filter(F.col("part") == "test").drop("part"),
        dictionary=dictionary,
        models=models,
    )
