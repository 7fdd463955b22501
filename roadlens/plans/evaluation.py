"""Evaluation jobs on the test rows E, scored by fixed stand-in rules.

The rules make the evaluation machinery checkable without a fitted model: the same
operators score the real models in :mod:`roadlens.plans.learning`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import evaluation as ev
from roadlens.plans.modelling import train_test
from roadlens.schemas import LABEL, ROW_ID

THRESHOLDS = [20, 30, 40, 50, 60, 70]


def rule(condition: Column) -> Column:
    """A stand-in prediction: 1.0 where ``condition`` holds, else 0.0 (null stays null)."""
    return F.when(condition, F.lit(1.0)).when(condition.isNotNull(), F.lit(0.0))


def severity_rule() -> Column:
    """Predict severe when the accident itself is fatal or serious (a leaking proxy)."""
    return rule(F.col("Accident_Severity") <= 2)


def scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """E with the accident-severity stand-in prediction."""
    _, test = train_test(spark, data_dir)
    return test.withColumn("prediction", severity_rule())


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose stand-in prediction differs from the label."""
    return ev.misclassified_rows(scored_test_rows(spark, data_dir)).select(*ROW_ID, LABEL, "prediction")


def test_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misclassified test rows divided by test rows."""
    return ev.test_error(scored_test_rows(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, tn, fp, fn of the stand-in prediction over E."""
    return ev.confusion_counts(scored_test_rows(spark, data_dir))


def binary_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, precision, accuracy, F1 and the legacy accuracy formula, from confusion counts."""
    return ev.binary_metrics(confusion_counts(spark, data_dir), legacy_accuracy=True).select(
        "recall", "precision", "accuracy", "f_one_score", "legacy_accuracy"
    )


def grouped_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and accuracy per reporting police force."""
    counts = ev.confusion_counts(scored_test_rows(spark, data_dir), by=["Police_Force"])
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    return counts.withColumn("accuracy", F.try_divide((tp + tn).cast("double"), (tp + tn + fp + fn).cast("double")))


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison table for three rule-scored versions of E, one aggregation pass."""
    _, test = train_test(spark, data_dir)
    rules = {
        "DecisionTree": severity_rule(),
        "RandomForest": rule(F.col("Speed_limit") >= 60),
        "LinearSVM": rule((F.col("Casualty_Class") == 3) | (F.col("Speed_limit") >= 60)),
    }
    report = ev.compare_prediction_columns(test, LABEL, rules, legacy_accuracy=True)
    return ev.report_columns(report, legacy_accuracy=True, test_rows=False)


def rule_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and precision of 'speed limit at least t' for each posted limit t, one pass."""
    _, test = train_test(spark, data_dir)
    rules = {str(t): rule(F.col("Speed_limit") >= t) for t in THRESHOLDS}
    report = ev.compare_prediction_columns(test, LABEL, rules)
    return report.select(
        F.col("ModelName").cast("int").alias("threshold"), "tp", "tn", "fp", "fn", "recall", "precision"
    )
