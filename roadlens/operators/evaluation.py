"""Evaluating binary predictions: errors, confusion counts and derived ratios.

Positive class is 1. Every metric of one or many models is computed in a single
conditional aggregation, and every ratio is null on a zero denominator.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import ratio
from roadlens.operators.ranking import running_totals


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def misclassified_rows(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows whose prediction differs from the label; rows with a null in either are left out."""
    return df.filter(_c(prediction) != _c(label).cast("double"))


def confusion_aggs(label: str | Column, prediction: str | Column, prefix: str = "") -> list[Column]:
    """tp, tn, fp, fn as conditional counts; other or null values count in none."""
    y = _c(label).cast("double")
    p = _c(prediction).cast("double")
    return [
        F.count_if((p == 1.0) & (y == 1.0)).alias(f"{prefix}tp"),
        F.count_if((p == 0.0) & (y == 0.0)).alias(f"{prefix}tn"),
        F.count_if((p == 1.0) & (y == 0.0)).alias(f"{prefix}fp"),
        F.count_if((p == 0.0) & (y == 1.0)).alias(f"{prefix}fn"),
    ]


def confusion_counts(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """tp, tn, fp, fn, optionally per group of ``by``."""
    aggs = confusion_aggs(label, prediction)
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def metric_columns(legacy_accuracy: bool = False) -> list[Column]:
    """recall, precision, accuracy and F1 from columns tp, tn, fp, fn.

    ``legacy_accuracy`` adds (tp + tn) / (tp + 2 fn + fp), a legacy accuracy definition
    (it can exceed 1), kept only so reports computed with it can be compared.
    """
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    cols = [
        ratio(tp, tp + fn).alias("recall"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f_one_score"),
    ]
    if legacy_accuracy:
        cols.append(ratio(tp + tn, tp + 2 * fn + fp).alias("legacy_accuracy"))
    return cols


def binary_metrics(counts: DataFrame, legacy_accuracy: bool = True) -> DataFrame:
    """Append recall, precision, accuracy, F1 (and legacy accuracy) to confusion counts."""
    return counts.select("*", *metric_columns(legacy_accuracy))


def test_error(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """test_rows (label and prediction both present), misclassified, and their ratio."""
    both = _c(label).isNotNull() & _c(prediction).isNotNull()
    wrong = both & (_c(prediction) != _c(label).cast("double"))
    return df.agg(F.count_if(both).alias("test_rows"), F.count_if(wrong).alias("misclassified")).withColumn(
        "test_error", ratio("misclassified", "test_rows")
    )


def compare_prediction_columns(
    df: DataFrame, label: str, predictions: Mapping[str, str | Column], legacy_accuracy: bool = False
) -> DataFrame:
    """One report row per model whose predictions are columns of the same table.

    All models' counts come from one aggregation over ``df``; the wide row is then
    stacked into one row per model, in the mapping's order (``model_order`` 0, 1, ...).
    """
    aggs = []
    for i, (_, pred) in enumerate(predictions.items()):
        aggs += confusion_aggs(label, pred, prefix=f"m{i}_")
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("ModelName"),
            F.lit(i).alias("model_order"),
            *[F.col(f"m{i}_{c}").alias(c) for c in ("tp", "tn", "fp", "fn")],
        )
        for i, name in enumerate(predictions)
    ]
    counts = wide.select(F.inline(F.array(*structs)))
    return _report(counts, legacy_accuracy)


def compare_scored_tables(
    scored: Mapping[str, DataFrame], label: str = "label", prediction: str = "prediction", legacy_accuracy: bool = False
) -> DataFrame:
    """One report row per model from separately scored tables.

    The tables are tagged with their model name, stacked and counted in one grouped
    aggregation (partial counts per partition, so one tiny shuffle).
    """
    tagged = None
    for i, (name, df) in enumerate(scored.items()):
        part = df.select(
            F.lit(name).alias("ModelName"), F.lit(i).alias("model_order"),
            F.col(label).alias("__label"), F.col(prediction).alias("__prediction"),
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = confusion_counts(tagged, "__label", "__prediction", by=("ModelName", "model_order"))
    # A model with no scored rows still gets its report row, with zero counts.
    names = tagged.sparkSession.createDataFrame(
        [(name, i) for i, name in enumerate(scored)], "ModelName string, model_order int"
    )
    counts = F.broadcast(names).join(counts, ["ModelName", "model_order"], "left").select(
        "ModelName", "model_order", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("tp", "tn", "fp", "fn")]
    )
    return _report(counts, legacy_accuracy)


def _report(counts: DataFrame, legacy_accuracy: bool) -> DataFrame:
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    cols = [
        "ModelName",
        ratio(tp, tp + fn).alias("recall"),
        ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f_one_score"),
        ratio(tp, tp + fp).alias("precision"),
    ]
    if legacy_accuracy:
        cols.append(ratio(tp + tn, tp + 2 * fn + fp).alias("legacy_accuracy"))
    return counts.select(*cols, (tp + tn + fp + fn).alias("test_rows"), "model_order", "tp", "tn", "fp", "fn")


def report_columns(report: DataFrame, legacy_accuracy: bool, test_rows: bool) -> DataFrame:
    """The published column set of a comparison report, in model order."""
    cols = ["ModelName", "recall", "accuracy", "f_one_score", "precision"]
    if legacy_accuracy:
        cols.append("legacy_accuracy")
    if test_rows:
        cols.append("test_rows")
    return report.orderBy("model_order").select(*cols)


def precision_recall_curve(scored: DataFrame, label: str = "label", margin: str = "margin") -> DataFrame:
    """Confusion counts, recall, precision and area for every distinct margin as the threshold.

    Rows with at least the threshold's margin count as predicted 1, so rows with equal margins
    fall on the same side. ``area`` is the area under the curve from the highest threshold down
    to this one. Rows with a null label or margin are left out; recall and area are null without
    positive rows. Equal margins are counted before the sort, and the running counts are
    distributed over sorted partitions.
    """
    known = scored.filter(F.col(label).isNotNull() & F.col(margin).isNotNull())
    counts = known.groupBy(F.col(margin).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives")
    )
    positives, negatives = known.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    downwards = [F.desc("threshold")]
    summed = running_totals(counts, downwards, {"positives": "tp", "negatives": "fp"})
    gain = ratio("tp", F.col("tp") + F.col("fp")) * ratio("positives", F.lit(positives))
    area = running_totals(summed.withColumn("gain", F.coalesce(gain, F.lit(0.0))), downwards, {"gain": "area"})
    return area.select(
        "threshold", "tp", "fp", (F.lit(negatives) - F.col("fp")).alias("tn"), (F.lit(positives) - F.col("tp")).alias("fn"),
        ratio("tp", F.lit(positives)).alias("recall"), ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        F.when(F.lit(positives > 0), F.col("area")).alias("area"),
    )
