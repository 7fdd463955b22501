"""A known comparison report: counts that reproduce its numbers, and the report CSV layout."""

from __future__ import annotations

import os

import pytest

from roadlens.operators.evaluation import compare_scored_tables, report_columns
from roadlens.sources import read_report_csv, write_report_csv
from roadlens.plans.exports import REPORT_SCHEMA

# The smallest whole confusion counts (tp, tn, fp, fn) that reproduce the known report.
COUNTS = {"DecisionTree": (43, 39, 0, 2), "RandomForest": (43, 39, 0, 2), "LinearSVM": (45, 39, 0, 0)}
KNOWN = {
    "DecisionTree": (0.955555555556, 1.74468085106, 0.977272727273, 1.0),
    "RandomForest": (0.955555555556, 1.74468085106, 0.977272727273, 1.0),
    "LinearSVM": (1.0, 1.86666666667, 1.0, 1.0),
}


def _scored(spark, tp, tn, fp, fn):
    rows = [(1, 1.0)] * tp + [(0, 0.0)] * tn + [(0, 1.0)] * fp + [(1, 0.0)] * fn
    return spark.createDataFrame(rows, "label int, prediction double")


@pytest.fixture()
def report(spark):
    scored = {name: _scored(spark, *c) for name, c in COUNTS.items()}
    return compare_scored_tables(scored, legacy_accuracy=True)


def test_known_numbers(report):
    rows = {r["ModelName"]: r for r in report.collect()}
    for name, (recall, legacy, f1, precision) in KNOWN.items():
        r = rows[name]
        assert r["recall"] == pytest.approx(recall, abs=1e-10)
        assert r["legacy_accuracy"] == pytest.approx(legacy, abs=1e-10)
        assert r["f_one_score"] == pytest.approx(f1, abs=1e-10)
        assert r["precision"] == pytest.approx(precision, abs=1e-10)
        assert r["test_rows"] == 84


def test_true_accuracy(report):
    rows = {r["ModelName"]: r["accuracy"] for r in report.collect()}
    assert rows["DecisionTree"] == pytest.approx(82 / 84)
    assert rows["LinearSVM"] == 1.0


def test_report_order(report):
    names = [r["ModelName"] for r in report_columns(report, legacy_accuracy=True, test_rows=False).collect()]
    assert names == ["DecisionTree", "RandomForest", "LinearSVM"]


def test_report_csv_layout_and_round_trip(spark, report, scratch):
    path = os.path.join(scratch, "report")
    cols = ["ModelName", "recall", "accuracy", "f_one_score", "precision"]
    write_report_csv(report, path, ["model_order"], cols)
    (part,) = [f for f in os.listdir(path) if f.endswith(".csv")]
    lines = open(os.path.join(path, part)).read().splitlines()
    assert lines[0] == ",ModelName,recall,accuracy,f_one_score,precision"
    assert [line.split(",")[0] for line in lines[1:]] == ["0", "1", "2"]
    back = {r["ModelName"]: r for r in read_report_csv(spark, path, REPORT_SCHEMA).collect()}
    original = {r["ModelName"]: r for r in report.collect()}
    for name in COUNTS:
        for c in cols[1:]:
            assert back[name][c] == original[name][c]


def test_null_metric_round_trips_as_null(spark, scratch):
    scored = {"Empty": spark.createDataFrame([], "label int, prediction double")}
    report = compare_scored_tables(scored)
    path = os.path.join(scratch, "report")
    write_report_csv(report, path, ["model_order"], ["ModelName", "recall", "accuracy", "f_one_score", "precision"])
    row = read_report_csv(spark, path, REPORT_SCHEMA).first()
    assert row["row_number"] == 0 and row["recall"] is None
