"""Operators on small hand-written tables, including incomplete, orphan and childless rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from roadlens.functions import binary_label
from roadlens.operators.categories import decode, encode, fit_frequency_index
from roadlens.operators.cleaning import drop_incomplete, split_incomplete
from roadlens.operators import evaluation as ev
from roadlens.operators.evaluation import binary_metrics, confusion_counts, misclassified_rows
from roadlens.operators.joining import join_on_key
from roadlens.operators.profiling import describe_numeric, value_counts
from roadlens.operators.quality import orphan_rows
from roadlens.operators.sampling import stratified_sample

ACC = "Accident_Index string, Longitude double, Local_Authority_Highway string, LSOA_of_Accident_Location string"
CAS = "Accident_Index string, Casualty_Reference int, Casualty_Severity int, Age_of_Casualty int"
VEH = "Accident_Index string, Vehicle_Type int, Was_Vehicle_Left_Hand_Drive int"


@pytest.fixture()
def tables(spark):
    # A4 has a missing value, A5 has no children, A9 has no parent.
    acc = spark.createDataFrame(
        [("A1", -0.5, "H1", "L1"), ("A2", 1.0, "H2", "L2"), ("A3", -2.0, "H2", "L3"),
         ("A4", None, "H1", "L4"), ("A5", 0.25, "H3", "L5")], ACC)
    cas = spark.createDataFrame(
        [("A1", 1, 2, 34), ("A1", 2, 3, -1), ("A2", 1, 3, 51), ("A2", 2, None, 20),
         ("A3", 1, 1, 70), ("A4", 1, 3, 18), ("A9", 1, 3, 40)], CAS)
    veh = spark.createDataFrame(
        [("A1", 9, 1), ("A1", 11, 1), ("A1", 1, 2), ("A2", 9, 1), ("A3", 9, 1), ("A3", 19, 2), ("A4", 9, 1)], VEH)
    return acc, cas, veh


def _joined(tables):
    acc, cas, veh = (drop_incomplete(t) for t in tables)
    joined = join_on_key([("accidents", acc), ("casualties", cas), ("vehicles", veh)], "Accident_Index")
    return joined.withColumn("label", binary_label("Casualty_Severity"))


def test_drop_incomplete_keeps_minus_one_and_counts(tables):
    acc, cas, veh = (drop_incomplete(t) for t in tables)
    assert (acc.count(), cas.count(), veh.count()) == (4, 6, 7)
    assert cas.filter(F.col("Age_of_Casualty") == -1).count() == 1


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 1.0)], "id int, x double")
    assert drop_incomplete(df).count() == 1
    complete, incomplete = split_incomplete(df)
    assert complete.count() == 1
    assert incomplete.select("null_columns", "null_count").first() == ("x", 1)


def test_join_fans_out_per_key(tables):
    joined = _joined(tables)
    per_key = {r[0]: r[1] for r in joined.groupBy("Accident_Index").count().collect()}
    assert per_key == {"A1": 6, "A2": 1, "A3": 2}
    labels = {r["label"]: r["count"] for r in value_counts(joined, "label", "count").collect()}
    assert labels == {0: 4, 1: 5}


def test_describe_longitude(tables):
    row = describe_numeric(_joined(tables), "Longitude").first()
    assert row["count"] == 9
    assert row["mean"] == pytest.approx(-0.666667, abs=1e-6)
    assert row["stddev"] == pytest.approx(0.901388, abs=1e-6)
    assert (row["min"], row["max"]) == (-2.0, 1.0)


def test_frequency_index_after_join(tables):
    joined = _joined(tables)
    d = fit_frequency_index(joined, {"Accident_Index": "Id_num", "Local_Authority_Highway": "LAH_num"})
    got = {(r["index_name"], r["value"]): r["idx"] for r in d.collect()}
    assert got[("Id_num", "A1")] == 0.0 and got[("Id_num", "A3")] == 1.0 and got[("Id_num", "A2")] == 2.0
    assert got[("LAH_num", "H1")] == 0.0 and got[("LAH_num", "H2")] == 1.0


def test_index_ties_unseen_and_null(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    d = fit_frequency_index(train, ["v"])
    assert {r["value"]: r["idx"] for r in d.collect()} == {"c": 0.0, "a": 1.0, "b": 2.0}
    test = spark.createDataFrame([("a",), ("z",), (None,)], "v string")
    enc = encode(test, d, "v", "v_num", index_name="v")
    dec = decode(enc, d, "v_num", "back", index_name="v")
    got = sorted((r["v"] or "", r["v_num"], r["back"]) for r in dec.collect())
    assert got == [("", 3.0, "__unknown"), ("a", 1.0, "a"), ("z", 3.0, "__unknown")]


def test_clashing_columns_are_suffixed(spark):
    left = spark.createDataFrame([("k", 1)], "key string, x int")
    right = spark.createDataFrame([("k", 2)], "key string, x int")
    out = join_on_key([("left", left), ("right", right)], "key")
    assert out.columns == ["key", "x_left", "x_right"]
    assert out.first()["x_right"] == 2


def test_missing_stratum_is_dropped(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(300)], "id int, label int")
    kept = stratified_sample(df, "label", {0: 1.0, 1: 1.0}, seed=7)
    assert kept.filter(F.col("label") == 2).count() == 0
    assert kept.count() == 200


def test_label_null_stays_null(spark):
    df = spark.createDataFrame([(3,), (1,), (2,), (7,), (None,)], "s int")
    assert [r[0] for r in df.select(binary_label("s")).collect()] == [0, 1, 1, 1, None]


def test_no_predicted_positives(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 0.0), (0, 0.0)], "label int, prediction double")
    row = binary_metrics(confusion_counts(df)).first()
    assert row["precision"] is None and row["recall"] == 0.0 and row["f_one_score"] == 0.0


def test_empty_scored_table(spark):
    df = spark.createDataFrame([], "label int, prediction double")
    row = binary_metrics(confusion_counts(df)).first()
    assert (row["tp"], row["tn"], row["fp"], row["fn"]) == (0, 0, 0, 0)
    assert all(row[c] is None for c in ("recall", "precision", "accuracy", "f_one_score", "legacy_accuracy"))
    err = ev.test_error(df).first()
    assert err["test_rows"] == 0 and err["test_error"] is None


def test_null_label_or_prediction_is_left_out(spark):
    df = spark.createDataFrame([(1, 1.0), (None, 1.0), (0, None), (0, 1.0)], "label int, prediction double")
    counts = confusion_counts(df).first()
    assert (counts["tp"], counts["fp"]) == (1, 1)
    assert misclassified_rows(df).count() == 1
    assert not math.isnan(ev.test_error(df).first()["test_error"])


def test_missingness_wide_and_long_agree(spark, odd_dir):
    from roadlens.operators import profiling
    from roadlens.sources import read_table

    df = read_table(spark, odd_dir, "vehicles")
    wide = sorted(map(tuple, profiling._missingness_wide(df, "vehicles").collect()))
    long = sorted(map(tuple, profiling._missingness_long(df, "vehicles").collect()))
    assert wide == long


def test_profiles_of_an_empty_table_report_every_column(spark):
    from roadlens.operators import profiling

    df = spark.createDataFrame([], "a int, b double, c string")
    described = {r["feature"]: r for r in profiling.describe_columns(df, ["a", "b"]).collect()}
    assert set(described) == {"a", "b"} and described["a"]["count"] == 0 and described["a"]["mean"] is None
    for build in (profiling._missingness_wide, profiling._missingness_long):
        rows = {r["column_name"]: r for r in build(df, "t").collect()}
        assert set(rows) == {"a", "b", "c"}
        assert rows["a"]["row_count"] == 0 and rows["a"]["minus_one_count"] == 0 and rows["a"]["blank_count"] is None
        assert rows["c"]["blank_count"] == 0 and rows["c"]["minus_one_count"] is None


def test_dictionary_codes_agree_with_string_indexer(spark, small_dir):
    from pyspark.ml.feature import StringIndexer

    from roadlens.plans import modelling

    train, _ = modelling.train_test(spark, small_dir)
    column = "LSOA_of_Accident_Location"
    d = fit_frequency_index(train, [column])
    ours = {r["value"]: r["idx"] for r in d.collect()}
    model = StringIndexer(inputCol=column, outputCol="i", stringOrderType="frequencyDesc").fit(train)
    theirs = {v: float(i) for i, v in enumerate(model.labels)}
    assert ours == theirs


def test_workflow_rejects_label_as_feature(spark):
    from roadlens.plans.workflow import run_severity_workflow

    with pytest.raises(ValueError):
        run_severity_workflow(spark, "a", "c", "v", "r", features=["Speed_limit", "Casualty_Severity"])


def test_orphans_are_found_before_they_are_counted(spark):
    reports = spark.createDataFrame([("A",), ("A",), (None,)], "id string")
    people = spark.createDataFrame([("A",), ("a",), ("a",), ("B",), (None,)], "id string")
    orphans = orphan_rows(reports, {"people": people}, "id")
    assert sorted(map(tuple, orphans.collect())) == [("people", "B", 1), ("people", "a", 2)]
    plan = orphans._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and plan.index("Aggregate") < plan.index("LeftAnti")
