"""Exact class samples, precision-recall curves, mergeable profiles and the saved model, against plain versions."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadlens.operators.evaluation import precision_recall_curve
from roadlens.operators.profiling import column_statistics, describe_columns, merged_profile
from roadlens.operators.ranking import running_totals
from roadlens.operators.sampling import equal_classes
from roadlens.plans import modelling, next_year, yearly
from roadlens.schemas import AREA_CODES, FEATURES, LABEL, ROW_ID, TABLES
from roadlens.sources import read_tables


def test_running_totals_equal_accumulation(spark):
    values = [(k, (k * 37) % 11) for k in range(500)]
    found = running_totals(spark.createDataFrame(values, "k int, x int").repartition(9), [F.desc("k")], {"x": "total"}).collect()
    totals, total = {}, 0
    for k, x in reversed(values):
        total += x
        totals[k] = total
    assert {row.k: row.total for row in found} == totals


@pytest.mark.parametrize("steps", [1, 4, 1 << 16])
def test_classes_have_exactly_the_rarest_ones_size(spark, steps):
    draw = random.Random(steps)
    rows = [(k, int(k % 5 == 0), draw.randrange(8) / 8) for k in range(400)] + [(1000, 0, 0.25)] * 300 + [(2000, None, 0.0)]
    table = spark.createDataFrame(rows, "k int, label int, u double")
    for shuffled in (table, table.repartition(13)):
        found = Counter(map(tuple, equal_classes(shuffled, "label", ["k"], "u", steps).collect()))
        severe = [row for row in rows if row[1] == 1]
        slight = sorted((row for row in rows if row[1] == 0), key=lambda row: (row[2], row[0]))[: len(severe)]
        assert found == Counter(severe + slight)
    assert equal_classes(table.filter("label = 1"), "label", ["k"], "u").count() == 0
    assert equal_classes(table.limit(0), "label", ["k"], "u").count() == 0


def test_curve_equals_plain_counting(spark):
    draw = random.Random(6)
    rows = [(draw.randrange(2), draw.randrange(-20, 20) / 4) for _ in range(300)]
    table = spark.createDataFrame([*rows, (None, 1.0), (1, None)], "label int, margin double")
    area = recall = 0.0
    expected = []
    for threshold in sorted({margin for _, margin in rows}, reverse=True):
        counts = Counter((label, margin >= threshold) for label, margin in rows)
        tp, fp, tn, fn = counts[1, True], counts[0, True], counts[0, False], counts[1, False]
        area += tp / (tp + fp) * (tp / (tp + fn) - recall)
        recall = tp / (tp + fn)
        expected.append((threshold, tp, fp, tn, fn, pytest.approx(recall), pytest.approx(tp / (tp + fp)), pytest.approx(area)))
    found = precision_recall_curve(table).orderBy(F.desc("threshold")).collect()
    assert [tuple(row) for row in found] == expected
    negative = precision_recall_curve(table.filter("label = 0")).collect()
    assert {(row.recall, row.area, row.precision) for row in negative} == {(None, None, 0.0)}
    assert precision_recall_curve(table.limit(0)).count() == 0


def test_merged_profiles_equal_a_fresh_one(spark):
    rows = [("a", 1e9 + k, -1) for k in range(50)] + [("b", None, k) for k in range(3)] + [("c", 5.0, 7)]
    table = spark.createDataFrame(rows, "year string, x double, y int")
    merged = merged_profile(column_statistics(table, ["x", "y"], "year"), "year").collect()
    assert len(merged) == 8
    for year in ("a", "b", "c", "all"):
        fresh = describe_columns(table if year == "all" else table.filter(F.col("year") == year), ["x", "y"]).collect()
        for row in fresh:
            (own,) = (r for r in merged if (r.year, r.feature) == (year, row.feature))
            for name in ("count", "mean", "stddev", "min", "max"):
                assert own[name] == (None if row[name] is None else pytest.approx(row[name], rel=1e-9)), (year, row.feature, name)


def test_stored_feature_profile_follows_deliveries(spark, small_dir, scratch):
    raw = read_tables(spark, small_dir, TABLES)
    stored, profile = os.path.join(scratch, "stored"), os.path.join(scratch, "profile")
    for number, year in enumerate(("2016", "2015", "2016")):
        tables = {name: df.filter(yearly.year_of() == year) for name, df in raw.items()}
        yearly.deliver_years(tables, stored, first=not number)
        yearly.update_feature_profile(yearly.read_years(spark, stored, [year]), tables["accidents"].select(yearly.year_of()), profile, first=not number)
    fresh = {row.feature: row for row in describe_columns(yearly.read_years(spark, stored), FEATURES).collect()}
    found = yearly.read_feature_profile(spark, profile)
    assert {row.year for row in found.select("year").distinct().collect()} == {"2015", "2016", "all"}
    for row in found.filter("year = 'all'").collect():
        assert (row["count"], row.mean, row.stddev) == (fresh[row.feature]["count"], pytest.approx(fresh[row.feature].mean), pytest.approx(fresh[row.feature].stddev))


SCORE = """
import sys
from roadlens.plans import next_year, yearly
from roadlens.schemas import TABLES
from roadlens.session import local_session
from roadlens.sources import read_tables
spark = local_session(cores=2)
tables = {name: df.filter(yearly.year_of() == "2017") for name, df in read_tables(spark, sys.argv[1], TABLES).items()}
next_year.score_delivery(tables, sys.argv[2]).write.parquet(sys.argv[3])
"""


def test_saved_model_scores_alike_in_another_process(spark, small_dir, scratch):
    path, out = os.path.join(scratch, "model"), os.path.join(scratch, "scored")
    rows = modelling.build_modelling_table(spark, small_dir)
    earlier, new = modelling.rebalanced(rows).filter(yearly.year_of() < "2017"), rows.filter(yearly.year_of() == "2017")
    model = next_year.train_severity_model(earlier, path)
    root = os.path.dirname(os.path.dirname(os.path.abspath(next_year.__file__)))
    subprocess.run([sys.executable, "-c", SCORE, small_dir, path, out], check=True, cwd=os.path.dirname(root), timeout=300)
    expected = model.transform(new).select(*ROW_ID, *AREA_CODES.values(), "prediction").collect()
    assert Counter(map(tuple, spark.read.parquet(out).collect())) == Counter(map(tuple, expected))
    known = {row[0] for row in earlier.select("Local_Authority_Highway").distinct().collect()}
    unseen = [row for row in model.transform(new).select("Local_Authority_Highway", "LAH_num").collect() if row[0] not in known]
    assert all(row.LAH_num == len(known) for row in unseen)
    assert LABEL not in spark.read.parquet(out).columns
