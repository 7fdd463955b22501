"""The whole job on exported tables, the yearly table, encoded tables and the choice of tree settings."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadlens.plans import categories, learning, modelling, quality, tuning, workflow, yearly
from roadlens.schemas import KEY, LABEL, ROW_ID, TABLES
from roadlens.sources import read_tables, write_csv


@pytest.fixture(scope="module")
def parts(spark, small_dir):
    return modelling.split(modelling.rebalanced(modelling.build_modelling_table(spark, small_dir))).persist()


def test_whole_job_returns_everything(spark, small_dir, scratch, parts):
    folders = {name: os.path.join(scratch, name) for name in TABLES}
    for name, table in read_tables(spark, small_dir, TABLES).items():
        write_csv(table, folders[name])
    result = workflow.run_severity_workflow(spark, *folders.values(), os.path.join(scratch, "report"))
    report = result.report.orderBy("row_number").collect()
    assert [(row.row_number, row.ModelName) for row in report] == [(0, "DecisionTree"), (1, "RandomForest"), (2, "LinearSVM")]
    assert all(0 <= row[name] <= 1 for row in report for name in ("recall", "accuracy", "f_one_score", "precision"))
    sizes = dict(parts.groupBy("part").count().collect())
    assert (result.train.count(), result.test.count()) == (sizes["train"], sizes["test"])
    assert {*categories.CATEGORY_INDEXES, *categories.CATEGORY_INDEXES.values()} <= set(result.train.columns)
    assert not set(categories.CATEGORY_INDEXES) & set(categories.without_text(result.test).columns)
    assert {row.index_name for row in result.dictionary.select("index_name").distinct().collect()} == set(categories.CATEGORY_INDEXES.values())
    assert result.longitude_profile.first()["count"] == sizes["train"]
    assert sum(row.row_count for row in result.label_counts.collect()) == sum(sizes.values())
    assert result.cluster_centres.select("cluster").distinct().count() == 2
    assert result.training_clusters.count() == sizes["train"]
    assert set(result.models) == {"DecisionTree", "RandomForest", "LinearSVM", "KMeans"}


def test_whole_job_reads_text_and_scores_rows_once(spark, small_dir, scratch, monkeypatch):
    folders = {name: os.path.join(scratch, name) for name in TABLES}
    for name, table in read_tables(spark, small_dir, TABLES).items():
        write_csv(table, folders[name])
    plans = []
    read = lambda *tables: plans.extend(df._jdf.queryExecution().optimizedPlan().toString() for df in tables)
    rows, number = workflow.modelling_rows, workflow.write_report_csv
    monkeypatch.setattr(workflow, "modelling_rows", lambda tables: read(*tables.values()) or rows(tables))
    monkeypatch.setattr(workflow, "write_report_csv", lambda report, *a: read(report) or number(report, *a))
    workflow.run_severity_workflow(spark, *folders.values(), os.path.join(scratch, "report"))
    # what is joined, and what is numbered, is a stored table
    assert len(plans) == len(TABLES) + 1 and all(plan.startswith("Relation") and plan.strip().endswith("parquet") for plan in plans)


def test_category_numbers_equal_brute_force(spark, small_dir, parts):
    rows = parts.select(*ROW_ID, "part", *modelling_columns()).collect()
    expected = Counter()
    numbers = {}
    for column in modelling_columns():
        counts = Counter(row[column] for row in rows if row.part == "train")
        numbers[column] = {value: float(k) for k, value in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))}
    for row in rows:
        expected[(*(row[c] for c in ROW_ID), row.part, *(numbers[c].get(row[c], float(len(numbers[c]))) for c in modelling_columns()))] += 1
    assert Counter(map(tuple, categories.encoded_train_test_tables(spark, small_dir).collect())) == expected


def modelling_columns():
    return list(categories.CATEGORY_INDEXES)


def _rows(table):
    return Counter(map(tuple, table.select(yearly.YEAR, *ROW_ID, LABEL).collect()))


def test_yearly_table_replaces_only_the_delivered_year(spark, small_dir, scratch):
    raw = read_tables(spark, small_dir, TABLES)
    cut = lambda *years: {name: df.filter(yearly.year_of().isin(*years)) for name, df in raw.items()}
    whole = modelling.build_modelling_table(spark, small_dir).withColumn(yearly.YEAR, yearly.year_of())
    stored, other = os.path.join(scratch, "stored"), os.path.join(scratch, "other")
    yearly.deliver_years(cut("2016", "2017"), stored, first=True)
    assert _rows(yearly.read_years(spark, stored)) == _rows(whole.filter("year != '2015'"))
    yearly.deliver_years(cut("2015"), stored)
    yearly.deliver_years(cut("2016"), stored)
    assert _rows(yearly.read_years(spark, stored)) == _rows(whole)
    assert _rows(yearly.read_years(spark, stored, ["2017"])) == _rows(whole.filter("year = '2017'"))
    assert yearly.read_years(spark, stored, ["1999"]).count() == 0
    for number, year in enumerate(("2017", "2015", "2016")):
        yearly.deliver_years(cut(year), other, first=not number)
    assert _rows(yearly.read_years(spark, other)) == _rows(whole)
    corrected = {name: df.filter(F.col(KEY) == raw["accidents"].first()[KEY]) for name, df in cut("2015").items()}
    yearly.deliver_years(corrected, other)
    assert yearly.read_years(spark, other, ["2015"]).select(KEY).distinct().count() <= 1
    assert _rows(yearly.read_years(spark, other, ["2016", "2017"])) == _rows(whole.filter("year != '2015'"))


def test_later_jobs_read_the_yearly_table(spark, small_dir, scratch):
    stored = os.path.join(scratch, "stored")
    expected = Counter(map(tuple, modelling.keyed_train_test_split(spark, small_dir).collect()))
    yearly.deliver_years(read_tables(spark, small_dir, TABLES), stored, first=True)
    spark.conf.set(modelling.YEARLY_TABLE, stored)
    try:
        assert Counter(map(tuple, modelling.keyed_train_test_split(spark, "no such folder").collect())) == expected
        assert modelling.uniform_sample(spark, "no such folder").count() > 0
    finally:
        spark.conf.unset(modelling.YEARLY_TABLE)


def test_tree_settings_are_judged_on_other_accidents(spark, small_dir):
    train = learning.assembled_parts(spark, small_dir)[0]
    labels = dict(train.groupBy(LABEL).count().collect())
    report, model = tuning.choose_tree_settings(train)
    rows = report.collect()
    assert {(r.impurity, r.max_depth) for r in rows} == {(i, d) for i in ("entropy", "gini") for d in (3, 5, 8, 10)}
    assert all((r.tp + r.fn, r.tn + r.fp) == (labels[1], labels[0]) for r in rows)
    (chosen,) = (r for r in rows if r.chosen)
    assert chosen.f_one_score == max(r.f_one_score for r in rows)
    assert (model.getImpurity(), model.getMaxDepth()) == (chosen.impurity, chosen.max_depth)
    report, model = tuning.choose_tree_settings(train.limit(0))
    assert model is None and {(r.tp, r.f_one_score) for r in report.collect()} == {(0, None)}


def test_cleaned_tables_go_to_the_folder_that_the_caller_names(spark, odd_dir, scratch):
    counts = {row.table_name: row for row in modelling.drop_incomplete_rows(spark, odd_dir, f"{scratch}/a").collect()}
    quality.quarantine_incomplete_rows(spark, odd_dir, f"{scratch}/b")
    quality.repeated_rows_report(spark, odd_dir, f"{scratch}/c")
    for name, row in counts.items():
        kept = [spark.read.parquet(f"{scratch}/{folder}/{name}").count() for folder in ("a", "b/cleaned", "b/quarantine")]
        assert kept == [row.rows_kept, row.rows_kept, row.rows_dropped]
        raw = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        assert spark.read.parquet(f"{scratch}/c/{name}").count() == raw.distinct().count()
