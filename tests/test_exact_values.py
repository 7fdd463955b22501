"""Values that must survive unchanged, and results that must not depend on how a job runs."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from roadlens.functions import parse_dmy_date, parse_hhmm_hour
from roadlens.operators import models
from roadlens.operators.quality import late_reports, malformed_codes
from roadlens.plans import modelling
from roadlens.sources import read_csv, write_csv

#: Made up: texts that are easily confused or cut in a CSV file.
TEXTS = ["plain", "", None, " blanks ", "line\nbreak", 'a "quoted" word', "comma, and \\ backslash", '"', "NULL"]


def test_csv_keeps_every_value(spark, scratch):
    rows = [(k, text, None if k % 2 else k / 3) for k, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "k int, text string, value double")
    path = os.path.join(scratch, "table")
    write_csv(table, path)
    assert sorted(map(tuple, read_csv(spark, path, table.schema, line_breaks=True).collect())) == rows


def test_csv_reads_an_unnamed_first_column(spark, scratch):
    path = os.path.join(scratch, "report.csv")
    with open(path, "w") as file:
        file.write(",name,share\n0,x,0.5\n1,y,1.25\n")
    table = read_csv(spark, path)
    assert table.dtypes == [("_c0", "int"), ("name", "string"), ("share", "double")]
    assert sorted(map(tuple, table.collect())) == [(0, "x", 0.5), (1, "y", 1.25)]


@pytest.mark.parametrize("text", ["b,a\nx,1\n", "a,b\none,x\n"])
def test_csv_reports_swapped_columns_and_unreadable_numbers(spark, scratch, text):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as file:
        file.write(text)
    with pytest.raises(Exception, match="(?i)header|malformed"):
        read_csv(spark, path, spark.createDataFrame([], "a int, b string").schema).collect()


def test_a_final_line_break_is_not_overlooked(spark):
    rows = spark.createDataFrame([("k", "Q01234567\n", "10:30\n", "01/02/2015\n")], "k string, code string, time string, day string")
    assert malformed_codes(rows, "k", "code").count() == 1
    assert tuple(rows.select(parse_hhmm_hour("time"), parse_dmy_date("day")).first()) == (None, None)


def test_late_reports_in_folders_with_equal_file_names(spark, scratch):
    for folder in ("one", "two"):
        rows = [("a", "01/06/2015"), ("b", "01/01/2015")]
        table = spark.createDataFrame(rows, "k string, day string").coalesce(1)
        table.write.parquet(os.path.join(scratch, folder))
    for folder in ("one", "two"):
        directory = os.path.join(scratch, folder)
        part = next(name for name in os.listdir(directory) if name.endswith(".parquet"))
        os.rename(os.path.join(directory, part), os.path.join(directory, "part.parquet"))
    found = late_reports(spark.read.parquet(os.path.join(scratch, "one"), os.path.join(scratch, "two")), "k", "day")
    assert [row.k for row in found.collect()] == ["b", "b"]


def test_clustering_cost_belongs_to_the_final_centres(spark):
    points = [(float(x),) for x in (0, 1, 2, 3, 10, 11, 12, 30)]
    train = spark.createDataFrame(points, "x double").select("x", array_to_vector(F.array("x")).alias("features"))
    model = models.fit_kmeans(train, k=2, max_iter=1)  # stops before it has settled
    centres = [float(c[0]) for c in model.clusterCenters()]
    assert models.clustering_cost(model, train) == pytest.approx(sum(min((x - c) ** 2 for c in centres) for (x,) in points))


def test_random_draws_do_not_depend_on_the_join(spark, small_dir, monkeypatch):
    draws = [modelling.rebalance_sample, modelling.uniform_sample, modelling.train_test_split]
    rows = modelling.modelling_rows
    plain = [sorted(map(tuple, draw(spark, small_dir).collect())) for draw in draws]
    monkeypatch.setattr(modelling, "modelling_rows", lambda tables: rows(tables, hot_rows=50))
    assert [sorted(map(tuple, draw(spark, small_dir).collect())) for draw in draws] == plain


def test_later_jobs_read_the_stored_modelling_table(spark, small_dir, scratch):
    path = os.path.join(scratch, "modelling")
    modelling.modelling_table(spark, small_dir, path)
    expected = sorted(map(tuple, modelling.train_test_split(spark, small_dir).collect()))
    spark.conf.set(modelling.STORED_TABLE, path)
    try:
        assert sorted(map(tuple, modelling.train_test_split(spark, "no such folder").collect())) == expected
    finally:
        spark.conf.unset(modelling.STORED_TABLE)
