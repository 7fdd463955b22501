"""CSV input with and without a schema, and streaming jobs over files the tests write."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from roadlens.operators.cleaning import drop_incomplete
from roadlens.plans.modelling import modelling_rows
from roadlens.schemas import ACCIDENTS, SCHEMAS
from roadlens.sources import read_csv, read_tables
from roadlens.sources.parts import add_batch, read_batches
from roadlens.streaming import jobs

HEADER = ",".join(f.name for f in SCHEMAS[ACCIDENTS].fields)


def _accident_line(key, date, severity=3, force=1, speed=30):
    # Made-up accident rows for the test; every field is filled unless stated.
    values = {f.name: "1" for f in SCHEMAS[ACCIDENTS].fields}
    values.update({
        "Accident_Index": key, "Date": date, "Time": "10:30", "Accident_Severity": str(severity),
        "Police_Force": str(force), "Speed_limit": str(speed), "Longitude": "-0.5", "Latitude": "51.5",
        "Local_Authority_Highway": "LH00001", "LSOA_of_Accident_Location": "Q00000001",
    })
    return ",".join(values[f.name] for f in SCHEMAS[ACCIDENTS].fields)


def _write(path, lines):
    with open(path, "w") as fh:
        fh.write(HEADER + "\n" + "\n".join(lines) + "\n")


def test_explicit_schema_keeps_numeric_looking_keys(spark, scratch):
    path = os.path.join(scratch, "acc.csv")
    _write(path, [_accident_line("2005E10001", "01/01/2015"), _accident_line(" 2005e10002 ", "02/01/2015")])
    typed = read_csv(spark, path, SCHEMAS[ACCIDENTS])
    assert sorted(r[0] for r in typed.select("Accident_Index").collect()) == [" 2005e10002 ", "2005E10001"]
    guessed = read_csv(spark, path)
    assert dict(guessed.dtypes)["Longitude"] == "double"


def _land(src_dir, landing, names):
    os.makedirs(landing, exist_ok=True)
    for i, name in enumerate(names):
        target = os.path.join(landing, name)
        shutil.copyfile(os.path.join(src_dir, name), target)
        os.utime(target, (1_700_000_000 + len(os.listdir(landing)) + i,) * 2)


def test_ingest_deduplicates_across_files_and_restarts(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _write(os.path.join(src, "a.csv"), [_accident_line("K1", "01/01/2015"), _accident_line("K2", "02/01/2015")])
    # K1 arrives again in a later file; K3 has an empty field and is dropped.
    incomplete = _accident_line("K3", "03/02/2015").replace("LH00001", "")
    _write(os.path.join(src, "b.csv"), [_accident_line("K1", "01/01/2015"), incomplete, _accident_line("K4", "04/02/2015")])
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    _land(src, landing, ["a.csv"])
    jobs.ingest_accident_stream(spark, landing, table, ckpt)
    _land(src, landing, ["b.csv"])
    jobs.ingest_accident_stream(spark, landing, table, ckpt)
    jobs.ingest_accident_stream(spark, landing, table, ckpt)
    keys = sorted(r[0] for r in spark.read.parquet(table).select("Accident_Index").collect())
    assert keys == ["K1", "K2", "K4"]


def test_label_counts_continue_after_restart(spark, scratch):
    schema = "Accident_Index string, Casualty_Severity int"
    src = os.path.join(scratch, "src")
    spark.createDataFrame([("A", 3), ("B", 1), ("C", None)], schema).coalesce(1).write.parquet(os.path.join(src, "1"))
    spark.createDataFrame([("D", 3), ("D", 3), ("E", 2)], schema).coalesce(1).write.parquet(os.path.join(src, "2"))
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    st = StructType([StructField("Accident_Index", StringType()), StructField("Casualty_Severity", IntegerType())])
    for i, part in enumerate(("1", "2")):
        (f,) = [x for x in os.listdir(os.path.join(src, part)) if x.endswith(".parquet")]
        shutil.copyfile(os.path.join(src, part, f), os.path.join(landing, f"{i}.parquet"))
        jobs.label_count_stream(spark, landing, st, table, ckpt)
    got = {r["label"]: r["row_count"] for r in jobs.label_counts(spark, table).collect()}
    assert got == {0: 3, 1: 2, None: 1}


def test_enrichment_drops_orphans(spark, scratch):
    schema = "Accident_Index string, Casualty_Reference int, Casualty_Severity int"
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame([("A", 1, 3), ("A", 1, 3), ("Z", 1, 2)], schema).coalesce(1).write.parquet(landing)
    acc = spark.createDataFrame(
        [("A", 5, 2, 30), ("A", 5, 2, 30)], "Accident_Index string, Police_Force int, Accident_Severity int, Speed_limit int"
    )
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    st = StructType([StructField("Accident_Index", StringType()), StructField("Casualty_Reference", IntegerType()),
                     StructField("Casualty_Severity", IntegerType())])
    jobs.enrich_casualty_stream(spark, landing, st, acc, table, ckpt)
    out = spark.read.parquet(table)
    assert out.count() == 2 and out.filter(F.col("Police_Force") == 5).count() == 2


def test_monthly_counts_close_months_and_drop_late_reports(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _write(os.path.join(src, "1.csv"), [_accident_line(f"J{i}", "10/01/2015") for i in range(3)])
    _write(os.path.join(src, "2.csv"), [_accident_line(k, d) for k, d in [("F0", "10/02/2015"), ("F1", "10/02/2015"), ("F1", "10/02/2015"), ("J0", "10/01/2015")]])
    _write(os.path.join(src, "3.csv"), [_accident_line("M0", "20/04/2015")])
    # A January report arriving after January was closed.
    _write(os.path.join(src, "4.csv"), [_accident_line("LATE", "15/01/2015"), _accident_line("M1", "25/05/2015")])
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    for name in ("1.csv", "2.csv", "3.csv", "4.csv"):
        _land(src, landing, [name])
    jobs.monthly_count_stream(spark, landing, table, ckpt, lateness_days=31)
    got = {r["month"]: r["accidents"] for r in jobs.monthly_counts(spark, table).collect()}
    assert got == {"2015-01": 3, "2015-02": 2}


def test_child_ingest_keeps_one_row_per_natural_key(spark, scratch):
    from roadlens.schemas import CASUALTIES

    cols = [f.name for f in SCHEMAS[CASUALTIES].fields]
    src = os.path.join(scratch, "src")
    os.makedirs(src)

    def line(key, ref):
        # Made-up casualty rows for the test; every field filled.
        values = {c: "1" for c in cols}
        values.update({"Accident_Index": key, "Casualty_Reference": str(ref)})
        return ",".join(values[c] for c in cols)

    with open(os.path.join(src, "a.csv"), "w") as fh:
        fh.write(",".join(cols) + "\n" + "\n".join([line("K1", 1), line("K1", 2), line("K1", 1)]) + "\n")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    jobs.ingest_stream(spark, CASUALTIES, src, table, ckpt)
    assert spark.read.parquet(table).count() == 2


def test_streamed_join_needs_no_memory_but_its_tables(spark, small_dir, scratch):
    tables = read_tables(spark, small_dir)
    feeds = {name: f"{scratch}/{name}" for name in tables}
    for part in range(3):  # a restart after each part; most rows come apart from their counterparts
        for name, df in tables.items():
            df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == part).write.mode("append").parquet(feeds[name])
        jobs.modelling_row_stream(spark, feeds, f"{scratch}/joined", f"{scratch}/progress")
    rows = jobs.streamed_modelling_rows(spark, f"{scratch}/joined")
    expected = modelling_rows({name: drop_incomplete(df) for name, df in tables.items()}).select(*rows.columns)
    assert rows.count() == expected.count() > 0
    assert rows.exceptAll(expected).isEmpty()
    assert not os.path.exists(f"{scratch}/progress/state")


def test_a_batch_that_is_tried_again_counts_once(spark, scratch):
    for number in (0, 0, 1):
        add_batch(spark.range(3), f"{scratch}/table", number)
    assert sorted(map(tuple, read_batches(spark, f"{scratch}/table").collect())) == [(k, number) for k in range(3) for number in (0, 1)]
