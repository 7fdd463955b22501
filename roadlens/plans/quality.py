"""Data-quality jobs over the raw tables: what the inner join silently loses or inflates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import local_timestamp, parse_dmy_date
from roadlens.operators import quality as q
from roadlens.operators.cleaning import drop_incomplete, split_incomplete
from roadlens.operators.ranking import top_k
from roadlens.schemas import ACCIDENTS, CASUALTIES, CHILD_REFERENCE, KEY, NATURAL_KEYS, TABLES, VEHICLES
from roadlens.session import fresh_path
from roadlens.sources import read_table, read_tables


def _children(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {CASUALTIES: tables[CASUALTIES], VEHICLES: tables[VEHICLES]}


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualty and vehicle rows whose accident key matches no accident exactly."""
    tables = read_tables(spark, data_dir)
    return q.orphan_rows(tables[ACCIDENTS], _children(tables), KEY)


def childless_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents with no casualty rows or no vehicle rows."""
    tables = read_tables(spark, data_dir)
    return q.childless_parents(tables[ACCIDENTS], _children(tables), KEY)


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents whose declared vehicle or casualty numbers differ from the rows received."""
    tables = read_tables(spark, data_dir)
    out = q.count_reconciliation(
        tables[ACCIDENTS],
        KEY,
        {
            "vehicles": ("Number_of_Vehicles", tables[VEHICLES], "Vehicle_Reference"),
            "casualties": ("Number_of_Casualties", tables[CASUALTIES], "Casualty_Reference"),
        },
    )
    return out.select(
        KEY,
        F.col("Number_of_Vehicles").alias("declared_vehicles"),
        "actual_vehicles",
        F.col("Number_of_Casualties").alias("declared_casualties"),
        "actual_casualties",
    )


def near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child keys that miss their accident only by letter case or surrounding blanks."""
    tables = read_tables(spark, data_dir)
    return q.near_miss_keys(tables[ACCIDENTS], _children(tables), KEY)


def repeated_rows_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repeated rows per table; writes each table with one copy of every distinct row.

    Each table becomes a folder of its name in ``out_dir``, which must not hold one yet.

    The raw table is read once: its distinct rows, with how often each was delivered,
    are written to a staging table. The de-duplicated table (the source columns only) and
    the summary are both derived from that staging table, which is never larger than the
    source.
    """
    out_dir = out_dir or fresh_path(spark, "distinct")
    parts = []
    for name, df in read_tables(spark, data_dir).items():
        staging = fresh_path(spark, f"distinct_copies_{name}")
        q.distinct_rows_with_copies(df).write.parquet(staging)
        distinct = spark.read.parquet(staging)
        distinct.drop("copies").write.parquet(f"{out_dir}/{name}")
        parts.append(q.repeated_rows_summary(distinct, name, NATURAL_KEYS[name]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def malformed_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident rows whose small-area code is not a plain nine-character code."""
    return q.malformed_codes(read_table(spark, data_dir, ACCIDENTS), KEY, "LSOA_of_Accident_Location")


def pileup_fanout_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 accidents that put the most rows into the casualty-by-vehicle join.

    The fan-out is computed from per-key counts of each cleaned table, never by
    materialising the join itself.
    """
    counts = None
    for name, alias in ((ACCIDENTS, "accident_rows"), (CASUALTIES, "casualty_rows"), (VEHICLES, "vehicle_rows")):
        per_key = drop_incomplete(read_table(spark, data_dir, name)).groupBy(KEY).agg(F.count(F.lit(1)).alias(alias))
        counts = per_key if counts is None else counts.join(per_key, KEY)
    counts = counts.withColumn("joined_rows", F.col("accident_rows") * F.col("casualty_rows") * F.col("vehicle_rows"))
    ranked = top_k(counts, 20, [F.col("joined_rows").desc(), F.col(KEY)])
    return ranked.select("rank", KEY, "accident_rows", "casualty_rows", "vehicle_rows", "joined_rows")


def late_report_detection(spark: SparkSession, data_dir: str, threshold_days: int = 30) -> DataFrame:
    """Accident reports dated more than ``threshold_days`` before a report delivered earlier.

    Rows are in delivery order inside the file; a report whose date lies well before the
    latest date already delivered arrived late. Output: file, position, key, its date,
    the latest earlier-delivered date and how many days behind it is.
    """
    return q.late_reports(read_table(spark, data_dir, ACCIDENTS), KEY, "Date", threshold_days)


def parse_accident_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accident's Date and Time text as a date and a local timestamp (null if unreadable)."""
    acc = read_table(spark, data_dir, ACCIDENTS)
    return acc.select(
        KEY,
        parse_dmy_date("Date").alias("accident_date"),
        local_timestamp("Date", "Time").alias("accident_time"),
    )


def quarantine_incomplete_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows that cleaning drops, with the names of their empty columns.

    Writes the quarantined rows whole to ``out_dir``/quarantine and the complete rows to
    ``out_dir``/cleaned, one folder per table; returns the quarantine summary of all three.
    """
    out_dir = out_dir or fresh_path(spark, "quarantine")
    parts = []
    for name, df in read_tables(spark, data_dir, TABLES).items():
        complete, incomplete = split_incomplete(df)
        complete.write.parquet(f"{out_dir}/cleaned/{name}")
        qpath = f"{out_dir}/quarantine/{name}"
        incomplete.write.parquet(qpath)
        ref = CHILD_REFERENCE[name]
        written = spark.read.parquet(qpath)
        parts.append(
            written.select(
                F.lit(name).alias("table_name"),
                KEY,
                (F.col(ref) if ref else F.lit(None)).cast("int").alias("child_reference"),
                "null_columns",
                "null_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
