"""Whole accident reports: one nested record per accident, to hand over without multiplying rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.cleaning import once_per_key
from roadlens.schemas import ACCIDENTS, CASUALTIES, KEY, NATURAL_KEYS, TABLES, VEHICLES
from roadlens.sources import read_tables

VEHICLE, CASUALTY = "Vehicle_Reference", "Casualty_Reference"


def case_files(accidents: DataFrame, casualties: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every accident with all its columns, ``vehicles`` and ``unplaced_casualties``.

    Each vehicle holds its own columns and ``casualties``: those that name it. Casualties that
    name a vehicle the report lacks are in ``unplaced_casualties``, so each casualty of an
    accident is in its record once. Lists are ordered by reference and never null. Copies
    count once; children without an accident are left out.

    Children are grouped before they are joined, so no join multiplies rows.
    """
    tables = {name: once_per_key(df, NATURAL_KEYS[name]) for name, df in zip(TABLES, (accidents, casualties, vehicles))}
    # a struct's first field orders its list, so the reference comes first
    casualty = F.struct(CASUALTY, *(c for c in casualties.columns if c not in (KEY, VEHICLE, CASUALTY)))
    carried = tables[CASUALTIES].groupBy(KEY, VEHICLE).agg(F.sort_array(F.collect_list(casualty)).alias("casualties"))
    own = tables[VEHICLES].withColumn("__known", F.lit(True))
    both = own.join(carried, [KEY, VEHICLE], "full")
    held = F.coalesce("casualties", F.array().cast(carried.schema["casualties"].dataType))
    vehicle = F.struct(VEHICLE, *(c for c in vehicles.columns if c not in (KEY, VEHICLE)), held.alias("casualties"))
    reports = both.groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.when(F.col("__known"), vehicle))).alias("vehicles"),
        F.sort_array(F.flatten(F.collect_list(F.when(F.col("__known").isNull(), F.col("casualties"))))).alias("unplaced_casualties"),
    )
    whole = tables[ACCIDENTS].join(reports, KEY, "left")
    empty = {name: F.coalesce(name, F.array().cast(reports.schema[name].dataType)) for name in ("vehicles", "unplaced_casualties")}
    return whole.withColumns(empty)


def _briefly(casualties: Column) -> Column:
    return F.transform(casualties, lambda c: F.struct(*(c[name].alias(name) for name in (CASUALTY, "Casualty_Class", "Casualty_Severity"))))


def accident_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case file of every accident, with its most used columns."""
    tables = read_tables(spark, data_dir, TABLES)
    whole = case_files(*(tables[name] for name in TABLES))
    vehicles = F.transform(
        "vehicles", lambda v: F.struct(v[VEHICLE].alias(VEHICLE), v["Vehicle_Type"].alias("Vehicle_Type"), _briefly(v["casualties"]).alias("casualties"))
    )
    return whole.select(KEY, "Police_Force", "Date", vehicles.alias("vehicles"), _briefly(F.col("unplaced_casualties")).alias("unplaced_casualties"))
