"""Blackspots: sites where several accidents happened close together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import fatal_or_serious
from roadlens.operators.proximity import nearby_groups
from roadlens.schemas import ACCIDENTS, KEY
from roadlens.sources import read_table, stored

EASTING, NORTHING = "Location_Easting_OSGR", "Location_Northing_OSGR"
#: Accidents at most this many metres apart belong to one site.
SITE_METRES = 100


def accident_sites(accidents: DataFrame, metres: int = SITE_METRES) -> tuple[DataFrame, DataFrame]:
    """Sites of accidents at most ``metres`` apart, directly or through a chain of others.

    Returns one row per site (site, accidents, fatal_or_serious, centre_e, centre_n), named
    after its smallest accident key, and the site of every accident that belongs to one
    (site and the accident key). Copies of an accident count once. Accidents without a
    position, or without another one nearby, belong to no site.
    """
    placed = accidents.select(KEY, EASTING, NORTHING, "Accident_Severity").dropna(subset=[EASTING, NORTHING]).distinct()
    grouped = stored(nearby_groups(placed, EASTING, NORTHING, metres), "accident-groups")
    sites = grouped.groupBy("group_id").agg(
        F.min(KEY).alias("site"),
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(fatal_or_serious("Accident_Severity")).alias("fatal_or_serious"),
        F.avg(EASTING).alias("centre_e"),
        F.avg(NORTHING).alias("centre_n"),
    ).filter("accidents > 1")
    members = grouped.select("group_id", KEY).join(sites.select("group_id", "site"), "group_id").select("site", KEY)
    return sites.drop("group_id"), members


def accident_blackspot_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site of at least two accidents, with its size, severity and centre."""
    return accident_sites(read_table(spark, data_dir, ACCIDENTS))[0]
