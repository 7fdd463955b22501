"""A stored modelling table that is kept up to date one year at a time.

Name the table in ``spark.roadlens.yearlyModellingTable`` and all model and profile jobs read it
instead of joining the raw tables again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.cleaning import drop_incomplete
from roadlens.operators.profiling import column_statistics, merged_profile
from roadlens.plans.modelling import POSITION, YEAR, modelling_rows
from roadlens.schemas import ACCIDENTS, FEATURES, KEY, TABLES
from roadlens.sources.parts import read_parts, replace_parts


def year_of(key: str = KEY) -> Column:
    """The year of an accident: the first four characters of its key."""
    return F.substring(key, 1, 4)


def deliver_years(tables: dict[str, DataFrame], table: str, first: bool = False) -> None:
    """Put the years of a delivery into the stored table, in place of what it held for them.

    ``tables`` are the raw accidents, casualties and vehicles of whole years. They are cleaned,
    joined and labelled like any modelling table. ``first`` starts a new table. Delivering a year
    again unchanged changes nothing, and the order in which different years come doesn't matter.
    """
    rows = modelling_rows({name: drop_incomplete(tables[name]) for name in TABLES})
    # a year counts as delivered even if none of its accidents can be joined
    replace_parts(rows.withColumn(YEAR, year_of()), tables[ACCIDENTS].select(year_of()), table, first)


def read_years(spark: SparkSession, table: str, years: list[str] | None = None) -> DataFrame:
    """The stored modelling table, or some years of it, with the columns ``year`` and ``source_position``."""
    return read_parts(spark, table, YEAR, years, POSITION)


def update_feature_profile(rows: DataFrame, years: DataFrame, profile: str, first: bool = False) -> None:
    """Put the statistics of some years' joined rows into the stored profile, in place of the old ones.

    ``rows`` are modelling rows with a ``year`` column, as :func:`read_years` returns them, and
    ``years`` (one column) says which years they stand for. ``first`` starts a new profile.
    """
    replace_parts(column_statistics(rows, FEATURES, YEAR), years, profile, first)


def read_feature_profile(spark: SparkSession, profile: str) -> DataFrame:
    """The stored profile of all features, per year and (as year 'all') over all years."""
    return merged_profile(read_parts(spark, profile, YEAR), YEAR)
