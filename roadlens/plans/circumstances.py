"""Circumstances of road, light and weather under which accidents are more often fatal or serious."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import fatal_or_serious, ratio
from roadlens.operators.patterns import rising_patterns
from roadlens.schemas import ACCIDENTS, KEY
from roadlens.sources import read_table

CIRCUMSTANCES = [
    "First_Road_Class", "Road_Type", "Speed_limit", "Junction_Detail",
    "Light_Conditions", "Weather_Conditions", "Road_Surface_Conditions", "Urban_or_Rural_Area",
]
#: A pattern must cover this share of all accidents, in per cent.
MIN_PERCENT = 1


def severe_patterns(accidents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Each combination of circumstances that is more dangerous than any part of it.

    Copies of an accident count once; null and -1 are no circumstance. Returns pattern
    (``column=value`` texts joined by commas), size, accidents, fatal_or_serious, rate and lift,
    the rate over that of all accidents.
    """
    once = accidents.select(KEY, "Accident_Severity", *(F.nullif(F.col(c), F.lit(-1)).alias(c) for c in CIRCUMSTANCES)).distinct()
    found = rising_patterns(once, CIRCUMSTANCES, fatal_or_serious("Accident_Severity"), min_percent)
    texts = [F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in CIRCUMSTANCES]
    rate = ratio("hits", "covered")
    return found.select(
        F.concat_ws(",", *texts).alias("pattern"), "size", F.col("covered").alias("accidents"), F.col("hits").alias("fatal_or_serious"),
        rate.alias("rate"), ratio(rate, ratio("all_hits", "all_covered")).alias("lift"),
    )


def severe_circumstance_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dangerous combinations of circumstances among all accidents."""
    return severe_patterns(read_table(spark, data_dir, ACCIDENTS))
