"""What happened near an accident's site in the year before it, as features without hindsight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import fatal_or_serious, parse_dmy_date
from roadlens.plans.sites import EASTING, NORTHING
from roadlens.schemas import ACCIDENTS, KEY
from roadlens.sources import read_table, stored

#: An accident's history lies within this distance and this many days before it.
HISTORY_METRES = 500
HISTORY_DAYS = 365


def site_history(accidents: DataFrame, metres: int = HISTORY_METRES, days: int = HISTORY_DAYS) -> DataFrame:
    """Accidents at most ``metres`` away and 1 to ``days`` days earlier, for every accident.

    Returns the accident key, earlier_accidents, earlier_fatal_or_serious and days_since_last
    (null without history). Copies count once; accidents without a position or a readable date
    are left out and belong to no history.

    Accidents are first counted per place and day, so a busy place is one row a day however
    many accidents it has. Places meet in square cells twice as wide as the distance, for some
    years at a time: each day of a place looks in one cell only, and is itself remembered in the
    four cells and the one or two periods that it can matter to. So what is sent between tasks
    grows with the accidents, not with the pairs of neighbours, which are summed up where they meet.
    """
    dated = accidents.select(
        KEY, F.col(EASTING).cast("long").alias("x"), F.col(NORTHING).cast("long").alias("y"),
        F.unix_date(parse_dmy_date("Date")).alias("day"), F.coalesce(fatal_or_serious("Accident_Severity"), F.lit(False)).alias("severe"),
    ).dropna(subset=["x", "y", "day"]).distinct()
    daily = stored(dated.groupBy("x", "y", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if("severe").alias("severe")), "daily-places")

    side, period = F.lit(2 * metres), F.lit(3 * days)
    column, row = F.floor((F.col("x") - metres) / side), F.floor((F.col("y") - metres) / side)
    cells = F.array(*(F.struct((column + dx).alias("cx"), (row + dy).alias("cy")) for dx in (0, 1) for dy in (0, 1)))
    periods = F.sequence(F.floor((F.col("day") + 1) / period), F.floor((F.col("day") + days) / period))
    earlier = daily.withColumn("period", F.explode(periods)).select(
        F.inline(cells), "period", F.col("x").alias("ex"), F.col("y").alias("ey"), F.col("day").alias("earlier"), "n", "severe",
    )
    own = daily.select(
        F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy"), F.floor(F.col("day") / period).alias("period"), "x", "y", "day",
    )
    across, up, gap = F.col("x") - F.col("ex"), F.col("y") - F.col("ey"), F.col("day") - F.col("earlier")
    near = own.join(earlier, ["cx", "cy", "period"]).filter(gap.between(1, days) & (across * across + up * up <= metres * metres))
    history = near.groupBy("x", "y", "day").agg(
        F.sum("n").alias("earlier_accidents"), F.sum("severe").alias("earlier_fatal_or_serious"), F.min(gap).alias("days_since_last"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("earlier_accidents", "earlier_fatal_or_serious")]
    return dated.join(history, ["x", "y", "day"], "left").select(KEY, *counts, "days_since_last")


def site_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of every accident with a position and a date."""
    return site_history(read_table(spark, data_dir, ACCIDENTS))
