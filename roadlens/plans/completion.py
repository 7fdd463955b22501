"""A modelling table that fills missing features, so that incomplete reports aren't lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import is_null_or_nan
from roadlens.operators.cleaning import once_where_copied
from roadlens.operators.profiling import lower_medians
from roadlens.plans.modelling import modelling_rows, placed_tables
from roadlens.schemas import ACCIDENTS, CASUALTIES, FEATURES, LABEL, NATURAL_KEYS, ROW_ID, SEVERITY, TABLES
from roadlens.session import fresh_path
from roadlens.sources import stored

#: Positions are filled with the police force's median. The numbers are the widths of the steps
#: in which medians are searched: about a kilometre.
POSITION_STEPS = {"Location_Easting_OSGR": 1000, "Location_Northing_OSGR": 1000, "Longitude": 0.01, "Latitude": 0.01}
FORCE = "Police_Force"
#: The tables' own code for a missing value.
MISSING = -1


def with_positions(accidents: DataFrame) -> DataFrame:
    """Fill missing positions with the median of the accident's force, else with that of all accidents."""
    placed = stored(accidents.select(FORCE, *POSITION_STEPS), "positions")
    medians = stored(lower_medians(placed, FORCE, POSITION_STEPS), "medians")
    overall = medians.filter(F.col(FORCE).isNull()).first()
    by_force = medians.dropna(subset=[FORCE]).select(F.col(FORCE).alias("__force"), *(F.col(c).alias(f"__{c}") for c in POSITION_STEPS))
    types = dict(accidents.dtypes)
    filled = {
        c: F.coalesce(F.nanvl(F.col(c), F.lit(None)) if types[c] == "double" else F.col(c), f"__{c}", F.lit(overall[c] if overall else None)).cast(types[c])
        for c in POSITION_STEPS
    }
    return accidents.join(by_force, F.col(FORCE) == F.col("__force"), "left").withColumns(filled).select(*accidents.columns)


def completed_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The modelling table of raw tables, with missing features filled and their number in ``filled``.

    Missing positions get their force's median and other missing features -1. Only casualties
    without a severity are left out, since they have no label. Copies count once.
    """
    once = {name: once_where_copied(df, NATURAL_KEYS[name]) for name, df in tables.items()}
    once[CASUALTIES] = once[CASUALTIES].dropna(subset=[SEVERITY])
    for name, df in once.items():
        own = [f for f in df.schema.fields if f.name in FEATURES]
        once[name] = df.withColumn("filled", sum((is_null_or_nan(f.name, f.dataType).cast("int") for f in own), F.lit(0)))
    once[ACCIDENTS] = with_positions(once[ACCIDENTS])
    once = {name: df.fillna(MISSING, [c for c in df.columns if c in FEATURES]) for name, df in once.items()}
    counts = [f"filled_{name}" for name in TABLES]
    return modelling_rows(once).withColumn("filled", sum(map(F.col, counts), F.lit(0))).drop(*counts)


def completed_modelling_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the completed table to a new folder for later jobs and return its keys and some features.

    Jobs read it in place of the plain table if ``spark.roadlens.modellingTable`` names the folder.
    """
    path = path or fresh_path(spark, "completed_modelling_table")
    completed_rows(placed_tables(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select(*ROW_ID, LABEL, "filled", "Location_Easting_OSGR", "Longitude", "Speed_limit", "Age_of_Driver")
