"""Parquet tables in a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.schemas import TABLES
from roadlens.session import fresh_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, names=TABLES) -> dict[str, DataFrame]:
    """Several tables of a data folder by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    Every executor sees the files, so a lost executor costs only the tasks it was running.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
