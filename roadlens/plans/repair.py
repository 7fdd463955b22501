"""From a raw delivery to usable tables: repaired keys, no copies, doubtful rows set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import normalize_key
from roadlens.operators.cleaning import once_per_key
from roadlens.schemas import ACCIDENTS, CASUALTIES, KEY, NATURAL_KEYS, TABLES, VEHICLES
from roadlens.session import fresh_path
from roadlens.sources import read_tables


def repaired_children(children: DataFrame, accidents: DataFrame, reference: str) -> DataFrame:
    """Child rows under their accident's key, each once, with ``status`` and ``copies``.

    A row belongs to the accident whose key is exactly equal, else to the one whose key is equal
    without surrounding white space and in upper case (the smallest if several). Rows that are
    then equal in all columns become one; ``copies`` says how many raw rows it stands for.
    ``status`` is 'orphan' without an accident, 'conflict' where different rows share key and
    ``reference``, else 'clean'.
    """
    spellings = accidents.select(KEY).distinct().groupBy(normalize_key(KEY).alias("__plain")).agg(F.sort_array(F.collect_list(KEY)).alias("__keys"))
    found = children.withColumn("__plain", normalize_key(KEY)).join(spellings, "__plain", "left")
    own = F.when(F.array_contains("__keys", F.col(KEY)), F.col(KEY)).otherwise(F.col("__keys")[0])
    placed = found.withColumn("__orphan", F.col("__keys").isNull()).withColumn(KEY, F.coalesce(own, KEY)).drop("__plain", "__keys")
    once = placed.groupBy(*placed.columns).agg(F.count(F.lit(1)).alias("copies"))
    rivals = F.count(F.lit(1)).over(Window.partitionBy("__orphan", KEY, reference))
    status = F.when(F.col("__orphan"), "orphan").when(rivals > 1, "conflict").otherwise("clean")
    return once.withColumn("status", status).drop("__orphan")


def repair_delivery(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write a repaired delivery below the new folder ``folder``.

    ``accidents``, ``casualties`` and ``vehicles`` hold the usable rows with their original
    columns: accidents once per key, children without conflicts or orphans. Those are kept
    whole, with status and copies, in ``quarantine/casualties`` and ``quarantine/vehicles``.
    Returns the children of both tables with status and copies. Repairing the written tables
    again changes nothing.
    """
    spark = tables[ACCIDENTS].sparkSession
    once_per_key(tables[ACCIDENTS], [KEY]).write.parquet(f"{folder}/{ACCIDENTS}")
    judged = {}
    for name in (CASUALTIES, VEHICLES):
        # written once, by status, so that the clean rows can be read without the others
        repaired_children(tables[name], tables[ACCIDENTS], NATURAL_KEYS[name][1]).write.partitionBy("status").parquet(f"{folder}/judged/{name}")
        judged[name] = spark.read.parquet(f"{folder}/judged/{name}")
        clean = F.col("status") == "clean"
        judged[name].filter(clean).select(tables[name].columns).write.parquet(f"{folder}/{name}")
        judged[name].filter(~clean).write.parquet(f"{folder}/quarantine/{name}")
    return judged


def repair_delivered_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Repair the three tables into ``folder`` and list every remaining child row with its status."""
    judged = repair_delivery(read_tables(spark, data_dir, TABLES), folder or fresh_path(spark, "repaired"))
    listed = [
        rows.select(F.lit(name).alias("table_name"), KEY, F.col(NATURAL_KEYS[name][1]).alias("child_reference"), "status", "copies")
        for name, rows in judged.items()
    ]
    return reduce(DataFrame.unionByName, listed)
