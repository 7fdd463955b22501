"""Tables whose parts (years, for example) are replaced as a whole by later deliveries.

Parquet folders can't be changed in place without readers seeing half a change. Here every
delivery gets a folder of its own and is then entered in a small list; for each part the latest
entry counts. A delivery that fails halfway changes nothing, and no earlier file is touched.
Superseded folders can be removed by whoever owns the storage.

    <table>/rows/delivery=<id>/    the delivered rows
    <table>/deliveries/            one row per delivery and part: part, delivery, number
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DELIVERIES = "part string, delivery string, number long"
#: Column with the number of the stream's batch that brought a row.
BATCH = "batch"


def _deliveries(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(DELIVERIES).parquet(f"{table}/deliveries")


def replace_parts(rows: DataFrame, parts: DataFrame, table: str, first: bool = False) -> None:
    """Let ``rows`` stand for ``parts`` (one column of text) from now on; ``first`` starts a new table.

    A part without rows becomes empty. Deliveries of one table must follow each other, not overlap.
    """
    number = 0 if first else 1 + _deliveries(rows.sparkSession, table).agg(F.max("number")).first()[0]
    delivery = f"{number}-{uuid.uuid4().hex}"
    rows.write.parquet(f"{table}/rows/delivery={delivery}")
    entries = parts.toDF("part").distinct().select("part", F.lit(delivery).alias("delivery"), F.lit(number).cast("long").alias("number"))
    entries.coalesce(1).write.mode("append" if number else "errorifexists").parquet(f"{table}/deliveries")


def read_parts(spark: SparkSession, table: str, part_column: str, parts: list[str] | None = None, position: str | None = None) -> DataFrame:
    """The current rows of all parts, or of the wanted ones; only files of their deliveries are read.

    ``position`` names a column to add with a hash of each row's place in the stored files.
    """
    latest = _deliveries(spark, table).groupBy("part").agg(F.max_by("delivery", "number").alias("delivery")).collect()
    current: dict[str, list[str]] = {}
    for part, delivery in latest:
        current.setdefault(delivery, []).extend([part] if parts is None or part in parts else [])
    paths = [delivery for delivery, own in current.items() if own] or list(current)[:1]
    rows = spark.read.option("basePath", f"{table}/rows").parquet(*(f"{table}/rows/delivery={delivery}" for delivery in paths))
    if position:
        rows = rows.withColumn(position, F.xxhash64("_metadata.file_name", "_metadata.row_index"))
    wanted = F.lit(False)
    for delivery in paths:
        wanted |= (F.col("delivery") == delivery) & F.col(part_column).isin(current[delivery])
    return rows.filter(wanted).drop("delivery")


def add_batch(rows: DataFrame, table: str, number: int, *folders: str) -> None:
    """Add the rows of a stream's batch. They count once, however often the batch has to be tried.

    ``folders`` names columns whose values get folders of their own.
    """
    delivery = f"{number}-{uuid.uuid4().hex}"
    rows.write.partitionBy(*folders).parquet(f"{table}/rows/delivery={delivery}")
    entry = rows.sparkSession.range(1).select(F.lit(str(number)).alias("part"), F.lit(delivery).alias("delivery"), F.lit(number).cast("long").alias("number"))
    entry.coalesce(1).write.mode("append").parquet(f"{table}/deliveries")


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """The rows of all batches added by :func:`add_batch`, with the number of their batch."""
    found = _deliveries(spark, table).groupBy("number").agg(F.max("delivery")).collect()
    rows = spark.read.option("basePath", f"{table}/rows").parquet(*(f"{table}/rows/delivery={delivery}" for _, delivery in found))
    return rows.withColumn(BATCH, F.substring_index("delivery", "-", 1).cast("long")).drop("delivery")
