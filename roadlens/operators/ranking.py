"""Global ordering helpers: consecutive row numbers and top-k reports.

A global ``row_number()`` window moves every row into one task. :func:`global_index`
instead sorts with a range-partitioned shuffle, numbers rows inside each partition and
adds the sizes of the partitions before it, so the work stays spread across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import shared_root


def global_index(df: DataFrame, order_by: Sequence[str | Column], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in ``order_by`` order, with no gaps.

    ``order_by`` should be a total order; rows that tie get an arbitrary but consistent
    order. The sorted table is checkpointed so the per-partition numbering is fixed before
    the partition offsets are joined back. The offsets table has one row per partition,
    so broadcasting it is bounded by the partition count, not the data.
    """
    shared_root(df.sparkSession)
    tagged = (
        df.orderBy(*order_by)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__pid", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "__pid")
        .withColumn(name, F.col("__offset") + F.col("__mid") - F.col("__first"))
        .drop("__pid", "__mid", "__first", "__offset")
    )


def running_totals(df: DataFrame, order_by: Sequence[str | Column], totals: Mapping[str, str]) -> DataFrame:
    """Add sums of columns over each row and all rows before it in ``order_by`` order.

    ``totals`` maps a column without nulls to the name of its running total. Like
    :func:`global_index`, this sums inside sorted partitions and adds what the partitions before
    hold, so no task sees all rows. ``order_by`` should be a total order.
    """
    shared_root(df.sparkSession)
    tagged = (
        df.orderBy(*order_by).withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    )
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = tagged.groupBy("__pid").agg(*(F.sum(c).alias(f"__{name}") for c, name in totals.items()))
    offsets = sums.select("__pid", *(F.coalesce(F.sum(f"__{name}").over(before), F.lit(0)).alias(f"__{name}") for name in totals.values()))
    inside = Window.partitionBy("__pid").orderBy("__mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = tagged.join(F.broadcast(offsets), "__pid")
    own = [(F.sum(c).over(inside) + F.col(f"__{name}")).alias(name) for c, name in totals.items()]
    return summed.select(*df.columns, *own)


def top_k(df: DataFrame, k: int, order_by: Sequence[str | Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, with ``rank`` 1..k.

    Spark runs ``orderBy().limit(k)`` as a per-partition top-k followed by one merge of
    at most k rows per partition, so no full sort or single-task pass over the data.
    """
    head = df.orderBy(*order_by).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
