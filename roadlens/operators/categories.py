"""Frequency-ranked category dictionaries: fit, encode and decode.

A dictionary is a table ``(index_name, value, idx, row_count)``: the most frequent value
of a column gets index 0.0, ties broken by the value in code-point order. Keeping the
dictionary as a table (instead of a label array held by the driver) lets a column with
millions of distinct values, such as the accident key itself, be indexed with joins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.ranking import global_index

UNKNOWN = "__unknown"


def fit_frequency_index(df: DataFrame, columns: Mapping[str, str] | list[str]) -> DataFrame:
    """Fit one dictionary per column in a single pass.

    ``columns`` maps a source column to its index name (a list uses the column names).
    Values are compared exactly; nulls get no entry. Counts are partial-aggregated per
    partition before the shuffle, and indexes are assigned with a distributed sort.
    """
    names = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("index_name"), F.col(c).cast("string").alias("value")) for c, n in names.items()]))
    ).select("col.*")
    counts = pairs.filter(F.col("value").isNotNull()).groupBy("index_name", "value").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    ranked = global_index(counts, [F.col("index_name"), F.col("row_count").desc(), F.col("value")], "__g")
    starts = ranked.groupBy("index_name").agg(F.min("__g").alias("__start"))
    return (
        ranked.join(F.broadcast(starts), "index_name")
        .select("index_name", "value", (F.col("__g") - F.col("__start")).cast("double").alias("idx"), "row_count")
    )


def dictionary_size(dictionary: DataFrame, index_name: str) -> int:
    """Number of values in one dictionary: also the index given to unseen values."""
    return dictionary.filter(F.col("index_name") == index_name).count()


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Number of values of every dictionary, from one small aggregation (one row per name)."""
    return {r["index_name"]: r["n"] for r in dictionary.groupBy("index_name").agg(F.count(F.lit(1)).alias("n")).collect()}


def encode(
    df: DataFrame, dictionary: DataFrame, column: str, output: str, index_name: str | None = None,
    size: int | None = None,
) -> DataFrame:
    """Add ``output``: the dictionary index of ``column``.

    Values absent from the dictionary, and null, get the next free index (the dictionary
    size). The lookup is a left join; Spark broadcasts the dictionary when its measured
    size is under the broadcast threshold and otherwise shuffles, with adaptive skew
    handling for hot values. Pass ``size`` (see :func:`dictionary_sizes`) to skip counting.
    """
    name = index_name or column
    entries = dictionary.filter(F.col("index_name") == name)
    size = float(entries.count() if size is None else size)
    lookup = entries.select(F.col("value").alias("__value"), F.col("idx").alias(output))
    joined = df.join(lookup, F.col(column).cast("string") == F.col("__value"), "left").drop("__value")
    return joined.withColumn(output, F.coalesce(F.col(output), F.lit(size)))


def decode(df: DataFrame, dictionary: DataFrame, index_column: str, output: str, index_name: str) -> DataFrame:
    """Add ``output``: the dictionary value of ``index_column``; other indexes give '__unknown'."""
    lookup = dictionary.filter(F.col("index_name") == index_name).select(
        F.col("idx").alias("__idx"), F.col("value").alias(output)
    )
    joined = df.join(lookup, F.col(index_column) == F.col("__idx"), "left").drop("__idx")
    return joined.withColumn(output, F.coalesce(F.col(output), F.lit(UNKNOWN)))
