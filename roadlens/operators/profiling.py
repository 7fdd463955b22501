"""Column profiles: counts, value frequencies, numeric summaries, missing data, correlation.

Each profile computes all of its columns in one aggregation pass and then turns the
single wide result row into one row per column with ``stack``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from roadlens.functions import is_null_or_nan, ratio
from roadlens.sources import stored


def _stack(wide: DataFrame, rows: Sequence[Sequence[Column]], names: Sequence[str]) -> DataFrame:
    """Turn one wide row into len(rows) rows of the given columns."""
    width = len(names)
    return wide.select(F.inline(F.array(*[F.struct(*[r[i].alias(names[i]) for i in range(width)]) for r in rows])))


def row_counts(tables: Mapping[str, DataFrame], name: str = "dataset") -> DataFrame:
    """One row per named table with its row count, repeated rows each time."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name), "row_count") for n, df in tables.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def value_counts(df: DataFrame, column: str, count: str = "row_count") -> DataFrame:
    """Rows per distinct value of ``column`` (nulls form one group). No binning."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count))


def long_values(df: DataFrame, columns: Sequence[str], *extra: str) -> DataFrame:
    """One row per (input row, column): ``position`` and the value as a double.

    The unpivot is pipelined inside the scan's generated code; the aggregation that
    follows groups by ``position`` only, so each partition keeps one small state per
    column and ships it through the shuffle. One all-null row per position is added, so
    every column gets an output row even when ``df`` is empty.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).cast("double").alias("x")) for i, c in enumerate(columns)])
    rows = df.select(*extra, F.inline(pairs))
    seed = df.sparkSession.range(len(columns)).select(
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in extra],
        F.col("id").cast("int").alias("position"),
        F.lit(None).cast("double").alias("x"),
    )
    return rows.unionByName(seed)


def _name_of(columns: Sequence[str]) -> Column:
    """The column name at ``position``, looked up in a literal array (no join)."""
    return F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("position") + 1)


def describe_columns(df: DataFrame, columns: Sequence[str], minus_one: bool = True) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column, as doubles.

    One pass over ``df`` for all columns. ``stddev`` is null with fewer than two values.
    ``minus_one`` counts the -1 code, which otherwise enters the statistics as a value.
    """
    x = F.col("x")
    stats = long_values(df, columns).groupBy("position").agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.count_if(x == F.lit(-1.0)).alias("minus_one"),
    )
    out = stats.select(
        _name_of(columns).alias("feature"), "position", "count", "mean", "stddev", "min", "max", "minus_one"
    )
    return out if minus_one else out.drop("minus_one")


def column_statistics(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Statistics of each column per group of ``by`` that can be merged later: see :func:`merged_profile`.

    ``spread`` is the sum of squared distances from the mean.
    """
    x = F.col("x")
    stats = long_values(df, columns, by).filter(F.col(by).isNotNull()).groupBy(by, "position").agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), (F.var_pop(x) * F.count(x)).alias("spread"), F.min(x).alias("min"), F.max(x).alias("max")
    )
    return stats.select(by, _name_of(columns).alias("feature"), "count", "mean", "spread", "min", "max")


def merged_profile(statistics: DataFrame, by: str, everything: str = "all") -> DataFrame:
    """Count, mean, sample standard deviation, min and max per group and feature, and over all groups.

    Works on stored :func:`column_statistics` alone; the rows behind them aren't needed.
    """
    feature = Window.partitionBy("feature")
    mean = F.sum(F.col("count") * F.col("mean")).over(feature) / F.nullif(F.sum("count").over(feature), F.lit(0))
    total = statistics.withColumn("whole_mean", mean).groupBy("feature").agg(
        F.sum("count").alias("count"), F.first("whole_mean").alias("mean"),
        F.sum(F.col("spread") + F.col("count") * (F.col("mean") - F.col("whole_mean")) ** 2).alias("spread"), F.min("min").alias("min"), F.max("max").alias("max"),
    )
    both = statistics.unionByName(total.withColumn(by, F.lit(everything)))
    deviation = F.when(F.col("count") > 1, F.sqrt(F.col("spread") / (F.col("count") - 1))).alias("stddev")
    return both.select(by, "feature", "count", "mean", deviation, "min", "max")


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of one column, as one row."""
    x = F.col(column).cast("double")
    return df.agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )


def missingness(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: nulls (NaN included), -1 codes in integer columns, blank strings.

    One pass over the table. ``minus_one_count`` is null for non-integer columns and
    ``blank_count`` is null for non-string columns. When all measures fit within Spark's
    generated-code field limit they are computed as one wide aggregation; wider tables
    are unpivoted into (position, flags) rows and summed per position instead, which
    stays in generated code at any width.
    """
    fields = df.schema.fields
    measures = 1 + len(fields) + sum(
        isinstance(f.dataType, (IntegerType, StringType)) for f in fields
    )
    limit = int(df.sparkSession.conf.get("spark.sql.codegen.maxFields", "100"))
    return _missingness_wide(df, table_name) if measures <= limit else _missingness_long(df, table_name)


def _missingness_wide(df: DataFrame, table_name: str) -> DataFrame:
    """One aggregate per measure and column, then stacked into rows."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(is_null_or_nan(f.name, f.dataType)).alias(f"null{i}"))
        if isinstance(f.dataType, IntegerType):
            aggs.append(F.count_if(F.col(f.name) == F.lit(-1)).alias(f"neg{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(F.col(f.name).rlike(r"^\s*$")).alias(f"blank{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        neg = F.col(f"neg{i}") if isinstance(f.dataType, IntegerType) else F.lit(None).cast("bigint")
        blank = F.col(f"blank{i}") if isinstance(f.dataType, StringType) else F.lit(None).cast("bigint")
        rows.append([F.lit(table_name), F.lit(f.name), F.col("rows"), F.col(f"null{i}"), neg, blank])
    names = ["table_name", "column_name", "row_count", "null_count", "minus_one_count", "blank_count"]
    return _stack(wide, rows, names)


def _missingness_long(df: DataFrame, table_name: str) -> DataFrame:
    """Each row unpivoted into (position, flags) rows, summed per position."""
    fields = df.schema.fields
    flags = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        neg = (c == F.lit(-1)).cast("int") if isinstance(f.dataType, IntegerType) else F.lit(0)
        blank = c.rlike(r"^\s*$").cast("int") if isinstance(f.dataType, StringType) else F.lit(0)
        flags.append(F.struct(
            F.lit(i).alias("position"),
            is_null_or_nan(f.name, f.dataType).cast("int").alias("is_null"),
            F.coalesce(neg, F.lit(0)).alias("is_minus_one"),
            F.coalesce(blank, F.lit(0)).alias("is_blank"),
        ))
    rows = df.select(F.inline(F.array(*flags))).withColumn("one", F.lit(1))
    # One zero row per column, so every column is reported even for an empty table.
    seed = df.sparkSession.range(len(fields)).select(
        F.col("id").cast("int").alias("position"),
        *[F.lit(0).alias(c) for c in ("is_null", "is_minus_one", "is_blank", "one")],
    )
    sums = rows.unionByName(seed).groupBy("position").agg(
        F.sum("one").cast("bigint").alias("row_count"),
        F.sum("is_null").cast("bigint").alias("null_count"),
        F.sum("is_minus_one").cast("bigint").alias("minus_one_count"),
        F.sum("is_blank").cast("bigint").alias("blank_count"),
    )
    at = F.col("position") + 1
    name = F.element_at(F.array(*[F.lit(f.name) for f in fields]), at)
    is_int = F.element_at(F.array(*[F.lit(isinstance(f.dataType, IntegerType)) for f in fields]), at)
    is_string = F.element_at(F.array(*[F.lit(isinstance(f.dataType, StringType)) for f in fields]), at)
    return sums.select(
        F.lit(table_name).alias("table_name"),
        name.alias("column_name"),
        "row_count",
        "null_count",
        F.when(is_int, F.col("minus_one_count")).alias("minus_one_count"),
        F.when(is_string, F.col("blank_count")).alias("blank_count"),
    )


def coded_value_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, value) for the given code columns, nulls as their own value.

    The table is unpivoted to (column, value) pairs and counted with a partial
    aggregate, so each executor ships at most one row per distinct code it saw.
    """
    long = df.select(*[F.col(c).cast("bigint").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "column_name", "value", "row_count"
    )


def class_statistics(df: DataFrame, columns: Sequence[str], weights: Sequence[str]) -> DataFrame:
    """Statistics of each column over the joined rows that each row of ``df`` stands for.

    ``weights`` names two whole-number columns: in how many joined rows with label 0 and with
    label 1 the row appears. Rows are grouped by their weights, which take few different
    values, so nothing is repeated. :func:`class_profile` turns the result into a profile.
    """
    x = F.col("x")
    stats = long_values(df, columns, *weights).groupBy("position", *weights).agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), (F.var_pop(x) * F.count(x)).alias("spread"),
        F.min(x).alias("min"), F.max(x).alias("max"), F.count_if(x == F.lit(-1.0)).alias("minus_one"),
    )
    renamed = [F.coalesce(w, F.lit(0)).cast("long").alias(f"in_{k}") for k, w in enumerate(weights)]
    return stats.select(_name_of(columns).alias("feature"), *renamed, "count", "mean", "spread", "min", "max", "minus_one")


def class_profile(statistics: DataFrame) -> DataFrame:
    """One row per feature: count, mean, stddev, min, max, minus_one and its correlation with the label.

    Takes the union of :func:`class_statistics`. ``stddev`` is that of a sample and null for
    fewer than two values; ``correlation`` is Pearson's, null where the feature or the label is constant.
    """
    rows = F.col("in_0") + F.col("in_1")
    count, zeros, ones = (w * F.col("count") for w in (rows, F.col("in_0"), F.col("in_1")))
    mean = F.sum(count * F.col("mean")).over(Window.partitionBy("feature")) / F.nullif(F.sum(count).over(Window.partitionBy("feature")), F.lit(0))
    merged = statistics.withColumn("whole_mean", mean).groupBy("feature").agg(
        F.sum(count).alias("count"), F.first("whole_mean").alias("mean"),
        F.sum(rows * (F.col("spread") + F.col("count") * (F.col("mean") - F.col("whole_mean")) ** 2)).alias("spread"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.sum(rows * F.col("minus_one")).alias("minus_one"),
        F.sum(zeros).alias("zeros"), F.sum(ones).alias("ones"),
        F.sum(zeros * F.col("mean")).alias("sum_0"), F.sum(ones * F.col("mean")).alias("sum_1"),
    )
    varies = (F.col("min") < F.col("max")) & (F.col("zeros") > 0) & (F.col("ones") > 0)
    apart = ratio("sum_1", "ones") - ratio("sum_0", "zeros")
    r = apart * F.sqrt(ratio(F.col("zeros").cast("double") * F.col("ones"), F.col("count") * F.col("spread")))
    return merged.select(
        "feature", "count", "mean", F.when(F.col("count") > 1, F.sqrt(F.col("spread") / (F.col("count") - 1))).alias("stddev"),
        "min", "max", "minus_one", F.when(varies, F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))).alias("correlation"),
    )


def lower_medians(df: DataFrame, by: str, steps: Mapping[str, float]) -> DataFrame:
    """Exact medians of some columns per value of ``by``, and over all rows in a row where ``by`` is null.

    Of two middle values the smaller is the median; null and NaN don't count. A group without
    values has null, or no row. ``steps`` gives each column the width of the steps in which its
    median is searched: rows are counted per step first, and only values of the step that holds
    the median are then sorted and sent between tasks. ``df`` is read twice.
    """
    entries = [
        F.struct(F.lit(c).alias("column"), F.floor(F.col(c) / F.lit(step)).alias("step"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("x"))
        for c, step in steps.items()
    ]
    whole = F.struct(F.lit(None).cast(df.schema[by].dataType).alias("value"), F.lit(True).alias("whole"))
    groups = F.array(F.struct(F.col(by).alias("value"), F.lit(False).alias("whole")), whole)
    values = df.select(by, F.inline(F.array(*entries))).dropna(subset=["x"])
    values = values.select(F.explode(groups).alias("group"), "column", "step", "x").filter("group.whole or group.value is not null")

    group = Window.partitionBy("group", "column")
    sizes = values.groupBy("group", "column", "step").agg(F.count(F.lit(1)).alias("size"))
    up_to = F.sum("size").over(group.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.floor((F.sum("size").over(group) + 1) / 2)
    found = sizes.select("*", (up_to - F.col("size")).alias("before"), middle.alias("middle")).filter("middle > before and middle <= before + size")
    found = stored(found.drop("size"), "median-steps")
    counts = values.join(found, ["group", "column", "step"]).groupBy("group", "column", "step", "before", "middle", "x").agg(F.count(F.lit(1)).alias("n"))
    inside = Window.partitionBy("group", "column", "step").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("rank", F.col("before") + F.sum("n").over(inside))
    medians = ranked.filter("rank >= middle").groupBy("group").pivot("column", list(steps)).agg(F.min("x"))
    return medians.select(F.col("group.value").alias(by), *steps)
