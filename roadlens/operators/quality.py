"""Data-quality checks for a parent table and its child tables sharing a key.

Every check first reduces each table to one row per key (a partial-aggregated
``groupBy``), so the joins that follow are between key-partitioned tables and reuse
that partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import normalize_key, parse_dmy_date


def _keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).distinct()


def orphan_rows(parent: DataFrame, children: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Child rows whose key matches no parent key exactly: (table_name, key, row_count).

    Orphans are found before they are counted: they are few, while a count per key of whole
    child tables would hold nearly every key in memory.
    """
    parts = []
    for name, child in children.items():
        orphans = child.select(key).dropna().join(parent.select(key), key, "left_anti")
        parts.append(orphans.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), key, "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def childless_parents(parent: DataFrame, children: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Parent keys missing from at least one child table, with one has_<child> flag each."""
    out = _keys(parent, key)
    flags = []
    for name, child in children.items():
        flag = f"has_{name}"
        out = out.join(_keys(child, key).withColumn(flag, F.lit(True)), key, "left")
        out = out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
        flags.append(flag)
    missing = None
    for f in flags:
        missing = ~F.col(f) if missing is None else (missing | ~F.col(f))
    return out.filter(missing)


def count_reconciliation(
    parent: DataFrame, key: str, declared: Mapping[str, tuple[str, DataFrame, str]]
) -> DataFrame:
    """Compare declared child counts on the parent with the child rows received.

    ``declared`` maps a short name to (declared column, child table, child reference
    column); the actual count is the number of distinct non-null references per key.
    One row per parent key where any declared count is null or differs.
    """
    cols = [c for c, _, _ in declared.values()]
    out = parent.select(key, *cols).dropDuplicates([key])
    mismatch = None
    for name, (col, child, ref) in declared.items():
        actual = child.groupBy(key).agg(F.countDistinct(ref).alias(f"actual_{name}"))
        out = out.join(actual, key, "left").withColumn(
            f"actual_{name}", F.coalesce(F.col(f"actual_{name}"), F.lit(0).cast("bigint"))
        )
        bad = F.col(col).isNull() | (F.col(col).cast("bigint") != F.col(f"actual_{name}"))
        mismatch = bad if mismatch is None else (mismatch | bad)
    return out.filter(mismatch)


def near_miss_keys(parent: DataFrame, children: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Child keys that match no parent key exactly but do after trimming and upper-casing.

    Rows (table_name, key, matched_key, row_count); ``matched_key`` is the smallest parent
    key in code-point order with the same normalised form.
    """
    parent_keys = _keys(parent, key)
    by_norm = parent_keys.groupBy(normalize_key(key).alias("__norm")).agg(F.min(key).alias("matched_key"))
    parts = []
    for name, child in children.items():
        counts = child.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        misses = counts.filter(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")
        matched = misses.withColumn("__norm", normalize_key(key)).join(by_norm, "__norm")
        parts.append(matched.select(F.lit(name).alias("table_name"), key, "matched_key", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_rows_with_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row (null equals null) plus ``copies``, how often it occurred.

    The count is partial-aggregated before the shuffle, so even a group of copies that
    holds a large share of the table is collapsed on each executor first.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def repeated_rows_summary(distinct_with_copies: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """row_count, distinct_rows, extra_copies and repeated_keys from a copies table."""
    per_key = distinct_with_copies.groupBy(*key).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies"),
        "repeated_keys",
    )


def malformed_codes(df: DataFrame, key: str, column: str, length: int = 9, head: int = 20) -> DataFrame:
    """Rows whose code is non-null and not exactly ``length`` ASCII letters or digits."""
    c = F.col(column)
    bad = c.isNotNull() & ~c.rlike(f"^[A-Za-z0-9]{{{length}}}\\z")
    return df.filter(bad).select(
        key, F.length(c).cast("int").alias("value_length"), F.substring(c, 1, head).alias("value_head")
    )


def late_reports(
    df: DataFrame, key: str, date_text: str, threshold_days: int = 30, block_rows: int = 1_000_000
) -> DataFrame:
    """Reports whose date is more than ``threshold_days`` before a report delivered earlier.

    Delivery order is the row position inside the source file (``_metadata.row_index``,
    files taken in path order). The latest earlier date is a running maximum, computed in
    two levels so no task sees more than one block: a window inside each block of
    ``block_rows`` rows, plus the maximum of all earlier blocks from a small per-block
    table (one row per block).
    """
    rows = df.select(
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.row_index").alias("file_position"),
        key,
        parse_dmy_date(date_text).alias("accident_date"),
    ).withColumn("__block", F.floor(F.col("file_position") / F.lit(block_rows)))
    inside = Window.partitionBy("__path", "__block").orderBy("file_position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_inside = rows.withColumn("__inside", F.max("accident_date").over(inside))
    blocks = rows.groupBy("__path", "__block").agg(F.max("accident_date").alias("__block_max"))
    earlier = Window.orderBy("__path", "__block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("__path", "__block", F.max("__block_max").over(earlier).alias("__before"))
    joined = with_inside.join(prefix, ["__path", "__block"], "left")
    latest = F.greatest(F.col("__inside"), F.col("__before"))
    return (
        joined.withColumn("latest_earlier_date", latest)
        .withColumn("days_behind", F.datediff(F.col("latest_earlier_date"), F.col("accident_date")))
        .filter(F.col("accident_date").isNotNull() & (F.col("days_behind") > threshold_days))
        .select("source_file", "file_position", key, "accident_date", "latest_earlier_date", "days_behind")
    )
