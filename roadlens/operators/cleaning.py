"""Row cleaning: dropping, quarantining and de-duplicating rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import is_null_or_nan
from roadlens.sources import stored


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any column of ``subset`` (default: all columns).

    -1 codes and empty strings are values and are kept. Repeated rows are judged one by
    one. Apply it per table before any join, so incomplete rows never fan out.
    """
    return df.dropna(how="any", subset=list(subset) if subset else None)




def with_null_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``null_columns`` and ``null_count`` describing which columns of a row are missing."""
    cols = list(columns) if columns else df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    missing = [is_null_or_nan(c, types[c]) for c in cols]
    names = F.concat_ws(",", *[F.when(m, F.lit(c)) for m, c in zip(missing, cols)])
    count = sum((m.cast("int") for m in missing), F.lit(0))
    return df.withColumn("null_columns", names).withColumn("null_count", count.cast("int"))


def split_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a table into its complete rows and its incomplete rows.

    The incomplete part keeps every input column plus ``null_columns`` and ``null_count``;
    the two parts together are exactly the input.
    """
    reported = with_null_report(df, columns)
    complete = reported.filter(F.col("null_count") == 0).drop("null_columns", "null_count")
    incomplete = reported.filter(F.col("null_count") > 0)
    return complete, incomplete


def deduplicate(df: DataFrame) -> DataFrame:
    """One copy of every distinct row (null equals null).

    Runs as a hash aggregate with a map-side partial step, so a hot group of copies is
    collapsed before the shuffle.
    """
    return df.dropDuplicates()


def once_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows of one key are identical copies."""
    return df.dropDuplicates(list(key))


def once_where_copied(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of :func:`once_per_key`, for wide tables with few copies.

    Only the keys are sent between tasks to find those with copies; whole rows are sent only
    where their key has some. ``df`` is read three times.
    """
    copied = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select(*(F.col(c).alias(f"__{c}") for c in key))
    copied = stored(copied, "copied-keys")
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in key))
    return df.join(copied, same, "left_anti").unionByName(once_per_key(df.join(copied, same, "left_semi"), key))
