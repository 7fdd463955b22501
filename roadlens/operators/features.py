"""Feature vectors and scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.profiling import long_values


def feature_array(columns: Sequence[str]) -> Column:
    """The columns as an array of doubles, in order, unscaled."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Pack the columns, in order, into an ML vector. A null input fails the job."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error").transform(df)


def fit_standardization(df: DataFrame, columns: Sequence[str]) -> list[tuple[float | None, float | None]]:
    """Mean and sample standard deviation of each column over ``df``, in one pass.

    The values are unpivoted to (position, value) and grouped by position, which keeps the
    aggregation in generated code however many columns there are. The result is one pair
    per column, as small as the model it feeds.
    """
    x = F.col("x")
    rows = long_values(df, columns).groupBy("position").agg(F.avg(x).alias("m"), F.stddev_samp(x).alias("s")).collect()
    stats = {r["position"]: (r["m"], r["s"]) for r in rows}
    return [stats.get(i, (None, None)) for i in range(len(columns))]


def standardized_array(columns: Sequence[str], stats: Sequence[tuple[float | None, float | None]]) -> Column:
    """(x - mean) / std per column as an array of doubles; 0.0 where std is 0 or unknown."""
    parts = []
    for c, (mean, std) in zip(columns, stats):
        x = F.col(c).cast("double")
        if std is None or std == 0.0 or mean is None:
            parts.append(F.lit(0.0))
        else:
            parts.append((x - F.lit(mean)) / F.lit(std))
    return F.array(*parts)


def standardized_vector(columns: Sequence[str], stats, output: str = "features") -> Column:
    """:func:`standardized_array` as an ML vector column."""
    return array_to_vector(standardized_array(columns, stats)).alias(output)
