"""Sampling and train/test splitting.

Two families: seeded random draws (``rand`` based, repeatable for a fixed input layout)
and keyed draws, where each row's fate is a hash of its key columns, so the result is
the same on any cluster layout and survives recomputation after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import keyed_uniform
from roadlens.operators.ranking import global_index


def _threshold(by: str, fractions: Mapping[int, float]) -> Column:
    expr = None
    for value, fraction in fractions.items():
        expr = (F.when if expr is None else expr.when)(F.col(by) == F.lit(value), F.lit(float(fraction)))
    return expr if expr is not None else F.lit(None).cast("double")


def stratified_sample(df: DataFrame, by: str, fractions: Mapping[int, float], seed: int) -> DataFrame:
    """Keep each row independently with the probability of its stratum in ``by``.

    Rows of a stratum missing from ``fractions`` (and null strata) are dropped. Runs as
    one narrow filter, without a shuffle.
    """
    return df.sampleBy(by, dict(fractions), seed)


def uniform_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def random_split(df: DataFrame, train_ratio: float, seed: int, part: str = "part") -> DataFrame:
    """Label every row 'train' with probability ``train_ratio``, else 'test'.

    One random draw per row decides its part inside a single projection, so the parts are
    disjoint and together are exactly the input. Repeatable for a fixed seed and layout.
    """
    u = F.rand(seed)
    return df.withColumn(part, F.when(u < F.lit(train_ratio), F.lit("train")).otherwise(F.lit("test")))


def keyed_sample(
    df: DataFrame,
    by: str,
    fractions: Mapping[int, float],
    key: Sequence[str],
    seed: int = 42,
    purpose: str = "sample",
    u_column: str | None = None,
) -> DataFrame:
    """Keep a row when the hash-derived uniform of its key is below its stratum's fraction.

    Rows with equal keys are kept or dropped together. The result does not depend on
    partitioning or row order. ``u_column`` keeps the uniform in the output.
    """
    u = keyed_uniform(purpose, seed, *key)
    with_u = df.withColumn("__u", u)
    kept = with_u.filter(F.col("__u") < _threshold(by, fractions))
    return kept.withColumnRenamed("__u", u_column) if u_column else kept.drop("__u")


def keyed_split(
    df: DataFrame,
    train_ratio: float,
    key: Sequence[str],
    seed: int = 42,
    purpose: str = "split",
    part: str = "part",
) -> DataFrame:
    """Label rows 'train' when the hash-derived uniform of ``key`` is below ``train_ratio``.

    Splitting on an entity key (such as the accident) keeps all rows of an entity in one
    part. Uses a different ``purpose`` than sampling, so the two draws are independent.
    """
    u = keyed_uniform(purpose, seed, *key)
    return df.withColumn(part, F.when(u < F.lit(train_ratio), F.lit("train")).otherwise(F.lit("test")))


def equal_classes(df: DataFrame, by: str, order_by: Sequence[str], uniform: str, steps: int = 1 << 16) -> DataFrame:
    """As many rows of every class in ``by`` as the rarest has: those with the smallest ``uniform``.

    ``uniform`` is a column of numbers in [0, 1); equal ones are ordered by ``order_by``. A class
    of exact size needs a cut at one row, but not a sort of all rows: rows are counted in
    ``steps`` ranges of the uniform, and only the range that holds a class's cut is sorted, by
    all tasks together. Rows with a null class are left out; with fewer than two classes nothing is kept.
    """
    step = F.floor(F.col(uniform) * steps).cast("int")
    stepped = df.filter(F.col(by).isNotNull()).withColumn("__step", step)
    counts: dict = {}
    for value, number, rows in stepped.groupBy(by, "__step").count().collect():
        counts.setdefault(value, {})[number] = rows
    if len(counts) < 2:
        return df.limit(0)
    size = min(sum(own.values()) for own in counts.values())
    whole, cut, starts = F.lit(False), F.lit(False), {}
    for value, own in counts.items():
        kept = 0
        for number in sorted(own):
            if kept + own[number] > size:
                cut |= (F.col(by) == value) & (F.col("__step") == number)
                starts[value] = size - kept
                break
            kept += own[number]
        last = number if value in starts else steps
        whole |= (F.col(by) == value) & (F.col("__step") < last)
    sure = stepped.filter(whole)
    if not starts:
        return sure.drop("__step")
    ranked = global_index(stepped.filter(cut), [by, uniform, *order_by], "__place")
    first = ranked.groupBy(by).agg(F.min("__place").alias("__first"))
    room = F.create_map(*(F.lit(x) for pair in starts.items() for x in pair))[F.col(by)]
    edge = ranked.join(F.broadcast(first), by).filter(F.col("__place") - F.col("__first") < room)
    return sure.unionByName(edge.select(stepped.columns)).drop("__step")
