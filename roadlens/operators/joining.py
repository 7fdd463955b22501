"""Joining related tables on a shared key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.sources import stored

# Rows one key may hold in one table before its rows are spread over salted cells.
HOT_KEY_ROWS = 1_000_000


def join_on_key(
    tables: Sequence[tuple[str, DataFrame]],
    key: str | Sequence[str],
    how: str = "inner",
    hot_rows: int | None = HOT_KEY_ROWS,
) -> DataFrame:
    """Join named tables left to right on ``key``, which appears once in the result.

    A non-key column present in more than one table is kept once per table, renamed
    ``<column>_<table>``. With a parent and children, a key with c rows in one child and
    v in another gives c x v rows: that is the meaning of the join, and every such row is
    kept. All joins use the same key, so the later joins reuse the first one's
    partitioning.

    For an inner join, the keys holding more than ``hot_rows`` rows in a table, or giving
    more than ``hot_rows`` result rows, are found first (one counting job, see
    :func:`hot_keys`). When there are none the tables are joined plainly. Otherwise
    the hot keys are joined apart on salted cells, so no single task receives a hot
    key's rows or its result, and the other keys join as usual. ``hot_rows=None`` skips
    the search. Other join kinds are joined plainly and rely on adaptive skew-join
    splitting.
    """
    keys = [key] if isinstance(key, str) else list(key)
    renamed = _renamed(tables, keys)
    if how != "inner" or hot_rows is None or len(renamed) < 2:
        return _chain(renamed, keys, how)
    hot = stored(hot_keys(renamed, keys, hot_rows), "hot-keys")
    if hot.isEmpty():
        return _chain(renamed, keys, how)
    cold = _chain([df.join(hot, keys, "left_anti") for df in renamed], keys, "inner")
    salts = [f"__salt{i}" for i in range(len(renamed))]
    cells = [_salted(df, hot, keys, i, len(renamed)) for i, df in enumerate(renamed)]
    spread = _chain(cells, keys + salts, "inner").drop(*salts)
    return cold.unionByName(spread)


def hot_keys(tables: Sequence[DataFrame], keys: Sequence[str], hot_rows: int) -> DataFrame:
    """Keys too large for one task, with the number of salt buckets per table.

    One pass over the key columns of all tables, partial-aggregated before the shuffle,
    counts each table's rows per key. A key is hot when one table holds more than
    ``hot_rows`` of its rows or its join result would exceed ``hot_rows`` rows. Table i
    then splits its rows for that key over ``__buckets{i}`` buckets of at most
    isqrt(``hot_rows``) rows, so a cell of the salted join holds at most that many rows
    of each table and so at most ``hot_rows`` result rows from any two tables.

    There are at most (all input rows + all result rows) / ``hot_rows`` such keys. They stay
    in a table, and Spark broadcasts it only where its size allows.
    """
    tagged = [df.select(*keys, F.lit(i).alias("__table")) for i, df in enumerate(tables)]
    counts = (
        reduce(DataFrame.unionByName, tagged)
        .filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys)
        .agg(*[F.count_if(F.col("__table") == i).alias(f"__rows{i}") for i in range(len(tables))])
    )
    rows = [F.col(f"__rows{i}") for i in range(len(tables))]
    product = reduce(lambda a, b: a * b, [r.cast("double") for r in rows])
    limit = F.lit(hot_rows)
    bucket = F.lit(max(1, math.isqrt(hot_rows)))
    return counts.filter((F.greatest(*rows) > limit) | (product > limit.cast("double"))).select(
        *keys,
        *[
            F.greatest(F.lit(1), F.ceil(r / bucket)).cast("int").alias(f"__buckets{i}")
            for i, r in enumerate(rows)
        ],
    )


def _salted(df: DataFrame, hot: DataFrame, keys: Sequence[str], own: int, n: int) -> DataFrame:
    """Rows of table ``own`` for hot keys, placed on the cells of an n-dimensional grid.

    A row takes one bucket in its own dimension, from its place in its input partition (so
    copies of one row spread over the buckets, and a recomputed scan places its rows the same
    way), and is repeated in every bucket of the other
    dimensions. Each result row is then produced in exactly one cell.
    """
    out = df.join(hot, list(keys), "inner")
    row_hash = F.xxhash64(F.monotonically_increasing_id())
    out = out.withColumn(f"__salt{own}", F.pmod(row_hash, F.col(f"__buckets{own}")).cast("int"))
    for j in range(n):
        if j != own:
            out = out.withColumn(f"__salt{j}", F.explode(F.sequence(F.lit(0), F.col(f"__buckets{j}") - 1)))
    return out.drop(*[f"__buckets{j}" for j in range(n)])


def _renamed(tables: Sequence[tuple[str, DataFrame]], keys: Sequence[str]) -> list[DataFrame]:
    seen: dict[str, int] = {}
    for _, df in tables:
        for c in df.columns:
            if c not in keys:
                seen[c] = seen.get(c, 0) + 1
    renamed = []
    for name, df in tables:
        cols = [
            F.col(c).alias(f"{c}_{name}") if c not in keys and seen[c] > 1 else F.col(c) for c in df.columns
        ]
        renamed.append(df.select(*cols))
    return renamed


def _chain(tables: Sequence[DataFrame], keys: Sequence[str], how: str) -> DataFrame:
    result = tables[0]
    for df in tables[1:]:
        result = result.join(df, list(keys), how)
    return result
