"""Small helpers that several operators share: stored tables and unused column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    The files are on storage that every executor sees, so a lost executor costs only the
    tasks that it was running.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (case is ignored)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def smallest_hashes(df: DataFrame, value: Column, rows: int) -> DataFrame:
    """The ``rows`` rows with the smallest 64-bit hashes of ``value``, in that order; equal ones by their columns.

    Rows are first held against a bound that a few times as many should pass, so that no task
    and not the driver gets rows from every partition. Where copies leave too few, the bound rises.
    """
    hashed = F.xxhash64(value)
    share = 4 * rows / max(df.count(), 1)
    while share < 1:
        low = df.filter(hashed < int(-(2**63) + share * 2**64))
        if low.count() >= rows:
            return low.orderBy(hashed, *df.columns).limit(rows)
        share *= 8
    return df.orderBy(hashed, *df.columns).limit(rows)
