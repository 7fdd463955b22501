"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLE_NAMES = ("accidents", "casualties", "vehicles")


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return round(float(v), digits) + 0.0
    except ImportError:
        pass
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(r) for r in df.collect()]


def same_rows(spark_df, sql: str, data_dir: str, digits: int = 6) -> tuple[bool, str]:
    """True when both give the same column names and the same rows (doubles rounded)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    a = Counter(tuple(_norm(v, digits) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in d_rows)
    if a == b:
        return True, f"{len(s_rows)} rows"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, f"spark {len(s_rows)} rows, duckdb {len(d_rows)}; only spark {only_a}; only duckdb {only_b}"
