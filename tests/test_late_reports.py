"""Late-report detection against a brute-force running maximum over delivery order."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from roadlens.operators.quality import late_reports


def _brute_force(rows, threshold):
    flagged = {}
    latest = None
    for pos, (key, text) in enumerate(rows):
        day = None
        try:
            if text is not None and len(text) == 10:
                day = dt.datetime.strptime(text, "%d/%m/%Y").date()
        except ValueError:
            day = None
        if day is not None and latest is not None and (latest - day).days > threshold:
            flagged[pos] = (key, (latest - day).days)
        if day is not None:
            latest = day if latest is None else max(latest, day)
    return flagged


@pytest.mark.parametrize("block_rows", [1, 3, 1000])
def test_late_reports_match_running_maximum(spark, scratch, block_rows):
    # Made-up report order: mostly increasing dates, with late and unreadable ones.
    rows = [
        ("A", "01/01/2016"), ("B", "05/01/2016"), ("C", "20/02/2016"), ("D", "01/01/2016"),
        ("E", "31/02/2016"), ("F", "25/02/2016"), ("G", None), ("H", "10/10/2015"),
        ("I", "01/03/2016"), ("J", "30/01/2016"), ("K", "02/03/2016"), ("L", "1/3/2016"),
    ]
    path = os.path.join(scratch, "acc")
    spark.createDataFrame(rows, "Accident_Index string, Date string").coalesce(1).write.parquet(path)
    out = late_reports(spark.read.parquet(path), "Accident_Index", "Date", threshold_days=30, block_rows=block_rows)
    got = {r["file_position"]: (r["Accident_Index"], r["days_behind"]) for r in out.collect()}
    assert got == _brute_force(rows, 30)
