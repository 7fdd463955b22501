"""Site history, patterns, medians and completed rows against plain versions on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

from exchanged import rows_exchanged, without_broadcasts
from roadlens.operators.cleaning import once_where_copied
from roadlens.operators.patterns import rising_patterns
from roadlens.operators.profiling import lower_medians
from roadlens.plans.circumstances import CIRCUMSTANCES, severe_patterns
from roadlens.plans.history import site_history

REPORTS = "Accident_Index string, Location_Easting_OSGR int, Location_Northing_OSGR int, Date string, Accident_Severity int"


def plain_history(reports, metres, days):
    known = {r for r in reports if None not in r[1:4]}
    found = []
    for key, x, y, day, _ in known:
        near = [(day - other[3], other[4]) for other in known if (x - other[1]) ** 2 + (y - other[2]) ** 2 <= metres**2]
        near = [(gap.days, severity) for gap, severity in near if 1 <= gap.days <= days]
        found.append((key, len(near), sum(severity in (1, 2) for _, severity in near), min((gap for gap, _ in near), default=None)))
    return sorted(found)


def test_history_equals_brute_force_with_a_busy_place(spark):
    draw = random.Random(3)
    start = date(2015, 1, 1)
    reports = [(f"A{k}", draw.randint(-90, 90), draw.randint(-90, 90), start + timedelta(draw.randint(0, 60)), draw.choice([1, 2, 3, None])) for k in range(150)]
    reports += [(f"B{k}", 40, 40, start + timedelta(draw.randint(0, 60)), 2) for k in range(150)]  # a third of all at one place and more
    reports += [("C1", 0, 0, start, 1), ("C2", 30, 0, start + timedelta(20), 3), ("C3", 31, 0, start + timedelta(21), 3)]  # exactly at both limits
    reports += [("D1", None, 5, start, 1), ("D2", 5, 5, None, 1)]
    rows = [(key, x, y, day and day.strftime("%d/%m/%Y"), severity) for key, x, y, day, severity in reports]
    table = spark.createDataFrame(rows + rows[:40] + [("D3", 5, 5, "31/02/2015", 1)], REPORTS)
    assert sorted(map(tuple, site_history(table, metres=30, days=20).collect())) == plain_history(reports, 30, 20)


def test_history_sends_no_pairs_of_neighbours(spark):
    start = date(2015, 1, 1)
    rows = [(f"A{k}", k % 20, k // 20, (start + timedelta(k * 7 % 90)).strftime("%d/%m/%Y"), 3) for k in range(400)]
    with without_broadcasts(spark):
        history = site_history(spark.createDataFrame(rows, REPORTS), metres=30, days=60)
        assert len(history.collect()) == 400
    assert 400 < rows_exchanged(history) < 15 * 400


def test_history_of_an_empty_table(spark):
    assert site_history(spark.createDataFrame([], REPORTS)).collect() == []


def plain_patterns(rows, min_percent):
    """Every common pattern as a set of (column, value), kept if its rate exceeds that of all its parts."""
    counts = defaultdict(lambda: [0, 0])
    for *values, hit in rows:
        given = [(k, v) for k, v in enumerate(values) if v is not None]
        for size in range(len(given) + 1):
            for pattern in combinations(given, size):
                counts[pattern][0] += 1
                counts[pattern][1] += bool(hit)
    rates = {p: Fraction(hits, n) for p, (n, hits) in counts.items() if n * 100 >= len(rows) * min_percent}
    return {
        p: tuple(counts[p]) for p, rate in rates.items()
        if p and all(rate > rates[part] for size in range(len(p)) for part in combinations(p, size))
    }


def test_patterns_equal_brute_force(spark):
    draw = random.Random(8)
    rows = []
    for _ in range(700):
        values = [draw.choice([1, 1, 2, 3, None]) for _ in range(4)]
        rows.append((*values, draw.random() < (0.8 if values[:2] == [1, 2] else 0.3) if draw.random() < 0.95 else None))
    table = spark.createDataFrame(rows, "a int, b int, c int, d int, hit boolean")
    for min_percent in (1, 5):
        found = rising_patterns(table, ["a", "b", "c", "d"], F.col("hit"), min_percent).collect()
        got = {tuple((k, row[k]) for k in range(4) if row[k] is not None): (row.covered, row.hits) for row in found}
        assert len(got) == len(found) and got == plain_patterns(rows, min_percent)
        assert all(row.size == 4 - [row[k] for k in range(4)].count(None) for row in found)


def test_severe_patterns_ignore_copies_and_missing_codes(spark):
    columns = ", ".join(f"{c} int" for c in CIRCUMSTANCES)
    rows = [(str(k), 1 if k < 5 else 3, 2, *[-1] * 6, 1 if k < 5 else None) for k in range(10)]
    table = spark.createDataFrame(rows + rows[5:], f"Accident_Index string, Accident_Severity int, {columns}")
    assert [tuple(row) for row in severe_patterns(table).collect()] == [("Urban_or_Rural_Area=1", 1, 5, 5, 1.0, 2.0)]
    assert severe_patterns(table.limit(0)).collect() == []


def test_lower_medians_equal_sorting(spark):
    draw = random.Random(5)
    rows = [(draw.choice([1, 1, 1, 2, 3, None]), draw.choice([None, draw.randint(-50, 50)]), draw.choice([float("nan"), draw.uniform(-2, 2)])) for _ in range(301)]
    rows += [(9, None, float("nan")), (8, 4, 0.5), (8, 3, 0.25)]
    found = {row.g: (row.x, row.y) for row in lower_medians(spark.createDataFrame(rows, "g int, x int, y double"), "g", {"x": 10, "y": 0.1}).collect()}

    def median(values):
        values = sorted(v for v in values if v is not None and v == v)
        return values[(len(values) - 1) // 2] if values else None

    groups = {g: [row for row in rows if row[0] == g] for g in (1, 2, 3, 8)} | {None: rows}
    assert found == {g: (median(r[1] for r in part), median(r[2] for r in part)) for g, part in groups.items()}


def test_only_copied_rows_are_sent_to_leave_out_copies(spark):
    rows = [("A", 1, 5), ("A", 1, 5), ("A", 2, 5), ("B", None, 6), ("B", None, 6), ("B", 1, 7), (None, None, 8)]
    once = once_where_copied(spark.createDataFrame(rows, "k string, r int, x int"), ["k", "r"])
    assert sorted(map(str, map(tuple, once.collect()))) == sorted(map(str, set(rows)))
    few = once_where_copied(spark.range(100).union(spark.range(3)).withColumn("x", F.lit(1)), ["id"])
    assert len(few.collect()) == 100
    assert rows_exchanged(few) <= 6
