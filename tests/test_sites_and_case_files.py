"""Blackspots, case files and key repair against brute force on made-up reports."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from roadlens.operators import proximity
from roadlens.operators.proximity import nearby_groups
from roadlens.plans import case_files, repair, sites

POINTS = "Accident_Index string, Location_Easting_OSGR int, Location_Northing_OSGR int, Accident_Severity int"


def plain_groups(points, metres):
    """Groups of linked points by comparing all pairs."""
    root = list(range(len(points)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(range(len(points)), 2):
        if (points[a][0] - points[b][0]) ** 2 + (points[a][1] - points[b][1]) ** 2 <= metres**2:
            root[top(a)] = top(b)
    groups = defaultdict(set)
    for k in range(len(points)):
        groups[top(k)].add(k)
    return {frozenset(group) for group in groups.values()}


@pytest.mark.parametrize("metres", [1, 7, 100])
def test_nearby_groups_equal_brute_force(spark, metres, monkeypatch):
    monkeypatch.setattr(proximity, "BUNDLE_PLACES", 20)
    monkeypatch.setattr(proximity, "TILE_CELLS", 5)
    draw = random.Random(metres)
    points = [(draw.randint(-9 * metres, 9 * metres), draw.randint(-9 * metres, 9 * metres)) for _ in range(120)]
    points += [(0, 0), (metres, 0), (2 * metres, 0), (0, -metres), (40 * metres, 40 * metres), (41 * metres, 40 * metres + 1)]
    points += [(60 * metres + draw.randint(0, metres // 2), 0) for _ in range(200)]  # a crowded cell
    table = spark.createDataFrame([(k, *p) for k, p in enumerate(points)], "k int, x int, y int")
    groups = defaultdict(set)
    for row in nearby_groups(table, "x", "y", metres).collect():
        groups[row.group_id].add(row.k)
    assert {frozenset(group) for group in groups.values()} == plain_groups(points, metres)


def test_only_groups_at_a_border_are_joined_across_tiles(spark, monkeypatch):
    sent, whole = [], proximity.connected_components
    monkeypatch.setattr(proximity, "connected_components", lambda links: sent.append(links.count()) or whole(links))
    inside = spark.range(300).selectExpr("int(1000 + 10 * id) x", "1000 y")
    assert nearby_groups(inside, "x", "y", 100).select("group_id").distinct().count() == 1
    across = spark.range(3000).selectExpr("int(90 * id - 99999) x", "int(-id) y")
    assert nearby_groups(across, "x", "y", 100).select("group_id").distinct().count() == 1
    assert sent[0] == 0 < sent[1] < 500


def test_sites_leave_out_lone_and_unplaced_accidents(spark):
    rows = [("B", 0, 0, 3), ("A", 60, 80, 1), ("A", 60, 80, 1), ("C", 160, 80, None), ("D", 300, 80, 2), ("E", None, 0, 1), ("F", None, None, 1)]
    found, members = sites.accident_sites(spark.createDataFrame(rows, POINTS))
    assert [tuple(row) for row in found.collect()] == [("A", 3, 1, pytest.approx(220 / 3), pytest.approx(160 / 3))]
    assert sorted(map(tuple, members.collect())) == [("A", "A"), ("A", "B"), ("A", "C")]
    assert sites.accident_sites(spark.createDataFrame([], POINTS))[0].count() == 0


#: Made-up reports: copies, a missing vehicle, missing children, orphans, keys with blanks or small letters.
ACCIDENTS = [("A1", 1), ("A1", 1), ("A2", 2), ("A3", None), ("a3", 3), ("A 4", 4)]
VEHICLES = [("A1", 2, 9), ("A1", 1, None), ("A1", 1, None), ("A2", 1, 3), ("X", 1, 1), (" A1 ", 3, 4), ("a 4", 1, 5)]
CASUALTIES = [
    ("A1", 1, 2, 3), ("A1", 1, 1, 2), ("A1", 2, 3, None), ("A1", 2, 3, None), ("A1", 9, 4, 1), ("A3", 1, 1, 1), ("X", 1, 1, 1),
    ("A2 ", 1, 1, 1), ("A2", 1, 1, 2), ("a3\t", 1, 2, 2), ("a3", 1, 2, 2), ("A2", 1, 5, 3), ("a2", 1, 5, 3),
]


@pytest.fixture()
def reports(spark):
    return {
        "accidents": spark.createDataFrame(ACCIDENTS, "Accident_Index string, Police_Force int"),
        "casualties": spark.createDataFrame(CASUALTIES, "Accident_Index string, Vehicle_Reference int, Casualty_Reference int, Casualty_Severity int"),
        "vehicles": spark.createDataFrame(VEHICLES, "Accident_Index string, Vehicle_Reference int, Vehicle_Type int"),
    }


def test_case_files_hold_every_child_once(reports):
    casualties = reports["casualties"].filter("Accident_Index != 'A2' OR Casualty_Reference != 1 OR Casualty_Severity = 2")
    whole = case_files.case_files(reports["accidents"], casualties, reports["vehicles"]).collect()
    found = {r.Accident_Index: ([(v[0], v[1], [tuple(c) for c in v.casualties]) for v in r.vehicles], [tuple(c) for c in r.unplaced_casualties]) for r in whole}
    assert len(whole) == 5
    assert found["A1"] == ([(1, None, [(1, 2), (2, 3)]), (2, 9, [(3, None)])], [(4, 1)])
    assert found["A2"] == ([(1, 3, [(1, 2), (5, 3)])], [])
    assert found["A3"] == ([], [(1, 1)])
    assert found["a3"] == ([], [(2, 2)])
    assert found["A 4"] == ([], [])


def plain_repair(rows, keys, reference):
    """Key, reference, status and copies of every repaired row."""
    plain = lambda key: key.strip().upper()
    once = Counter()
    for row in rows:
        near = sorted(key for key in keys if plain(key) == plain(row[0]))
        key = row[0] if row[0] in keys else near[0] if near else row[0]
        once[(key, *row[1:]), bool(near)] += 1
    rivals = Counter((row[0], row[reference]) for row, placed in once if placed)
    status = lambda row, placed: "orphan" if not placed else "conflict" if rivals[row[0], row[reference]] > 1 else "clean"
    return Counter((row, status(row, placed), copies) for (row, placed), copies in once.items())


def test_repair_equals_brute_force_and_is_final(spark, reports, scratch):
    keys = {key for key, _ in ACCIDENTS}
    raw = {"casualties": (CASUALTIES, 2), "vehicles": (VEHICLES, 1)}
    folder = os.path.join(scratch, "repaired")
    judged = repair.repair_delivery(reports, folder)
    for name, (rows, reference) in raw.items():
        columns = reports[name].columns
        found = Counter((tuple(row[c] for c in columns), row.status, row.copies) for row in judged[name].collect())
        assert found == plain_repair(rows, keys, reference)
        assert sum(row.copies for row in judged[name].collect()) == len(rows)
        aside = spark.read.parquet(f"{folder}/quarantine/{name}")
        assert aside.filter(F.col("status") == "clean").count() == 0
        assert aside.count() + spark.read.parquet(f"{folder}/{name}").count() == judged[name].count()
    written = {name: spark.read.parquet(f"{folder}/{name}") for name in reports}
    assert written["accidents"].count() == len(keys)
    again = repair.repair_delivery(written, os.path.join(scratch, "again"))
    for name, rows in again.items():
        assert {(row.status, row.copies) for row in rows.collect()} == {("clean", 1)}
        assert sorted(map(str, rows.select(written[name].columns).collect())) == sorted(map(str, written[name].collect()))
