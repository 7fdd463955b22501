"""Approximate jobs stay within their stated error of the exact answer (computed by DuckDB)."""

from __future__ import annotations

import math

import pytest

from compare import duckdb_rows
from roadlens.plans import severity

NAME = "upper(regexp_replace(regexp_replace(Vehicle_Make_Model, '\\s+', ' ', 'g'), '^ | $', '', 'g'))"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_areas_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, exact = duckdb_rows(
        "SELECT Police_Force, count(DISTINCT LSOA_of_Accident_Location) FROM accidents GROUP BY 1", d
    )
    got = {r["Police_Force"]: r["areas"] for r in severity.approx_distinct_areas_by_force(spark, d).collect()}
    assert set(got) == {f for f, _ in exact}
    for force, n in exact:
        assert abs(got[force] - n) <= 0.05 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_age_quantiles_within_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, ages = duckdb_rows(
        "SELECT Vehicle_Type, list(Age_of_Driver ORDER BY Age_of_Driver) FROM vehicles "
        "WHERE Age_of_Driver IS NOT NULL AND Age_of_Driver <> -1 GROUP BY 1", d
    )
    sorted_ages = dict(ages)
    rows = severity.approx_driver_age_quantiles(spark, d).collect()
    assert len(rows) == 5 * len(sorted_ages)
    for r in rows:
        values = sorted_ages[r["Vehicle_Type"]]
        n = len(values)
        assert r["n_ages"] == n
        positions = [i + 1 for i, v in enumerate(values) if v == r["age"]]
        assert positions, "the age must occur among the type's ages"
        target = r["q"] * n
        assert min(positions) - 0.01 * n <= target <= max(positions) + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_make_models(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, exact = duckdb_rows(
        f"WITH x AS (SELECT {NAME} AS name FROM vehicles) SELECT name, count(*) / sum(count(*)) OVER () "
        "FROM x WHERE name IS NOT NULL AND name <> '' GROUP BY name", d
    )
    share = dict(exact)
    got = {r["name"]: r["share"] for r in severity.approx_heavy_make_models(spark, d).collect()}
    assert {n for n, s in share.items() if s >= 0.01} <= set(got)
    for name, s in got.items():
        assert share[name] >= 0.009 and math.isclose(s, share[name], abs_tol=0.001)
