"""Every job that has reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

import roadlens.plans as plans_pkg
from compare import same_rows
from roadlens.plans import categories, circumstances, completion, evaluation, exports, history, learning, modelling, profiles, quality, severity

SQL_DIR = Path(plans_pkg.__file__).resolve().parent / "sql"
MODULES = (categories, circumstances, completion, evaluation, exports, history, learning, modelling, profiles, quality, severity)


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if _job(p.stem) is not None)


def test_every_sql_file_has_a_job_or_file_input():
    file_jobs = {"ingest_accident_csvs"} | {p.stem for p in SQL_DIR.glob("streaming_*.sql")}
    assert {p.stem for p in SQL_DIR.glob("*.sql")} == set(CASES) | file_jobs


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    ok, message = same_rows(_job(name)(spark, data_dir), (SQL_DIR / f"{name}.sql").read_text(), data_dir)
    assert ok, message
