"""The command-line entry lists and runs jobs."""

from __future__ import annotations

from roadlens.__main__ import jobs, main


def test_lists_the_jobs(capsys):
    names = jobs()
    for expected in ("modelling_table", "severity_rate_by_police_force", "decision_tree_severity", "write_report_csv"):
        assert expected in names
    assert "train_test" not in names
    assert main(["list"]) == 0
    assert "severity_rate_by_police_force:" in capsys.readouterr().out


def test_runs_and_writes_a_job(spark, small_dir, scratch):
    out = f"{scratch}/result"
    assert main(["weekday_hour_profile", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
