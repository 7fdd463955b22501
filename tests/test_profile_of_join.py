"""Profiles of the joined table from its parts equal profiles of the joined rows."""

from __future__ import annotations

import pytest

from roadlens.plans import modelling, profiles
from roadlens.schemas import FEATURES, LABEL, TABLES


def test_profile_equals_that_of_joined_rows(spark, odd_dir):
    tables = modelling.cleaned_tables(spark, odd_dir)
    joined = modelling.modelling_rows(tables).select(LABEL, *FEATURES).toPandas().astype(float)
    found = {row.feature: row for row in profiles.profile_of_join(tables).collect()}
    assert set(found) == set(FEATURES)
    for name in FEATURES:
        x, row = joined[name], found[name]
        assert (row["count"], row["min"], row["max"], row.minus_one) == (len(x), x.min(), x.max(), (x == -1).sum())
        assert (row["mean"], row.stddev) == pytest.approx((x.mean(), x.std()))
        if x.nunique() > 1:
            assert row.correlation == pytest.approx(x.corr(joined[LABEL]), abs=1e-9)
        else:
            assert row.correlation is None


def test_profile_of_empty_tables_has_every_feature(spark, small_dir):
    tables = {name: df.limit(0) for name, df in modelling.cleaned_tables(spark, small_dir).items()}
    found = profiles.profile_of_join(tables).collect()
    assert {row.feature for row in found} == set(FEATURES)
    assert all(row["count"] == 0 and row["mean"] is None and row.correlation is None for row in found)


def test_profile_never_joins_the_three_tables(spark, small_dir):
    plan = profiles.profile_of_join(modelling.cleaned_tables(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == len(TABLES)  # each table with the stored counts, side by side


def test_stored_table_gives_the_same_profile(spark, small_dir, scratch):
    fresh = {row.feature: row for row in profiles.feature_profile(spark, small_dir).collect()}
    modelling.modelling_table(spark, small_dir, f"{scratch}/m")
    spark.conf.set(modelling.STORED_TABLE, f"{scratch}/m")
    try:
        again = {row.feature: row for row in profiles.feature_profile(spark, small_dir).collect()}
    finally:
        spark.conf.unset(modelling.STORED_TABLE)
    for name, row in fresh.items():
        assert tuple(again[name])[1:] == pytest.approx(tuple(row)[1:], nan_ok=True)
