"""One accident key holding a third of the child rows: results stay whole and exact."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadlens.operators import quality as q
from roadlens.operators.joining import hot_keys, join_on_key


@pytest.fixture()
def skewed(spark):
    # Made-up tables: HOT has a third of all casualties and vehicles; keys K0..K99 the rest.
    acc = [("HOT", 1)] + [(f"K{i}", 3) for i in range(100)]
    cas = [("HOT", j, 1 if j % 4 == 0 else 3) for j in range(150)]
    cas += [(f"K{i % 100}", j, 3) for i, j in zip(range(300), range(300))]
    veh = [("HOT", j) for j in range(120)] + [(f"K{i % 100}", i) for i in range(240)]
    return (
        spark.createDataFrame(acc, "Accident_Index string, Accident_Severity int").repartition(5),
        spark.createDataFrame(cas, "Accident_Index string, Casualty_Reference int, Casualty_Severity int").repartition(7),
        spark.createDataFrame(veh, "Accident_Index string, Vehicle_Reference int").repartition(3),
        acc, cas, veh,
    )


def test_fan_out_join_is_whole(skewed):
    acc_df, cas_df, veh_df, acc, cas, veh = skewed
    joined = join_on_key([("accidents", acc_df), ("casualties", cas_df), ("vehicles", veh_df)], "Accident_Index")
    a, c, v = Counter(k for k, *_ in acc), Counter(k for k, *_ in cas), Counter(k for k, *_ in veh)
    expected = sum(a[k] * c[k] * v[k] for k in a)
    assert joined.count() == expected
    assert joined.filter(F.col("Accident_Index") == "HOT").count() == 150 * 120


def test_per_key_counts_with_a_hot_key(skewed):
    acc_df, cas_df, veh_df, acc, cas, veh = skewed
    got = {r["Accident_Index"]: r["n"] for r in cas_df.groupBy("Accident_Index").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == dict(Counter(k for k, *_ in cas))
    childless = q.childless_parents(acc_df, {"casualties": cas_df, "vehicles": veh_df}, "Accident_Index")
    assert childless.count() == 0
    recon = q.count_reconciliation(
        acc_df.withColumn("declared", F.lit(3)), "Accident_Index",
        {"vehicles": ("declared", veh_df, "Vehicle_Reference")},
    )
    assert {r["Accident_Index"]: r["actual_vehicles"] for r in recon.collect()}["HOT"] == 120


def test_repeated_copies_of_a_hot_row(spark):
    # Made-up table where one exact row is a third of all rows.
    rows = [("A", 1)] * 300 + [(f"B{i}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(6)
    summary = q.repeated_rows_summary(q.distinct_rows_with_copies(df), "t", ["k"]).first()
    assert (summary["row_count"], summary["distinct_rows"], summary["extra_copies"], summary["repeated_keys"]) == (900, 601, 299, 1)


def test_salted_join_equals_plain_join(skewed):
    acc_df, cas_df, veh_df, acc, cas, veh = skewed
    tables = [("accidents", acc_df), ("casualties", cas_df), ("vehicles", veh_df)]
    salted = join_on_key(tables, "Accident_Index", hot_rows=30)
    plain = join_on_key(tables, "Accident_Index", hot_rows=None)
    assert salted.columns == plain.columns
    assert salted.exceptAll(plain).count() == 0
    assert plain.exceptAll(salted).count() == 0
    expected = Counter(
        (ka, sev, cref, csev, vref)
        for ka, sev in acc for kc, cref, csev in cas for kv, vref in veh if ka == kc == kv
    )
    got = Counter(tuple(r) for r in salted.collect())
    assert got == expected


def test_hot_keys_and_their_buckets(skewed):
    acc_df, cas_df, veh_df, *_ = skewed
    hot = hot_keys([acc_df, cas_df, veh_df], ["Accident_Index"], 30).collect()
    # Ordinary keys have at most 3 x 3 x 3 result rows; HOT has 1, 150 and 120 rows,
    # split into buckets of isqrt(30) = 5 rows.
    assert [tuple(r) for r in hot] == [("HOT", 1, 30, 24)]


def test_salted_join_spreads_copies_of_one_row(spark):
    # Made-up tables: the hot key's casualty rows are 200 copies of one row.
    acc = [("HOT", 2), ("HOT", 2), ("K1", 3), (None, 1)]
    cas = [("HOT", 1, 3)] * 200 + [("K1", 1, 2), ("K2", 1, 3), (None, 1, 3)]
    veh = [("HOT", j) for j in range(40)] + [("K1", 1), ("K1", 2)]
    acc_df = spark.createDataFrame(acc, "Accident_Index string, Accident_Severity int").repartition(3)
    cas_df = spark.createDataFrame(cas, "Accident_Index string, Casualty_Reference int, Casualty_Severity int")
    veh_df = spark.createDataFrame(veh, "Accident_Index string, Vehicle_Reference int").repartition(4)
    joined = join_on_key(
        [("accidents", acc_df), ("casualties", cas_df.repartition(8)), ("vehicles", veh_df)],
        "Accident_Index", hot_rows=25,
    )
    got = Counter(tuple(r) for r in joined.collect())
    assert got == Counter({**{("HOT", 2, 1, 3, j): 400 for j in range(40)}, ("K1", 3, 1, 2, 1): 1, ("K1", 3, 1, 2, 2): 1})
    assert sum(got.values()) == 2 * 200 * 40 + 2
