"""The wide modelling table and its rebalanced sample and train/test split.

M: the three tables cleaned (rows with any null dropped, per table, before the join),
   inner-joined on the exact accident key (every casualty paired with every vehicle of
   its accident) and labelled: 0 for a slight casualty (severity 3), 1 otherwise.
S: M rebalanced by label: 0.9 of severe rows and 0.1 of slight rows, decided by a hash
   of the row key so the sample is the same on any cluster layout.
T, E: S split 60/40 by a hash of the accident key, so no accident is in both parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import binary_label, keyed_uniform
from roadlens.operators.cleaning import drop_incomplete, with_null_report
from roadlens.operators.joining import HOT_KEY_ROWS, join_on_key
from roadlens.operators.sampling import equal_classes, keyed_sample, keyed_split
from roadlens.schemas import ACCIDENTS, CASUALTIES, KEY, LABEL, ROW_ID, SEVERITY, TABLES, VEHICLES
from roadlens.session import fresh_path
from roadlens.sources import read_tables
from roadlens.sources.parts import read_parts

SEED = 42
REBALANCE = {1: 0.9, 0: 0.1}
TRAIN_RATIO = 0.6
SAMPLE_KEY = ROW_ID
SPLIT_KEY = [KEY]
#: Column with a hash of the source positions of the rows that a row was joined from. Seeded draws
#: use it, so they judge repeated rows one by one and depend neither on the join's plan nor on a retry.
POSITION = "source_position"
#: Settings that name the folder of a stored modelling table, whole or kept by year.
STORED_TABLE = "spark.roadlens.modellingTable"
YEARLY_TABLE = "spark.roadlens.yearlyModellingTable"
YEAR = "year"


def placed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three tables as delivered, with the source position of every row."""
    position = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    return {name: df.withColumn(POSITION, position) for name, df in read_tables(spark, data_dir, TABLES).items()}


def cleaned_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three tables with incomplete rows dropped."""
    return {name: drop_incomplete(df) for name, df in placed_tables(spark, data_dir).items()}


def modelling_rows(tables: dict[str, DataFrame], hot_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """M from cleaned tables: join on the accident key and add the binary label.

    Where the tables carry the source position of their rows, M has one made of all three.
    """
    joined = join_on_key([(n, tables[n]) for n in (ACCIDENTS, CASUALTIES, VEHICLES)], KEY, hot_rows=hot_rows)
    positions = [f"{POSITION}_{name}" for name in TABLES]
    if positions[0] in joined.columns:
        joined = joined.withColumn(POSITION, F.xxhash64(*positions)).drop(*positions)
    return joined.withColumn(LABEL, binary_label(SEVERITY, negatives=(3,)))


def build_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """M: read from the stored table that a setting names, or joined from the Parquet tables.

    :func:`modelling_table` writes the folder for ``spark.roadlens.modellingTable`` and
    ``plans.yearly`` the one for ``spark.roadlens.yearlyModellingTable``, so later jobs don't join again.
    """
    yearly = spark.conf.get(YEARLY_TABLE, None)
    if yearly:
        return read_parts(spark, yearly, YEAR, position=POSITION).drop(YEAR)
    stored = spark.conf.get(STORED_TABLE, None)
    return spark.read.parquet(stored) if stored else modelling_rows(cleaned_tables(spark, data_dir))


def rebalanced(m: DataFrame, seed: int = SEED, u_column: str | None = None) -> DataFrame:
    """S: keyed rebalancing of M by label."""
    return keyed_sample(m, LABEL, REBALANCE, SAMPLE_KEY, seed=seed, purpose="sample", u_column=u_column)


def split(s: DataFrame, seed: int = SEED) -> DataFrame:
    """S with ``part`` = 'train' or 'test', keyed on the accident."""
    return keyed_split(s, TRAIN_RATIO, SPLIT_KEY, seed=seed, purpose="split")


def train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(T, E) with every column of M."""
    parts = split(rebalanced(build_modelling_table(spark, data_dir)))
    return parts.filter(F.col("part") == "train").drop("part"), parts.filter(F.col("part") == "test").drop("part")


# ---------------------------------------------------------------- jobs


def accident_table_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned accidents x casualties x vehicles on the accident key (c x v rows per accident)."""
    tables = cleaned_tables(spark, data_dir)
    joined = join_on_key([(n, tables[n]) for n in (ACCIDENTS, CASUALTIES, VEHICLES)], KEY)
    return joined.select(
        KEY, "Casualty_Reference", "Vehicle_Reference_casualties", "Vehicle_Reference_vehicles",
        SEVERITY, "Accident_Severity", "Vehicle_Type",
    )


def modelling_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build M, write it as a table for later jobs and return its identifying columns.

    Name the same new folder ``path`` in ``spark.roadlens.modellingTable`` to let later jobs read it.
    """
    path = path or fresh_path(spark, "modelling_table")
    modelling_rows(cleaned_tables(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select(*ROW_ID, SEVERITY, LABEL)


def casualty_severity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw casualty with its binary label (null when the severity is null)."""
    cas = read_tables(spark, data_dir, [CASUALTIES])[CASUALTIES]
    return cas.select(KEY, "Casualty_Reference", SEVERITY, binary_label(SEVERITY).alias(LABEL))


def keyed_rebalance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """S with the hash-derived uniform that decided each row."""
    s = rebalanced(build_modelling_table(spark, data_dir), u_column="sample_u")
    return s.select(*ROW_ID, LABEL, "sample_u")


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of S with its part, all rows of one accident in the same part."""
    return split(rebalanced(build_modelling_table(spark, data_dir))).select(*ROW_ID, LABEL, "part")


def rebalance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random (seeded) rebalancing of M: keep 0.9 of severe rows and 0.1 of slight rows."""
    m = build_modelling_table(spark, data_dir).select(*ROW_ID, LABEL, POSITION)
    return keyed_sample(m, LABEL, REBALANCE, [POSITION], SEED, "random sample").drop(POSITION)


def equal_class_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly as many slight as severe rows of M: those with the smallest keyed uniform."""
    m = build_modelling_table(spark, data_dir).withColumn("sample_u", keyed_uniform("sample", SEED, *SAMPLE_KEY))
    return equal_classes(m, LABEL, SAMPLE_KEY, "sample_u").select(*ROW_ID, LABEL, "sample_u")


def uniform_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random (seeded) half of M, whatever the label."""
    m = build_modelling_table(spark, data_dir).select(*ROW_ID, LABEL, POSITION)
    return m.filter(keyed_uniform("uniform sample", SEED, POSITION) < 0.5).drop(POSITION)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random (seeded) 60/40 split of S row by row; an accident may fall in both parts."""
    s = rebalanced(build_modelling_table(spark, data_dir)).select(*ROW_ID, LABEL, POSITION)
    return keyed_split(s, TRAIN_RATIO, [POSITION], SEED, "random split").drop(POSITION)


def sample_split_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the sample, the training part and the test part, in one pass over S."""
    parts = split(rebalanced(build_modelling_table(spark, data_dir)))
    wide = parts.agg(
        F.count(F.lit(1)).alias("sample"),
        F.count_if(F.col("part") == "train").alias("train"),
        F.count_if(F.col("part") == "test").alias("test"),
    )
    return wide.select(F.expr("stack(3, 'sample', sample, 'train', train, 'test', test) as (dataset, row_count)"))


def label_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of S: rows per label value."""
    s = rebalanced(build_modelling_table(spark, data_dir))
    return s.groupBy(LABEL).agg(F.count(F.lit(1)).alias("row_count"))


def split_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, accidents and share of the part per (part, label)."""
    parts = split(rebalanced(build_modelling_table(spark, data_dir)))
    counts = parts.groupBy("part", LABEL).agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct(KEY).alias("accident_count")
    )
    per_part = Window.partitionBy("part")
    return counts.withColumn("share", F.col("row_count") / F.sum("row_count").over(per_part))


def drop_incomplete_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three cleaned tables and report rows read, kept and dropped per table.

    Each table becomes a folder of its name in ``out_dir``, which must not hold one yet.

    The counts come from one aggregation over each raw table, using the same null test
    (NaN included) that cleaning applies.
    """
    raw = read_tables(spark, data_dir, TABLES)
    out_dir = out_dir or fresh_path(spark, "cleaned")
    parts = []
    for name, df in raw.items():
        drop_incomplete(df).write.parquet(f"{out_dir}/{name}")
        counts = with_null_report(df).agg(
            F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("null_count") == 0).alias("rows_kept")
        )
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"), "rows_in", "rows_kept",
                (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
