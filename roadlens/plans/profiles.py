"""Column profiles of the raw tables and of the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import binary_label
from roadlens.operators import profiling as p
from roadlens.plans.modelling import STORED_TABLE, YEARLY_TABLE, build_modelling_table, cleaned_tables, train_test
from roadlens.schemas import ACCIDENTS, CASUALTIES, FEATURES, KEY, LABEL, SEVERITY, TABLES, VEHICLES, coded_columns
from roadlens.sources import read_tables, stored


def value_counts_all_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value of every coded integer column, nulls included."""
    parts = [p.coded_value_counts(df, name, coded_columns(name)) for name, df in read_tables(spark, data_dir, TABLES).items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column: nulls, -1 codes and blank strings."""
    parts = [p.missingness(df, name) for name, df in read_tables(spark, data_dir, TABLES).items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def profile_of_join(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile of every feature over the modelling table, from cleaned tables and without joining them.

    A row appears in the join once for each pair of matching rows in the other two tables. So
    each table is profiled by itself, its rows weighted by the other tables' rows for their
    accident. Those counts are stored first, which lets Spark split an accident that fills a
    large part of a table over several tasks.
    """
    label, zero, one = binary_label(SEVERITY), F.lit(0), F.lit(1)
    kinds = ["reports", "vehicles", "slight", "severe"]
    rows = tables[ACCIDENTS].select(KEY, one, zero, zero, zero).toDF(KEY, *kinds)
    rows = rows.union(tables[VEHICLES].select(KEY, zero, one, zero, zero)).union(tables[CASUALTIES].select(KEY, zero, zero, 1 - label, label))
    counts = rows.groupBy(KEY).agg(*(F.sum(kind).alias(kind) for kind in kinds))
    counts = stored(counts.filter("reports > 0 and vehicles > 0 and slight + severe > 0"), "rows-per-accident")
    reports, vehicles, slight, severe = map(F.col, kinds)
    weights = {
        ACCIDENTS: (vehicles * slight, vehicles * severe),
        CASUALTIES: (reports * vehicles * (1 - label), reports * vehicles * label),
        VEHICLES: (reports * slight, reports * severe),
    }
    parts = []
    for name in TABLES:
        own = [c for c in FEATURES if c in tables[name].columns]
        in_slight, in_severe = weights[name]
        weighted = tables[name].join(counts, KEY).select(*own, in_slight.alias("__slight"), in_severe.alias("__severe"))
        parts.append(p.class_statistics(weighted, own, ["__slight", "__severe"]))
    return p.class_profile(parts[0].union(parts[1]).union(parts[2]))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every feature over M with its ``position``; a stored M is read as it is."""
    if spark.conf.get(YEARLY_TABLE, None) or spark.conf.get(STORED_TABLE, None):
        m = build_modelling_table(spark, data_dir).withColumn("__slight", 1 - F.col(LABEL))
        profile = p.class_profile(p.class_statistics(m, FEATURES, ["__slight", LABEL]))
    else:
        profile = profile_of_join(cleaned_tables(spark, data_dir))
    position = F.array_position(F.array(*map(F.lit, FEATURES)), F.col("feature")) - 1
    return profile.withColumn("position", position.cast("int"))


def describe_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, max and -1 count of all 59 features over M."""
    return feature_profile(spark, data_dir).select("feature", "position", "count", "mean", "stddev", "min", "max", "minus_one")


def describe_longitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min and max of Longitude over the training rows."""
    train, _ = train_test(spark, data_dir)
    return p.describe_numeric(train, "Longitude")


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each feature with the label over M, exposing proxy columns."""
    return feature_profile(spark, data_dir).select("feature", "position", "correlation")
