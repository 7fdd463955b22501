"""CSV exports in and out: typed ingestion, inferred schemas and the report file."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions import is_null_or_nan
from roadlens.plans.evaluation import model_comparison_report
from roadlens.schemas import KEY, SCHEMAS
from roadlens.session import fresh_path
from roadlens.sources import read_csv, read_report_csv
from roadlens.sources import write_report_csv as write_report_folder

REPORT_SCHEMA = T.StructType([
    T.StructField("row_number", T.IntegerType()),
    T.StructField("ModelName", T.StringType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("f_one_score", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
])


def table_measures(df: DataFrame, table_name: str, key: str = KEY) -> DataFrame:
    """Rows, distinct keys, null cells and total characters of text cells, in one pass.

    Two tables with equal measures almost surely hold the same rows and values, so this
    checks that a read lost, added or changed nothing.
    """
    nulls = sum((is_null_or_nan(f.name, f.dataType).cast("long") for f in df.schema.fields), F.lit(0).cast("long"))
    chars = sum(
        (F.coalesce(F.length(F.col(f.name)), F.lit(0)).cast("long") for f in df.schema.fields if isinstance(f.dataType, T.StringType)),
        F.lit(0).cast("long"),
    )
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(key).alias("distinct_keys"),
        F.sum(nulls).cast("bigint").alias("null_cells"),
        F.sum(chars).cast("bigint").alias("text_chars"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def ingest_csv_exports(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read headered CSV exports with the explicit schemas and write each as a typed table.

    ``folders`` maps a table name to its CSV folder. Returns per-table measures of the
    written typed tables, to be compared with the same measures of the source.
    """
    parts = []
    for name, path in folders.items():
        typed = fresh_path(spark, f"typed_{name}")
        read_csv(spark, path, SCHEMAS[name]).write.parquet(typed)
        parts.append(table_measures(spark.read.parquet(typed), name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def inferred_schemas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Column types Spark guesses from the text of each CSV export (an extra inference pass).

    One row per (table_name, position, column_name, inferred_type, declared_type).
    Keys such as ``2015E10001`` can be guessed as numbers: pass an explicit schema.
    """
    rows = []
    for name, path in folders.items():
        declared = {f.name: f.dataType.simpleString() for f in SCHEMAS.get(name, T.StructType()).fields}
        for i, f in enumerate(read_csv(spark, path).schema.fields):
            rows.append((name, i, f.name, f.dataType.simpleString(), declared.get(f.name)))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, inferred_type string, declared_type string"
    )


def write_report_csv_roundtrip(spark: SparkSession, report: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a comparison report as CSV with a leading unnamed row number and read it back."""
    cols = ["ModelName", "recall", "accuracy", "f_one_score", "precision"]
    write_report_folder(report.select(*cols, "model_order"), path, ["model_order"], cols, mode=mode)
    return read_report_csv(spark, path, REPORT_SCHEMA)


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule-scored comparison report written as CSV to a fresh folder and read back."""
    report = model_comparison_report(spark, data_dir).withColumn(
        "model_order",
        F.when(F.col("ModelName") == "DecisionTree", 0).when(F.col("ModelName") == "RandomForest", 1).otherwise(2),
    )
    # The folder is new and made by this run, so overwriting it replaces nothing else.
    return write_report_csv_roundtrip(spark, report, fresh_path(spark, "report_csv"), mode="overwrite")
