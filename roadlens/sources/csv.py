"""Headered CSV input and output.

Reading with an explicit schema skips the inference pass and keeps keys such as
``2015E10001`` as text. Inference is still available because the original exports were
read that way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlens.operators.ranking import global_index


#: Reader options, for batches and streams alike, that neither change nor lose a value.
EXACT = {
    "header": True, "mode": "FAILFAST", "enforceSchema": False, "nullValue": "\0", "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, line_breaks: bool = False) -> DataFrame:
    """A headered CSV file or folder. Without a schema, column types are inferred from text.

    Empty fields read as null and quoted empty fields as empty text. With a schema, values are
    never re-typed by guessing; a header whose names differ from the schema's, or a value that
    doesn't fit its type, fails the read. Without one, a column whose name is empty is called
    ``_c<position>``. Large files are split among tasks; set ``line_breaks`` for files whose
    values hold line breaks, each of which then is read by one task.
    """
    reader = spark.read.options(**EXACT).option("multiLine", line_breaks)
    if schema is None:
        return reader.options(inferSchema=True, enforceSchema=True).csv(path)
    return reader.schema(schema).csv(path)


def read_csv_tables(
    spark: SparkSession, folders: Mapping[str, str], schemas: Mapping[str, StructType] | None = None
) -> dict[str, DataFrame]:
    """Several headered CSV folders by table name, each with its schema when given."""
    return {
        name: read_csv(spark, path, None if schemas is None else schemas[name]) for name, path in folders.items()
    }


def write_csv(df: DataFrame, path: str, single_part: bool = False, mode: str = "errorifexists") -> None:
    """Write a headered CSV folder at ``path``; nulls become empty fields.

    The folder must not exist unless ``mode`` says otherwise ("overwrite" replaces it).
    ``single_part`` writes one file, which funnels the data through one task: use it only
    for small reports.
    """
    out = df.coalesce(1) if single_part else df
    (
        out.write.mode(mode).option("header", True).option("emptyValue", '""').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )


def write_report_csv(
    report: DataFrame, path: str, order_by: Sequence[str], columns: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write a report at ``path``: a leading unnamed, 0-based row number, then ``columns``.

    Rows are numbered in ``order_by`` order and the header line starts with an empty
    name, the layout of a pandas-style report. Doubles are written as shortest round-trip
    decimal text and nulls as empty fields. A report has one row per model, so it is
    written as a single file. The folder must not exist unless ``mode`` is "overwrite".
    """
    cols = list(columns) if columns else [c for c in report.columns if c not in order_by]
    numbered = global_index(report, order_by, "__row_number")
    out = numbered.select(F.col("__row_number").cast("int").alias(""), *cols).orderBy(F.col(""))
    out.coalesce(1).write.mode(mode).option("header", True).option("emptyValue", "").csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by :func:`write_report_csv`; the first field is the row number."""
    return spark.read.option("header", True).option("enforceSchema", True).schema(schema).csv(path)
