"""Streaming ingestion, counting, enrichment, monthly closing and scoring."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from roadlens.functions import binary_label, parse_dmy_date
from roadlens.operators.cleaning import drop_incomplete, once_per_key
from roadlens.operators.features import assemble_features
from roadlens.plans.modelling import modelling_rows
from roadlens.schemas import ACCIDENTS, FEATURES, KEY, LABEL, NATURAL_KEYS, ROW_ID, SCHEMAS, SEVERITY
from roadlens.sources.csv import EXACT
from roadlens.sources.parts import BATCH, add_batch, read_batches


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_stream(
    spark: SparkSession, table: str, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 4
) -> None:
    """Append newly landed CSV files of one table to a clean table, once per natural key.

    Files are read once each with the table's explicit schema; incomplete rows are
    dropped, and a natural key (the accident key, plus the casualty or vehicle reference
    for the child tables) already seen in any earlier file is dropped. The
    de-duplication state lives in the checkpoint and grows with the number of distinct
    keys; use the RocksDB state store on a cluster. The Parquet sink commits each batch
    atomically, so a restart neither loses nor repeats rows.
    """
    stream = (
        spark.readStream.schema(SCHEMAS[table]).options(**EXACT)
        .option("maxFilesPerTrigger", files_per_batch).csv(source_dir)
    )
    clean = drop_incomplete(stream).dropDuplicates(list(NATURAL_KEYS[table]))
    _run(clean.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint_dir))


def ingest_accident_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 4
) -> None:
    """Append newly landed accident CSV files to a clean table with one row per accident key."""
    ingest_stream(spark, ACCIDENTS, source_dir, table_dir, checkpoint_dir, files_per_batch)


def label_count_stream(
    spark: SparkSession, source_dir: str, schema: StructType, table_dir: str, checkpoint_dir: str,
    files_per_batch: int = 2,
) -> None:
    """Keep running casualty counts per severity label (null its own group).

    The counts are streaming-aggregation state in the checkpoint, so a restart continues
    them. Each batch appends the complete, current counts as a new folder
    ``epoch=<batch>/attempt=<id>`` (nothing is deleted or replaced); :func:`label_counts`
    reads the latest committed batch.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    counts = stream.groupBy(binary_label(SEVERITY).alias(LABEL)).agg(F.count(F.lit(1)).alias("row_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{table_dir.rstrip('/')}/epoch={batch_id}/attempt={uuid.uuid4().hex}")

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir))


def label_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts of the latest committed batch written by :func:`label_count_stream`."""
    published = spark.read.parquet(table_dir)
    epoch = published.agg(F.max("epoch")).first()[0]
    latest = published.filter(F.col("epoch") == epoch)
    attempt = latest.agg(F.min("attempt")).first()[0]
    return latest.filter(F.col("attempt") == attempt).select(LABEL, "row_count")


def enrich_casualty_stream(
    spark: SparkSession, source_dir: str, schema: StructType, accidents: DataFrame, table_dir: str,
    checkpoint_dir: str, files_per_batch: int = 2,
) -> None:
    """Append each arriving casualty joined with its accident's force, severity and speed limit.

    ``accidents`` is the table at rest, taken once per key; orphan casualties are dropped
    by the inner stream-static join.
    """
    static = once_per_key(accidents.select(KEY, "Police_Force", "Accident_Severity", "Speed_limit"), [KEY])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    enriched = stream.select(KEY, "Casualty_Reference", SEVERITY).join(static, KEY)
    _run(enriched.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint_dir))


def score_stream(
    spark: SparkSession, model_dir: str, source_dir: str, schema: StructType, table_dir: str,
    checkpoint_dir: str, files_per_batch: int = 2,
) -> None:
    """Append decision-tree predictions for arriving modelling rows.

    The saved model is loaded once, when the query is defined; each batch only applies it.
    """
    model = DecisionTreeClassificationModel.load(model_dir)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    keep = [*ROW_ID, LABEL]
    scored = model.transform(assemble_features(stream.select(*dict.fromkeys([*keep, *FEATURES])), FEATURES))
    out = scored.select(*keep, F.col("prediction").cast("double").alias("prediction"))
    _run(out.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint_dir))


def monthly_count_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, lateness_days: int = 31,
    files_per_batch: int = 1, salt_buckets: int = 16,
) -> None:
    """Count accidents per calendar month of their date, closing each month late.

    Event time is the accident date. The watermark trails the latest date seen by
    ``lateness_days``; a month is closed, emitted once and its state dropped when the
    watermark passes the month's end. Reports for a month that is already closed are
    dropped, so a closed month's count never changes. An accident that is sent again counts
    once: the keys seen so far are remembered in the checkpoint.

    A busy month is split over ``salt_buckets`` groups (by a hash of the accident key),
    each with its own one-number state, so no single task receives all of a month's
    rows. The table holds one row per (month, bucket); :func:`monthly_counts` sums them.
    """
    stream = (
        spark.readStream.schema(SCHEMAS[ACCIDENTS]).options(**EXACT)
        .option("maxFilesPerTrigger", files_per_batch).csv(source_dir)
    )
    day = parse_dmy_date("Date")
    events = (
        stream.select(KEY, day.alias("accident_date")).dropDuplicates([KEY])
        .filter(F.col("accident_date").isNotNull())
        .select(
            F.date_format("accident_date", "yyyy-MM").alias("month"),
            F.pmod(F.xxhash64(KEY), F.lit(salt_buckets)).cast("int").alias("bucket"),
            # UTC midnight of the date, whatever the session time zone.
            F.timestamp_seconds(F.unix_date("accident_date").cast("bigint") * 86400).alias("event_time"),
        )
        .withWatermark("event_time", f"{lateness_days} days")
    )

    def close_months(key, batches, state):
        import pandas as pd

        month, bucket = key
        empty = pd.DataFrame({
            "month": pd.Series([], dtype=str), "bucket": pd.Series([], dtype="int32"),
            "accidents": pd.Series([], dtype="int64"),
        })

        def closed(count):
            return pd.DataFrame({"month": [month], "bucket": [int(bucket)], "accidents": [int(count)]})

        if state.hasTimedOut:
            (count,) = state.get
            state.remove()
            yield closed(count)
            return
        end = pd.Timestamp(month + "-01", tz="UTC") + pd.offsets.MonthBegin(1)
        end_ms = int(end.value // 1_000_000)
        seen = sum(len(b) for b in batches)
        if end_ms <= state.getCurrentWatermarkMs():
            # The month is closed: these reports came too late and are dropped. If the
            # month is still held, it is emitted now, without them.
            if state.exists:
                (count,) = state.get
                state.remove()
                yield closed(count)
            return
        if seen or state.exists:
            total = (state.get[0] if state.exists else 0) + seen
            state.update((total,))
            state.setTimeoutTimestamp(max(end_ms, state.getCurrentWatermarkMs() + 1))
        yield empty

    closed_months = events.groupBy("month", "bucket").applyInPandasWithState(
        close_months,
        outputStructType="month string, bucket int, accidents long",
        stateStructType="accidents long",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    _run(
        closed_months.writeStream.format("parquet").option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
    )


def monthly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Closed months and their accident counts from :func:`monthly_count_stream`'s table."""
    return spark.read.parquet(table_dir).groupBy("month").agg(F.sum("accidents").cast("bigint").alias("accidents"))


def modelling_row_stream(
    spark: SparkSession, source_dirs: dict[str, str], table_dir: str, checkpoint_dir: str, files_per_batch: int = 100
) -> None:
    """Append modelling rows from three feeds of Parquet files, in whatever order reports, casualties and vehicles arrive.

    ``source_dirs`` names the folder of each table. Incomplete rows are dropped on arrival. A
    joined row is written in the batch that brings the last of its three parts and never
    changes; repeated rows multiply as in a join of the whole tables. Read them with
    :func:`streamed_modelling_rows`.

    A part may come any time later, so complete rows are kept beside the joined ones, in
    ``table_dir``/arrived. Each batch joins what it brings with the earlier rows of the same
    accidents. It looks for those in all earlier rows: prefer few large batches to many small ones.
    """
    feeds = []
    for name, folder in source_dirs.items():
        rows = drop_incomplete(spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(folder))
        feeds.append(rows.select(F.lit(name).alias("feed"), F.struct(*rows.columns).alias(name)))
    arrivals = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)

    def join_arrivals(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, f"{table_dir}/arrived", batch_id, "feed")
        arrived = read_batches(spark, f"{table_dir}/arrived")
        fresh = F.col(BATCH) == batch_id
        tables = {name: arrived.filter(F.col("feed") == name).select(f"{name}.*", fresh.alias("fresh")) for name in source_dirs}
        if batch_id:
            touched = arrived.filter(fresh).select(F.coalesce(*(f"{name}.{KEY}" for name in source_dirs)).alias(KEY)).distinct()
            tables = {name: df.join(touched, KEY, "left_semi") for name, df in tables.items()}
        marks = [f"fresh_{name}" for name in source_dirs]
        add_batch(modelling_rows(tables, hot_rows=None).filter(" or ".join(marks)).drop(*marks), f"{table_dir}/joined", batch_id)

    _run(arrivals.writeStream.foreachBatch(join_arrivals).option("checkpointLocation", checkpoint_dir))


def streamed_modelling_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows that :func:`modelling_row_stream` has joined so far."""
    return read_batches(spark, f"{table_dir}/joined").drop(BATCH)
