"""Model builds: staging, the funnel mart, data tests, and incremental/backfill jobs.

Tables are written as parquet folders. Staging is partitioned by UTC event
date so date-bounded reports prune files instead of re-parsing JSON.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.time import utc_date
from clickmill.operators import funnel, metrics, quality, staging
from clickmill.sources.markers import add_marker, names_in
from clickmill.sources.tables import has_files

STAGING_TABLE = "stg_events"
MART_TABLE = "fct_conversion_funnel"
TESTS_TABLE = "data_test_results"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


STAGED_TABLE_SCHEMA = (
    "user_id string, session_id string, event_type string, sku string, price double, "
    "event_at timestamp, ingested_at timestamp, event_date date"
)


def _staged_schema_columns() -> list[str]:
    return ["user_id", "session_id", "event_type", "sku", "price", "event_at", "ingested_at"]


def write_staging(staged: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write staged events partitioned by their UTC event date.

    The ``rebalance`` hint lets adaptive execution split a date holding a
    large share of the rows over several tasks (and merge small ones), so
    no single task writes a whole busy day.
    """
    (
        staged.withColumn("event_date", utc_date(F.col("event_at")))
        .hint("rebalance", "event_date")
        .write.mode(mode)
        .partitionBy("event_date")
        .parquet(path)
    )


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The staged table written by :func:`write_staging` (empty when nothing was staged)."""
    if not has_files(spark, path):
        return spark.createDataFrame([], STAGED_TABLE_SCHEMA).select(*_staged_schema_columns())
    return spark.read.schema(STAGED_TABLE_SCHEMA).parquet(path).select(*_staged_schema_columns())


def refresh_models(spark: SparkSession, raw: DataFrame, models_root: str) -> DataFrame:
    """Rebuild staging from ``raw``, overwrite the funnel mart, then run the data tests.

    Staging is published as a table (and a temporary view named
    ``stg_events``); the mart is overwritten in full, so reruns replace it;
    the eleven data tests run against the new tables and their results are
    written whether they pass or fail. Returns the rewritten mart.
    """
    staging_path = os.path.join(models_root, STAGING_TABLE)
    mart_path = os.path.join(models_root, MART_TABLE)
    tests_path = os.path.join(models_root, TESTS_TABLE)

    write_staging(staging.stage_events(raw), staging_path)
    staged = read_staging(spark, staging_path)
    staged.createOrReplaceTempView(STAGING_TABLE)

    funnel.conversion_funnel(staged).coalesce(1).write.mode("overwrite").parquet(mart_path)
    mart = spark.read.parquet(mart_path)

    run_at = datetime.now(timezone.utc)
    (
        quality.dq_report(staged, mart)
        .withColumn("run_at", F.lit(run_at))
        .coalesce(1)
        .write.mode("overwrite")
        .parquet(tests_path)
    )
    return mart


def write_dq_report(staged: DataFrame, path: str) -> DataFrame:
    """Run the eleven data tests on ``staged`` and its mart; return the results table written."""
    quality.dq_report(staged).coalesce(1).write.mode("overwrite").parquet(path)
    return staged.sparkSession.read.parquet(path)


def incremental_stage_events(
    spark: SparkSession,
    raw: DataFrame,
    staged_path: str,
    mark_path: str,
    since: datetime | None = None,
) -> DataFrame:
    """Stage raw rows stored after ``since`` and append them to the staged table.

    ``since=None`` is a first run over every row. The filter on
    ``ingested_at`` reaches the parquet reader, so older row groups are
    skipped. The new high-water mark (the greatest ``ingested_at`` among
    the rows read, from a read of that column alone) is recorded at
    ``mark_path`` after the write, beside the earlier ones; without new rows it stays as it was. Returns the newly staged rows.

    Each run writes under its own ``since`` partition with dynamic overwrite:
    if a run dies after writing but before recording its mark, the retry
    (from the same mark) replaces that partition instead of adding the rows
    a second time. A first run on a table that already has rows of later
    runs fails, since it would stage their rows again: the marks are lost.
    """
    if since is None and set(names_in(spark, staged_path)) - {"run_since=-1", "_SUCCESS", "._SUCCESS.crc"}:
        raise ValueError(f"{staged_path} has rows of several runs, but no mark says up to where; pass since")
    if since is not None and since.tzinfo is None:
        since = since.replace(tzinfo=timezone.utc)  # naive marks are UTC
    newer = raw if since is None else raw.where(F.col("ingested_at") > F.lit(since))
    newest = newer.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
    if newest is not None:  # rows that arrive during the run wait for the next one
        newer = newer.where(F.unix_micros("ingested_at") <= newest)
    new_rows = staging.stage_events(newer)
    run_token = -1 if since is None else (since - EPOCH) // timedelta(microseconds=1)
    (
        new_rows.withColumn("run_since", F.lit(run_token))
        .withColumn("event_date", utc_date(F.col("event_at")))
        .hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_since", "event_date")
        .parquet(staged_path)
    )
    if newest is not None:
        add_marker(spark, mark_path, f"micros={newest}")
    if not has_files(spark, staged_path):
        return read_staging(spark, staged_path)
    appended = spark.read.schema(f"{STAGED_TABLE_SCHEMA}, run_since long").parquet(staged_path).where(F.col("run_since") == run_token)
    return appended.select(*_staged_schema_columns())


def read_high_water_mark(spark: SparkSession, mark_path: str) -> datetime | None:
    """The latest mark that an incremental run recorded, or None before the first."""
    marks = [int(name.removeprefix("micros=")) for name in names_in(spark, mark_path) if name.startswith("micros=")]
    return EPOCH + timedelta(microseconds=max(marks)) if marks else None


def hourly_counts_backfill(parsed: DataFrame, path: str) -> DataFrame:
    """Rebuild hourly event counts for the whole history, written by event date.

    Dynamic partition overwrite replaces only the dates this run produced;
    other dates in the table stay as they are.
    """
    series = metrics.hourly_counts(parsed).select(
        utc_date(F.col("hour")).alias("event_date"), "hour", "event_type", "event_count"
    )
    (
        series.repartition("event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )
    return parsed.sparkSession.read.schema(series.schema).parquet(path).select(
        "event_date", "hour", "event_type", "event_count"
    )

