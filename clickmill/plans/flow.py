"""The whole flow on one lasting store: ingest new topic records, stage them, keep the mart current."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators import quality
from clickmill.operators.staging import stage_events
from clickmill.plans import models
from clickmill.schemas import RAW_EVENTS
from clickmill.sources.tables import has_files, path_exists
from clickmill.streaming import ingest, mart, pace

log = logging.getLogger(__name__)


def _paths(store: str) -> tuple[str, str]:
    return os.path.join(store, "events"), os.path.join(store, "models")


def update_models(spark: SparkSession, store: str) -> None:
    """Stage the events that came into ``store`` since the last update, and add them to the mart.

    Only files that are new are read, in the order in which ingest finished them.
    """
    events, root = _paths(store)
    if not has_files(spark, events):
        return
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_EVENTS)
    records = spark.readStream.schema(f"{columns}, outcome string").parquet(events)
    accepted = records.where(F.col("outcome") == ingest.ACCEPTED).select(*RAW_EVENTS.names)
    add_to_mart = mart.mart_writer(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        models.write_staging(stage_events(batch), os.path.join(root, models.STAGING_TABLE, f"batch={batch_id}"))
        add_to_mart(batch, batch_id)

    accepted.writeStream.foreachBatch(write).option(
        "checkpointLocation", os.path.join(root, "_checkpoints", "models")
    ).trigger(availableNow=True).start().awaitTermination()


def report_store(spark: SparkSession, store: str) -> DataFrame:
    """Run the data tests over the typed staging table and return one row: stored and skipped events, and the funnel."""
    events, root = _paths(store)
    staged = models.read_staging(spark, os.path.join(root, models.STAGING_TABLE))
    staged.createOrReplaceTempView(models.STAGING_TABLE)
    current = mart.current_mart(spark, root)
    quality.dq_report(staged, current).withColumn("run_at", F.current_timestamp()).coalesce(1).write.mode(
        "overwrite"
    ).parquet(os.path.join(root, models.TESTS_TABLE))
    outcomes = (
        spark.read.schema("outcome string").parquet(events) if has_files(spark, events)
        else spark.createDataFrame([], "outcome string")
    )
    counts = {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()}  # two outcomes at most
    return current.select(
        F.lit(counts.get(ingest.ACCEPTED, 0)).cast("long").alias("stored_events"),
        F.lit(counts.get(ingest.QUARANTINED, 0)).cast("long").alias("skipped_events"),
        *current.columns,
    )


def stop_file(spark: SparkSession, root: str) -> Callable[[], bool]:
    """Whether someone has put a file named ``STOP`` into ``root``."""
    return lambda: path_exists(spark, os.path.join(root, "STOP"))


def ingest_records(spark: SparkSession, records: DataFrame, root: str, every: str | None = None) -> None:
    """Ingest the stream ``records`` into ``root`` once, or at a pace until Ctrl-C or a ``STOP`` file; report the counts."""
    events, _ = _paths(root)
    ingest_at_pace(spark, records, events, os.path.join(root, "_checkpoint"), every, lambda: None, stop_file(spark, root))


def ingest_at_pace(
    spark: SparkSession, records: DataFrame, events: str, positions: str, every: str | None,
    after_run: Callable[[], None], should_stop: Callable[[], bool],
) -> None:
    """Ingest again and again, with ``after_run`` after each time, and log the counts of all runs at the end."""
    stored = skipped = 0

    def run() -> None:
        nonlocal stored, skipped
        counters = ingest.run_record_ingest(spark, records, events, positions)
        stored, skipped = stored + counters.valid_count, skipped + counters.invalid_count
        after_run()

    runs = pace.repeat(run, every, should_stop)
    log.info("ingest ended after %d runs: %d events stored, %d skipped", runs, stored, skipped)


def ingest_to_mart(spark: SparkSession, records: DataFrame, store: str, every: str | None = None) -> DataFrame:
    """Ingest the stream ``records`` into ``store`` and keep its models current.

    The store keeps accepted events, rejects with their reason, and the read
    positions, so the next run on it reads only what is new. With ``every``
    (such as ``1 minute``) this goes on at that pace, and the mart is right
    after each round, until Ctrl-C or a file named ``STOP`` in ``store`` ends
    it after the round in progress. The data tests run then.
    """
    events, _ = _paths(store)
    ingest_at_pace(
        spark, records, events, os.path.join(store, "_positions"), every,
        lambda: update_models(spark, store), stop_file(spark, store),
    )
    return report_store(spark, store)
