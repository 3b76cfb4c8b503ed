"""Jobs over the whole event history: one typed history, erasure of users, and lost records."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators import staging
from clickmill.operators.files import RETRY_MARKER, judge_lines
from clickmill.operators.offsets import group_positions
from clickmill.operators.quality import dedupe_raw_events
from clickmill.operators.validation import OK, judge
from clickmill.plans import models
from clickmill.plans.event_store import EventStore
from clickmill.plans.raw_table import stored_positions_in_range

POSITION = ["src_partition", "src_offset"]
TYPED = ["user_id", "session_id", "event_type", "sku", "price", "event_at"]
HISTORY_SCHEMA = (
    "source string, user_id string, session_id string, event_type string, sku string, price double, "
    "event_at timestamp, src_partition int, src_offset bigint, file_path string, line_no int"
)


def first_uploads(lines: DataFrame) -> DataFrame:
    """``lines`` without files that were uploaded again while their first upload is here too."""
    paths = lines.select("file_path").distinct()
    again = paths.where(F.col("file_path").contains(RETRY_MARKER)).select(
        F.col("file_path").alias("again"), F.replace("file_path", F.lit(RETRY_MARKER), F.lit("/")).alias("file_path")
    )
    repeated = again.join(paths, "file_path", "left_semi").select(F.col("again").alias("file_path"))
    return lines.join(repeated, "file_path", "left_anti")


def unify_event_history(raw: DataFrame, messages: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Write one typed history of stored, topic and uploaded events to ``path`` and return it.

    Replays and repeated uploads are removed by their position or path.
    Events are never matched by content, so equal ones at different places stay.
    """
    def rows(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), *[c for c in df.columns if c in (*TYPED, *POSITION, "file_path", "line_no")])

    stored = staging.staging_filter(
        staging.parse_raw_events(dedupe_raw_events(raw), columns=(*TYPED, *POSITION))
    )
    unseen = messages.join(stored_positions_in_range(raw, messages), POSITION, "left_anti")
    topic = judge(unseen, "value", with_event_time=True).where(F.col("reason") == OK)
    files = judge_lines(first_uploads(lines), with_event_time=True).where(F.col("reason") == OK)
    history = rows(stored, "stored").unionByName(rows(topic, "topic")).unionByName(
        rows(files, "file"), allowMissingColumns=True
    )
    history.write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.schema(HISTORY_SCHEMA).parquet(path)


def erase_user_events(spark: SparkSession, raw: DataFrame, user_ids: Iterable[str], root: str) -> DataFrame:
    """Erase the events of ``user_ids`` from the event store at ``root`` and rebuild what derives from it.

    An empty store first takes over ``raw``; later runs work on what the
    store holds. Variants of an id that differ in case or outer white space go
    too. The store's live version changes in one step. Its history tells the
    number of erased rows, and ``erasures`` the number and any older folders that are
    left to delete. Staging and mart are rebuilt below ``root``. Returns the remaining rows.
    """
    store = EventStore(spark, root)
    if not store.versions():
        store.load(raw)
    left = store.erase(user_ids)
    spark.createDataFrame(
        [(store.versions()[-1]["removed_rows"], left)], "erased_rows long, folders_to_delete array<string>"
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "erasures"))
    models.refresh_models(spark, store.read(), root)
    return store.read()


def audit_ingest_losses(
    raw: DataFrame, messages: DataFrame, commits: DataFrame, group_id: str, recovery_path: str
) -> DataFrame:
    """Per topic partition, what became of its records; lost ones are written for another ingest.

    A record is stored, or pending if the group has not reached it, or lost if
    it is valid all the same, or else skipped. Only records that were passed
    and are not stored are decoded. ``recovery_path`` is partitioned by
    ``outcome``; its ``lost`` part has the records as the topic held them.
    """
    positions = F.broadcast(group_positions(commits, group_id))
    stored = stored_positions_in_range(raw, messages).distinct()
    passed = messages.join(positions, "src_partition").where(F.col("src_offset") < F.col("position")).drop("position")
    judged = judge(passed.join(stored, POSITION, "left_anti"), "value").select(
        F.when(F.col("reason") == OK, "lost").otherwise("skipped").alias("outcome"), *messages.columns
    )
    judged.write.mode("overwrite").partitionBy("outcome").parquet(recovery_path)

    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in messages.schema)}, outcome string"
    is_lost = F.col("outcome") == "lost"
    missed = messages.sparkSession.read.schema(schema).parquet(recovery_path).groupBy("src_partition").agg(
        F.count_if(is_lost).alias("lost"), F.count_if(~is_lost).alias("skipped"),
        F.min(F.when(is_lost, F.col("src_offset"))).alias("first_lost_offset"),
        F.max(F.when(is_lost, F.col("src_offset"))).alias("last_lost_offset"),
    )
    records = messages.select(*POSITION).join(stored.withColumn("is_stored", F.lit(True)), POSITION, "left")
    totals = records.groupBy("src_partition").agg(F.count("is_stored").alias("stored"), F.count(F.lit(1)).alias("records"))
    lost, skipped = (F.coalesce(c, F.lit(0)) for c in ("lost", "skipped"))
    return totals.join(positions, "src_partition", "left").join(missed, "src_partition", "left").select(
        "src_partition", "position", "stored", (F.col("records") - F.col("stored") - lost - skipped).alias("pending"),
        lost.alias("lost"), skipped.alias("skipped"), "first_lost_offset", "last_lost_offset",
    )
