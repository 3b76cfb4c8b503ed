"""Batch ingest: quarantine, and resuming from a consumer group's committed positions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators.offsets import group_positions
from clickmill.operators.validation import judge, quarantine_rejects
from clickmill.plans.raw_table import stored_positions_in_range
from clickmill.schemas import EVENTS_TOPIC, GROUP_OFFSETS, INGEST_GROUP
from clickmill.sources.tables import has_files
from clickmill.streaming.ingest import outcome_columns, read_accepted


def write_quarantine(messages: DataFrame, path: str) -> DataFrame:
    """Write rejected topic records with reason and detail; return the table written."""
    quarantine_rejects(messages).write.mode("overwrite").parquet(path)
    return messages.sparkSession.read.parquet(path)


def records_from_positions(messages: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Records at or after the group's committed position on each partition.

    Positions are one row per topic partition, a size bounded by the topic's
    partition count, so they are broadcast to the scan of the records.
    Partitions without a commit start at their oldest retained record.
    """
    positions = group_positions(commits, group_id, topic)
    joined = messages.join(F.broadcast(positions), "src_partition", "left")
    return joined.where(
        F.col("position").isNull() | (F.col("src_offset") >= F.col("position"))
    ).drop("position")


def resume_ingest_from_offsets(
    spark: SparkSession,
    messages: DataFrame,
    commits: DataFrame,
    events_path: str,
    commit_log_path: str,
    group_id: str = INGEST_GROUP,
    topic: str = EVENTS_TOPIC,
) -> DataFrame:
    """Restart ingest from the committed positions; return the rows this run stored.

    1. start positions come from the commit log (latest commit per partition,
       a rewind included);
    2. accepted and rejected records are appended by one write to the store at
       ``events_path``, which is laid out like that of the streaming ingest;
    3. after that write, the next offset of every partition read is
       appended to the commit log.
    """
    stamp = F.lit(datetime.now(timezone.utc)).cast("timestamp")
    records = records_from_positions(messages, commits, group_id, topic)
    pending = records
    if has_files(spark, events_path):
        # A retry after a failure between storing and committing must not
        # store the same positions again.
        kept = spark.read.schema("src_partition int, src_offset long").parquet(events_path)
        pending = records.join(stored_positions_in_range(kept, messages), ["src_partition", "src_offset"], "left_anti")
    judged = judge(pending, "value", keep_object=True, with_messages=True)
    judged.select(*outcome_columns("value", ["src_partition", "src_offset"], "published_at", stamp)).write.mode(
        "append"
    ).partitionBy("outcome", "ingest_date").parquet(events_path)
    records.groupBy("src_partition").agg((F.max("src_offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"),
        F.lit(topic).alias("topic"),
        "src_partition",
        "committed_offset",
        stamp.alias("committed_at"),
        F.lit("clickmill resume").alias("commit_metadata"),
    ).write.mode("append").parquet(commit_log_path)
    return read_accepted(spark, events_path).where(F.col("ingested_at") == stamp)


def read_commit_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GROUP_OFFSETS).parquet(path)

