"""Maintenance of the stored raw table: replay clean-up and merging topic records."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.operators.offsets import partition_bounds
from clickmill.operators.quality import dedupe_raw_events
from clickmill.operators.validation import OK, accepted_event_json, judge
from clickmill.schemas import RAW_EVENTS

RAW_COLUMNS = [f.name for f in RAW_EVENTS.fields]


def write_deduplicated(raw: DataFrame, path: str) -> DataFrame:
    """Write the raw table without replay copies to ``path`` and return it."""
    dedupe_raw_events(raw).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.schema(RAW_EVENTS).parquet(path)


def accepted_records(records: DataFrame, ingested_at) -> DataFrame:
    """Raw-table rows for the topic records judged ok."""
    judged = judge(records, "value", keep_object=True).where(F.col("reason") == OK)
    return judged.select(
        accepted_event_json(F.col("value")).alias("event_json"),
        ingested_at.alias("ingested_at"),
        "src_partition",
        "src_offset",
    )


def stored_positions_in_range(raw: DataFrame, messages: DataFrame) -> DataFrame:
    """Positions stored in ``raw`` that fall inside the offsets the topic still retains.

    The raw table keeps the whole history while the topic retains a short
    window, so stored positions are first cut to each partition's retained
    offset range: the per-partition bounds are one row per topic partition
    and are broadcast. Only the key columns of the raw table are read.
    """
    bounds = partition_bounds(messages.select("src_partition", "src_offset"))
    stored = raw.where(F.col("src_partition").isNotNull() & F.col("src_offset").isNotNull()).select(
        "src_partition", "src_offset"
    )
    return stored.join(F.broadcast(bounds), "src_partition").where(
        (F.col("src_offset") >= F.col("log_start")) & (F.col("src_offset") < F.col("log_end"))
    ).select("src_partition", "src_offset")


def new_positions(raw: DataFrame, messages: DataFrame, merged_at: datetime) -> DataFrame:
    """Accepted topic records whose source position is not stored in ``raw``.

    A left-anti join on (partition, offset) against the stored positions
    inside the retained offset range; both sides are shuffled on the
    position only.
    """
    stored = stored_positions_in_range(raw, messages)
    unseen = messages.join(stored, ["src_partition", "src_offset"], "left_anti")
    return accepted_records(unseen, F.lit(merged_at).cast("timestamp"))


def upsert_raw_events(
    spark: SparkSession, raw: DataFrame, messages: DataFrame, additions_path: str
) -> DataFrame:
    """Merge topic records into the stored raw rows; return the merged table.

    Stored rows are never copied or rewritten: only accepted records at
    positions not yet stored are appended to ``additions_path`` (the table's
    own folder, or one beside it), stamped with the merge time. Running the
    merge again over the result appends nothing.
    """
    merged_at = datetime.now(timezone.utc)
    new_positions(raw, messages, merged_at).write.mode("append").parquet(additions_path)
    return raw.select(*RAW_COLUMNS).unionByName(spark.read.schema(RAW_EVENTS).parquet(additions_path))
