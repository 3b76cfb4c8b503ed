"""Consumer positions from the commit log, and lag against the retained topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.schemas import EVENTS_TOPIC

POSITION_KEYS = ("group_id", "topic", "src_partition")

# Reference statement of committed_positions in SQL, used to test it.
COMMITTED_POSITIONS_SQL = """
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY group_id, topic, src_partition
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn,
         count(*) OVER (PARTITION BY group_id, topic, src_partition) AS commits
  FROM group_offsets
)
SELECT group_id, topic, src_partition, committed_offset, committed_at, commit_metadata, commits
FROM ranked
WHERE rn = 1
"""

# Reference statement of consumer_lag in SQL, used to test it.
CONSUMER_LAG_SQL = """
WITH ranked AS (
  SELECT group_id, topic, src_partition, committed_offset,
         row_number() OVER (PARTITION BY group_id, topic, src_partition
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM group_offsets
  WHERE topic = 'storefront.events'
),
positions AS (SELECT group_id, topic, src_partition, committed_offset FROM ranked WHERE rn = 1),
groups AS (SELECT DISTINCT group_id, topic FROM positions),
bounds AS (
  SELECT 'storefront.events' AS topic, src_partition,
         min(src_offset) AS log_start, max(src_offset) + 1 AS log_end
  FROM event_messages
  GROUP BY src_partition
)
SELECT g.group_id, b.src_partition, p.committed_offset AS position, b.log_start, b.log_end,
       CASE WHEN p.committed_offset IS NULL THEN b.log_end - b.log_start
            ELSE b.log_end - p.committed_offset END AS lag,
       coalesce(p.committed_offset < b.log_start, false) AS behind_retention
FROM groups g
JOIN bounds b ON b.topic = g.topic
LEFT JOIN positions p ON p.group_id = g.group_id AND p.src_partition = b.src_partition
"""


def committed_positions(commits: DataFrame) -> DataFrame:
    """Latest commit per (group, topic, partition): latest ``committed_at``, ties to the larger offset.

    A later, lower commit (a rewind) wins over earlier higher ones. ``max_by``
    over a (time, offset) ordering key is a partial aggregate: no sort, no
    window.
    """
    order_key = F.struct("committed_at", "committed_offset")
    latest = F.struct("committed_offset", "committed_at", "commit_metadata")
    return commits.groupBy(*POSITION_KEYS).agg(
        F.max_by(latest, order_key).alias("_latest"),
        F.count(F.lit(1)).alias("commits"),
    ).select(
        *POSITION_KEYS,
        "_latest.committed_offset",
        "_latest.committed_at",
        "_latest.commit_metadata",
        "commits",
    )


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Per retained partition: least offset and greatest offset + 1."""
    return messages.groupBy("src_partition").agg(
        F.min("src_offset").alias("log_start"),
        (F.max("src_offset") + 1).alias("log_end"),
    )


def group_positions(commits: DataFrame, group_id: str, topic: str = EVENTS_TOPIC) -> DataFrame:
    """One group's current position per partition of one topic."""
    mine = commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    return committed_positions(mine).select("src_partition", F.col("committed_offset").alias("position"))


def consumer_lag(commits: DataFrame, messages: DataFrame, topic: str = EVENTS_TOPIC) -> DataFrame:
    """Lag of every group with a commit on ``topic`` on every retained partition.

    Groups consuming the topic are joined to the topic's partitions on the
    topic name. Both sides are small aggregates: one row per group, and one
    row per partition of the retained log, never one per record.
    """
    positions = committed_positions(commits.where(F.col("topic") == topic)).select(
        "group_id", "topic", "src_partition", F.col("committed_offset").alias("position")
    )
    groups = positions.select("group_id", "topic").distinct()
    bounds = partition_bounds(messages.select("src_partition", "src_offset")).withColumn(
        "topic", F.lit(topic)
    )
    pairs = groups.join(bounds, "topic")
    lag = pairs.join(positions, ["group_id", "topic", "src_partition"], "left")
    return lag.select(
        "group_id",
        "src_partition",
        "position",
        "log_start",
        "log_end",
        F.when(F.col("position").isNull(), F.col("log_end") - F.col("log_start"))
        .otherwise(F.col("log_end") - F.col("position")).alias("lag"),
        F.coalesce(F.col("position") < F.col("log_start"), F.lit(False)).alias("behind_retention"),
    )
