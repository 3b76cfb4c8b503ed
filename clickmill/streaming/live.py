"""Live dashboard metrics kept current over the stream of stored events.

Each metric is one streaming query reading the raw table as a stream. All
state lives in the checkpoint (use the RocksDB state store at scale), so a
restart continues where the last run stopped. No watermark is set: every
metric is all-time or covers every hour, and a watermark would drop the late
rows the metrics must count.

Results are replaced on every micro-batch and written through
:mod:`clickmill.streaming.sinks`, one folder per batch id.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.math import money_sum
from clickmill.functions.time import utc_date
from clickmill.operators import funnel, metrics
from clickmill.operators.staging import parse_raw_events, staging_filter
from clickmill.schemas import EVENT_TYPES, ORDER_PLACED
from clickmill.streaming import sinks

FUNNEL_SCHEMA = (
    "total_visitors bigint, total_adds bigint, total_purchases bigint, "
    "conversion_rate double, page_to_cart_pct double, cart_to_order_pct double"
)
HOURLY_SCHEMA = "hour timestamp, event_type string, event_count bigint"
TOP_SKUS_SCHEMA = "sku string, orders bigint, revenue double"
TOTAL_SCHEMA = "total_events bigint"
DAILY_USERS_SCHEMA = "event_date date, events bigint, active_users bigint"
FEED_SCHEMA = "event_json string, ingested_at timestamp, src_partition int, src_offset bigint"
FEED_COLUMNS = ("event_json", "ingested_at", "src_partition", "src_offset")

FEED_SIZE = 20

# Stands for every event type outside the funnel steps in the funnel's state.
OTHER_TYPE = "~other"

# Tasks that share the de-duplication of one user's events.
SLICES = 8


def _start(df: DataFrame, root: str, name: str, trigger: str | None, mode: str = "complete",
           writer=None) -> StreamingQuery:
    w = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", os.path.join(root, "_checkpoints", name))
        .foreachBatch(writer or sinks.snapshot_writer(os.path.join(root, name)))
        .queryName(f"clickmill_{name}_{os.path.basename(root.rstrip('/'))}")
    )
    w = w.trigger(availableNow=True) if trigger in (None, "once") else w.trigger(processingTime=trigger)
    return w.start()


def live_funnel(raw_stream: DataFrame) -> DataFrame:
    """The dashboard funnel as a streaming aggregate.

    Users per step are distinct (user, type) pairs: ``dropDuplicates`` keeps
    one state entry per pair, forever (the funnel is all-time), and the
    aggregate counts pairs per step. Unknown types all become one
    placeholder, so a user has at most four pairs however many
    odd types a client sends. A first ``dropDuplicates`` over slices of the
    offsets spreads a very active user over ``SLICES`` tasks and leaves at
    most one row a slice for the second. No rows gives NULL totals.
    """
    parsed = parse_raw_events(raw_stream, columns=("user_id", "event_type", "src_offset"))
    step_or_other = F.when(F.col("event_type").isin(*EVENT_TYPES), F.col("event_type")).otherwise(
        F.lit(OTHER_TYPE)
    )
    part = F.pmod(F.coalesce("src_offset", F.lit(0)), F.lit(SLICES)).alias("slice")
    pairs = (
        parsed.select("user_id", step_or_other.alias("event_type"), part)
        .dropDuplicates(["user_id", "event_type", "slice"])
        .dropDuplicates(["user_id", "event_type"])
    )
    return funnel.raw_funnel_from_totals(pairs.agg(*funnel.totals_per_type()))


def live_hourly_counts(raw_stream: DataFrame) -> DataFrame:
    """Whole-hour event counts per type; late rows add to their own hour."""
    return metrics.hourly_counts(parse_raw_events(raw_stream, columns=("event_at", "event_type")))


def live_top_skus(raw_stream: DataFrame, limit: int = 10) -> DataFrame:
    """The revenue leaderboard: per-SKU state for every SKU, top ``limit`` emitted."""
    orders = parse_raw_events(raw_stream, columns=("sku", "price", "event_type")).where(
        F.col("event_type") == ORDER_PLACED
    )
    per_sku = orders.groupBy("sku").agg(
        F.count(F.lit(1)).alias("orders"), money_sum(F.col("price")).alias("revenue")
    )
    return metrics.top_skus(per_sku, limit)


def live_total_events(raw_stream: DataFrame) -> DataFrame:
    return raw_stream.agg(F.count(F.lit(1)).alias("total_events"))


def live_daily_active_users(raw_stream: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC event date: exact staged rows and approximate distinct users.

    Each date keeps one HLL sketch in state (about 0.8% error at k=14), so
    state per date is fixed-size however many users are active.
    """
    parsed = parse_raw_events(raw_stream, columns=("user_id", "event_type", "price", "event_at"))
    staged = staging_filter(parsed).where(F.col("event_at").isNotNull())
    return staged.groupBy(utc_date(F.col("event_at")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("active_users"),
    )


def _feed_order(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.col("ingested_at").desc_nulls_last(),
        F.col("src_partition").desc_nulls_last(),
        F.col("src_offset").desc_nulls_last(),
    )


def feed_writer(root: str, size: int = FEED_SIZE):
    """``foreachBatch`` that merges a batch's newest rows into the saved feed.

    The feed after batch n is the top ``size`` of (feed after batch n-1 plus
    batch n), written to batch n's own folder: replaying batch n recomputes
    the same feed from the same previous one, so no row is added twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = _feed_order(batch.select(*FEED_COLUMNS)).limit(size)
        previous_epoch = sinks.latest_epoch(spark, root, before=batch_id)
        if previous_epoch is not None:
            saved = spark.read.schema(FEED_SCHEMA).parquet(sinks.epoch_path(root, previous_epoch))
            newest = _feed_order(newest.unionByName(saved)).limit(size)
        sinks.write_epoch(newest.coalesce(1), root, batch_id)
    return write


@dataclass
class LiveQueries:
    """Handles of the started live queries and the folder their results go to."""

    root: str
    queries: dict

    def await_all(self) -> None:
        for query in self.queries.values():
            query.awaitTermination()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()


def start_live_metric(spark: SparkSession, raw_stream: DataFrame, name: str, root: str,
                      trigger: str | None = "once", decode_partitions: int | None = None) -> StreamingQuery:
    """Start one live metric by name, writing its results under ``root/name``.

    ``decode_partitions`` spreads a source with few input splits over more
    tasks before decoding (a Kafka source should set ``minPartitions``
    instead).
    """
    if decode_partitions and name != "recent":
        raw_stream = raw_stream.repartition(decode_partitions)
    if name == "recent":
        return _start(raw_stream.select(*FEED_COLUMNS),
                      root, name, trigger, mode="append",
                      writer=feed_writer(os.path.join(root, name)))
    builders = {
        "funnel": live_funnel,
        "hourly": live_hourly_counts,
        "top_skus": live_top_skus,
        "total": live_total_events,
        "daily_active_users": live_daily_active_users,
    }
    return _start(builders[name](raw_stream), root, name, trigger)


def read_live_metric(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest committed result of one live metric."""
    path = os.path.join(root, name)
    if name == "recent":
        return metrics.recent_events(sinks.read_latest(spark, path, FEED_SCHEMA))
    schema = {
        "funnel": FUNNEL_SCHEMA,
        "hourly": HOURLY_SCHEMA,
        "top_skus": TOP_SKUS_SCHEMA,
        "total": TOTAL_SCHEMA,
        "daily_active_users": DAILY_USERS_SCHEMA,
    }[name]
    if name in ("funnel", "total") and sinks.latest_epoch(spark, path) is None:
        # Before any row arrives there is still one row: NULL totals, or a zero count.
        value = F.lit(0) if name == "total" else F.lit(None)
        fields = spark.createDataFrame([], schema).schema.fields
        return spark.range(1).select(*[value.cast(f.dataType).alias(f.name) for f in fields])
    return sinks.read_latest(spark, path, schema)


DASHBOARD_METRICS = ("funnel", "hourly", "top_skus", "recent", "total")


def start_live_dashboard(spark: SparkSession, raw_stream: DataFrame, root: str,
                         trigger: str | None = "10 seconds",
                         decode_partitions: int | None = None) -> LiveQueries:
    """Start every dashboard metric on the same trigger (``"once"`` refreshes on demand)."""
    queries = {
        name: start_live_metric(spark, raw_stream, name, root, trigger, decode_partitions)
        for name in DASHBOARD_METRICS
    }
    return LiveQueries(root=root, queries=queries)


def live_dashboard_rows(spark: SparkSession, root: str) -> DataFrame:
    """All live dashboard results as one table: ``section`` and ``item`` (row as JSON)."""
    out = None
    for name in DASHBOARD_METRICS:
        part = read_live_metric(spark, root, name).select(
            F.lit(name).alias("section"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("item"),
        )
        out = part if out is None else out.unionByName(part)
    return out

