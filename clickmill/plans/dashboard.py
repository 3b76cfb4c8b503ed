"""The dashboard's five results from one consistent read of the raw table.

One scan decodes each stored event once and feeds a single aggregate with
three grouping sets: per user (funnel steps and row counts), per hour and
event type (counts inside the look-back window) and per SKU (orders and
exact revenue). That aggregate, far smaller than the events, is
checkpointed to the shared checkpoint folder; funnel, hourly counts, top
SKUs and total all come from it, and the feed is a top-20 over the same
pinned file listing. So the results agree with each other even while ingest
keeps appending files, and a lost executor cannot make one of them read a
newer version of the table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.math import money_sum
from clickmill.functions.time import utc_hour
from clickmill.operators import funnel, metrics
from clickmill.operators.metrics import LOOK_BACK, as_of_column
from clickmill.operators.staging import parse_raw_events
from clickmill.schemas import ADD_TO_CART, ORDER_PLACED, PAGE_VIEW
from clickmill.session import checkpoint_root

SECTIONS = ("funnel", "hourly", "top_skus", "recent", "total")

# Grouping-set ids of the single aggregate (bit set = column not grouped;
# columns in order user_id, hour, event_type, sku).
_BY_USER = 0b0111
_BY_HOUR_TYPE = 0b1001
_BY_SKU = 0b1110


@dataclass
class Snapshot:
    """The dashboard results; ``error`` is set (and the rest empty) when loading failed."""

    funnel: DataFrame | None = None
    hourly: DataFrame | None = None
    top_skus: DataFrame | None = None
    recent: DataFrame | None = None
    total: DataFrame | None = None
    error: str | None = None
    _frozen: list = field(default_factory=list, repr=False)

    def as_rows(self, spark: SparkSession) -> DataFrame:
        """All results as one table: ``section``, ``item`` (the row as JSON), ``error``."""
        schema = "section string, item string, error string"
        if self.error is not None:
            return spark.createDataFrame([("error", None, self.error)], schema)
        parts = [
            getattr(self, name).select(
                F.lit(name).alias("section"),
                F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("item"),
                F.lit(None).cast("string").alias("error"),
            )
            for name in SECTIONS
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def _one_pass_aggregate(raw: DataFrame, as_of) -> DataFrame:
    """Per-user, per-(hour, type) and per-SKU measures from one scan, in one aggregate."""
    parsed = parse_raw_events(raw, columns=("user_id", "event_type", "sku", "price", "event_at"))
    since = as_of_column(as_of) - F.expr(LOOK_BACK)
    in_window = F.col("event_at").isNotNull() & (F.col("event_at") >= since)
    is_order = F.col("event_type") == ORDER_PLACED

    def step(event_type: str):
        return F.max(F.when(F.col("event_type") == event_type, 1).otherwise(0)).cast("int")

    rows = parsed.select(
        "user_id", "event_type", "sku", "price",
        F.when(in_window, utc_hour(F.col("event_at"))).alias("hour"),
        in_window.alias("in_window"),
        is_order.alias("is_order"),
    )
    grouped = rows.groupingSets(
        [["user_id"], ["hour", "event_type"], ["sku"]], "user_id", "hour", "event_type", "sku"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        step(PAGE_VIEW).alias("saw_page"),
        step(ADD_TO_CART).alias("added_to_cart"),
        step(ORDER_PLACED).alias("purchased"),
        F.count_if(F.col("in_window")).alias("window_rows"),
        F.count_if(F.col("is_order")).alias("orders"),
        money_sum(F.when(F.col("is_order"), F.col("price"))).alias("revenue"),
    )
    return grouped


def load_snapshot(spark: SparkSession, raw: DataFrame, as_of=None) -> Snapshot:
    """Compute funnel, hourly counts, top SKUs, recent feed and total from one read."""
    checkpoint_root(spark)
    try:
        frozen = _one_pass_aggregate(raw, as_of).checkpoint(eager=True)
        recent_raw = raw.orderBy(
            F.col("ingested_at").desc_nulls_last(),
            F.col("src_partition").desc_nulls_last(),
            F.col("src_offset").desc_nulls_last(),
        ).limit(20).checkpoint(eager=True)
    except Exception as exc:  # any failure to read or parse is reported, not raised
        return Snapshot(error=f"{type(exc).__name__}: {exc}".splitlines()[0])

    users = frozen.where(F.col("gid") == _BY_USER)
    totals = users.agg(
        F.sum("saw_page").cast("long").alias("total_visitors"),
        F.sum("added_to_cart").cast("long").alias("total_adds"),
        F.sum("purchased").cast("long").alias("total_purchases"),
    )
    hourly = (
        frozen.where((F.col("gid") == _BY_HOUR_TYPE) & (F.col("window_rows") > 0))
        .select("hour", "event_type", F.col("window_rows").alias("event_count"))
        .orderBy("hour", "event_type")
    )
    per_sku = frozen.where((F.col("gid") == _BY_SKU) & (F.col("orders") > 0)).select(
        "sku", "orders", "revenue"
    )
    return Snapshot(
        funnel=funnel.raw_funnel_from_totals(totals),
        hourly=hourly,
        top_skus=metrics.top_skus(per_sku),
        recent=metrics.recent_events(recent_raw),
        total=users.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_events")),
        _frozen=[frozen, recent_raw],
    )
