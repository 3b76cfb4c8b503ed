"""Dashboard and report metrics over typed events.

Each metric is a hash aggregate with map-side partial aggregation, or a
top-k that Spark plans as ``TakeOrderedAndProject`` (each task keeps its own
k best rows; only k rows per task reach the final merge). No metric sorts a
whole table or collects rows into one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.format import money_text, thousands
from clickmill.functions.math import money_parts, money_sum, money_total, pct, round_price
from clickmill.functions.time import MICROS_PER_HOUR, seconds_between, utc_date, utc_hour
from clickmill.functions.json import decode_payload
from clickmill.schemas import ADD_TO_CART, ORDER_PLACED, PAGE_VIEW
from clickmill.session import stored

LOOK_BACK = "INTERVAL 24 HOURS"

# Reference statement of total_events in SQL, used to test it.
TOTAL_EVENTS_SQL = "SELECT count(*) AS total_events FROM raw_events"


def top_k(df: DataFrame, limit: int, *order: Column) -> DataFrame:
    """The first ``limit`` rows of ``df`` in ``order``, planned as ``TakeOrderedAndProject``.

    Each task keeps only its own best ``limit`` rows. The pass-through
    generator on top keeps later projections above the limit: otherwise the
    optimizer pushes them below it, which breaks the top-k pattern into a
    global sort and evaluates them on every row instead of ``limit`` rows.
    """
    best = df.orderBy(*order).limit(limit)
    return best.select(F.inline(F.array(F.struct(*[F.col(c) for c in best.columns]))))


def as_of_column(as_of: datetime | str | Column | None) -> Column:
    """``as_of`` as a timestamp column; the current time when None."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    return F.lit(as_of)


def hourly_event_counts(parsed: DataFrame, as_of=None) -> DataFrame:
    """Events per UTC hour and type from ``as_of - 24 hours`` on, no upper bound.

    ``as_of`` defaults to the current time. The first hour may be partial;
    future events count; hours without events have no row.
    """
    since = as_of_column(as_of) - F.expr(LOOK_BACK)
    recent = parsed.where(F.col("event_at").isNotNull() & (F.col("event_at") >= since))
    return hourly_counts(recent)


def hourly_series(counts: DataFrame) -> DataFrame:
    """Hourly event counts as one line per type: its hours in order, and their counts."""
    points = F.array_sort(F.collect_list(F.struct("hour", "event_count")))
    return counts.groupBy("event_type").agg(points.alias("points")).select(
        "event_type", F.col("points.hour").alias("hours"), F.col("points.event_count").alias("event_counts")
    )


def hourly_counts(parsed: DataFrame) -> DataFrame:
    """Rows per (UTC hour of event time, event type); NULL type is its own group."""
    return (
        parsed.where(F.col("event_at").isNotNull())
        .groupBy(utc_hour(F.col("event_at")).alias("hour"), F.col("event_type"))
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def sku_orders_revenue(parsed: DataFrame) -> DataFrame:
    """Order events and exact revenue per SKU, for SKUs with at least one order.

    Filtering to orders before grouping is equivalent (SKUs without orders
    are dropped) and shuffles only order rows.
    """
    orders = parsed.where(F.col("event_type") == ORDER_PLACED).select("sku", "price")
    return orders.groupBy("sku").agg(
        F.count(F.lit(1)).alias("orders"), money_sum(F.col("price")).alias("revenue")
    )


def top_skus(sku_revenue: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` SKUs with the highest revenue; ties by SKU, NULLs last."""
    return top_k(sku_revenue, limit, F.col("revenue").desc_nulls_last(), F.col("sku").asc_nulls_last())


def top_skus_display(top: DataFrame) -> DataFrame:
    """The top-SKU table as display text: orders with separators, revenue as ``$1,234.50``."""
    return top.select(
        "sku",
        thousands(F.col("orders")).alias("orders"),
        money_text(F.col("revenue")).alias("revenue"),
    )


def recent_events(raw: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` most recently stored events, with their original time text.

    The top-k runs on the stored columns first, so only ``limit`` payloads
    per task are ever parsed.
    """
    latest = top_k(
        raw,
        limit,
        F.col("ingested_at").desc_nulls_last(),
        F.col("src_partition").desc_nulls_last(),
        F.col("src_offset").desc_nulls_last(),
    )
    decoded = decode_payload(latest, "event_json", with_time_json=True)
    return decoded.select(
        F.col("event_time_json").alias("event_time"),
        "event_type",
        "user_id",
        "session_id",
        "sku",
        round_price(F.col("price")).alias("price"),
    )


def total_events(raw: DataFrame) -> DataFrame:
    """One row: the number of stored rows (0 when empty)."""
    return raw.agg(F.count(F.lit(1)).alias("total_events"))


def _orders(staged: DataFrame) -> DataFrame:
    return staged.where(
        (F.col("event_type") == ORDER_PLACED) & F.col("event_at").isNotNull()
    )


def daily_sales_summary(staged: DataFrame) -> DataFrame:
    """Orders, buyers and exact revenue per UTC event date.

    Buyers are counted with a two-level aggregate (date, user) then date, so
    a NULL user counts as one buyer and no ``Expand`` is planned.
    """
    parts = money_parts(F.col("price"))
    per_buyer = _orders(staged).groupBy(
        utc_date(F.col("event_at")).alias("event_date"), "user_id"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.sum(part).alias(f"_{name}") for name, part in parts.items()],
    )
    return per_buyer.groupBy("event_date").agg(
        F.sum("orders").cast("long").alias("orders"),
        F.count(F.lit(1)).alias("buyers"),
        money_total({name: F.sum(f"_{name}") for name in parts}).alias("revenue"),
    )


def hourly_revenue(staged: DataFrame) -> DataFrame:
    """Order events and exact revenue per UTC hour of event time."""
    return _orders(staged).groupBy(utc_hour(F.col("event_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum(F.col("price")).alias("revenue")
    )


def user_order_summary(staged: DataFrame) -> DataFrame:
    """Per user (NULL users as one): events, orders, revenue and first/last event time."""
    is_order = F.col("event_type") == ORDER_PLACED
    return staged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_order).alias("orders"),
        F.coalesce(money_sum(F.when(is_order, F.col("price"))), F.lit(0.0)).alias("revenue"),
        F.min("event_at").alias("first_event_at"),
        F.max("event_at").alias("last_event_at"),
    )


def top_active_users(parsed: DataFrame, limit: int = 20) -> DataFrame:
    """The users with the most stored rows and their share of all user rows.

    The share's denominator is a scalar subquery over the same aggregate, so
    the total is computed once and never joined row by row.
    """
    per_user = parsed.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    total = per_user.select(F.sum("events")).scalar()
    top = top_k(per_user, limit, F.col("events").desc(), F.col("user_id").asc())
    return top.select("user_id", "events", pct(F.col("events"), total).alias("share_pct"))


def abandoned_carts(staged: DataFrame) -> DataFrame:
    """Users who added to cart but never ordered, with adds, last add and SKUs.

    The SKU list is a set per user, bounded by the catalogue, and partial
    aggregation de-duplicates it before the shuffle.
    """
    is_add = F.col("event_type") == ADD_TO_CART
    steps = staged.where(F.col("user_id").isNotNull() & F.col("event_type").isin(ADD_TO_CART, ORDER_PLACED))
    per_user = steps.groupBy("user_id").agg(
        F.count_if(is_add).alias("adds"),
        F.count_if(F.col("event_type") == ORDER_PLACED).alias("_orders"),
        F.max(F.when(is_add, F.col("event_at"))).alias("last_add_at"),
        F.collect_set(F.when(is_add, F.col("sku"))).alias("_skus"),
    )
    return per_user.where((F.col("adds") > 0) & (F.col("_orders") == 0)).select(
        "user_id", "adds", "last_add_at", F.array_sort("_skus").alias("skus")
    )


def time_to_first_order(staged: DataFrame) -> DataFrame:
    """Per buyer: first page view, first order and the seconds between them."""
    timed = staged.where(F.col("user_id").isNotNull() & F.col("event_at").isNotNull())
    per_user = timed.groupBy("user_id").agg(
        F.min(F.when(F.col("event_type") == PAGE_VIEW, F.col("event_at"))).alias("first_view_at"),
        F.min(F.when(F.col("event_type") == ORDER_PLACED, F.col("event_at"))).alias("first_order_at"),
    )
    return per_user.where(
        F.col("first_view_at").isNotNull() & F.col("first_order_at").isNotNull()
    ).withColumn("seconds_to_order", seconds_between(F.col("first_order_at"), F.col("first_view_at")))


def popular_skus(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """SKUs holding at least ``min_share`` of staged page views, with view counts.

    Counts come from a hash aggregate whose partial step reduces every task to
    one row per SKU, so the shuffle is bounded by catalogue size times tasks,
    not by history length; the counts are exact, which satisfies any error
    bound asked of a heavy-hitter estimate. The threshold is a scalar
    subquery over the same aggregate.
    """
    views = staged.where((F.col("event_type") == PAGE_VIEW) & F.col("sku").isNotNull())
    per_sku = views.groupBy("sku").agg(F.count(F.lit(1)).alias("views"))
    total = per_sku.select(F.sum("views")).scalar()
    return per_sku.where(F.col("views") >= total * F.lit(min_share))


def sku_price_changes(staged: DataFrame) -> DataFrame:
    """Every (SKU, price) seen, with row count and first/last event time."""
    return staged.where(F.col("sku").isNotNull()).groupBy("sku", "price").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_at").alias("first_seen"),
        F.max("event_at").alias("last_seen"),
    )


def future_dated_events(parsed: DataFrame) -> DataFrame:
    """Stored events whose event time is later than their storing time."""
    ahead = parsed.where(
        F.col("event_at").isNotNull() & (F.col("event_at") > F.col("ingested_at"))
    )
    return ahead.select(
        "src_partition",
        "src_offset",
        "user_id",
        "event_type",
        "event_at",
        "ingested_at",
        seconds_between(F.col("event_at"), F.col("ingested_at")).alias("ahead_seconds"),
    )




def unusual_hours(history: DataFrame, tolerance: float = 6.0) -> DataFrame:
    """Every hour of each date with events, and whether its count is far from what is usual at that hour of the week.

    Usual is the median of all hours with the same weekday and time, and far
    is ``tolerance`` times the median deviation of all hours. Events are counted once; all
    else works on a row per hour.
    """
    hour = F.floor(F.unix_micros("event_at") / MICROS_PER_HOUR)
    counts = stored(history.where("event_at is not null").groupBy(hour.alias("hour")).count(), "hourly_totals")
    day = F.floor(F.col("hour") / 24)
    every = counts.select(day.alias("day")).distinct().select(F.explode(F.sequence(F.col("day") * 24, F.col("day") * 24 + 23)).alias("hour"))
    hours = every.join(counts, "hour", "left").select("hour", F.coalesce("count", F.lit(0)).alias("event_count"))
    expected = hours.groupBy((F.pmod(F.col("hour"), F.lit(168))).alias("slot")).agg(F.median("event_count").alias("expected"))
    usual = F.when(F.col("expected") < 1, 1.0).otherwise(F.col("expected"))
    rated = hours.withColumn("slot", F.pmod(F.col("hour"), F.lit(168))).join(expected, "slot").withColumn(
        "deviation", (F.col("event_count") - F.col("expected")) / usual
    )
    typical = rated.agg(F.median(F.abs("deviation")).alias("typical"))
    return rated.join(F.broadcast(typical)).select(
        F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour"), "event_count", "expected", "deviation",
        (F.abs("deviation") > tolerance * F.col("typical")).alias("unusual"),
    )
