"""Conversion funnels: per user, per day, per SKU and per session.

Steps are independent: a user counts for a step if they ever took it, in any
order. A NULL user id is one user. Every funnel is two hash aggregates, the
first by (grouping key, user) with map-side partial aggregation, so a hot user
(one account sending a tenth of all events) shrinks to one row per map task
before the shuffle and no task ever holds a user's raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.format import percent_text, thousands
from clickmill.functions.math import pct
from clickmill.functions.time import utc_date
from clickmill.schemas import ADD_TO_CART, ORDER_PLACED, PAGE_VIEW

STEPS = ((PAGE_VIEW, "saw_page"), (ADD_TO_CART, "added_to_cart"), (ORDER_PLACED, "purchased"))


def _step_flag(event_type: str) -> Column:
    return F.max(F.when(F.col("event_type") == event_type, 1).otherwise(0)).cast("int")


def user_journey(events: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (keys..., user_id) with 0/1 flags for each step ever taken."""
    return events.groupBy(*keys, "user_id").agg(
        *[_step_flag(t).alias(name) for t, name in STEPS]
    )


def _totals(journey: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    sums = [
        F.sum("saw_page").cast("long").alias("total_visitors"),
        F.sum("added_to_cart").cast("long").alias("total_adds"),
        F.sum("purchased").cast("long").alias("total_purchases"),
    ]
    if keys:
        return journey.groupBy(*keys).agg(*sums)
    return journey.agg(*sums)


def totals_per_type() -> list[Column]:
    """The three user totals over rows that are distinct by user and type; NULL without rows."""
    names = ("total_visitors", "total_adds", "total_purchases")
    return [
        F.when(F.count(F.lit(1)) > 0, F.count_if(F.col("event_type") == t)).alias(name)
        for (t, _), name in zip(STEPS, names)
    ]


def mart_rates() -> list[Column]:
    """The mart's step rates over the three user totals."""
    return [
        pct(F.col("total_adds"), F.col("total_visitors")).alias("page_to_cart_pct"),
        pct(F.col("total_purchases"), F.col("total_adds")).alias("cart_to_order_pct"),
        pct(F.col("total_purchases"), F.col("total_visitors")).alias("overall_conversion_pct"),
    ]


def conversion_funnel(staged: DataFrame) -> DataFrame:
    """The funnel mart over staged events: three user totals and step rates.

    No staged events gives one row with every column NULL.
    """
    totals = _totals(user_journey(staged.select("user_id", "event_type")))
    return totals.select("total_visitors", "total_adds", "total_purchases", *mart_rates())


def grouped_funnel(staged: DataFrame, key: str) -> DataFrame:
    """The funnel mart's columns for each value of the column ``key``."""
    totals = _totals(user_journey(staged.select(key, "user_id", "event_type"), (key,)), (key,))
    return totals.select(key, "total_visitors", "total_adds", "total_purchases", *mart_rates())


def _dashboard_funnel_columns() -> list[Column]:
    """The dashboard funnel's columns over user totals, in display order."""
    return [
        F.col("total_visitors"),
        F.col("total_adds"),
        F.col("total_purchases"),
        pct(F.col("total_purchases"), F.col("total_visitors")).alias("conversion_rate"),
        pct(F.col("total_adds"), F.col("total_visitors")).alias("page_to_cart_pct"),
        pct(F.col("total_purchases"), F.col("total_adds")).alias("cart_to_order_pct"),
    ]


def raw_funnel_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(*_dashboard_funnel_columns())


def raw_funnel(parsed: DataFrame) -> DataFrame:
    """The dashboard funnel over every stored row, without the staging filter.

    Every stored user id forms a group, even one whose only events have
    unknown types. An empty table gives one all-NULL row.
    """
    return raw_funnel_from_totals(_totals(user_journey(parsed.select("user_id", "event_type"))))


def funnel_stages(funnel: DataFrame) -> DataFrame:
    """The dashboard funnel as three rows with each step's share of the first."""
    stages = F.array(
        F.struct(F.lit(1).alias("step"), F.lit("Page View").alias("stage"),
                 F.col("total_visitors").alias("users")),
        F.struct(F.lit(2).alias("step"), F.lit("Add to Cart").alias("stage"),
                 F.col("total_adds").alias("users")),
        F.struct(F.lit(3).alias("step"), F.lit("Order Placed").alias("stage"),
                 F.col("total_purchases").alias("users")),
    )
    rows = funnel.select(F.col("total_visitors").alias("_first"), F.inline(stages))
    return rows.select(
        "step", "stage", "users", pct(F.col("users"), F.col("_first")).alias("pct_of_initial")
    )


def kpi_summary(parsed: DataFrame) -> DataFrame:
    """One row: stored events and the dashboard funnel's numbers.

    The per-user step also counts rows, so events and users come from a
    single pass over the parsed table.
    """
    journey = parsed.select("user_id", "event_type").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), *[_step_flag(t).alias(n) for t, n in STEPS]
    )
    totals = journey.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_events"),
        F.sum("saw_page").cast("long").alias("total_visitors"),
        F.sum("added_to_cart").cast("long").alias("total_adds"),
        F.sum("purchased").cast("long").alias("total_purchases"),
    )
    return totals.select("total_events", *_dashboard_funnel_columns())


def kpi_display(summary: DataFrame) -> DataFrame:
    """The headline numbers as display text."""
    return summary.select(
        thousands(F.col("total_events")).alias("total_events"),
        thousands(F.col("total_visitors")).alias("unique_visitors"),
        thousands(F.col("total_adds")).alias("add_to_cart"),
        thousands(F.col("total_purchases")).alias("orders"),
        percent_text(F.col("page_to_cart_pct")).alias("page_to_cart"),
        percent_text(F.col("cart_to_order_pct")).alias("cart_to_order"),
        percent_text(F.col("conversion_rate")).alias("overall_conversion"),
    )


def has_data(funnel: DataFrame) -> DataFrame:
    """One row: whether any visitor exists (NULL totals mean no data)."""
    return funnel.select(
        (F.coalesce(F.col("total_visitors"), F.lit(0)) > 0).alias("has_data")
    )


def daily_funnel(staged: DataFrame, event_date: Column | None = None) -> DataFrame:
    """The funnel per event date (UTC date of ``event_at`` by default), users grouped within each date."""
    date = event_date if event_date is not None else utc_date(F.col("event_at"))
    dated = staged.where(F.col("event_at").isNotNull()).select(
        date.alias("event_date"), "user_id", "event_type"
    )
    return grouped_funnel(dated, "event_date")


def sku_funnel(staged: DataFrame) -> DataFrame:
    """Per SKU: users who viewed, added and ordered it, and view-to-order %."""
    journey = user_journey(
        staged.where(F.col("sku").isNotNull()).select("sku", "user_id", "event_type"), ("sku",)
    )
    return journey.groupBy("sku").agg(
        F.sum("saw_page").cast("long").alias("viewers"),
        F.sum("added_to_cart").cast("long").alias("adders"),
        F.sum("purchased").cast("long").alias("buyers"),
    ).withColumn("view_to_order_pct", pct(F.col("buyers"), F.col("viewers")))


def session_funnel(staged: DataFrame) -> DataFrame:
    """The funnel over browsing sessions, a session being a (user, session id) pair."""
    sessions = user_journey(
        staged.where(F.col("session_id").isNotNull()).select("session_id", "user_id", "event_type"),
        ("session_id",),
    )
    totals = sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("saw_page"), F.lit(0)).cast("long").alias("sessions_with_view"),
        F.coalesce(F.sum("added_to_cart"), F.lit(0)).cast("long").alias("sessions_with_add"),
        F.coalesce(F.sum("purchased"), F.lit(0)).cast("long").alias("sessions_with_order"),
    )
    return totals.select(
        "sessions",
        "sessions_with_view",
        "sessions_with_add",
        "sessions_with_order",
        pct(F.col("sessions_with_add"), F.col("sessions_with_view")).alias("add_rate"),
        pct(F.col("sessions_with_order"), F.col("sessions_with_add")).alias("order_rate"),
    )


def approx_funnel_users(staged: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per step, from HLL sketches (about 0.8% error at k=14).

    Only fixed-size sketches travel to the final aggregate, never user ids,
    and sketches of separate histories can be merged with ``hll_union_agg``.
    """
    users = staged.where(F.col("user_id").isNotNull()).select("user_id", "event_type")

    def step(event_type: str) -> Column:
        sketch = F.hll_sketch_agg(F.when(F.col("event_type") == event_type, F.col("user_id")), lg_config_k)
        return F.hll_sketch_estimate(sketch)

    return users.agg(
        step(PAGE_VIEW).alias("visitors"),
        step(ADD_TO_CART).alias("adders"),
        step(ORDER_PLACED).alias("buyers"),
    )
