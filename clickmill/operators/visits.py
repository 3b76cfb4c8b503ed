"""How customers move through the store over time: visits, and steps taken in order.

A user's events first shrink to a row per short stretch of time, in every
task that reads them. An account that sends a large share of all events is
then no more work than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmill.functions.math import money_parts, money_total, pct
from clickmill.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from clickmill.schemas import ADD_TO_CART, ORDER_PLACED, PAGE_VIEW

PAUSE_MICROS = MICROS_PER_HOUR // 2
LIMIT_HOURS = 24


def _timed(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("user_id").isNotNull() & F.col("event_at").isNotNull()).withColumn(
        "micros", F.unix_micros("event_at")
    )


def user_visits(staged: DataFrame, pause: int = PAUSE_MICROS) -> DataFrame:
    """Visits of each user: events of which each comes at most ``pause`` microseconds after the one before.

    Events of one stretch as long as a pause always belong together, so
    visits are put together from stretches. Session ids and SKUs are counted over distinct
    rows, never as a set in memory.
    """
    events = _timed(staged).withColumn("stretch", F.floor(F.col("micros") / pause))
    is_order = F.col("event_type") == ORDER_PLACED
    money = money_parts(F.when(is_order, F.col("price")))
    stretches = events.groupBy("user_id", "stretch").agg(
        F.min("micros").alias("first"), F.max("micros").alias("last"), F.count("*").alias("events"),
        F.count_if(is_order).alias("orders"), *[F.sum(part).alias(f"_{name}") for name, part in money.items()],
    )
    in_time = Window.partitionBy("user_id").orderBy("stretch")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_time) > pause, F.lit(True))
    placed = stretches.withColumn("started", F.last(F.when(starts, F.col("first")), ignorenulls=True).over(
        in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ))
    visits = placed.groupBy("user_id", "started").agg(
        F.max("last").alias("ended"), F.sum("events").alias("events"), F.sum("orders").alias("orders"),
        money_total({name: F.sum(f"_{name}") for name in money}).alias("revenue"),
    )

    named = events.select("user_id", "stretch", F.inline(F.array(
        F.struct(F.lit("session").alias("kind"), F.col("session_id").alias("value")),
        F.struct(F.lit("sku").alias("kind"), F.col("sku").alias("value")),
    ))).where("value is not null").distinct()
    used = named.join(placed.select("user_id", "stretch", "started"), ["user_id", "stretch"]).select(
        "user_id", "started", "kind", "value"
    ).distinct().groupBy("user_id", "started").agg(
        *[F.count_if(F.col("kind") == kind).alias(name) for kind, name in (("session", "sessions"), ("sku", "skus"))]
    )
    none = F.lit(0).cast("long")
    return visits.join(used, ["user_id", "started"], "left").select(
        "user_id", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"),
        "events", F.coalesce("sessions", none).alias("sessions"), F.coalesce("skus", none).alias("skus"),
        "orders", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def _hours(staged: DataFrame) -> DataFrame:
    """Per user and hour, what is needed to tell in which order steps can be taken from, in and through that hour."""
    events = _timed(staged).select("user_id", "event_type", "micros", F.floor(F.col("micros") / MICROS_PER_HOUR).alias("hour"))
    view, add, order = (F.when(F.col("event_type") == t, F.col("micros")) for t in (PAGE_VIEW, ADD_TO_CART, ORDER_PLACED))
    ends = events.groupBy("user_id", "hour").agg(
        F.min(view).alias("first_view"), F.max(view).alias("last_view"), F.min(add).alias("first_add"),
        F.max(add).alias("last_add"), F.min(order).alias("first_order"), F.max(order).alias("last_order"),
    )
    return events.join(ends, ["user_id", "hour"]).groupBy("user_id", "hour").agg(
        *[F.first(c).alias(c) for c in ("first_view", "last_view", "first_add", "last_add", "first_order")],
        F.max(F.when(view <= F.col("last_add"), view)).alias("view_before_add"),
        F.min(F.when(order >= F.col("first_add"), order)).alias("order_after_add"),
        F.coalesce(F.bool_or(add.between(F.col("first_view"), F.col("last_order"))), F.lit(False)).alias("all_steps"),
    )


def ordered_funnel(staged: DataFrame, limit_hours: int = LIMIT_HOURS) -> DataFrame:
    """Per date, viewers whose view led to an add, and to an order after it, within ``limit_hours``.

    Steps fewer than ``limit_hours`` hours of the clock apart are always in time; only
    those exactly as many apart need their times compared.
    """
    limit, day = limit_hours * MICROS_PER_HOUR, MICROS_PER_DAY // MICROS_PER_HOUR
    hours = _hours(staged)
    columns = [c for c in hours.columns if c != "user_id"]
    # Every date sees its own hours and those that its views can lead to.
    reach = F.sequence(F.floor((F.col("hour") - limit_hours) / day), F.floor(F.col("hour") / day))
    days = hours.select("user_id", F.explode(reach).alias("day"), F.struct(*columns).alias("hour")).groupBy("user_id", "day").agg(
        F.collect_list("hour").alias("hours"),
        F.count_if((F.floor(F.col("hour.hour") / day) == F.col("day")) & F.col("hour.first_view").isNotNull()).alias("viewed"),
    ).where("viewed > 0")

    def in_time(start: Column, view: Column, end: Column, step: Column) -> Column:
        """Whether ``step``, in the later hour ``end``, comes in time after ``view`` in the hour ``start``."""
        apart = end["hour"] - start["hour"]
        return (apart > 0) & step.isNotNull() & view.isNotNull() & (
            (apart < limit_hours) | ((apart == limit_hours) & (step - view <= limit))
        )

    def leads_to_add(v: Column) -> Column:
        return v["view_before_add"].isNotNull() | F.exists("hours", lambda a: in_time(v, v["last_view"], a, a["first_add"]))

    def leads_to_order(v: Column) -> Column:
        return v["all_steps"] | F.exists("hours", lambda o: (
            in_time(v, v["view_before_add"], o, o["first_order"])
            | in_time(v, v["last_view"], o, o["order_after_add"])
            | (in_time(v, v["last_view"], o, o["first_order"]) & F.exists(
                "hours", lambda a: (a["hour"] > v["hour"]) & (a["hour"] < o["hour"]) & a["first_add"].isNotNull()
            ))
        ))

    views = F.filter("hours", lambda h: (F.floor(h["hour"] / day) == F.col("day")) & h["first_view"].isNotNull())
    return days.select("day", F.exists(views, leads_to_add).alias("added"), F.exists(views, leads_to_order).alias("ordered")).groupBy(
        F.date_from_unix_date(F.col("day").cast("int")).alias("event_date")
    ).agg(
        F.count("*").alias("viewers"), F.count_if("added").alias("adders"), F.count_if("ordered").alias("buyers")
    ).withColumn("view_to_order_pct", pct(F.col("buyers"), F.col("viewers")))


def order_list_prices(staged: DataFrame) -> DataFrame:
    """Every order beside the list price of its SKU on its date, and the difference.

    The list price of a date is the price that most of its page views showed.
    It is carried on to dates that only have orders, in a table of SKUs and
    dates, so that orders find theirs by an equality.
    """
    events = staged.where(F.col("sku").isNotNull() & F.col("event_at").isNotNull()).withColumn("date", utc_date(F.col("event_at")))
    shown = events.where(F.col("event_type") == PAGE_VIEW).groupBy("sku", "date", "price").count()
    listed = shown.groupBy("sku", "date").agg((-F.max(F.struct("count", (-F.col("price")).alias("negated")))["negated"]).alias("shown"))
    orders = events.where(F.col("event_type") == ORDER_PLACED)
    so_far = Window.partitionBy("sku").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prices = listed.join(orders.select("sku", "date").distinct(), ["sku", "date"], "full").select(
        "sku", "date", F.last("shown", ignorenulls=True).over(so_far).alias("list_price")
    )
    return orders.join(prices, ["sku", "date"]).select(
        "user_id", "session_id", "sku", "event_at", "price", "list_price", (F.col("price") - F.col("list_price")).alias("difference")
    )
