"""Customer behaviour over staged events: sessions, return visits, baskets and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmill.functions.json import string_value
from clickmill.functions.math import money_sum
from clickmill.functions.time import utc_date, utc_hour
from clickmill.schemas import ADD_TO_CART, ORDER_PLACED, PAGE_VIEW
from clickmill.session import checkpoint_root


def broken_sessions(staged: DataFrame) -> DataFrame:
    """Sessions that lack a step or change SKU or price on the way.

    A session is a (user, session id) pair. Least and greatest values tell
    whether there are several, so each task sends one row per session.
    """
    def has(event_type: str):
        return F.bool_or(F.col("event_type") == event_type)

    flags = ["missing_view", "missing_add", "mixed_sku", "mixed_price"]
    return staged.where(F.col("session_id").isNotNull()).groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        (~has(PAGE_VIEW)).alias("missing_view"),
        (has(ORDER_PLACED) & ~has(ADD_TO_CART)).alias("missing_add"),
        F.coalesce(F.min("sku") != F.max("sku"), F.lit(False)).alias("mixed_sku"),
        (F.min("price") != F.max("price")).alias("mixed_price"),
    ).where(" or ".join(flags))


def cohort_retention(staged: DataFrame) -> DataFrame:
    """For users first seen on a date, how many are active on each later day.

    A user's events shrink to the set of their active dates, which the length
    of the history bounds.
    """
    seen = staged.where(F.col("user_id").isNotNull() & F.col("event_at").isNotNull())
    users = seen.groupBy("user_id").agg(F.collect_set(utc_date(F.col("event_at"))).alias("dates"))
    days = users.select(F.array_min("dates").alias("cohort_date"), F.explode("dates").alias("date"))
    active = days.groupBy("cohort_date", F.date_diff("date", "cohort_date").alias("day_number")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    size = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return active.withColumn("cohort_size", size).select(
        "cohort_date", "day_number", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def bought_together(staged: DataFrame) -> DataFrame:
    """Pairs of SKUs that the same users ordered, with their lift.

    Users with the same set of SKUs are counted once as a group, so popular
    sets cost no more than rare ones. A set is at most as long as the list of
    products, and its pairs are made one SKU at a time.
    """
    orders = staged.where(
        (F.col("event_type") == ORDER_PLACED) & F.col("user_id").isNotNull() & F.col("sku").isNotNull()
    )
    baskets = orders.groupBy("user_id").agg(F.array_sort(F.collect_set("sku")).alias("skus"))
    checkpoint_root(staged.sparkSession)
    sets = baskets.groupBy("skus").agg(F.count(F.lit(1)).alias("users")).checkpoint()
    all_users = sets.agg(F.sum("users")).first()[0] or 0

    buyers = sets.select(F.explode("skus").alias("sku"), "users").groupBy("sku").agg(F.sum("users").alias("buyers"))
    firsts = sets.select(F.posexplode("skus").alias("place", "sku_a"), "skus", "users")
    pairs = firsts.select(
        "sku_a", F.explode(F.slice("skus", F.col("place") + 2, F.size("skus"))).alias("sku_b"), "users"
    ).groupBy("sku_a", "sku_b").agg(F.sum("users").alias("shared_buyers"))
    return (
        pairs.join(buyers.select(F.col("sku").alias("sku_a"), F.col("buyers").alias("buyers_a")), "sku_a")
        .join(buyers.select(F.col("sku").alias("sku_b"), F.col("buyers").alias("buyers_b")), "sku_b")
        .select(
            "sku_a", "sku_b", "shared_buyers", "buyers_a", "buyers_b",
            (F.col("shared_buyers").cast("double") * all_users / (F.col("buyers_a").cast("double") * F.col("buyers_b")))
            .alias("lift"),
        )
    )


def campaign_revenue(staged: DataFrame) -> DataFrame:
    """Orders and revenue per campaign source that last brought the customer.

    ``staged`` also has ``payload_object``, where the source is read. An order
    goes to the source of its user's latest event that has one, up to the
    order itself; equally late ones go to the least source. The look-back runs
    inside each user's hours, and an hour starts with what the hours before it
    ended with, so that no task holds a busy user's whole history.
    """
    source = string_value(F.variant_get("payload_object", "$.utm_source", "variant"))
    is_order = F.col("event_type") == ORDER_PLACED
    checkpoint_root(staged.sparkSession)
    touches = staged.select(
        "user_id", "event_at", utc_hour(F.col("event_at")).alias("hour"), source.alias("source"),
        is_order.alias("is_order"), F.when(is_order, F.col("price")).alias("price"),
    ).where("is_order or source is not null").checkpoint()
    traced = F.col("user_id").isNotNull() & F.col("event_at").isNotNull()

    moments = touches.where(traced & F.col("source").isNotNull()).groupBy("user_id", "hour", "event_at").agg(
        F.min("source").alias("source")
    )
    hours = moments.groupBy("user_id", "hour").agg(F.max_by("source", "event_at").alias("ended_with"))
    # Hours with orders but no source need a row too, to carry the source on to them.
    order_hours = touches.where(traced & F.col("is_order")).select("user_id", "hour").distinct()
    before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = order_hours.join(hours, ["user_id", "hour"], "full").select(
        "user_id", "hour", F.last("ended_with", ignorenulls=True).over(before).alias("carried")
    )

    by_time = Window.partitionBy("user_id", "hour").orderBy("event_at")
    now = F.min("source").over(by_time.rangeBetween(Window.currentRow, Window.currentRow))
    so_far = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    credited = (
        touches.where(traced).withColumn("now", now)
        .withColumn("latest", F.last("now", ignorenulls=True).over(so_far)).where("is_order")
        .join(carried, ["user_id", "hour"]).select(F.coalesce("latest", "carried").alias("utm_source"), "price")
    )
    untraced = touches.where(~traced & F.col("is_order")).select(F.lit(None).cast("string").alias("utm_source"), "price")
    return credited.unionByName(untraced).groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("orders"), money_sum(F.col("price")).alias("revenue")
    )
