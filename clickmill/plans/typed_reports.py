"""Reports that read the stored typed table instead of raw JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.math import money_sum
from clickmill.functions.time import utc_date, utc_hour
from clickmill.operators.funnel import conversion_funnel, grouped_funnel
from clickmill.schemas import ORDER_PLACED


def funnel_and_revenue(staged: DataFrame) -> DataFrame:
    """Funnel, orders and revenue of all events and per UTC date, UTC hour and SKU.

    Each grouping reads the table on its own and keeps only flags per user, so
    that a task holds one short entry for each of its rows at most. Orders and
    revenue need no users and are added up straight per group. The row for all
    events is there even without any.
    """
    values = {
        "date": (utc_date(F.col("event_at")), lambda value: F.date_format(value, "yyyy-MM-dd")),
        "hour": (utc_hour(F.col("event_at")), lambda value: F.date_format(value, "yyyy-MM-dd HH:00")),
        "sku": (F.col("sku"), lambda value: value),
    }

    def named(name: str, value: Column) -> list[Column]:
        return [F.lit(name).alias("grouping"), value.cast("string").alias("group_value")]

    reports = conversion_funnel(staged).select(*named("all", F.lit(None)), "*")
    orders = staged.where(F.col("event_type") == ORDER_PLACED)
    sales = [F.count("*").alias("orders"), money_sum(F.col("price")).alias("revenue")]
    sold = orders.agg(*sales).select(*named("all", F.lit(None)), "*")
    for name, (value, text) in values.items():
        funnel = grouped_funnel(staged.withColumn("value", value).where("value is not null"), "value")
        reports = reports.union(funnel.select(*named(name, text(F.col("value"))), *funnel.columns[1:]))
        per_value = orders.groupBy(value.alias("value")).agg(*sales).where("value is not null")
        sold = sold.union(per_value.select(*named(name, text(F.col("value"))), "orders", "revenue"))
    same_group = (reports["grouping"] == sold["grouping"]) & reports["group_value"].eqNullSafe(sold["group_value"])
    return reports.join(sold, same_group, "left").select(
        *[reports[name] for name in reports.columns],
        F.coalesce(sold["orders"], F.lit(0)).alias("orders"), F.coalesce(sold["revenue"], F.lit(0.0)).alias("revenue"),
    )
