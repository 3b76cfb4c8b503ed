"""Ingest delay and late publishing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.time import MICROS_PER_SECOND, micros_between, utc_date, utc_hour
from clickmill.operators.validation import OK, judge


def _consumer_latency(parsed: DataFrame) -> DataFrame:
    """Rows stored by the consumer (with a source position) and a known event time."""
    stored = parsed.where(F.col("src_partition").isNotNull() & F.col("event_at").isNotNull())
    return stored.select(
        "ingested_at", micros_between(F.col("ingested_at"), F.col("event_at")).alias("_latency_us")
    )


def ingest_latency_by_hour(parsed: DataFrame) -> DataFrame:
    """Per UTC hour of storage: events, mean, max and negative ingest delays (seconds).

    The mean is an exact sum of whole microseconds divided by the count, so it
    does not depend on the order partitions are combined in.
    """
    seconds = F.lit(float(MICROS_PER_SECOND))
    per_hour = _consumer_latency(parsed).groupBy(utc_hour(F.col("ingested_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("_latency_us").cast("decimal(38,0)")).alias("_sum_us"),
        F.max("_latency_us").alias("_max_us"),
        F.count_if(F.col("_latency_us") < 0).alias("negative_latency_events"),
    )
    return per_hour.select(
        "hour",
        "events",
        (F.col("_sum_us").cast("double") / F.col("events") / seconds).alias("avg_latency_seconds"),
        (F.col("_max_us") / seconds).alias("max_latency_seconds"),
        "negative_latency_events",
    )


def ingest_latency_percentiles(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC storage date: exact count and approximate p50/p95/p99 delay (seconds).

    ``percentile_approx`` keeps a bounded quantile sketch per date (rank error
    at most 1/accuracy of the day's rows), so no day's delays are ever sorted
    or gathered in one task.
    """
    seconds = F.lit(float(MICROS_PER_SECOND))
    per_day = _consumer_latency(parsed).groupBy(utc_date(F.col("ingested_at")).alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("_latency_us", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return per_day.select(
        "ingest_date",
        "events",
        (F.col("_q")[0] / seconds).alias("p50_seconds"),
        (F.col("_q")[1] / seconds).alias("p95_seconds"),
        (F.col("_q")[2] / seconds).alias("p99_seconds"),
    )


def late_arrivals(messages: DataFrame, lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per UTC event date: accepted topic events, those published later than ``lateness``, max delay."""
    judged = judge(messages.select("published_at", "value"), "value", with_event_time=True)
    timed = judged.where((F.col("reason") == OK) & F.col("event_at").isNotNull())
    delay_us = micros_between(F.col("published_at"), F.col("event_at"))
    lateness_us = F.lit(lateness // timedelta(microseconds=1))
    return timed.groupBy(utc_date(F.col("event_at")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay_us > lateness_us).alias("late_events"),
        (F.max(delay_us) / F.lit(float(MICROS_PER_SECOND))).alias("max_delay_seconds"),
    )


# Reference statement of ingest_outages in SQL (row by row, without the
# hourly reduction), used to test it.
INGEST_OUTAGES_SQL = """
WITH ordered AS (
  SELECT src_partition, ingested_at,
         lag(ingested_at) OVER (PARTITION BY src_partition ORDER BY ingested_at) AS previous
  FROM raw_events
  WHERE src_partition IS NOT NULL
)
SELECT src_partition, previous AS last_before, ingested_at AS first_after,
       (epoch_us(ingested_at) - epoch_us(previous)) / 1000000.0 AS gap_seconds
FROM ordered
WHERE previous IS NOT NULL AND epoch_us(ingested_at) - epoch_us(previous) > 3600000000
"""


def ingest_outages(raw: DataFrame, min_gap: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per topic partition, stretches longer than ``min_gap`` with no row stored.

    One row per gap: the last storing time before it, the first after it and
    the gap in seconds. A partition can hold a third of all rows, so rows are
    first reduced to the first and last storing time per (partition, UTC
    hour); the window then runs over those hourly rows. With ``min_gap`` of
    an hour or more this is exact: such a gap never fits inside one hour, so
    it always lies between the last time of one stored hour and the first
    time of the next stored hour.
    """
    if min_gap < timedelta(hours=1):
        raise ValueError("min_gap must be at least one hour")
    positioned = raw.where(F.col("src_partition").isNotNull()).select("src_partition", "ingested_at")
    hours = positioned.groupBy("src_partition", utc_hour(F.col("ingested_at")).alias("hour")).agg(
        F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at")
    )
    ordered = Window.partitionBy("src_partition").orderBy("hour")
    gaps = hours.select(
        "src_partition",
        F.lag("last_at").over(ordered).alias("last_before"),
        F.col("first_at").alias("first_after"),
    ).where(F.col("last_before").isNotNull())
    gap_us = micros_between(F.col("first_after"), F.col("last_before"))
    return gaps.where(gap_us > F.lit(min_gap // timedelta(microseconds=1))).select(
        "src_partition",
        "last_before",
        "first_after",
        (gap_us / F.lit(float(MICROS_PER_SECOND))).alias("gap_seconds"),
    )
