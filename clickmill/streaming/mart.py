"""The funnel mart, kept current from newly stored events alone.

The first storage date on which a user took a step says from when on the user
counts. Each micro-batch looks up only its own users among the steps known so
far, stores the ones that are new (or now known to be older), and adds the
difference to the number of users per date. Batches may arrive in any order,
and a batch that runs again replaces what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmill.functions.time import utc_date
from clickmill.operators.funnel import STEPS, mart_rates
from clickmill.operators.staging import parse_raw_events, staging_filter
from clickmill.sources.tables import has_files
from clickmill.streaming import sinks

FIRST_STEPS = "first_steps"
DAYS = "funnel_days"
MART = "fct_conversion_funnel"
TOTALS = dict(zip((event_type for event_type, _ in STEPS), ("total_visitors", "total_adds", "total_purchases")))

# A user is wrapped, since a null inside a structure equals another one in joins.
STEPS_SCHEMA = "user struct<user_id:string>, event_type string, as_of_date date, counted_from date, batch long"
DAYS_SCHEMA = "as_of_date date, total_visitors long, total_adds long, total_purchases long"


def known_steps(spark: SparkSession, root: str, before_batch: int) -> DataFrame:
    """Steps stored by earlier batches; a step found to be older has several rows."""
    path = os.path.join(root, FIRST_STEPS)
    if not has_files(spark, path):
        return spark.createDataFrame([], STEPS_SCHEMA)
    return spark.read.schema(STEPS_SCHEMA).parquet(path).where(F.col("batch") < before_batch)


def mart_writer(root: str):
    """A ``foreachBatch`` function that adds a batch of raw events to the mart below ``root``."""
    days_root = os.path.join(root, DAYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = parse_raw_events(batch, columns=("user_id", "event_type", "price", "ingested_at"))
        date = utc_date(F.col("ingested_at"))
        steps = staging_filter(typed).groupBy(F.struct("user_id").alias("user"), "event_type").agg(
            F.min(date).alias("as_of_date")
        ).persist()
        # The batch's steps are few beside all known ones, which are therefore read in place.
        known = known_steps(spark, root, batch_id).join(
            steps.select("user", "event_type"), ["user", "event_type"], "left_semi"
        ).groupBy("user", "event_type").agg(F.min("as_of_date").alias("counted_from"))
        news = steps.join(known, ["user", "event_type"], "left").where(
            "counted_from is null or as_of_date < counted_from"
        )
        path = os.path.join(root, FIRST_STEPS, f"batch={batch_id}")
        news.write.mode("overwrite").parquet(path)
        steps.unpersist()

        moved = spark.read.schema(STEPS_SCHEMA).parquet(path).select("event_type", F.inline(F.array(
            F.struct(F.col("as_of_date"), F.lit(1).alias("users")),
            F.struct(F.col("counted_from").alias("as_of_date"), F.lit(-1).alias("users")),
        ))).where("as_of_date is not null")
        changes = moved.groupBy("as_of_date").agg(*[
            F.sum(F.when(F.col("event_type") == t, F.col("users")).otherwise(0)).alias(name) for t, name in TOTALS.items()
        ])
        no_users = [F.lit(0).cast("long").alias(name) for name in TOTALS.values()]
        days = changes.unionByName(batch.select(date.alias("as_of_date")).distinct().select("as_of_date", *no_users))
        previous = sinks.latest_epoch(spark, days_root, before=batch_id)
        if previous is not None:
            days = days.unionByName(spark.read.schema(DAYS_SCHEMA).parquet(sinks.epoch_path(days_root, previous)))
        days = days.groupBy("as_of_date").agg(*[F.sum(name).alias(name) for name in TOTALS.values()])
        sinks.write_epoch(days.coalesce(1), days_root, batch_id)  # a row per storage date
        sinks.write_epoch(current_mart(spark, root).coalesce(1), os.path.join(root, MART), batch_id)

    return write


def update_mart(raw_stream: DataFrame, root: str) -> None:
    """Add all events of ``raw_stream`` that no earlier run on ``root`` has read to the mart below it."""
    raw_stream.writeStream.foreachBatch(mart_writer(root)).option(
        "checkpointLocation", os.path.join(root, "_checkpoints", "mart")
    ).trigger(availableNow=True).start().awaitTermination()


def mart_history(spark: SparkSession, root: str) -> DataFrame:
    """The mart as it stood at the end of each storage date; all null until the first staged event."""
    so_far = Window.orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.sum(name).over(so_far).alias(name) for name in TOTALS.values()]
    days = sinks.read_latest(spark, os.path.join(root, DAYS), DAYS_SCHEMA).select("as_of_date", *sums)
    any_user = F.greatest(*TOTALS.values()) > 0
    return days.select("as_of_date", *[F.when(any_user, F.col(name)).alias(name) for name in TOTALS.values()]).select(
        "*", *mart_rates()
    )


def current_mart(spark: SparkSession, root: str) -> DataFrame:
    """The mart over everything read so far, in one row."""
    totals = [F.nullif(F.sum(name), F.lit(0)).alias(name) for name in TOTALS.values()]
    days = sinks.read_latest(spark, os.path.join(root, DAYS), DAYS_SCHEMA).agg(*totals)
    any_user = F.coalesce(*TOTALS.values()).isNotNull()
    return days.select(*[F.when(any_user, F.coalesce(name, F.lit(0))).alias(name) for name in TOTALS.values()]).select(
        "*", *mart_rates()
    )
