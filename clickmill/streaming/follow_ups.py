"""Live matches between events of one customer: orders with the view they came from, carts with the order that followed.

Events may arrive in any order and any time apart. All of them are kept, by
stretches of time as long as a match may span. A micro-batch settles anew only
the questions in the stretches that its own events touch. Matches of a
question can only get closer, so that its closest one over all batches holds.
Batches that run again replace what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmill.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND
from clickmill.operators.staging import parse_raw_events, staging_filter
from clickmill.schemas import ADD_TO_CART, ORDER_PLACED, PAGE_VIEW
from clickmill.sources.tables import has_files
from clickmill.streaming import sinks

ORDER_KEYS, CART_KEYS = ("user_id", "session_id", "sku"), ("user_id", "sku")
REACH, DELAY = MICROS_PER_HOUR, MICROS_PER_DAY


def next_answers(events: DataFrame, keys: tuple[str, ...], reach: int) -> DataFrame:
    """For each question in ``events``, ``found``: the first answer at the same time or later, at most ``reach`` after it.

    ``events`` has the ``keys``, ``stretch``, ``at`` and whether it ``asks``. An
    answer lies in the question's own stretch or is the first one in the next.
    """
    following = events.where("not asks").groupBy(*keys, (F.col("stretch") - 1).alias("stretch")).agg(F.min("at").alias("next"))
    from_here = Window.partitionBy(*keys, "stretch").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    found = F.coalesce(F.min(F.when(~F.col("asks"), F.col("at"))).over(from_here), "next")
    placed = events.join(following, [*keys, "stretch"], "left").withColumn("found", found)
    return placed.where("asks").withColumn("found", F.when(F.col("found") - F.col("at") <= reach, F.col("found")))


def settle(events: DataFrame, keys: tuple[str, ...], reach: int, root: str, batch_id: int) -> DataFrame:
    """Store a batch's ``events`` and return all questions that they bear on with their answers so far.

    ``events`` has the ``keys``, ``at`` (microseconds) and ``asks``; the result ``keys``, ``at`` and ``found``.
    """
    spark, path = events.sparkSession, os.path.join(root, "events")
    events.withColumn("stretch", F.floor(F.col("at") / reach)).distinct().write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    schema = ", ".join(f"{k} string" for k in keys) + ", at long, asks boolean, stretch long"
    new = spark.read.schema(schema).parquet(f"{path}/batch={batch_id}")
    # New answers bear on their own stretch and the one before; the one after may hold answers to these.
    touched = new.select(*keys, F.explode(F.array(*[F.col("stretch") + i for i in (-1, 0, 1)])).alias("stretch")).distinct()
    settled = new.select(*keys, F.explode(F.array(F.col("stretch") - 1, F.col("stretch"))).alias("stretch")).distinct()
    stored = spark.read.schema(f"{schema}, batch long").parquet(path).where(F.col("batch") <= batch_id).drop("batch")
    near = stored.join(touched, [*keys, "stretch"], "left_semi").distinct()
    return next_answers(near, keys, reach).join(settled, [*keys, "stretch"], "left_semi").select(*keys, "at", "found")


def _typed(batch: DataFrame, keys: tuple[str, ...], asks: str, answers: str, direction: int) -> DataFrame:
    """Questions and answers of a batch; with ``direction`` -1 time runs backwards, so that the next answer is the latest before."""
    typed = staging_filter(parse_raw_events(batch, columns=(*keys, "event_type", "price", "event_at")))
    present = [F.col(c).isNotNull() for c in (*keys, "event_at")]
    for condition in (F.col("event_type").isin(asks, answers), *present):
        typed = typed.where(condition)
    return typed.select(*keys, (direction * F.unix_micros("event_at")).alias("at"), (F.col("event_type") == asks).alias("asks"))


def _earlier(spark: SparkSession, path: str, schema: str, before_batch: int) -> DataFrame:
    if not has_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch long").parquet(path).where(F.col("batch") < before_batch).drop("batch")


def order_view_writer(root: str, reach: int = REACH):
    """A ``foreachBatch`` function that matches orders with the latest view up to ``reach`` before them."""

    def write(batch: DataFrame, batch_id: int) -> None:
        events = _typed(batch, ORDER_KEYS, ORDER_PLACED, PAGE_VIEW, -1)
        matches = settle(events, ORDER_KEYS, reach, root, batch_id).where("found is not null")
        matches.write.mode("overwrite").parquet(os.path.join(root, "matches", f"batch={batch_id}"))

    return write


def order_views(spark: SparkSession, root: str) -> DataFrame:
    """Every order that has a view so far, with that view and the seconds between them."""
    schema = "user_id string, session_id string, sku string, at long, found long"
    matches = _earlier(spark, os.path.join(root, "matches"), schema, 1 << 62).groupBy(*ORDER_KEYS, "at").agg(F.min("found").alias("found"))
    return matches.select(
        *ORDER_KEYS, F.timestamp_micros(-F.col("at")).alias("ordered_at"), F.timestamp_micros(-F.col("found")).alias("viewed_at"),
        ((F.col("found") - F.col("at")) / float(MICROS_PER_SECOND)).alias("seconds_to_order"),
    )


def reminder_writer(root: str, delay: int = DELAY):
    """A ``foreachBatch`` function that issues and withdraws reminders of carts without an order within ``delay``.

    ``notices`` gets each change once: 1 for a reminder to send, -1 for one
    that a late order answers. The latest storage time seen is the clock.
    """
    schema = "user_id string, sku string, at long, found long"
    carts_path, clock_root = os.path.join(root, "carts"), os.path.join(root, "clock")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        epoch = sinks.latest_epoch(spark, clock_root, before=batch_id)
        clock_before = None if epoch is None else spark.read.schema("clock long").parquet(sinks.epoch_path(clock_root, epoch)).first()[0]
        clock = max((c for c in (batch.agg(F.unix_micros(F.max("ingested_at"))).first()[0], clock_before) if c is not None), default=None)

        path = f"{carts_path}/batch={batch_id}"
        settle(_typed(batch, CART_KEYS, ADD_TO_CART, ORDER_PLACED, 1), CART_KEYS, delay, root, batch_id).write.mode("overwrite").parquet(path)
        settled = spark.read.schema(schema).parquet(path)
        cart = [*CART_KEYS, "at"]
        earlier = _earlier(spark, carts_path, schema, batch_id)

        def is_due(by: int | None) -> Column:
            return F.lit(False) if by is None else F.col("at") + delay <= by

        known = earlier.join(settled, cart, "left_semi").groupBy(*cart).agg(F.min("found").alias("found_before"), F.lit(True).alias("known"))
        reminded = F.coalesce(F.col("known") & F.col("found_before").isNull() & is_due(clock_before), F.lit(False))
        changed = settled.join(known, cart, "left").select(
            *cart, ((is_due(clock) & F.col("found").isNull()).cast("int") - reminded.cast("int")).alias("change")
        ).where("change <> 0")
        newly_due = earlier.where(is_due(clock) & ~is_due(clock_before)).join(settled, cart, "left_anti").groupBy(*cart).agg(
            F.min("found").alias("found")
        ).where("found is null").select(*cart, F.lit(1).alias("change"))
        changed.unionByName(newly_due).write.mode("overwrite").parquet(os.path.join(root, "notices", f"batch={batch_id}"))
        sinks.write_epoch(spark.createDataFrame([(clock,)], "clock long").coalesce(1), clock_root, batch_id)

    return write


def open_reminders(spark: SparkSession, root: str, delay: int = DELAY) -> DataFrame:
    """Reminders that were issued and not withdrawn."""
    notices = _earlier(spark, os.path.join(root, "notices"), "user_id string, sku string, at long, change int", 1 << 62)
    return notices.groupBy(*CART_KEYS, "at").agg(F.sum("change").alias("issued")).where("issued > 0").select(
        *CART_KEYS, F.timestamp_micros("at").alias("added_at"), F.timestamp_micros(F.col("at") + delay).alias("due_at")
    )


def follow(raw_stream: DataFrame, writer, root: str) -> None:
    """Run one of the writers over all events of ``raw_stream`` that no earlier run on ``root`` has read."""
    raw_stream.writeStream.foreachBatch(writer(root)).option(
        "checkpointLocation", os.path.join(root, "_checkpoint")
    ).trigger(availableNow=True).start().awaitTermination()
