"""Credit for buyers among all campaign sources on their way.

Customers' ways through the sources are a Markov chain. A source is worth
what would be lost if everyone who comes to it went away. Spark counts the
steps between sources; the chain itself has only as many points as there are
sources and is solved as linear equations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmill.functions.json import string_value
from clickmill.functions.time import utc_hour
from clickmill.schemas import ORDER_PLACED
from clickmill.session import stored

CREDIT_SCHEMA = "utm_source string, paths bigint, removal_effect double, credited_buyers double"


def source_steps(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How often each step between sources was taken, and how many paths contain each source.

    ``staged`` also has ``payload_object``, where the source is read. Steps
    have ``before`` and ``after``; a null ``before`` is the start and a null
    ``after`` the end, where ``bought`` tells the outcome. Steps are found inside each
    user's hours and then between them, so that no task holds a busy user's
    whole history.
    """
    source = string_value(F.variant_get("payload_object", "$.utm_source", "variant"))
    is_order = F.col("event_type") == ORDER_PLACED
    touches = stored(staged.where("user_id is not null and event_at is not null").select(
        "user_id", "event_at", source.alias("source"), is_order.alias("is_order")
    ).where("is_order or source is not null").distinct(), "source_touches")
    firsts = touches.where("is_order").groupBy("user_id").agg(F.min("event_at").alias("ordered_at"))
    sourced = touches.where("source is not null").select("user_id", "event_at", "source").distinct().join(
        firsts, "user_id", "left"
    ).where("ordered_at is null or event_at <= ordered_at").withColumn("hour", utc_hour(F.col("event_at")))

    inside = Window.partitionBy("user_id", "hour").orderBy("event_at", "source")
    steps = sourced.select("source", F.lead("source").over(inside).alias("after")).where("after is not null")
    touch = F.struct("event_at", "source")
    hours = sourced.groupBy("user_id", "hour").agg(
        F.min(touch)["source"].alias("first"), F.max(touch)["source"].alias("last"), F.bool_or(F.col("ordered_at").isNotNull()).alias("bought")
    )
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    hours = hours.withColumn("before", F.lag("last").over(by_hour)).withColumn("is_last", F.lead("hour").over(by_hour).isNull())
    between = hours.select("bought", F.inline(F.array(
        F.struct("before", F.col("first").alias("after"), F.lit(True).alias("is_step")),
        F.struct(F.col("last").alias("before"), F.lit(None).cast("string").alias("after"), F.col("is_last").alias("is_step")),
    ))).where("is_step")
    counted = between.select("before", "after", F.when(F.col("after").isNull(), F.col("bought")).alias("bought")).unionByName(
        steps.select(F.col("source").alias("before"), "after", F.lit(None).cast("boolean").alias("bought"))
    ).groupBy("before", "after", "bought").count()
    paths = sourced.select("user_id", "source").distinct().groupBy("source").count()
    return counted, paths


def removal_effects(steps: list[tuple[str | None, str | None, bool | None, int]], sources: list[str]) -> np.ndarray:
    """Per source, the share of buyers lost if every step into it led nowhere."""
    at, n = {source: i + 1 for i, source in enumerate(sources)}, len(sources) + 1  # 0 is the start
    moves, buys, leaving = np.zeros((n, n)), np.zeros(n), np.zeros(n)
    for before, after, bought, count in steps:
        i = 0 if before is None else at[before]
        leaving[i] += count
        if after is not None:
            moves[i, at[after]] += count
        elif bought:
            buys[i] += count
    visits = np.linalg.inv(np.eye(n) - moves / leaving[:, None])
    chance = visits @ (buys / leaving)  # of reaching an order from each point
    reached = visits[0] / np.diag(visits)
    return (reached * chance)[1:] / chance[0]


def campaign_credit(staged: DataFrame) -> DataFrame:
    """Per campaign source: paths through it, its removal effect, and the buyers credited to it.

    The steps between sources are solved on the driver, which holds a square table of
    all sources: fine for thousands of campaigns.
    """
    counted, paths = source_steps(staged)
    steps = [tuple(r) for r in counted.collect()]  # at most a row per pair of sources
    containing = {r.source: r["count"] for r in paths.collect()}
    n_buyers = sum(count for _, after, bought, count in steps if after is None and bought)
    sources = sorted(containing)
    effects = removal_effects(steps, sources) if n_buyers else np.zeros(len(sources))
    credits = n_buyers * effects / effects.sum() if n_buyers else effects
    return staged.sparkSession.createDataFrame([
        (source, containing[source], round(float(effect), 6), round(float(credit), 6))
        for source, effect, credit in zip(sources, effects, credits)
    ], CREDIT_SCHEMA)
