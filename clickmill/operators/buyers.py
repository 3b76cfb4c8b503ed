"""Which buyers to address, and with what: scores and recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmill.functions.math import money_sum
from clickmill.schemas import ORDER_PLACED
from clickmill.session import stored

SCORES = 5

# Recommendations: rows that a task makes from its baskets, and pairs of SKUs of
# which every task gets a copy (tens of MB).
ROWS_PER_TASK = 1_000_000
SHARED_IN_EACH_TASK = 500_000


def _least_values(rows: DataFrame, column: str, n_rows: int) -> dict[int, object]:
    """The least value of ``column`` that gets each score, by the share of rows with a lower value.

    Equal values are counted first. The distinct ones are sorted in ranges,
    and the totals of the ranges before tell where each range starts.
    """
    counts = rows.groupBy(F.col(column).alias("value")).count()
    ranges = stored(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "value_ranges")
    starts = ranges.groupBy("range").agg(F.sum("count").alias("rows")).select(  # a row per task
        "range", (F.sum("rows").over(Window.orderBy("range")) - F.col("rows")).alias("before")
    )
    lower = F.sum("count").over(Window.partitionBy("range").orderBy("value")) - F.col("count") + F.col("before")
    scored = ranges.join(starts, "range").select("value", F.floor(SCORES * lower / n_rows).cast("int").alias("fifth"))
    return {1 + r.fifth: r.value for r in scored.groupBy("fifth").agg(F.min("value").alias("value")).collect()}


def customer_scores(staged: DataFrame) -> DataFrame:
    """Buyers with scores from 1 to 5 for how recently, how often and for how much they ordered."""
    orders = staged.where(
        (F.col("event_type") == ORDER_PLACED) & F.col("user_id").isNotNull() & F.col("event_at").isNotNull()
    )
    buyers = stored(orders.groupBy("user_id").agg(
        F.unix_micros(F.max("event_at")).alias("last"), F.count("*").alias("orders"), money_sum(F.col("price")).alias("revenue")
    ), "buyers")
    n_buyers = buyers.count()

    def score(column: str) -> Column:
        reached = [F.when(F.col(column) >= F.lit(least), s) for s, least in _least_values(buyers, column, n_buyers).items()]
        return F.greatest(F.lit(1), F.lit(1), *reached)

    return buyers.select(
        "user_id", F.timestamp_micros("last").alias("last_order_at"), "orders", "revenue",
        score("last").alias("recency_score"), score("orders").alias("frequency_score"), score("revenue").alias("monetary_score"),
    )


def _dealt_out(sets: DataFrame, n_rows: int) -> DataFrame:
    """The sets in as many partitions as the ``n_rows`` rows made from them need."""
    return sets.repartition(1 + n_rows // ROWS_PER_TASK, "set")


def recommend_skus(staged: DataFrame, limit: int = 5) -> DataFrame:
    """For each buyer, the SKUs that buyers of their own SKUs ordered most.

    Buyers with the same set of SKUs get the same recommendations, which are
    worked out once per set. A set meets nearly every product once for each of
    its SKUs, far more rows than the stored sets have, so the sets are dealt
    out by that number. While the table of shared buyers is small, each task
    has all of it and adds up the scores of its own sets without a shuffle.
    """
    orders = staged.where((F.col("event_type") == ORDER_PLACED) & F.col("user_id").isNotNull() & F.col("sku").isNotNull())
    baskets = stored(orders.groupBy("user_id").agg(F.array_sort(F.collect_set("sku")).alias("skus")), "baskets")
    sets = stored(
        baskets.groupBy("skus").agg(F.count("*").alias("users")).withColumn("set", F.monotonically_increasing_id()),
        "distinct_baskets",
    )
    n_pairs = sets.agg(F.sum(F.size("skus").cast("long") * F.size("skus"))).first()[0] or 0
    pairs = _dealt_out(sets, n_pairs).select("skus", "users", F.explode("skus").alias("sku")).select(
        "sku", "users", F.explode("skus").alias("other")
    )
    # A SKU is paired with itself too: that row tells in how many sets it is.
    shared = stored(pairs.groupBy("sku", "other").agg(F.sum("users").alias("shared"), F.count("*").alias("sets")), "shared_buyers")
    size = shared.groupBy("sku").agg(F.count("*").alias("others"), F.max("sets").alias("sets")).agg(
        F.sum("others").alias("shared"), F.sum(F.col("others") * F.col("sets")).alias("scored")
    ).first()
    if (size.shared or 0) <= SHARED_IN_EACH_TASK:
        shared = F.broadcast(shared)
    scores = _dealt_out(sets, size.scored or 0).select("set", F.explode("skus").alias("sku")).join(
        shared.select("sku", "other", "shared"), "sku"
    ).groupBy("set", "other").agg(F.sum("shared").alias("score"), F.bool_or(F.col("sku") == F.col("other")).alias("own"))
    best = Window.partitionBy("set").orderBy(F.col("score").desc(), "other")
    chosen = scores.where("not own").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return baskets.join(chosen.join(sets.select("set", "skus"), "set"), "skus").select(
        "user_id", "rank", F.col("other").alias("sku"), "score"
    )
