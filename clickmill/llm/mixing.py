"""Mixing sources to target weights by Poisson replication.

A source's mean repetition rate is its target size divided by its real size.
Each document draws its number of copies from a Poisson distribution with
that mean, using a hash of its id as the random number, so that a run can be
repeated and any lost task gives the same copies again. The copies are then
shuffled over all partitions. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.session import stored

#: 2 ** 53, the number of steps between 0 and 1 that a double can tell apart evenly.
STEPS = float(1 << 53)


def uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) fixed by ``key`` and ``seed``."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / STEPS


def poisson_cdf(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... as an array, up to where the rest is below about 1e-15."""
    last = F.ceil(mean + 9 * F.sqrt(mean) + 16).cast("int")
    counts = F.sequence(F.lit(1), last)

    def add(state: Column, k: Column) -> Column:
        log_term = state["log_term"] + F.log(mean) - F.log(k.cast("double"))
        total = F.element_at(state["cdf"], -1) + F.exp(log_term)
        return F.struct(log_term.alias("log_term"), F.concat(state["cdf"], F.array(total)).alias("cdf"))

    start = F.struct((-mean).alias("log_term"), F.array(F.exp(-mean)).alias("cdf"))
    return F.when(mean > 0, F.aggregate(counts, start, add, lambda state: state["cdf"])).otherwise(F.array(F.lit(1.0)))


def repetition_rates(
    documents: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7, epochs: float = 1.0
) -> DataFrame:
    """Mean copies per document of each source: ``source, rate``.

    ``weights`` gives each source's share of the mix; sources it leaves out
    get none. Without it, a source of size n gets a share in proportion to
    n ** ``temperature``, which lifts small sources. Sizes count characters.
    The mix is ``epochs`` times as large as the documents of its sources.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1.0).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        chosen = documents.sparkSession.createDataFrame(list(weights.items()), "of string, weight double")
        weighted = sizes.join(chosen, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    weighted = stored(weighted, "source_sizes")
    totals = weighted.agg(F.sum("weight"), F.sum("size")).first()
    scale = epochs * (totals[1] or 0.0) / (totals[0] or 1.0)
    return weighted.select("source", (scale * F.col("weight") / F.col("size")).alias("rate"))


def mix_sources(
    documents: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
    epochs: float = 1.0, seed: int = 11,
) -> DataFrame:
    """The mixed corpus in random order: the columns of ``documents`` and ``copy``, from 1.

    Documents without a source form a source of their own. A row without a
    ``doc_id`` draws by its text; rows that repeat an id draw alike. An
    existing column ``copy`` is replaced.
    """
    columns = [c for c in documents.columns if c.lower() != "copy"]
    rates = repetition_rates(documents, weights, temperature, epochs)
    cdfs = rates.select(F.col("source").alias("of"), poisson_cdf(F.col("rate")).alias("cdf"))
    key = F.coalesce(F.xxhash64("doc_id") + F.when(F.col("doc_id").isNotNull(), 0), F.xxhash64("text"))
    draw = uniform(key, seed)
    copies = (  # rows are wrapped, so that no column of theirs can clash
        documents.select(F.struct(*columns).alias("row"), key.alias("key"), draw.alias("draw"))
        .join(cdfs, F.col("row.source").eqNullSafe(F.col("of")))
        .withColumn("n", F.size(F.filter("cdf", lambda c: c <= F.col("draw"))))
        .where("n > 0")
        .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    )
    place = F.xxhash64("key", "copy", F.lit(seed + 1))
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*", "copy")


def mixed_corpus(spark, warehouse):
    """The stored documents mixed with their sources' shares evened out."""
    return mix_sources(spark.read.parquet(f"{warehouse}/documents.parquet"))
