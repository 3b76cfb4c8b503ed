"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, root``.

    ``links`` has long columns ``a`` and ``b``. Alternating star steps: every
    node hands its larger neighbours, then its smaller ones, to the smallest
    node it knows, until each component is a star around its root. The steps
    needed grow with the logarithm of the longest chain. All work is joins
    and minima over the links, which stay tables throughout.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        large = stored(large, "large_star")

        least = large.groupBy("a").agg(F.min("b").alias("to"))
        joined = large.join(least, "a")
        small = stored(
            joined.select(F.col("b").alias("a"), F.col("to").alias("b")).where("a > b")
            .union(least.select("a", F.col("to").alias("b"))).distinct(),
            "small_star",
        )
        if small.join(links, ["a", "b"], "left_anti").isEmpty() and links.join(small, ["a", "b"], "left_anti").isEmpty():
            return small.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = small
