"""Drawing the documents that resemble a target collection, by importance resampling.

Words are counted in hashed buckets, once over all documents and once over
the target texts. An array of gains, one per bucket, then scores a document.
Noise that depends on its id alone turns the highest scores into a random
draw by weight. The scores are ranked by sorting with regular sampling: every
task sorts its own run, rows at regular places of the runs give the
splitters, and the segments between splitters are exchanged and merged. The
rows in the segments before give each segment its first rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmill.session import stored

#: Turns UTF-8 bytes into words apart by spaces: digits, letters in lower case, and all beyond ASCII.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

#: Rows of all sorted runs together from which splitters are chosen, about.
SAMPLED_ROWS = 50_000

#: Rows that one task merges, about; fewer where there are more runs.
SEGMENT_ROWS = 1_000_000


def feature_buckets(text: str | None, n_buckets: int, longest: int = 1) -> tuple[np.ndarray, int]:
    """The bucket of every run of 1 to ``longest`` words of the text, and the number of words."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    runs = chain(words, *(map(b" ".join, zip(*(words[i:] for i in range(n)))) for n in range(2, longest + 1)))
    return np.fromiter(map(crc32, runs), np.uint32) % n_buckets, len(words)


def bucket_counts(texts: DataFrame, n_buckets: int, longest: int) -> list[int]:
    """Features of all ``texts`` in each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(feature_buckets(text, n_buckets, longest)[0], minlength=n_buckets)
        bucket = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": bucket, "n": counts[bucket]})

    counts = [0] * n_buckets
    for row in texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of a nat that a feature of each bucket adds to a document's weight."""
    n, all_documents, all_target = len(documents), sum(documents), sum(target)
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_documents + n) / ((s + 1) * (all_target + n))))
        for s, t in zip(documents, target)
    ], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the sum of the gains of its features) of every row."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [feature_buckets(text, len(gains), longest) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_words": [n for _, n in found],
                "n_features": [len(buckets) for buckets, _ in found],
                "weight": [int(gains[buckets].sum()) for buckets, _ in found],
            })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(rows, f"doc_id {kind}, n_words long, n_features long, weight long")


def sort_keys(score: pd.Series, doc_id: pd.Series) -> np.ndarray:
    """Complex numbers, which compare by their real part first: highest score, then smallest id, nulls last."""
    keys = np.empty(len(score), complex)
    keys.real, keys.imag = -score.to_numpy(float), doc_id.astype(float).fillna(np.inf)
    return keys


def rank_highest(scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` to ``scored``: 1, 2, 3... for the best ``percent`` of the rows that are ``eligible``, else null.

    Rows are ranked by ``score`` from the highest, ties by ``doc_id``.
    """
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    runs = stored(
        scored.sortWithinPartitions(F.col("eligible").desc(), *order).withColumn("_place", F.monotonically_increasing_id()),
        "sorted_runs",
    )
    run, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    n_runs, n_eligible = runs.where("eligible").agg(F.count_distinct(run), F.count("*")).first()
    drawn = n_eligible * percent // 100
    if not drawn:
        return runs.drop("_place").withColumn("rank", F.lit(None).cast("long"))

    step = max(1, n_eligible // SAMPLED_ROWS)
    samples = runs.where(F.col("eligible") & (place % step == step // 2)).select("score", "doc_id").toPandas()
    n_segments = max(n_runs, n_eligible // SEGMENT_ROWS)
    at = np.arange(1, n_segments) * len(samples) // n_segments
    splitters = np.unique(np.sort(sort_keys(samples["score"], samples["doc_id"]))[at]) if len(samples) else np.empty(0, complex)

    @F.pandas_udf("int")
    def segment_of(score: pd.Series, doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, sort_keys(score, doc_id), side="right"))

    runs = runs.withColumn("_segment", segment_of("score", "doc_id")).drop("_place")
    sizes = {r["_segment"]: r["count"] for r in runs.where("eligible").groupBy("_segment").count().collect()}  # a row a segment
    before, first_ranks = 0, []
    for segment in sorted(sizes):
        if before < drawn:
            first_ranks.append((segment, before))
            last = segment
        before += sizes[segment]
    starts = runs.sparkSession.createDataFrame(first_ranks, "_segment int, _before long")

    reached = F.col("eligible") & (F.col("_segment") <= last)
    merged = Window.partitionBy("_segment").orderBy(*order)
    rank = F.col("_before") + F.row_number().over(merged)
    ranked = runs.where(reached).join(F.broadcast(starts), "_segment").withColumn("rank", rank)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = runs.where(~reached).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*scored.columns, "rank").unionByName(others.select(*scored.columns, "rank"))


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
    longest: int = 1, n_buckets: int = 10_000, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the ``documents`` with ``least_words`` or more, those most like the ``target`` texts likeliest.

    Returns every row's ``doc_id, n_features, weight, score, rank``; ``rank``
    is null where the row was not drawn. Null texts have no features and the
    weight 0. Repeated rows stay and have equal scores; a null id has the noise of
    an empty one and comes last among equal scores. Ids are numbers. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    gains = bucket_gains(bucket_counts(documents, n_buckets, longest), bucket_counts(target, n_buckets, longest))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = weigh(documents, gains, longest).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible"),
    )
    return rank_highest(scored, percent).drop("eligible")


def benchmark_like_documents(spark, warehouse):
    """Draw a tenth of the stored documents, those most like the benchmark texts likeliest."""
    documents, benchmark = (spark.read.parquet(f"{warehouse}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(documents, benchmark)
