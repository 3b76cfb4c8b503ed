"""Quality scores for documents from a Gaussian-kernel ridge classifier.

Each text becomes a short vector of statistics (case, symbols, repetition,
word and line lengths). Random Fourier features turn a linear model over
them into an approximation of one with a Gaussian kernel. The ridge weights
come from normal equations that every partition sums over its own rows; a
second share of the labelled rows fits an isotonic curve that turns raw
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmill.session import stored

SYMBOLS = b"#*$%&|<>{}[]\\^~=+_@"
STATISTICS = 12
CALIBRATION_BINS = 2000


def statistics(text: str | None) -> list[float]:
    """The whole text's statistics; all zero for a null or blank text."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * STATISTICS
    n_words = len(words)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n_bytes = len(data) - int(counts[[9, 10, 11, 12, 13, 32]].sum())
    upper, lower = int(counts[65:91].sum()), int(counts[97:123].sum())
    lines = data.split(b"\n")
    return [
        np.log1p(n_words),
        np.log1p(n_bytes / n_words),
        upper / (upper + lower + 1),
        np.sqrt(counts[list(SYMBOLS)].sum() / n_bytes),
        np.sqrt(counts[33] / n_bytes),
        np.sqrt(counts[48:58].sum() / n_bytes),
        np.sqrt((counts[44] + counts[46] + counts[59]) / n_bytes),
        counts[128:].sum() / n_bytes,
        len(set(words)) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        len(set(lines)) / len(lines),
        np.log1p(n_words / len(lines)),
    ]


@F.pandas_udf(T.ArrayType(T.FloatType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return texts.map(statistics, na_action=None)


@dataclass(frozen=True)
class QualityModel:
    """Everything a task needs to score texts; its size does not depend on the data."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    values: np.ndarray

    def features(self, statistics_rows) -> np.ndarray:
        x = np.clip((np.stack(statistics_rows) - self.centre) / self.scale, -8, 8)
        waves = np.cos(x @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw_scores(self, statistics_rows) -> np.ndarray:
        return self.features(statistics_rows) @ self.weights

    def probabilities(self, statistics_rows) -> np.ndarray:
        return np.interp(self.raw_scores(statistics_rows), self.knots, self.values)


def isotonic(x: np.ndarray, weight: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve nearest to the weighted means ``y`` at ascending ``x``."""
    blocks: list[list[float]] = []  # x * weight, weight, y * weight
    for xi, wi, yi in zip(x, weight, y):
        blocks.append([xi * wi, wi, yi * wi])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    summed = np.array(blocks)
    return summed[:, 0] / summed[:, 1], summed[:, 2] / summed[:, 1]


def _summed_normal_equations(labelled: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Z'Z and Z'y over all rows: each partition adds up its own, then rows of equal index are added."""
    size = len(model.phases) + 1

    def partition_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                z = model.features(batch["statistics"])
                total += z.T @ np.column_stack([z, batch["label"].to_numpy(float)])
        yield pd.DataFrame({"line": np.arange(size), "sums": list(total)})

    def add(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": lines["line"][:1], "sums": [np.sum(lines["sums"].to_list(), axis=0)]})

    schema = "line int, sums array<double>"
    summed = labelled.select("statistics", "label").mapInPandas(partition_sums, schema)
    rows = sorted(summed.groupBy("line").applyInPandas(add, schema).collect())
    matrix = np.array([r.sums for r in rows])
    return matrix[:, :size], matrix[:, size]


def fit(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    n_features: int = 192,
    ridge: float = 1e-3,
    width: float = 3.0,
    max_labelled: int = 1_000_000,
    seed: int = 7,
) -> QualityModel | None:
    """Learn from the documents that ``labels`` marks 0 or 1; None if it marks none.

    Labelled rows beyond ``max_labelled`` are thinned by a hash of their id,
    which bounds the fit. A quarter of the rows calibrates the scores of the
    rest. A document labelled more than once counts with its lowest label;
    null labels and null ids do not count.
    """
    marks = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)").groupBy("id").agg(F.min("label").alias("label"))
    )
    texts = documents.select(F.col(id_column).alias("id"), text_statistics(text_column).alias("statistics"))
    labelled = stored(texts.join(marks, "id"), "quality_labelled")
    rows = labelled.count()
    if rows == 0:
        return None
    share = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    labelled = labelled.withColumn("share", share)
    if rows > max_labelled:
        labelled = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * max_labelled / rows)

    moments = labelled.agg(*[
        f(F.col("statistics")[i].cast("double")) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)
    ]).first()
    centre, scale = np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:])
    random = np.random.default_rng(seed)
    model = QualityModel(
        centre=centre,
        scale=np.where(scale > 1e-6, scale, 1.0),
        frequencies=random.normal(size=(STATISTICS, n_features)) / width,
        phases=random.uniform(0, 2 * np.pi, n_features),
        weights=np.zeros(n_features + 1),
        knots=np.array([0.0]),
        values=np.array([0.5]),
    )
    gram, target = _summed_normal_equations(labelled.where("share >= 0.25"), model)
    n_fitted = max(gram[-1, -1], 1.0)
    weights = np.linalg.solve(gram + ridge * n_fitted * np.eye(len(gram)) / n_features, target)
    model = QualityModel(**{**model.__dict__, "weights": weights})

    @F.pandas_udf("double")
    def raw_score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.raw_scores(rows)) if len(rows) else pd.Series(dtype=float)

    calibration = labelled.where("share < 0.25") if rows >= 100 else labelled
    bins = (
        calibration.select("label", F.greatest(F.lit(-1.0), F.least(F.lit(2.0), raw_score("statistics"))).alias("raw"))
        .groupBy(F.floor(F.col("raw") * (CALIBRATION_BINS / 3)).alias("bin"))
        .agg(F.avg("raw"), F.count("*"), F.avg("label")).orderBy("bin").collect()
    )
    if not bins:
        return model
    x, n, y = (np.array([float(r[i]) for r in bins]) for i in (1, 2, 3))
    knots, values = isotonic(x, n, y)
    return QualityModel(**{**model.__dict__, "knots": knots, "values": values})


def quality_score(model: QualityModel | None, text):
    """A column of probabilities that a text is good; 1.0 throughout without a model."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities([statistics(t) for t in texts]) if len(texts) else [], dtype=float)

    return score(text)


def score_quality(documents: DataFrame, labels: DataFrame, held_out_fold: int = 0, folds: int = 5,
                  threshold: float = 0.3) -> DataFrame:
    """Score every document, learning only from labels outside one fold of ids.

    One row per row of ``documents``: ``doc_id, held_out, score, predicted``.
    Null and empty texts get the score of a text without words. Columns other
    than ``doc_id`` and ``text`` are not read, so extra ones cannot clash.
    """
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))
    model = fit(documents, labels.where(fold != held_out_fold))
    scored = documents.select(
        "doc_id",
        F.coalesce(fold == held_out_fold, F.lit(False)).alias("held_out"),
        quality_score(model, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``threshold``, all columns unchanged."""
    model = fit(documents, labels)
    return documents.where(quality_score(model, documents["text"]) >= threshold)


def document_quality(spark, warehouse):
    """Quality score of every stored document."""
    return score_quality(
        spark.read.parquet(f"{warehouse}/documents.parquet"), spark.read.parquet(f"{warehouse}/labels.parquet")
    )
