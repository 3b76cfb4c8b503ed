"""Operators that return whole rows, with columns named like their own, and choices against trying everything."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from clickmill.llm import language_id, mixing, quality_rules, simhash

CLASHING = ["_row", "key", "row", "_id", "_hash", "_stratum", "stratum", "text_hash", "kept", "of", "cdf", "n", "draw", "place", "_n", "rank"]


def test_columns_named_like_internal_ones_come_back_unchanged(documents):
    text = " ".join(f"word{i}" for i in range(40))
    frame = documents([(1, text, "en", "web"), (2, text, "en", "web"), (3, "too short", "en", "web")])
    for i, name in enumerate(CLASHING):
        frame = frame.withColumn(name, F.lit(i))
    labels = frame.sparkSession.createDataFrame([], "doc_id long, quality int")
    for found, ids in (
        (simhash.keep_first_of_group(frame), {1, 3}), (quality_rules.keep_passing(frame, labels), {1, 2}),
        (mixing.mix_sources(frame, {"web": 1.0}, epochs=9.0).drop("copy"), {1, 2, 3}),
    ):
        assert found.columns == frame.columns
        rows = found.collect()
        assert {r.doc_id for r in rows} == ids and all([r[c] for c in CLASHING] == list(range(len(CLASHING))) for r in rows)


def test_labels_of_words_are_the_best_of_all_labellings():
    chance = np.random.default_rng(3)
    for _ in range(150):
        sizes, n_labels, penalty = chance.integers(1, 6, 3), 3, float(chance.uniform(0, 3))
        scores, text = chance.normal(size=(sizes.sum(), n_labels)).astype(np.float32), np.repeat([0, 1, 4], sizes)
        labels = language_id.best_labels(scores, text, penalty)

        def value(own, chosen):
            return sum(own[i, c] for i, c in enumerate(chosen)) - penalty * sum(a != b for a, b in zip(chosen, chosen[1:]))

        for one in (0, 1, 4):
            own = scores[text == one]
            best = max(value(own, chosen) for chosen in product(range(n_labels), repeat=len(own)))
            assert math.isclose(value(own, labels[text == one]), best, abs_tol=1e-4)


def test_long_texts_are_labelled_as_well_in_stretches(monkeypatch):
    monkeypatch.setattr(language_id, "STRETCH_WORDS", 7)
    monkeypatch.setattr(language_id, "LONG_WORDS", 14)
    chance = np.random.default_rng(4)
    for n in (15, 21, 100, 333):
        for penalty in (0.5, 3.0):
            scores = chance.normal(size=(n, 4)).astype(np.float32)
            values = []
            for labels in (language_id.labels_together(scores, np.zeros(n), penalty), language_id.best_labels(scores, np.zeros(n), penalty)):
                values.append(scores[np.arange(n), labels].sum() - penalty * (labels[1:] != labels[:-1]).sum())
            assert math.isclose(*values, abs_tol=1e-3)


def test_copies_follow_the_poisson_distribution(documents):
    """Each document's number of copies against the distribution's own probabilities."""
    n, rate = 6000, 1.7
    frame = documents([(i, "four", None, "web") for i in range(n)])
    copies = Counter(r["count"] for r in mixing.mix_sources(frame, {"web": 1.0}, epochs=rate).groupBy("doc_id").count().collect())
    copies[0] = n - copies.total()
    for k in range(6):
        chance = math.exp(-rate) * rate**k / math.factorial(k)
        assert abs(copies[k] - n * chance) < 4.5 * math.sqrt(n * chance * (1 - chance))


def test_the_cutoffs_chosen_are_the_best_of_all_that_are_proven(spark, monkeypatch):
    """Every combination of cutoffs tried one by one, over made-up documents and shares."""
    rules = {"first": "a / 10", "second": "b / 10"}
    monkeypatch.setattr(quality_rules, "RULES", rules)
    monkeypatch.setattr(quality_rules, "CUTOFFS", [0.1, 0.3, 0.6])
    chance = random.Random(6)
    rows = [("x", good, chance.randint(0, 2 if good else 9), chance.choice([0, 0, 1 if good else 8])) for good in [True] * 900 + [False] * 200]
    limit, level, cutoffs = 0.05, 0.05, [0.1, 0.3, 0.6, math.inf]
    n_good, proven = 900, {}
    for combination in product(cutoffs, repeat=2):
        gone = [r for r in rows if r[2] / 10 > combination[0] or r[3] / 10 > combination[1]]
        k = sum(r[1] for r in gone)
        tail = sum(math.comb(n_good, i) * limit**i * (1 - limit) ** (n_good - i) for i in range(k + 1))
        if k < limit * n_good and len(gone) > k and tail <= level / 15:
            proven[combination] = len(gone) - k
    frame = spark.createDataFrame(rows, "stratum string, good boolean, a long, b long")
    chosen = {r.rule: r.cutoff for r in quality_rules.proven_cutoffs(frame, limit, level).collect()}
    assert proven and proven[tuple(chosen.get(rule, math.inf) for rule in rules)] == max(proven.values())
