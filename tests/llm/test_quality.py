import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from clickmill.llm import quality_classifier, quality_rules

GOOD, BAD = "river stone green walks under many quiet hills with every small bird".split(), "BUY$$ NOW%% FREE&& WIN** CASH##".split()


def labelled_texts(n):
    random.seed(4)
    rows = [(i, " ".join(random.choices(BAD if i % 4 == 0 else GOOD, k=random.randint(30, 90)))) for i in range(n)]
    return rows, [(i, int(i % 4 != 0)) for i in range(n)]


def test_held_out_documents_are_told_apart(spark, documents):
    rows, labels = labelled_texts(400)
    odd = [(1000, None), (1001, ""), (None, rows[1][1]), (5, rows[5][1])]
    marks = spark.createDataFrame([*labels, (5, 1), (7, None), (None, 1)], "doc_id long, quality int")
    got = quality_classifier.score_quality(documents(rows + odd), marks).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert len(held) > 40 and sum(r.predicted == (r.doc_id % 4 != 0) for r in held) >= 0.97 * len(held)
    kept = quality_classifier.keep_good(documents(rows), marks)
    assert kept.columns == documents(rows).columns and kept.where("doc_id % 4 = 0").count() <= 2
    assert quality_classifier.score_quality(documents(rows), marks.limit(0)).where("predicted = 1").count() == 400
    assert quality_classifier.score_quality(documents(rows).limit(0), marks).count() == 0


def test_isotonic_curve_never_falls():
    x, y = quality_classifier.isotonic(np.arange(6.0), np.ones(6), np.array([0, 1, 0, 0.5, 0.4, 1]))
    assert (np.diff(x) > 0).all() and (np.diff(y) > 0).all() and math.isclose(y[1], 0.475)


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match_the_plain_rules(documents):
    random.seed(5)
    texts = [None, "", " \n\t", "a b", "x\n\nx\n x\nx", "w " * 40, "#1 & <b>|\x0b$"]
    texts += [" ".join(random.choices("ab\n$", k=n)) for n in (7, 8, 9, 60, 400)]
    rows = quality_rules.text_counts(documents(list(enumerate(texts)))).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.doc_id])


def test_binomial_bound_is_exact(spark):
    cases = [(0, 10), (3, 50), (10, 400), (19, 1000), (0, 200_000)]
    got = spark.createDataFrame(cases, "k long, n long").select(quality_rules.binomial_cdf(F.col("k"), F.col("n"), 0.02)).collect()
    for (k, n), (value,) in zip(cases, got):
        assert math.isclose(value, sum(math.comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)), rel_tol=1e-9, abs_tol=1e-300)


def test_proven_cutoffs_reject_bad_documents_and_spare_good_ones(spark, documents):
    random.seed(6)
    # Numbers keep the passages from repeating, so that only the learned rules can reject.
    rows = [(i, " ".join(f"{w}{random.randint(0, 999)}" for w in random.choices(BAD if i % 4 == 0 else GOOD, k=40)), "en") for i in range(900)]
    rows += [(2000, rows[0][1], "rare"), (2001, None, None), (2002, rows[1][1], None)]
    marks = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(900)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(documents(rows), marks).collect()}
    assert all(kept[i] == (i % 4 != 0) for i in range(900))
    assert kept[2000] and not kept[2001] and kept[2002]  # no proof for these strata: base rules only
    more = [(1, "too short", "en"), (None, "too short", "en"), (None, rows[1][1], "en")]
    passing = quality_rules.keep_passing(documents(rows + more), marks)
    assert passing.columns == documents(rows).columns
    assert sorted(r.doc_id or -1 for r in passing.collect()) == sorted([-1, *(i for i, k in kept.items() if k)])
    assert quality_rules.judge_documents(documents(rows).limit(0), marks.limit(0)).count() == 0


def test_all_rules_together_spare_good_documents(spark):
    # Each rule alone would reject another 1.2 % of the good documents and a quarter of the bad ones.
    rule = F.when(F.col("id") % 10 == 0, F.floor(F.col("id") / 10) % 4).otherwise(F.floor(F.col("id") % 1009 / 12))
    hit = [F.when(rule == i, 60).otherwise(0).alias(n) for i, n in enumerate(("n_symbols", "n_exclamations", "n_dup_lines", "n_repeat_words"))]
    counts = spark.range(30_000).select(F.lit("en").alias("stratum"), (F.col("id") % 10 != 0).alias("good"), *hit, *[F.lit(100).alias(n) for n in ("word_chars", "n_lines", "n_words")])
    cutoffs = {r.rule: r.cutoff for r in quality_rules.proven_cutoffs(counts).collect()}
    rejected = F.lit(False)
    for name, cutoff in cutoffs.items():
        rejected = rejected | (F.expr(quality_rules.RULES[name]) > cutoff)
    good = counts.where("good")
    assert cutoffs and good.where(rejected).count() <= 0.02 * good.count()
