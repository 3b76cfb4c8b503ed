"""Rule-based document filtering whose cutoffs carry a statistical guarantee.

Documents first pass fixed base rules (length, repeated passages). Further
rules reject a document when a share, such as symbols per character, lies
above a cutoff. Cutoffs are not guessed: on labelled documents, an exact
binomial bound must show that all cutoffs of a stratum together reject at most
``max_false_rejection`` of its good documents, with the error level divided by
the number of combinations tried (Bonferroni). A stratum without a proven
combination keeps its documents. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmill.session import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5)

#: Share of a document that each learned rule compares with its cutoff.
RULES = {
    "symbols": "n_symbols / word_chars",
    "exclamations": "n_exclamations / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}


def _step(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions read as values, so that each is computed once."""
    step = F.explode(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
    return df.select("*", step.alias("_step")).select("*", "_step.*").drop("_step")


def text_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the counts that the rules use; a null text counts as no words.

    Added: ``n_words, word_chars, n_symbols, n_exclamations, n_lines,
    n_dup_lines, n_repeat_words``. Existing columns of these names must be
    dropped or renamed first.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    df = _step(documents, _words=F.array_remove(F.split(content, WHITE_SPACE), ""))
    windows = F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))
    ))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = _step(
        df, _windows=windows, _lines=lines, n_words=F.size("_words").cast("long"),
        word_chars=F.length(F.array_join("_words", "")).cast("long"),
    )
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = _step(df, _pairs=F.when(repeats, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    )))
    df = _step(df, _starts=F.sort_array(F.transform(
        F.filter("_pairs", lambda p, k: F.coalesce(F.get("_pairs", k - 1)["h"] == p["h"], F.lit(False))
                 | F.coalesce(F.get("_pairs", k + 1)["h"] == p["h"], F.lit(False))),
        lambda p: p["i"],
    )))
    covered = F.aggregate(
        F.transform("_starts", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - i, F.lit(WINDOW)))),
        F.lit(0), lambda total, words: total + words,
    )
    return df.select(
        "*",
        (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(content) - F.length(F.replace(content, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    ).drop("_words", "_windows", "_lines", "_pairs", "_starts")


def base_failed() -> Column:
    """Too short to judge, or more than 30 % of the words in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Exact P(X <= k) for X ~ Binomial(n, p), added up term by term in logarithms."""
    odds = math.log(p / (1 - p))
    start = F.struct((n * math.log1p(-p)).alias("term"), F.exp(n * math.log1p(-p)).alias("total"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        return F.struct(term.alias("term"), (state["total"] + F.exp(term)).alias("total"))

    steps = F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda state: state["total"])


def proven_cutoffs(
    labelled: DataFrame, max_false_rejection: float = 0.02, error_level: float = 0.05
) -> DataFrame:
    """Per stratum and rule, the cutoff to use: ``stratum, rule, cutoff``.

    ``labelled`` holds ``stratum``, ``good`` (boolean) and the counts of
    documents that pass the base rules. The limit holds for all rules of a
    stratum together: every combination of cutoffs, with or without each rule,
    is one test. Of the combinations proven safe, the one that rejects most bad
    documents wins (the loosest on ties).
    """
    names, unused = list(RULES), len(CUTOFFS)
    exceeded = [
        sum((F.coalesce(F.expr(share) > c, F.lit(False)).cast("int") for c in CUTOFFS), F.lit(0)).alias(name)
        for name, share in RULES.items()
    ]
    # Kept by a combination is what exceeds no more cutoffs of any rule than it allows: running sums, rule by rule.
    kept = labelled.select("stratum", "good", *exceeded).groupBy("stratum", *names).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    ).repartition("stratum")
    for name in names:
        kept = kept.withColumn(name, F.explode(F.sequence(F.col(name), F.lit(unused)))).groupBy("stratum", *names).agg(
            F.sum("good").alias("good"), F.sum("bad").alias("bad")
        )
    whole = Window.partitionBy("stratum")
    tests = kept.select(
        "stratum", F.struct(*names).alias("chosen"), F.max("good").over(whole).alias("n_good"),
        (F.max("good").over(whole) - F.col("good")).alias("k"), (F.max("bad").over(whole) - F.col("bad")).alias("n_bad"),
    ).where((F.col("n_bad") > 0) & (F.col("k") < max_false_rejection * F.col("n_good")))
    looseness = sum((F.col("chosen")[name] for name in names), F.lit(0))
    best = tests.groupBy("stratum", "n_good", "k").agg(F.max(F.struct((F.col("n_bad") - F.col("k")).alias("gain"), looseness.alias("loose"), "chosen")).alias("best"))
    n_tests = labelled.select("stratum").distinct().count() * ((unused + 1) ** len(names) - 1)
    safe = best.where(binomial_cdf(F.col("k"), F.col("n_good"), max_false_rejection) <= error_level / max(n_tests, 1))
    cutoffs = F.array(*[F.lit(c) for c in CUTOFFS])
    return safe.groupBy("stratum").agg(F.max("best").alias("best")).select("stratum", F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.get(cutoffs, F.col("best.chosen")[name]).alias("cutoff")) for name in names
    ]))).where("cutoff is not null")


def _judged(
    documents: DataFrame, labels: DataFrame, stratum: str, max_false_rejection: float, error_level: float
) -> DataFrame:
    """Verdicts with ``stratum`` and ``text_hash``, which tell rows that share a ``doc_id`` apart."""
    counted = stored(
        text_counts(documents.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text"))
        .withColumn("text_hash", F.xxhash64("text")).drop("text").withColumn("base_failed", base_failed()),
        "document_counts",
    )
    marks = labels.where("quality in (0, 1)").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    cutoffs = stored(
        proven_cutoffs(
            counted.where("not base_failed").join(marks, "doc_id"), max_false_rejection, error_level
        ).groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")),
        "rule_cutoffs",
    )
    rejected = F.lit(False)
    for name, share in RULES.items():
        rejected = rejected | F.coalesce(F.expr(share) > F.col("cutoffs")[name], F.lit(False))
    return (
        counted.join(cutoffs.withColumnRenamed("stratum", "of"), F.col("stratum").eqNullSafe(F.col("of")), "left")
        .withColumn("kept", ~F.col("base_failed") & ~rejected)
        .drop("of", "cutoffs")
    )


def judge_documents(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang",
    max_false_rejection: float = 0.02, error_level: float = 0.05,
) -> DataFrame:
    """Counts and verdict of every document, one row per row of ``documents``.

    Returns ``doc_id``, the counts, ``base_failed`` and ``kept``. Documents
    without a stratum form one of their own. A document labelled more than
    once counts as bad if any label says so; null labels do not count. With
    no labels, only the base rules reject.
    """
    return _judged(documents, labels, stratum, max_false_rejection, error_level).drop("stratum", "text_hash")


def keep_passing(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang",
    max_false_rejection: float = 0.02, error_level: float = 0.05,
) -> DataFrame:
    """The rows of ``documents`` that the rules keep, all columns unchanged.

    Rows are matched to their verdict by id, text and stratum, so that a row
    never goes because another one with its ``doc_id``, or none, was rejected.
    """
    rejected = _judged(documents, labels, stratum, max_false_rejection, error_level).where(~F.col("kept")).select(
        "doc_id", "text_hash", "stratum"
    )
    row = documents.select(F.struct("*").alias("row"))  # wrapped, so that no column of theirs can clash
    same = (
        F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
        & F.col("row")[stratum].cast("string").eqNullSafe(F.col("stratum"))
    )
    return row.join(rejected, same, "left_anti").select("row.*")


def document_rules(spark, warehouse):
    """Counts and verdict of every stored document."""
    return judge_documents(
        spark.read.parquet(f"{warehouse}/documents.parquet"), spark.read.parquet(f"{warehouse}/labels.parquet")
    )
