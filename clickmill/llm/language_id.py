"""Languages of texts and of the spans inside mixed texts.

The model counts letter trigrams per language over all labelled documents.
Each word gets a score per language; the scripts of its letters first narrow
the candidates. A Viterbi pass then labels all words of a text at once,
paying a penalty for each switch of language, so that single odd words do not
break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: First code point of each script range; ranges between scripts count as the one before.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "devanagari", 0x0980: "bengali", 0x0A00: "gurmukhi", 0x0A80: "gujarati", 0x0B00: "oriya", 0x0B80: "tamil",
    0x0C00: "telugu", 0x0C80: "kannada", 0x0D00: "malayalam", 0x0D80: "sinhala", 0x0E00: "thai", 0x0E80: "lao",
    0x0F00: "tibetan", 0x1000: "myanmar", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "ethiopic", 0x1780: "khmer",
    0x1E00: "latin", 0x1F00: "greek", 0x2000: "latin", 0x3040: "kana", 0x3100: "han", 0xAC00: "hangul", 0xF900: "han",
    0xFB00: "latin", 0x20000: "han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
CODE_POINTS = 0x33000  # all letters lie below; the last one here stands for everything above and is none
TRIGRAMS = 1 << 16
CHARACTERS_AT_ONCE = 1_000_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its lower-case letter, or 0 if it is no letter; and its script's number."""
    lower = np.zeros(CODE_POINTS, np.uint32)
    for c in range(CODE_POINTS):
        if chr(c).isalpha():
            small = chr(c).lower()
            lower[c] = ord(small) if len(small) == 1 else c
    starts = sorted(SCRIPT_STARTS)
    of = np.array([SCRIPTS.index(SCRIPT_STARTS[s]) for s in starts])
    return lower, of[np.searchsorted(starts, np.arange(CODE_POINTS), side="right") - 1]


@dataclass(frozen=True)
class Words:
    """The words of several texts: trigram numbers of all letters, and where each word starts."""

    trigrams: np.ndarray
    starts: np.ndarray  # in ``trigrams``
    scripts: np.ndarray
    text: np.ndarray
    first: np.ndarray  # place of the word's first character in its text

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(np.r_[self.starts, len(self.trigrams)])


def split_words(texts: list[str]) -> Words:
    """All runs of letters of ``texts``, lower-cased, with their trigrams."""
    lower, script = letters()
    points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    small = lower[np.minimum(points, CODE_POINTS - 1)]
    at = np.flatnonzero(small)
    hashed = (small[at - 1] * np.uint32(961) + small[at]) * np.uint32(961) + small[np.minimum(at + 1, len(small) - 1)]
    trigrams = (hashed * np.uint32(2654435761)) >> np.uint32(16)
    starts = np.flatnonzero(small[at - 1] == 0)
    first = at[starts]
    text = np.searchsorted(text_starts, first, side="right") - 1
    return Words(trigrams, starts, script[np.minimum(points[first], CODE_POINTS - 1)], text, first - text_starts[text])


#: Words of a long text that are labelled one after the other, and a score that no other can outweigh.
STRETCH_WORDS, FORCED = 2000, 1e9

#: Words from which a text is labelled in stretches; shorter ones cost less together with others.
LONG_WORDS = 100_000


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_shares: np.ndarray  # trigram, language
    allowed: np.ndarray  # script, language

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.log_shares[words.trigrams], words.starts)
        return np.where(self.allowed[words.scripts], scores, scores.min(axis=1, keepdims=True) - 50)


def best_labels(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of all words; ``text`` says which text a word is of, in order."""
    ends = np.flatnonzero(np.r_[text[1:] != text[:-1], True]) + 1 if len(text) else np.empty(0, int)
    sizes = np.diff(np.r_[0, ends])
    short = np.repeat(sizes <= LONG_WORDS, sizes)
    labels = np.zeros(len(scores), np.int16)
    labels[short] = labels_together(scores[short], text[short], penalty)
    for end, size in zip(ends, sizes):
        if size > LONG_WORDS:
            labels[end - size:end] = labels_by_stretches(scores[end - size:end], penalty)
    return labels


def labels_by_stretches(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of one long text, whose stretches advance together.

    A table per stretch holds the best total for each label of its first and
    of its last word. Joining the tables gives these labels for all stretches, which are then labelled between them.
    """
    n, n_labels = scores.shape
    n_stretches = -(-n // STRETCH_WORDS)
    filled = np.zeros((n_stretches * STRETCH_WORDS, n_labels))  # words of no weight at the end change nothing
    filled[:n] = scores
    steps = filled.reshape(n_stretches, STRETCH_WORDS, n_labels).transpose(1, 0, 2)
    best = np.where(np.eye(n_labels, dtype=bool), steps[0][:, None, :], -np.inf)
    for now in steps[1:]:
        best = np.maximum(best, best.max(axis=2, keepdims=True) - penalty) + now[:, None, :]

    total, ways = np.zeros(n_labels), []
    for table in best:
        top = total.argmax()
        stays = total >= total[top] - penalty
        entered = np.where(stays, total, total[top] - penalty)[:, None] + table
        ways.append((entered.argmax(axis=0), np.where(stays, np.arange(n_labels), top)))
        total = entered.max(axis=0)
    forced, last = scores.astype(np.float64), total.argmax()
    for stretch in range(n_stretches - 1, -1, -1):
        first_of, before = ways[stretch]
        forced[min((stretch + 1) * STRETCH_WORDS, n) - 1, last] += FORCED
        forced[stretch * STRETCH_WORDS, first_of[last]] += FORCED
        last = before[first_of[last]]
    return labels_together(forced, np.arange(n) // STRETCH_WORDS, penalty)


def labels_together(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of all words of texts of ordinary length.

    All texts advance together, one word a step; the longest come first, so
    that those still running are always a leading part of the arrays.
    """
    labels = np.zeros(len(scores), np.int16)
    if not len(scores):
        return labels
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    sizes = np.diff(np.r_[starts, len(text)])
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    running = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, sizes[0] + 1))
    total = scores[starts].astype(np.float64)
    switched = np.zeros(scores.shape, bool)  # whether the best way to this word and label switches here
    came_from = np.zeros(len(scores), np.int16)
    for step in range(1, sizes[0]):
        n = running[step]
        at, now = starts[:n] + step, total[:n]
        best = now.argmax(axis=1)
        other = now[np.arange(n), best][:, None] - penalty
        switched[at] = other > now
        came_from[at] = best
        np.maximum(now, other, out=now)
        now += scores[at]
    label = total.argmax(axis=1)
    for step in range(sizes[0] - 1, -1, -1):
        n = running[step]
        at, now = starts[:n] + step, label[:n]
        labels[at] = now
        label[:n] = np.where(switched[at, now], came_from[at], now)
    return labels


def fit(documents: DataFrame, smoothing: float = 0.3) -> LanguageModel | None:
    """Count trigrams and scripts of all ``documents`` (``text, lang``) per language.

    Rows without text or language do not count; None if none are left. Each
    task adds up its own rows, and Spark adds up the tasks. The model's size
    depends on the number of languages only.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                own = counts.setdefault(lang, np.zeros(TRIGRAMS + len(SCRIPTS), np.int64))
                for part in parts_of(texts.tolist()):
                    words = split_words(part)
                    own[:TRIGRAMS] += np.bincount(words.trigrams, minlength=TRIGRAMS)
                    own[TRIGRAMS:] += np.bincount(words.scripts, minlength=len(SCRIPTS))
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "feature": seen, "n": own[seen]})

    labelled = documents.where("text is not null and lang is not null").select("lang", "text")
    counted = labelled.mapInPandas(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()  # at most one row per language and trigram number
    if not len(rows):
        return None
    languages = sorted(rows["lang"].unique())
    table = np.zeros((TRIGRAMS + len(SCRIPTS), len(languages)))
    table[rows["feature"], rows["lang"].map(languages.index)] = rows["n"]
    grams, scripts = table[:TRIGRAMS] + smoothing, table[TRIGRAMS:]
    allowed = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
    allowed[~allowed.any(axis=1)] = True  # a script that no language uses rules none out
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), allowed)


def parts_of(texts: list[str]) -> Iterator[list[str]]:
    """Whole texts in runs of about ``CHARACTERS_AT_ONCE``, to bound memory."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= CHARACTERS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def label_languages(
    documents: DataFrame, model: LanguageModel | None, penalty: float = 12.0, spans: bool = True
) -> DataFrame:
    """Language of every text: ``doc_id, lang_pred, score`` and the ``spans`` it consists of.

    ``lang_pred`` has most letters; ``score`` is its share of all letters.
    A span has the ``start`` and ``end`` of its words in characters, and its
    ``lang``. Null texts and texts without letters are ``und`` with score 0.
    """

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch.pop("text")]
            found, number = [], 0
            for part in parts_of(texts):
                words = split_words(part)
                found.append((words.text + number, words.lengths, words.first, model.word_scores(words)))
                number += len(part)
            text, lengths, first, scores = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 4
            labels = best_labels(scores, text, penalty)
            n_languages = len(model.languages)
            weight = np.bincount(text * n_languages + labels, lengths, len(texts) * n_languages).reshape(-1, n_languages)
            all_letters, top = weight.sum(axis=1), weight.argmax(axis=1)
            names = np.array([*model.languages, UNKNOWN], object)
            out = batch.assign(
                lang_pred=names[np.where(all_letters > 0, top, n_languages)],
                score=weight.max(axis=1) / np.maximum(all_letters, 1),
            )
            if spans:
                begins = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (labels[1:] != labels[:-1])][: len(text)])
                ends = np.r_[begins[1:], len(text)][: len(begins)] - 1
                lists: list[list[dict]] = [[] for _ in texts]
                for b, e in zip(begins, ends):
                    lists[text[b]].append({"start": first[b], "end": first[e] + lengths[e], "lang": names[labels[b]]})
                out["spans"] = lists
            yield out

    kind = documents.schema["doc_id"].dataType.simpleString()
    span = ", spans array<struct<start:int,end:int,lang:string>>" if spans else ""
    if model is None:
        nothing = F.array().cast("array<struct<start:int,end:int,lang:string>>").alias("spans")
        return documents.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), *[nothing] * spans)
    return documents.select("doc_id", "text").mapInPandas(label, f"doc_id {kind}, lang_pred string, score double{span}")


def identify_languages(documents: DataFrame, held_out_fold: int = 1, folds: int = 3) -> DataFrame:
    """Language of every document, learning only outside one fold of ids: ``doc_id, held_out, lang_pred, score``."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == held_out_fold, F.lit(False))
    model = fit(documents.where(~held_out))
    return label_languages(documents, model, spans=False).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_languages(spark, warehouse):
    """Language of every stored document."""
    return identify_languages(spark.read.parquet(f"{warehouse}/documents.parquet"))
