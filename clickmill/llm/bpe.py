"""Byte-pair encoding and decoding of whole texts.

A word starts as its bytes. A segment tree holds the merge rank of every pair
of neighbours, and each node the lowest rank below it, so the path from the
root to the leftmost lowest rank finds the next merge. A merge changes three
leaves. Every Python worker remembers the ids of words that it has met.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How the vocabulary's own tokenizer cuts a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?(?:{other})+|\s+(?!\S)|\s+"

#: A rank that no merge has.
NO_MERGE = 1 << 30

#: Words that a worker remembers, and their greatest length.
REMEMBERED, REMEMBERED_CHARS = 800_000, 40

#: Texts whose ids a worker holds before it hands them on.
ROWS_AT_ONCE = 200

#: Characters beyond which a text's words are not listed all at once.
LISTED_CHARS = 1_000_000


def default_vocabulary() -> str:
    """The byte-level BPE description in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_characters() -> dict[str, int]:
    """The visible characters that stand for the 256 bytes in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def merge_pairs(ids: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Merge neighbours in ``ids``, always the leftmost pair of the lowest rank, until none has a rank."""
    n = len(ids)
    if n < 2:
        return ids
    leaves = 1 << (n - 2).bit_length()
    rank_of = ranks.get
    numbers = list if n < 1000 else partial(array, "i")  # lists are faster, arrays smaller
    lowest = numbers([NO_MERGE]) * (2 * leaves)
    lowest[leaves:leaves + n - 1] = numbers([rank_of(pair, NO_MERGE) for pair in zip(ids, ids[1:])])
    for node in range(leaves - 1, 0, -1):
        a, b = lowest[2 * node], lowest[2 * node + 1]
        lowest[node] = a if a < b else b
    after, before = numbers(range(1, n + 1)), numbers(range(-1, n - 1))

    while (rank := lowest[1]) != NO_MERGE:
        node = 1
        while node < leaves:
            node *= 2
            if lowest[node] != rank:
                node += 1
        left = node - leaves
        right = after[left]
        following = after[left] = after[right]
        ids[left], ids[right] = new, _ = merged[rank], -1
        changed = [(node, NO_MERGE if following == n else rank_of((new, ids[following]), NO_MERGE))]
        if right < n - 1:
            changed.append((leaves + right, NO_MERGE))
        if following < n:
            before[following] = left
        if left:
            changed.append((leaves + before[left], rank_of((ids[before[left]], new), NO_MERGE)))
        for node, rank in changed:
            while node and lowest[node] != rank:
                lowest[node] = rank
                other = lowest[node ^ 1]
                if other < rank:
                    rank = other
                node >>= 1
    return [i for i in ids if i >= 0]


class ByteEncoder(dict):
    """Token ids of words and texts, by a tokenizer's JSON description. Also the cache of its words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as described:
            described = json.load(described)
        vocabulary, merges = described["model"]["vocab"], described["model"]["merges"]
        byte_of = byte_characters()
        self.first_ids = [vocabulary[c] for c in sorted(byte_of, key=byte_of.get)]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        self.added = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.bytes_of = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocabulary.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.added.items()}
        self.around_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.usual = regex.compile(WORDS.format(letter=r"\p{L}", digit=r"\p{N}", other=r"[^\s\p{L}\p{N}]"))
        self.beyond, self.newer, self.strict = self.newer_characters(Tokenizer.from_file(path))

    def newer_characters(self, tokenizer: Tokenizer):
        """Patterns for all characters from the first on that the tokenizer's older Unicode tables do not know as a
        letter or digit, for these alone, and for words as the tokenizer sees them."""
        everything = "".join(map(chr, chain(range(0x80, 0xD800), range(0xE000, 0x110000))))
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        newer = [c for c in regex.findall(r"[\p{L}\p{N}]", everything) if not c.isalnum() and len(split("!" + c)) == 1]
        if not newer:
            return None, None, None
        beyond, codes = f"[{newer[0]}-\U0010ffff]", np.array(list(map(ord, newer)))
        runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
        newer = "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
        parts = {"letter": rf"(?:(?!{newer})\p{{L}})", "digit": rf"(?:(?!{newer})\p{{N}})", "other": rf"[^\s\p{{L}}\p{{N}}]|{newer}"}
        return regex.compile(beyond), regex.compile(newer), regex.compile(WORDS.format(**parts))

    def __missing__(self, word: str) -> list[int]:
        ids = merge_pairs([self.first_ids[b] for b in word.encode()], self.ranks, self.merged)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text; the added tokens are found inside it."""
        ids = array("i")
        for part in self.around_added.split(text) if self.around_added else [text]:
            if part in self.added:
                ids.append(self.added[part])
                continue
            words = self.usual
            if self.beyond and self.beyond.search(part) and self.newer.search(part):  # the first search is much faster
                words = self.strict
            listed = words.findall(part) if len(part) < LISTED_CHARS else (m[0] for m in words.finditer(part))
            ids.extend(chain.from_iterable(map(self.__getitem__, listed)))
        return np.frombuffer(ids, np.int32) if ids else np.empty(0, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_encoder(vocabulary: str) -> ByteEncoder:
    """The encoder of a vocabulary; each Python worker builds it once."""
    return ByteEncoder(vocabulary)


def encode(text: Column, vocabulary: str | None = None) -> Column:
    """Token ids (array of int) of a text column; a null text has none."""
    vocabulary = vocabulary or default_vocabulary()

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = byte_encoder(vocabulary)
        for texts in batches:
            yield pd.Series([encoder.encode(t or "") for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, vocabulary: str | None = None) -> Column:
    """The text of a column of token ids; null ids give an empty text."""
    vocabulary = vocabulary or default_vocabulary()

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = byte_encoder(vocabulary)
        for rows in batches:
            yield pd.Series(["" if r is None else encoder.decode(r) for r in rows], dtype=object)

    return texts(ids)


def round_trips(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, the token ``ids`` of every row's text, and the text ``decoded`` from them, by one worker per task."""
    vocabulary = vocabulary or default_vocabulary()

    def both(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_encoder(vocabulary)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.iloc[first:first + ROWS_AT_ONCE]
                ids = [encoder.encode(t or "") for t in some["text"]]
                yield pd.DataFrame({"doc_id": some["doc_id"], "ids": ids, "decoded": list(map(encoder.decode, ids))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(both, f"doc_id {kind}, ids array<int>, decoded string")


def round_trip_digests(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per row of ``documents``, how many ids its text has and digests of the ids and of the text read back from them.

    Returns ``doc_id, n_tokens, ids_sha256`` (decimal ids joined by commas)
    and ``decoded_sha256``. A null text counts as empty, repeated rows stay,
    and other columns are not read.
    """
    return round_trips(documents, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_round_trips(spark, warehouse):
    """Encode and decode every stored document."""
    return round_trip_digests(spark.read.parquet(f"{warehouse}/documents.parquet"))
