"""SimHash fingerprints and the near-duplicate links between them, compared in bit slices.

A document's 64-bit fingerprint holds, per bit, the majority over the hashes
of its word shingles. Documents are near duplicates when few bits differ.
Fingerprints that agree on two of ``max_bits + 2`` blocks of bits meet in a
bucket, which every pair within the radius must do. A bucket stores its
fingerprints as bit planes, 64 to a machine word, so that one pass over the
planes moves 64 distances on at once in carry-save counters, and words whose
64 pairs all exceed the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from clickmill.llm.components import connected_components
from clickmill.session import stored

HASH_SEED = 42
#: For each byte, its eight bits spread over the eight bytes of a word.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
#: Rows of a bucket that one task compares; larger buckets are dealt out in pairs of parts.
BUCKET_ROWS = 20_000
PLANES_AT_ONCE = 4


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's 64-bit fingerprint; zero without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    if not len(hashes):
        hashes = np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)
    lanes = SPREAD[hashes.view(np.uint8)].reshape(-1, 8)
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255))  # a byte counts to 255
    ones = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text, shingle_words: int = 4):
    """A column with each whole text's fingerprint as a signed long."""

    @F.pandas_udf(T.LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return fingerprints(text)


def _exceeds(digits: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counter, given as binary digits, is above ``radius``."""
    above, equal = np.zeros_like(digits[0]), ~np.zeros_like(digits[0])
    for k in reversed(range(len(digits))):
        if radius >> k & 1:
            equal &= digits[k]
        else:
            above |= equal & digits[k]
            equal &= ~digits[k]
    return above


def close_at_distance(planes: np.ndarray, lanes: np.ndarray, step: int, radius: int) -> np.ndarray:
    """Which rows i of the marked ``lanes`` lie within ``radius`` bits of row i + ``step``.

    ``planes`` holds one row of packed words for each bit, with spare zero
    words at the end. Returns row numbers.
    """
    skip, shift = divmod(step, 64)
    at = np.flatnonzero(lanes)
    open_lanes = lanes[at]
    digits = [np.zeros(len(at), np.uint64) for _ in range(int(radius).bit_length())]
    over = np.zeros(len(at), np.uint64)
    for first in range(0, len(planes), PLANES_AT_ONCE):
        part = planes[first : first + PLANES_AT_ONCE]
        other = part[:, at + skip]
        if shift:
            other = (other >> np.uint64(shift)) | (part[:, at + skip + 1] << np.uint64(64 - shift))
        for carry in part[:, at] ^ other:
            for k, digit in enumerate(digits):
                digits[k], carry = digit ^ carry, digit & carry
            over |= carry
        open_lanes &= ~(over | _exceeds(digits, radius)) if digits else ~over
        alive = open_lanes != 0
        if not alive.any():
            return np.empty(0, np.int64)
        if not alive.all():
            at, open_lanes, over = at[alive], open_lanes[alive], over[alive]
            digits = [d[alive] for d in digits]
    word, lane = np.nonzero(np.unpackbits(open_lanes.view(np.uint8), bitorder="little").reshape(-1, 64))
    return at[word] * 64 + lane


def _pack(bits: np.ndarray, spare: int) -> np.ndarray:
    """Rows of 0/1 as rows of 64-bit words, with ``spare`` further zero words."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    words = np.zeros((*bits.shape[:-1], (bits.shape[-1] + 63) // 64 + spare), np.uint64)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def linked_within(groups: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """For each row, the first row of its group that a chain of near values reaches.

    ``groups`` is sorted; ``values`` are 64-bit fingerprints. Rows are compared
    with their next, second next, ... neighbour; groups that are used up or
    already linked throughout drop out on the way.
    """
    root = np.arange(len(groups))

    def find(rows: np.ndarray) -> np.ndarray:
        found = root[rows]
        while True:
            higher = root[found]
            if (higher == found).all():
                root[rows] = found
                return found
            found = higher

    rows, step, until = np.arange(len(groups)), 1, 1
    while True:
        if step == until:  # drop finished groups, ever more rarely
            _, starts, sizes = np.unique(groups[rows], return_index=True, return_counts=True)
            tops = find(rows)
            apart = np.add.reduceat(tops != np.repeat(tops[starts], sizes), starts) > 0 if len(rows) else sizes > 0
            rows = rows[np.repeat((sizes > step) & apart, sizes)]
            if not len(rows):
                return find(np.arange(len(groups)))
            until = 2 * step
            bits = np.unpackbits(values[rows].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            planes = _pack(np.ascontiguousarray(bits.T), until // 64 + 2)
            of = groups[rows]
        if step < len(rows):
            together = _pack(of[:-step] == of[step:], 0)
            near = close_at_distance(planes, together, step, radius)
            a, b = find(rows[near]), find(rows[near + step])
            for x, y in zip(a[a != b].tolist(), b[a != b].tolist()):
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                root[max(x, y)] = min(x, y)
        step += 1


def _bucket_links(fingerprints: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Links (``a``, ``b``) that connect whatever lies within the radius, from distinct ``fp, node`` rows."""
    n_blocks = radius + 2
    edges = np.linspace(0, 64, n_blocks + 1).round().astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]
    keyed = fingerprints.select("fp", "node", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)
    ])).alias("k")).select("k.mask", "k.key", "fp", "node")

    # Buckets too large for one task: each row meets every part of the bucket in a cell of its own.
    large = stored(
        keyed.groupBy("mask", "key").count().where(F.col("count") > bucket_rows)
        .select("mask", "key", F.ceil(F.col("count") / bucket_rows).cast("int").alias("parts")),
        "large_buckets",
    )
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    cells = keyed.join(large, ["mask", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1))).select(
        "mask", "key", "fp", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("met")
    ).select("mask", "key", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "fp", "node")

    names = ["mask", "key", "low", "high"]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def compared(rows: pd.DataFrame) -> pd.DataFrame:
            new = (rows[names].to_numpy()[1:] != rows[names].to_numpy()[:-1]).any(axis=1)
            nodes = rows["node"].to_numpy()
            first = linked_within(np.r_[0, np.cumsum(new)], rows["fp"].to_numpy().view(np.uint64), radius)
            linked = first != np.arange(len(rows))
            return pd.DataFrame({"a": nodes[linked], "b": nodes[first[linked]]})

        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(held) >= bucket_rows:
                last = (held[names] != held[names].iloc[-1]).any(axis=1).to_numpy()
                complete = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
                if complete:
                    yield compared(held.iloc[:complete])
                    held = held.iloc[complete:]
        if held is not None and len(held):
            yield compared(held)

    sorted_cells = cells.repartition(*names).sortWithinPartitions(*names)
    return sorted_cells.mapInPandas(links, "a long, b long").distinct()


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_bits: int = 4, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    One row per row of ``documents``: ``doc_id``, ``fp`` (signed long),
    ``text_hash`` and ``component_id``, the smallest ``doc_id`` that links of at most
    ``max_bits`` differing bits reach. Texts without words, null ones too,
    have fingerprint zero and link like any other. A row without ``doc_id``
    takes its fingerprint's group, null if no other row has that fingerprint
    or one near it. Equal fingerprints are compared once, whatever the number of copies.
    """
    marked = stored(
        documents.select(
            "doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fp"), F.xxhash64("text").alias("text_hash")
        ),
        "fingerprints",
    )
    distinct = stored(
        marked.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct_fingerprints"
    )
    roots = connected_components(_bucket_links(distinct, max_bits, bucket_rows))
    groups = distinct.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return marked.join(groups, "fp", "left").select("doc_id", "fp", "text_hash", "component_id")


def keep_first_of_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``documents`` without near duplicates: of each group, the row with the smallest ``doc_id`` stays.

    Of rows that repeat both its id and its text, one stays. A row without a
    ``doc_id`` stays only if no row with one has its fingerprint or one near
    it; of several such rows with equal fingerprints, one stays.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    alone = F.when(F.col("component_id").isNull(), F.col("fp"))
    text_hash = F.coalesce("text_hash", F.lit(0)).alias("text_hash")  # never null; gives both keys the same type
    order = F.struct(F.col("doc_id").isNull(), F.struct("doc_id", text_hash).alias("key"))
    first = groups.groupBy("component_id", alone).agg(F.min(order).alias("first")).select("first.key")
    # One key for the join and for dropping repeats, so that the texts are shuffled once.
    # Whole rows are wrapped, so that no column of theirs can have the key's name.
    keyed = documents.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def near_duplicates(spark, warehouse):
    """Near-duplicate group of every stored document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{warehouse}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
