"""Packing tokenised documents into training sequences of a fixed length.

The plan needs only how many pieces there are of each length, a table no
longer than the sequence. Starting with the longest pieces, it looks up the
gap each leaves in an index of single lengths, pair sums and triple sums, and
uses up as many exact fillings as the counts allow. What remains is placed by
best fit. Spark then numbers the pieces of each length and reads every
piece's place from the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from clickmill.session import stored
from clickmill.llm.tokens import default_vocabulary, piece_bounds, token_ids

#: Pieces of one length that one task numbers.
NUMBERED_AT_ONCE = 200_000


class LengthIndex:
    """Which lengths are available, with lookups of sums of one, two or three of them.

    Lengths are bits of one integer. Shifting its mirror image by a sum lines
    up each length with its complement, so a whole pair lookup is one "and".
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts, self.capacity = Counter(counts), capacity
        self.present = sum(1 << n for n in counts)
        self.mirror = sum(1 << capacity - n for n in counts)

    def take(self, lengths: Counter, times: int) -> None:
        for n, k in lengths.items():
            self.counts[n] -= k * times
            if not self.counts[n]:
                del self.counts[n]
                self.present ^= 1 << n
                self.mirror ^= 1 << self.capacity - n

    def single(self, total: int) -> list[int] | None:
        return [total] if self.present >> total & 1 else None

    def pair(self, total: int) -> list[int] | None:
        both = self.present & (self.mirror >> self.capacity - total)
        while both:
            a = both.bit_length() - 1
            if 2 * a != total or self.counts[a] > 1:
                return [a, total - a]
            both ^= 1 << a
        return None

    def triple(self, total: int) -> list[int] | None:
        rest = self.present & ((1 << total) - 1)
        while rest:
            a = rest.bit_length() - 1
            if 3 * a < total:
                return None
            pair = self.pair(total - a)
            if pair and self.enough([a, *pair]):
                return [a, *pair]
            rest ^= 1 << a
        return None

    def enough(self, lengths: list[int]) -> bool:
        return all(self.counts[n] >= k for n, k in Counter(lengths).items())


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Kinds of sequence (lengths in each) and how many of each kind, using every piece once."""
    index = LengthIndex(counts, capacity)
    plan: list[tuple[Counter, int]] = []
    for longest in range(capacity, 0, -1):
        while index.counts[longest]:
            gap = capacity - longest
            lookups = (index.single, index.pair, index.triple) if gap else (lambda _: [],)
            found = (lookup(gap) for lookup in lookups)
            filling = next((f for f in found if f is not None and index.enough([longest, *f])), None)
            if filling is None:
                break
            kind = Counter([longest, *filling])
            times = min(index.counts[n] // k for n, k in kind.items())
            index.take(kind, times)
            plan.append((kind, times))

    # Best fit, longest first, for all sequences of a kind at once.
    room: dict[int, list[tuple[Counter, int]]] = {}
    for length in sorted(index.counts, reverse=True):
        left = index.counts[length]
        while left:
            gap = min((r for r in room if r >= length), default=None)
            if gap is None:
                each = capacity // length
                kind, times, gap = Counter(), max(1, left // each), capacity
                each = min(each, left)
            else:
                kind, open_ones = room[gap].pop()
                if not room[gap]:
                    del room[gap]
                each = min(gap // length, left)
                times = min(open_ones, left // each)
                if times < open_ones:
                    room.setdefault(gap, []).append((kind, open_ones - times))
            room.setdefault(gap - each * length, []).append((kind + Counter({length: each}), times))
            left -= each * times
    return plan + [x for kinds in room.values() for x in kinds]


def plan_slots(plan: list[tuple[Counter, int]]) -> dict[str, np.ndarray]:
    """The plan as runs of slots: the n-th piece of a length finds its place by binary search."""
    rows, used, sequence = [], Counter(), 0
    for kind, times in plan:
        offset = 0
        for length in sorted(kind, reverse=True):
            each = kind[length]
            rows.append((length, used[length], each, sequence, offset))
            used[length] += each * times
            offset += each * length
        sequence += times
    rows.sort()
    return dict(zip(("length", "first", "each", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 5).T))


def token_pieces(documents: DataFrame, capacity: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document, cut only where it is longer than ``capacity``.

    Returns ``doc_id, piece, start, length`` and ``ids`` (little-endian
    unsigned 32-bit, the end token included). A null or empty text is one
    piece of only the end token.
    """
    vocabulary = vocabulary or default_vocabulary()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in np.array_split(np.arange(len(batch)), len(batch) // 1000 + 1):
                rows = []
                for doc_id, text in batch.iloc[some].itertuples(index=False):
                    ids = token_ids(text, vocabulary)
                    rows += [
                        (doc_id, i, a, b - a, ids[a:b].tobytes())
                        for i, (a, b) in enumerate(piece_bounds(len(ids), capacity))
                    ]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def assign_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` has a ``length`` of 1 to ``capacity`` in each row and is read
    three times. Sequences have no gaps between pieces and no piece is cut.
    Which of several equally long pieces goes where does not matter.
    """
    sizes = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    slots = plan_slots(plan_sequences(sizes, capacity))
    order = slots["length"] << 44 | slots["first"]

    # Number the pieces of each length. A length may have very many, so they
    # are numbered in parts, and each part starts where the one before ended.
    n_parts = max(1, -(-max(sizes.values(), default=1) // NUMBERED_AT_ONCE))
    others = [c for c in pieces.columns if c not in ("length", "ids")]
    parts = pieces.withColumn("_part", F.pmod(F.xxhash64(*others), F.lit(n_parts)))
    each = Window.partitionBy("length", "_part")
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("length", "_part").count().select(
        "length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    numbered = (
        parts.withColumn("_number", F.row_number().over(each.orderBy(*others)) - 1)
        .join(starts, ["length", "_part"]).withColumn("_number", F.col("_number") + F.col("_start"))
    )

    @F.pandas_udf(T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        at = np.searchsorted(order, length << 44 | number, side="right") - 1
        sequence, within = np.divmod(number - slots["first"][at], slots["each"][at])
        return pd.DataFrame({
            "sequence_id": slots["sequence"][at] + sequence, "offset": slots["offset"][at] + within * length,
        })

    return numbered.withColumn("_place", place("length", "_number")).select(*pieces.columns, "_place.*")


def pack_documents(documents: DataFrame, capacity: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """The packing list of ``documents``: where each piece goes, with a checksum of its ids.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Rows that repeat a document are packed as often as they occur.
    """
    pieces = token_pieces(documents, capacity, vocabulary).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_sequences(stored(pieces, "token_pieces"), capacity)


def packed_sequences(spark, warehouse):
    """Packing list of all stored documents."""
    return pack_documents(spark.read.parquet(f"{warehouse}/documents.parquet"))
