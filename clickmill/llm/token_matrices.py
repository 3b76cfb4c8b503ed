"""Token ids as the rows of packed matrices, in a table.

A training loop reads a batch of rows and stacks their arrays.

Every task packs its own documents: longest piece first, each into the open
row with the least sufficient room, which a segment tree over room sizes
finds in a few steps. Longer documents are split without loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from clickmill.llm.tokens import default_vocabulary, piece_bounds, token_ids

#: Tokens that a task gathers before it packs them; bounds its memory.
TOKENS_AT_ONCE = 4_000_000


class RoomTree:
    """Open rows by the room left in them; finds the least sufficient room in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = self.leaves + room
        while node:
            self.counts[node] += 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the smallest room of at least ``least``."""
        node = self.leaves + least
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            self.counts[node] -= 1
            node >>= 1
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers, none longer than ``capacity`` in total."""
    tree, rows = RoomTree(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[piece])
        if found is None:
            found = capacity, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(piece)
        if room > lengths[piece]:
            tree.add(room - lengths[piece], row)
    return rows


def packed_rows(pieces: list[tuple], capacity: int) -> pd.DataFrame:
    """Matrix rows of ``pieces`` (doc_id, start, ids), filled up with zeros."""
    rows = best_fit_decreasing([len(ids) for _, _, ids in pieces], capacity)
    tokens = np.zeros((len(rows), capacity), "<u2")
    positions = np.zeros((len(rows), capacity), "<u2")
    out = []
    for i, row in enumerate(rows):
        ends = np.cumsum([0, *(len(pieces[p][2]) for p in row)])
        for p, a, b in zip(row, ends, ends[1:]):
            tokens[i, a:b] = pieces[p][2]
            positions[i, a:b] = np.arange(b - a)
        out.append((
            tokens[i].tobytes(), positions[i].tobytes(), ends, [pieces[p][0] for p in row], [pieces[p][1] for p in row]
        ))
    return pd.DataFrame(out, columns=["input_ids", "position_ids", "cu_seqlens", "doc_ids", "starts"])


def token_matrices(documents: DataFrame, capacity: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Packed rows of ``capacity`` token ids that hold every token of every document once.

    ``input_ids`` and ``position_ids`` are little-endian unsigned 16-bit
    arrays; positions start again at 0 with each piece. ``cu_seqlens`` holds
    the ends of the pieces after a leading 0; what follows the last is filler.
    ``doc_ids`` and ``starts`` tell where each piece comes from. Null and
    empty texts are one end token; repeated rows are packed as often as they
    occur. Ids must be below 65,536. A task that runs again packs the same rows.
    """
    vocabulary = vocabulary or default_vocabulary()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in batch.itertuples(index=False):
                ids = token_ids(text, vocabulary)
                pieces += [(None if pd.isna(doc_id) else int(doc_id), a, ids[a:b]) for a, b in piece_bounds(len(ids), capacity)]
                held += len(ids)
                if held >= TOKENS_AT_ONCE:
                    yield packed_rows(pieces, capacity)
                    pieces, held = [], 0
        if pieces:
            yield packed_rows(pieces, capacity)

    return documents.select("doc_id", "text").mapInPandas(
        pack, "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, starts array<long>"
    )


def document_matrices(spark, warehouse):
    """Packed token rows of all stored documents."""
    return token_matrices(spark.read.parquet(f"{warehouse}/documents.parquet"))
