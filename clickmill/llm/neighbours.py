"""Approximate nearest neighbours by a neighbour graph that Spark joins refine.

NN-descent rests on one observation: a neighbour of a neighbour is likely a
neighbour. A first graph comes from comparing all vectors inside cells around
sampled pivots. Then, until little changes, the known neighbours of each
vector meet, and every one of them learns of the nearest others. Queries walk
this graph greedily, all of them one step per join, and always go on from the
nearest vectors found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from clickmill.session import stored

#: Links of the neighbour graph: what was known of a node and what is new are two rows.
LISTS = "node long, others array<long>, distances array<double>, new boolean"
#: Comparing all vectors of a cell is cheap next to moving them: few large cells spare rounds of joins.
CELL_ROWS = 1000
MAX_PIVOTS = 1024
CELLS_PER_VECTOR = 8
#: Random directions along which large cells are halved, and how many of them at once.
DIRECTIONS = 16
HALVINGS = 4
#: Rounds of halving, each into up to 16 parts, before vectors count as too alike to be told apart.
MAX_DIVISIONS = 12


def distance(a: Column, b: Column) -> Column:
    """Euclidean distance of two array columns in double precision."""
    squares = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def usable(vectors: DataFrame, dimension: int | None = None) -> DataFrame:
    """``vec_id, embedding`` of the vectors that can be compared.

    Left out are null and all-zero vectors, those with null or non-finite
    components, rows without an id, and vectors of another than the given
    dimension, by default the most common one.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    )
    if dimension is None:
        sizes = whole.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
        dimension = sizes["size"] if sizes else 0
    return whole.where(F.size("embedding") == dimension)


def _distances(x: np.ndarray) -> np.ndarray:
    """All distances inside each group of the last two axes; infinite to itself."""
    squares = (x * x).sum(axis=-1)
    d = squares[..., :, None] + squares[..., None, :] - 2 * x @ np.swapaxes(x, -1, -2)
    d[..., np.arange(x.shape[-2]), np.arange(x.shape[-2])] = np.inf
    return np.sqrt(np.maximum(d, 0))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Sorted batches joined and cut again so that no group of ``key`` is split."""
    held, n = [], 0
    for batch in batches:
        held, n = [*held, batch], n + batch.num_rows
        if n >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table[key].to_numpy()
            complete = int(np.searchsorted(keys, keys[-1]))
            if complete:
                yield from table[:complete].to_batches()
            held, n = table[complete:].to_batches(), n - complete
    if n:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _vectors(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _lists(node: np.ndarray, lengths: np.ndarray, other: np.ndarray, distance: np.ndarray, new: np.ndarray) -> pa.RecordBatch:
    """Rows of ``LISTS`` from flat arrays; rows without any ``other`` are left out."""
    some = lengths > 0
    ends = pa.array(np.concatenate([[0], np.cumsum(lengths[some])]), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (other, distance)]
    return pa.RecordBatch.from_arrays([pa.array(node[some]), *lists, pa.array(new[some])], ["node", "others", "distances", "new"])


def _nearest(lists: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` nearest others of each node, each once; a link known before is not new."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "node"):
            lengths = rows["others"].value_lengths().to_numpy()
            node, new = (np.repeat(rows[c].to_numpy(zero_copy_only=False), lengths) for c in ("node", "new"))
            other, distance = (rows[c].flatten().to_numpy() for c in ("others", "distances"))
            order = np.lexsort((new, other, node))
            first = np.ones(len(order), bool)
            first[1:] = (np.diff(node[order]) != 0) | (np.diff(other[order]) != 0)
            order = order[first]
            order = order[np.lexsort((other[order], distance[order], node[order]))]
            order = order[np.arange(len(order)) - np.searchsorted(node[order], node[order]) < limit]
            order = order[np.lexsort((new[order], node[order]))]
            starts = np.flatnonzero(np.r_[True, (np.diff(node[order]) != 0) | (new[order][1:] != new[order][:-1])])
            yield _lists(node[order][starts], np.diff([*starts, len(order)]), other[order], distance[order], new[order][starts])

    return lists.repartition("node").sortWithinPartitions("node").mapInArrow(merge, LISTS)


def _meetings(members: DataFrame, told: int) -> DataFrame:
    """Let the members of each ``meeting`` learn of their ``told`` nearest among the others.

    Members are ``meeting, node, new, reach, embedding``. Two that were both
    there before have met; others count only if nearer than a node's ``reach``.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "meeting"):
            _, group, sizes = np.unique(rows["meeting"].to_numpy(), return_inverse=True, return_counts=True)
            vectors, ids, reach = _vectors(rows["embedding"]), rows["node"].to_numpy(), rows["reach"].to_numpy()
            new = rows["new"].to_numpy(zero_copy_only=False)
            for size in np.unique(sizes[sizes > 1]).tolist():  # groups of one size at a time, as one array
                of_size = np.flatnonzero(sizes[group] == size)
                at_once = size * max(1, 2_000_000 // size**2)  # bounds the distances held
                for some in (of_size[i : i + at_once] for i in range(0, len(of_size), at_once)):
                    own, fresh = ids[some].reshape(-1, size), new[some].reshape(-1, size)
                    d = _distances(vectors[some].reshape(*own.shape, vectors.shape[1]))
                    d[~(fresh[:, :, None] | fresh[:, None, :]) | (d >= reach[some].reshape(-1, size, 1))] = np.inf
                    k = min(told, size - 1)
                    best = np.argpartition(d, k - 1, axis=-1)[..., :k]
                    nearest = np.take_along_axis(d, best, -1)
                    useful = nearest < np.inf
                    others = np.take_along_axis(np.broadcast_to(own[:, None, :], d.shape), best, -1)
                    yield _lists(
                        own.ravel(), useful.sum(axis=-1).ravel(), others[useful], nearest[useful], np.ones(own.size, bool)
                    )

    rows = members.select("meeting", "node", "new", "reach", "embedding")
    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(meet, LISTS)


def _links(graph: DataFrame, reverse: int = 12) -> DataFrame:
    """``node, other, new`` in both directions; of the links that point to a node, ``reverse`` picked by a hash."""
    links = graph.select("node", F.explode("others").alias("other"), "new")
    back = links.select(F.col("other").alias("node"), F.col("node").alias("other"), "new")
    picked = Window.partitionBy("node").orderBy(F.xxhash64("node", "other"), "other")
    back = back.withColumn("place", F.row_number().over(picked)).where(F.col("place") <= reverse).drop("place")
    return links.union(back).groupBy("node", "other").agg(F.max("new").alias("new"))


def pivots_of(nodes: DataFrame, n_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """A sample of at most ``MAX_PIVOTS`` nodes, picked by a hash of their ids, and their vectors."""
    wanted = max(1, min(MAX_PIVOTS, n_nodes // (CELL_ROWS // CELLS_PER_VECTOR)))
    rows = nodes.orderBy(F.xxhash64("node"), "node").limit(wanted).collect()
    return np.array([r.node for r in rows]), np.array([r.embedding for r in rows], np.float64)


def nearest_pivots(embedding: Column, ids: np.ndarray, vectors: np.ndarray, n: int) -> Column:
    """The ids of the ``n`` pivots nearest to a vector."""
    n, squares = min(n, len(ids)), (vectors * vectors).sum(axis=1)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def nearest(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype=object)
        d = squares - 2 * np.stack(rows.to_numpy()).astype(np.float64) @ vectors.T
        return pd.Series(list(ids[np.argpartition(d, n - 1, axis=1)[:, :n]]))

    return nearest(embedding)


def _along(embedding: Column, dimension: int) -> Column:
    """How far a vector reaches along each of ``DIRECTIONS`` random directions."""
    directions = np.random.default_rng(0).normal(size=(dimension, DIRECTIONS))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def along(rows: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(rows.to_numpy()).astype(np.float64) @ directions) if len(rows) else [], dtype=object)

    return along(embedding)


def small_cells(nodes: DataFrame, pivots: tuple, rows: int = 150) -> DataFrame:
    """Cells of near nodes, about ``rows`` in each however large the table: ``node, meeting``.

    Every node is in the cells of its nearest pivots. Cells of over twice that
    size are halved at the median along random directions, again and again, so
    that near nodes mostly stay together. Only what no direction can tell
    apart is divided by chance.
    """
    most = 2 * rows
    all_cells = stored(nodes.select(
        "node", F.explode(nearest_pivots(F.col("embedding"), *pivots, CELLS_PER_VECTOR)).alias("meeting")
    ), "cells")
    too_large = all_cells.groupBy("meeting").count().where(F.col("count") > most)
    along = nodes.select("node", _along(F.col("embedding"), pivots[1].shape[1]).alias("along"))
    cells = stored(all_cells.join(too_large, "meeting", "left_semi").join(along, "node").select("node", "along", "meeting"), "cells")
    for division in range(MAX_DIVISIONS):
        used = [F.col("along")[(division * HALVINGS + i) % DIRECTIONS] for i in range(HALVINGS)]
        large = stored(cells.groupBy("meeting").agg(
            F.count("*").alias("rows"), F.array(*[F.percentile_approx(x, 0.5, 100) for x in used]).alias("middle")
        ).where(F.col("rows") > most), "large_cells")
        if large.isEmpty():
            break
        sides = [(F.col("rows") > most * 2**i) & (x > F.col("middle")[i]) for i, x in enumerate(used)]
        cells = stored(cells.join(large, "meeting", "left").select(
            "node", "along",
            F.when(F.col("rows").isNull(), F.col("meeting")).otherwise(F.xxhash64("meeting", F.lit(division), *sides)).alias("meeting"),
        ), "cells")
    parts = cells.groupBy("meeting").agg(F.ceil(F.count("*") / most).alias("parts"))
    divided = cells.join(parts, "meeting").select(
        "node", F.xxhash64("meeting", F.pmod(F.xxhash64("node"), F.col("parts"))).alias("meeting")
    )
    return all_cells.join(too_large, "meeting", "left_anti").select("node", "meeting").union(divided)


def neighbour_graph(nodes: DataFrame, pivots: tuple, neighbours: int = 24) -> DataFrame:
    """Each node's nearest others as NN-descent finds them, as rows of ``LISTS``.

    A round compares only pairs that a new link brings together, and reports
    only what improves a node's list. The last round changes less than one
    link in twenty. Links only ever get shorter, so that such a round comes.
    """
    first = small_cells(nodes, pivots, CELL_ROWS).join(nodes, "node").select(
        "*", F.lit(True).alias("new"), F.lit(float("inf")).alias("reach")
    )
    graph = stored(_nearest(_meetings(first, neighbours), neighbours), "graph")
    while True:
        known = graph.groupBy("node").agg(F.sum(F.size("others")).alias("n"), F.max(F.array_max("distances")).alias("farthest"))
        reach = F.when(F.col("n") >= neighbours, F.col("farthest")).otherwise(float("inf"))
        members = _links(graph).select(F.col("node").alias("meeting"), F.col("other").alias("node"), "new").join(
            nodes.join(known, "node").select("node", "embedding", reach.alias("reach")), "node"
        )
        found = _meetings(members, neighbours)
        graph = stored(_nearest(graph.withColumn("new", F.lit(False)).union(found), neighbours), "graph")
        links = graph.agg(F.sum(F.size("others")).alias("all"), F.sum(F.when(F.col("new"), F.size("others"))).alias("new")).first()
        if 20 * (links["new"] or 0) <= (links["all"] or 0):
            return graph


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, pivots: tuple, wide: int = 300, ahead: int = 100) -> DataFrame:
    """Greedy search for ``queries`` (``query_id, target``): ``query_id, node`` of the ``wide`` nearest found.

    Every query starts at the pivots nearest to it and, if its vector is in the
    table, at its own node: no link may lead into a group far from all others.
    Each step follows the links of the ``ahead`` nearest nodes not followed
    yet, until none of the nearest is left.
    """
    links = stored(_links(graph).groupBy("node").agg(F.collect_list("other").alias("others")), "search_links")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                apart = _vectors(rows["embedding"]) - _vectors(rows["target"])
                yield pa.RecordBatch.from_arrays(
                    [rows["query_id"], rows["node"], pa.array(np.sqrt((apart * apart).sum(axis=1))), pa.array(np.zeros(len(apart), bool))],
                    ["query_id", "node", "distance", "followed"],
                )

    def measured(found: DataFrame) -> DataFrame:
        rows = found.join(nodes, "node").join(queries, "query_id").select("query_id", "node", "embedding", "target")
        return rows.mapInArrow(measure, "query_id long, node long, distance double, followed boolean")

    order = Window.partitionBy("query_id").orderBy("distance", "node")
    starts = queries.select("query_id", F.explode(nearest_pivots(F.col("target"), *pivots, 4)).alias("node"))
    own = queries.join(nodes, F.col("target") == F.col("embedding")).select("query_id", "node")
    pool = stored(measured(starts.union(own).distinct()), "search_pool")
    while not pool.where("not followed").isEmpty():
        turn = F.row_number().over(Window.partitionBy("query_id", "followed").orderBy("distance", "node"))
        turns = pool.withColumn("now", ~F.col("followed") & (turn <= ahead))
        reached = turns.where("now").join(links, "node").select("query_id", F.explode("others").alias("node")).distinct()
        new = measured(reached.join(pool, ["query_id", "node"], "left_anti"))
        old = turns.select("query_id", "node", "distance", (F.col("followed") | F.col("now")).alias("followed"))
        pool = stored(
            old.union(new).withColumn("place", F.row_number().over(order)).where(F.col("place") <= wide).drop("place"),
            "search_pool",
        )
    return pool.select("query_id", "node")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``queries``: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``; a query never finds its own
    id. ``score`` is the Euclidean distance; ties go to the smaller id. Equal
    vectors are one node of the graph, whatever their number. See
    :func:`usable` for the vectors that take no part.
    """
    compared = stored(usable(vectors), "vectors")
    nodes = stored(compared.groupBy("embedding").agg(F.min("vec_id").alias("node")), "nodes").select("node", "embedding")
    n_nodes = nodes.count()
    first = nodes.first()
    asked = usable(queries, len(first["embedding"]) if first else 0).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("target")).dropDuplicates(["query_id"])
    if n_nodes == 0:
        return asked.select("query_id", F.lit(0).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    pivots = pivots_of(nodes, n_nodes)
    asked = stored(asked, "queries")
    found = search(neighbour_graph(nodes, pivots), nodes, asked, pivots).join(nodes, "node").join(asked, "query_id").select(
        "query_id", "node", distance(F.col("embedding"), F.col("target")).alias("distance")
    )

    # Back from nodes to the ids that share their vector, at most k + 1 of each.
    ids = compared.join(nodes, "embedding").select("node", "vec_id").distinct()
    by_id = Window.partitionBy("node").orderBy("vec_id")
    ids = ids.withColumn("copy", F.row_number().over(by_id)).where(F.col("copy") <= k + 1).drop("copy")
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (
        found.join(ids, "node").where("vec_id != query_id").withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("distance").alias("score"))
    )


def stored_vector_neighbours(spark, warehouse):
    """Ten nearest neighbours of every hundredth stored vector."""
    vectors = spark.read.parquet(f"{warehouse}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
