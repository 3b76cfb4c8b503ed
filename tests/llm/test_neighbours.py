import math

import numpy as np

from clickmill.llm import neighbours


def test_neighbours_against_comparing_all(spark):
    random = np.random.default_rng(5)
    vectors = {i: v for i, v in enumerate(random.normal(size=(1200, 16)).round(3).tolist())}
    for i in range(0, 60, 2):
        vectors[i] = vectors[1]  # a group of equal vectors
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] + [1.0] * 15), (5003, [math.nan] * 16), (5004, [1.0, 2.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 1200, 100):
        want = sorted((math.dist(vectors[q], v), i) for i, v in vectors.items() if i != q)[:10]
        assert len(found[q]) == 10 and all(math.isclose(s, math.dist(vectors[q], vectors[i]), abs_tol=1e-12) for i, s in found[q])
        hits += len({i for _, i in want} & {i for i, _ in found[q]})
    assert hits >= 0.95 * 120
    assert [i for i, _ in found[0]] == [1, 2, 4, 6, 8, 10, 12, 14, 16, 18]
    few = table.where("vec_id < 104 and vec_id > 97")
    assert neighbours.nearest_neighbours(few, few.where("vec_id = 100")).count() == 5
    assert neighbours.nearest_neighbours(few, table.where("vec_id = 5004")).count() == 0
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_queries_find_their_own_group_among_many_separated_ones(spark):
    random = np.random.default_rng(6)
    points = np.repeat(random.normal(size=(100, 16)) * 100, 30, axis=0) + random.normal(size=(3000, 16)) / 100
    table = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 30 = 0")).collect()
    assert len(found) == 1000 and sum(r.vec_id // 30 == r.query_id // 30 for r in found) == 1000


def test_large_cells_are_divided_by_nearness(spark):
    random = np.random.default_rng(7)
    points = np.repeat(random.normal(size=(200, 16)), 30, axis=0) + random.normal(size=(6000, 16)) / 1000
    nodes = spark.createDataFrame(list(enumerate(points.tolist())), "node long, embedding array<double>")
    cells = {}
    for r in neighbours.small_cells(nodes, (np.arange(3), points[[0, 30, 60]])).collect():  # 6,000 rows in each cell
        cells.setdefault(r.meeting, []).append(r.node // 30)
    assert max(map(len, cells.values())) <= 400
    together = sum(groups.count(g) for groups in cells.values() for g in groups) / 18_000
    assert together > 15  # of 30; 1.5 if chance divided the cells
