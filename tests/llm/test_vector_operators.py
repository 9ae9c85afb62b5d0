"""Vector operators against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clickweave.llm.grid_join import join_close_vectors, near_blocks
from clickweave.llm.metric_search import Regions, search_greatest_products

KIND = "vec_id long, embedding array<double>, label int, n_links int"


def made_up_vectors(count=900, size=12):
    chooser = np.random.default_rng(1)
    centres = chooser.normal(size=(60, size))
    vectors = centres[chooser.integers(0, 60, count)] + chooser.normal(0, 0.2, (count, size))
    rows = [(i, [float(x) for x in v], int(i % 3), 0) for i, v in enumerate(vectors)]
    rows += [(count + i, rows[5][1], 2, 0) for i in range(300)]  # many copies of one vector
    odd = [None, [], [0.0] * size, [float("nan")] + [1.0] * (size - 1), [None] + [1.0] * (size - 1), [1.0] * 3]
    return rows, rows + [(5000 + i, v, 1, 0) for i, v in enumerate(odd)] + [(6000, rows[0][1], None, 0)]


def test_close_vectors_match_brute_force(spark):
    good, rows = made_up_vectors()
    matrix = np.array([v for _, v, _, _ in good])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    labels = np.array([label for *_, label, _ in good])
    linked = (matrix @ matrix.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(good))
    for _ in range(50):
        group = np.minimum(group, np.where(linked, group[None], len(good)).min(axis=1))
    want = {i: (int(linked[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(len(good))}
    want |= {row[0]: (0, row[0], True) for row in rows[len(good) :]}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in join_close_vectors(spark.createDataFrame(rows, KIND)).collect()}
    assert got == want
    assert join_close_vectors(spark.createDataFrame([], KIND)).count() == 0


def test_greatest_products_match_brute_force(spark):
    good, rows = made_up_vectors()
    rows = [row for row in rows if row[1] != [0.0] * 12 and row[0] != 6000]
    whole = np.floor(np.array([v for _, v, _, _ in good]) * 256)
    want = set()
    for query in range(0, len(good), 50):
        scores = whole @ whole[query]
        others = [i for i in np.lexsort((np.arange(len(good)), -scores)) if i != query][:5]
        want |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(others)}
    found = search_greatest_products(spark.createDataFrame(rows, KIND), F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == want
    assert search_greatest_products(spark.createDataFrame([], KIND), F.lit(True)).count() == 0


def test_vectors_of_each_size_are_compared_among_themselves(spark):
    rows = [(i, [1.0, 0.0, 0.01 * i], 1, 0) for i in range(5)] + [(10, [1.0, 0.0], 1, 0), (11, [1.0, 0.1], 1, 0), (12, [0.0, 1.0], 1, 0), (13, [-2.0], 1, 0)]
    rows += [(11, [0.0, 3.0], 1, 0), (None, [1.0, 0.0], 1, 0)]  # an id of two vectors, and a vector without an id
    table = spark.createDataFrame(rows, KIND)
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in join_close_vectors(table).collect() if r.vec_id is not None)
    assert got == [(0, 4, 0), (1, 4, 0), (2, 4, 0), (3, 4, 0), (4, 4, 0), (10, 1, 10), (11, 1, 10), (11, 1, 11), (12, 1, 11), (13, 0, 13)]
    found = search_greatest_products(table.where("vec_id <> 11"), F.col("vec_id").isin(10, 13), k=2)
    assert [tuple(r) for r in found.collect()] == [(10, 1, 12, 0)]


def test_search_over_several_regions_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("clickweave.llm.metric_search.PART_ROWS", 100)
    monkeypatch.setattr("clickweave.llm.metric_search.QUERY_ROWS", 5)
    test_greatest_products_match_brute_force(spark)


def test_regions_that_cannot_hold_a_better_vector_are_left_out():
    chooser = np.random.default_rng(2)
    pivots = chooser.normal(size=(50, 12)) * 100
    vectors = np.repeat(pivots, 40, axis=0) + chooser.normal(size=(2000, 12))
    regions = Regions(pivots, np.zeros(50))
    region, squares = regions.nearest(vectors)
    np.maximum.at(regions.radii, region - 1, np.sqrt(np.maximum(squares, 0)))
    products = vectors @ vectors.T
    least = np.sort(products, axis=1)[:, -5]
    query, other = regions.promising(vectors, least)
    searched = np.zeros((2000, 51), dtype=bool)
    searched[query, other] = searched[np.arange(2000), regions.first(vectors)] = True
    asked, found = np.nonzero(products >= least[:, None])
    assert searched[asked, region[found]].all()
    assert searched.sum() < 0.1 * searched.size


def test_only_near_blocks_meet(spark):
    lows = np.random.default_rng(4).uniform(-1, 0.95, (300, 4))
    rows = [(i % 2, 4, [float(x) for x in low], [float(x) + 0.05 for x in low], i) for i, low in enumerate(lows)]
    blocks = spark.createDataFrame(rows, "label long, size int, low array<double>, high array<double>, block long")
    got = sorted(tuple(r) for r in near_blocks(blocks, 0.3).collect())
    gaps = np.maximum(0, np.abs(lows[:, None] - lows[None]) - 0.05)
    near = (gaps**2).sum(axis=2) <= 0.09
    assert got == [(i, j) for i in range(300) for j in range(i, 300) if near[i, j] and i % 2 == j % 2]
    assert len(got) < 0.1 * 150 * 150
