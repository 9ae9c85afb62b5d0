"""Hard negatives against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clickweave.llm import hard_negatives
from clickweave.llm.hard_negatives import Node, Points, Questions, build_node, mine_hard_negatives, search_tree

KIND = "vec_id long, embedding array<double>, label int, size string"


def brute_force(rows, anchors, positives=5, negatives=5):
    ids = np.array([row[0] for row in rows])
    labels = np.array([row[2] for row in rows])
    whole = np.floor(np.array([row[1] for row in rows]) * 256).astype(np.int64)
    want = set()
    for at in np.flatnonzero(np.isin(ids, anchors)):
        scores = whole @ whole[at]
        order = np.lexsort((ids, -scores))
        for good in [i for i in order if labels[i] == labels[at] and i != at][:positives]:
            fits = [i for i in order if labels[i] != labels[at] and 80 * scores[good] <= 100 * scores[i] <= 100 * scores[good]]
            want |= {(int(ids[at]), int(ids[good]), rank + 1, int(ids[i]), int(scores[good]), int(scores[i])) for rank, i in enumerate(fits[:negatives])}
    return want


def made_up_vectors(count, size, first=0, spread=0.3):
    chooser = np.random.default_rng(first + 1)
    centres = chooser.normal(size=(20, size))
    vectors = centres[chooser.integers(0, 20, count)] + chooser.normal(0, spread, (count, size))
    return [(first + i, [float(x) for x in v], int(i % 4), "") for i, v in enumerate(vectors)]


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 300)
    rows = made_up_vectors(1500, 8)
    rows += [(1500 + i, rows[7][1], i % 4, "") for i in range(600)]  # many copies of one vector
    others = made_up_vectors(200, 3, 5000)
    odd = [None, [], [float("nan")] * 8, [None] + [1.0] * 7]
    useless = [(9000 + 100 * i, v, 1, "") for i, v in enumerate(odd)] + [(9900, rows[0][1], None, ""), (None, rows[0][1], 1, "")]
    found = mine_hard_negatives(spark.createDataFrame(rows + others + useless + rows[:50], KIND), F.col("vec_id") % 100 == 0).collect()
    want = brute_force(rows, range(0, 9999, 100)) | brute_force(others, range(0, 9999, 100))
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_no_vectors_and_lonely_anchors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], KIND), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0, 2.0], 1, ""), (2, [1.0, 2.0], 2, "")], KIND)
    assert mine_hard_negatives(one, F.lit(True)).count() == 0


def test_siblings_out_of_range_are_passed_over(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 50)
    rows = made_up_vectors(4000, 4, spread=0.02)
    vectors = np.floor(np.array([row[1] for row in rows]) * 256)
    reach = float((vectors**2).sum(axis=1).max())
    points, ids, labels = Points(vectors, reach), np.arange(4000), np.array([row[2] for row in rows])
    tree = build_node(points, ids, np.random.default_rng(1))

    def ask():
        return Questions(ids[:40], labels[:40], vectors[:40], np.full(40, -np.inf), np.full(40, np.inf), reach)

    found, compared = search_tree(tree, points, ids, labels, ask(), False, 5)
    plain, everything = search_tree(Node(ids), points, ids, labels, ask(), False, 5)
    assert everything == 40 * 4000 and compared < everything / 4
    for one, other in zip(found, plain):
        assert one[0].tolist() == other[0].tolist() and one[1].tolist() == other[1].tolist()
