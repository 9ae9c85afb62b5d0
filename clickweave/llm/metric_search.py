"""Exact search for the greatest inner products with M-trees.

Candidates are dealt to regions around a bounded number of pivots, and those
of a region by hash to parts of bounded size, each with a tree. A query first
goes to the region whose pivot suits it best. The scores found there rule out
each region whose ball can't hold a better one; only the others are searched.

Within a part, one more coordinate gives all candidates the same length; the
greatest inner product with a query is then the least distance from it, and a
metric tree can search for it. The tree is made of pages: an entry of an inner
page has a centre, a covering radius and the distance of the centre from its
parent's; an entry of a leaf has its distance from the leaf's centre. A search
takes the page that may hold the nearest vector first. By the triangle
inequality, stored distances rule out entries without looking at their
vectors, and the search ends when no page left can hold a better one.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.vectors import matrix_of, valid_rows_by_size
from clickweave.session import checkpoint_root

PART_ROWS, QUERY_ROWS = 4096, 512
MOST_PIVOTS = 256
LEAF_ROWS, PAGE_ENTRIES = 512, 16


@dataclass
class Page:
    """Rows of a leaf, or the pages under an inner page, with their distances
    from this page's centre; inner pages also have centres and radii."""

    distances: np.ndarray
    rows: np.ndarray | None = None
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None
    pages: list[Page] = field(default_factory=list)


@dataclass
class MetricTree:
    ids: np.ndarray
    vectors: np.ndarray
    level: np.ndarray  # the added coordinate
    centre: np.ndarray
    root: Page


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> MetricTree:
    """A tree over the rows of ``vectors``, built from the top down."""
    norms = (vectors**2).sum(axis=1)
    level = np.sqrt(norms.max() - norms)
    points = np.column_stack([vectors, level])
    chooser = np.random.default_rng(3)

    def page(rows: np.ndarray, centre: np.ndarray) -> Page:
        away = np.linalg.norm(points[rows] - centre, axis=1)
        if len(rows) > LEAF_ROWS:
            centres = points[chooser.choice(rows, PAGE_ENTRIES, replace=False)]
            squares = (points[rows] ** 2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points[rows] @ centres.T
            nearest = squares.argmin(axis=1)
            groups = [(k, rows[nearest == k]) for k in np.unique(nearest)]
            if len(groups) > 1:
                centres = centres[[k for k, _ in groups]]
                radii = np.array([np.linalg.norm(points[own] - c, axis=1).max() for (_, own), c in zip(groups, centres)])
                return Page(np.linalg.norm(centres - centre, axis=1), centres=centres, radii=radii, pages=[page(own, c) for (_, own), c in zip(groups, centres)])
        order = np.argsort(away, kind="stable")
        return Page(away[order], rows=rows[order])

    centre = points.mean(axis=0)
    return MetricTree(ids, vectors, level, centre, page(np.arange(len(ids)), centre))


def search_tree(tree: MetricTree, query: np.ndarray, own_id: int, k: int, least_score: float = -np.inf) -> list[tuple[int, int]]:
    """The ``k`` greatest inner products as (score, id), ties to smaller ids.
    Those under ``least_score`` may be left out."""
    point = np.append(query, 0.0)
    total = (query**2).sum() + (tree.vectors[0] ** 2).sum() + tree.level[0] ** 2
    slack = 1e-6 * (1 + np.sqrt(total))
    best: list[tuple[int, int]] = []
    reach = np.sqrt(max(0.0, total - 2 * least_score)) + slack
    queue = [(0.0, 0, float(np.linalg.norm(point - tree.centre)), tree.root)]
    pushed = 0
    while queue:
        least, _, away, page = heapq.heappop(queue)
        if least > reach:
            break
        if page.rows is None:
            near = np.flatnonzero(np.abs(away - page.distances) - page.radii <= reach)
            distances = np.linalg.norm(page.centres[near] - point, axis=1)
            for entry, distance in zip(near.tolist(), distances.tolist()):
                if (bound := max(0.0, distance - page.radii[entry])) <= reach:
                    pushed += 1
                    heapq.heappush(queue, (bound, pushed, distance, page.pages[entry]))
            continue
        low, high = np.searchsorted(page.distances, [away - reach, away + reach + slack])
        rows = page.rows[low:high]
        scores = tree.vectors[rows] @ query
        floor = best[-1][0] if len(best) == k else least_score
        if len(rows) > k + 1:  # one more than asked for, as the query itself may be among them
            floor = max(floor, np.partition(scores, -k - 1)[-k - 1])
        good = np.flatnonzero(scores >= floor)
        if not len(good):
            continue
        others = tree.ids[rows[good]]
        first = np.lexsort((others, -scores[good]))[: k + 1]
        found = [(int(score), other) for score, other in zip(scores[good[first]].tolist(), others[first].tolist()) if other != own_id]
        if found:
            best = sorted(best + found, key=lambda one: (-one[0], one[1]))[:k]
            if len(best) == k:
                reach = min(reach, np.sqrt(max(0.0, total - 2 * best[-1][0])) + slack)
    return best


@dataclass
class Regions:
    """Balls around pivots, numbered from 1. Vectors of another size than the
    pivots are in region 0, which has no ball."""

    pivots: np.ndarray
    radii: np.ndarray

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's region and its squared distance from the pivot."""
        squares = (vectors**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * vectors @ self.pivots.T
        region = squares.argmin(axis=1)
        return region + 1, squares[np.arange(len(vectors)), region]

    def first(self, queries: np.ndarray) -> np.ndarray:
        """The region to search first for each query."""
        return (queries @ self.pivots.T).argmax(axis=1) + 1

    def promising(self, queries: np.ndarray, least_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of queries and the regions, other than their first, that
        may hold a vector with the least score asked for."""
        products = queries @ self.pivots.T
        bounds = products + np.linalg.norm(queries, axis=1)[:, None] * self.radii
        bounds += 1e-9 * (np.abs(products) + np.abs(bounds)) + 1e-6
        query, region = np.nonzero(bounds >= least_scores[:, None])
        other = region + 1 != self.first(queries)[query]
        return query[other], region[other] + 1


def _whole_numbers(scale: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows, matrix in valid_rows_by_size(batch, 1):
                vectors = pa.array([row.tobytes() for row in np.floor(matrix * scale)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), vectors], names=["id", "vector"])

    return run


def _of_pivot_size(vectors: pa.Array, regions: Regions) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the vectors that have the pivots' size, and their matrix."""
    size = regions.pivots.shape[1]
    at = np.flatnonzero(np.array([len(vector) == 8 * size for vector in vectors.to_pylist()], dtype=bool))
    return at, matrix_of(b"".join(vectors.take(pa.array(at)).to_pylist()), size)


def _placing(regions: Regions) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, matrix = _of_pivot_size(batch.column("vector"), regions)
            region, square = np.zeros(batch.num_rows, dtype=np.int32), np.zeros(batch.num_rows)
            region[at], square[at] = regions.nearest(matrix)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(region), pa.array(square)], names=["id", "vector", "region", "square"])

    return run


def _routing(regions: Regions, first: bool) -> Callable:
    """Queries with the region to search first, or with each further one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, queries = _of_pivot_size(batch.column("vector"), regions)
            if first:
                region = np.zeros(batch.num_rows, dtype=np.int64)
                region[at], rows = regions.first(queries), np.arange(batch.num_rows)
            else:
                which, region = regions.promising(queries, batch.column("least").to_numpy()[at])
                rows = at[which]
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, pa.array(region.astype(np.int32))], names=["id", "vector", "least", "region"])

    return run


def _planting(part: pd.DataFrame) -> pd.DataFrame:
    part = part.sort_values("id")
    size = len(part["vector"].iloc[0]) // 8
    tree = build_tree(part["id"].to_numpy(), matrix_of(b"".join(part["vector"]), size))
    return pd.DataFrame({"size": [size], "region": [part["region"].iloc[0]], "part": [part["part"].iloc[0]], "tree": [pickle.dumps(tree)]})


def _searching(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tree = pickle.loads(batch.column("tree")[row].as_py())
                found = [
                    (query["id"], score, other)
                    for query in batch.column("asked")[row].as_py()
                    for score, other in search_tree(tree, np.frombuffer(query["vector"]), query["id"], k, query["least"])
                ]
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "score", "vec_id"])

    return run


def _search(queries: DataFrame, trees: DataFrame, parts: dict[int, int], k: int) -> DataFrame:
    """Search the regions that ``queries`` (``id, vector, least, region``) name.
    Queries reach each part of a region in blocks."""
    queries = queries.checkpoint(eager=True)
    asked = {row["region"]: row["count"] for row in queries.groupBy("region").count().collect()}  # at most MOST_PIVOTS + 1 rows

    def by_region(numbers: dict[int, int]):
        return F.array(*[F.lit(numbers.get(region, 0)) for region in range(MOST_PIVOTS + 1)])[F.col("region")]

    blocks = (
        queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), by_region({region: count // QUERY_ROWS + 1 for region, count in asked.items()})))
        .withColumn("part", F.explode(F.sequence(F.lit(0), by_region(parts) - 1)))
        .groupBy((F.length("vector") / 8).cast("int").alias("size"), "region", "part", "block")
        .agg(F.collect_list(F.struct("id", "vector", "least")).alias("asked"))
    )
    return trees.join(blocks, ["size", "region", "part"]).select("tree", "asked").mapInArrow(_searching(k), "query_id long, score long, vec_id long")


def search_greatest_products(
    vectors: DataFrame, is_query, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For each row where the condition ``is_query`` holds, the ``k`` other rows
    with the greatest inner product, all numbers ``x`` taken as
    ``floor(scale * x)``.

    Returns ``query_id, rank, vec_id, score``, ties to the smaller id; fewer
    than ``k`` if there are no more. Vectors are compared with those of their
    own size. Rows without an id, and vectors that are null, empty, or that
    hold null or non-finite numbers, take no part. Scores are exact while they
    stay below 2**53. Of rows that repeat an id, the one whose vector has the
    smallest bytes counts.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull())
    plain = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    whole = plain.mapInArrow(_whole_numbers(scale), "id long, vector binary").groupBy("id").agg(F.min("vector").alias("vector")).checkpoint(eager=True)
    sizes = whole.groupBy(F.length("vector").alias("bytes")).agg(F.count("*").alias("rows"))
    most = sizes.orderBy(F.desc("rows"), "bytes").first() or {"bytes": 8, "rows": 0}
    sample = whole.where(F.length("vector") == most["bytes"]).orderBy(F.xxhash64("id"), "id").limit(min(MOST_PIVOTS, most["rows"] // PART_ROWS + 1))
    pivots = matrix_of(b"".join(bytes(row["vector"]) for row in sample.collect()), most["bytes"] // 8)
    if not len(pivots):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    regions = Regions(pivots, np.zeros(len(pivots)))
    placed = whole.mapInArrow(_placing(regions), "id long, vector binary, region int, square double")
    parts = {0: 0}
    for row in placed.groupBy("region").agg(F.count("*").alias("rows"), F.max("square").alias("square")).collect():  # at most MOST_PIVOTS + 1 rows
        parts[row["region"]] = row["rows"] // PART_ROWS + 1
        if row["region"]:
            regions.radii[row["region"] - 1] = np.sqrt(row["square"])
    number = F.array(*[F.lit(parts.get(region, 0)) for region in range(MOST_PIVOTS + 1)])[F.col("region")]
    trees = (
        placed.withColumn("part", F.pmod(F.xxhash64("id"), number).cast("int"))
        .groupBy(F.length("vector").alias("bytes"), "region", "part")
        .applyInPandas(_planting, "size int, region int, part int, tree binary")
        .checkpoint(eager=True)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def leading(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    routed = "id long, vector binary, least double, region int"
    asked = whole.join(rows.where(is_query).select(F.col(id_column).cast("long").alias("id")).distinct(), "id")
    nothing = F.lit(float("-inf"))
    near = leading(_search(asked.withColumn("least", nothing).mapInArrow(_routing(regions, first=True), routed), trees, parts, k)).checkpoint(eager=True)
    # A query that found k vectors needs no worse ones.
    least = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    again = asked.join(least, "id", "left").select("id", "vector", F.coalesce("least", nothing).alias("least"))
    far = _search(again.mapInArrow(_routing(regions, first=False), routed), trees, parts, k)
    return leading(near.select("query_id", "score", "vec_id").unionByName(far)).select("query_id", "rank", "vec_id", "score")
