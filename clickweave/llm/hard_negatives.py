"""Hard negatives for contrastive training, found with hyperplane trees.

A hard negative of an anchor and its positive is a vector of another label
that scores a little below the positive. One more coordinate gives all vectors
the same length; scores then are distances, and the scores wanted for a
positive are a ring around the anchor.

All vectors are first dealt to the nearest of a few split points, a choice made
on a bounded sample, and large cells are cut into parts. Each part has a tree
whose nodes do the same again. For any two split points of a node, it knows
how near to and how far from the first the vectors of the second lie. If those
distances can't meet an anchor's ring, all the second's vectors are passed over
unseen; what is left is compared exactly. The same table between the cells
decides which parts a block of anchors is sent to.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.vectors import valid_rows
from clickweave.session import checkpoint_root

# Rows of the sample that split points and first bounds come from.
SAMPLE_ROWS = 4096
MOST_CELLS, PART_ROWS, QUERY_ROWS = 64, 4096, 512
LEAF_ROWS, SPLIT_POINTS = 512, 12
WHOLE = "id long, label long, asked boolean, size int, vector binary"
ASKED = "size int, cell int, id long, label long, vector binary, keys array<long>, lows array<double>, highs array<double>"
FOUND = "id long, key long, high double, other long, score long"


def pack_rows(matrix: np.ndarray) -> list[bytes]:
    """Each row as bytes, in single precision if that is exact for all."""
    with np.errstate(over="ignore"):
        single = matrix.astype(np.float32)
    return [row.tobytes() for row in (single if (single == matrix).all() else matrix)]


def unpack_rows(rows: list[bytes], size: int) -> np.ndarray:
    if all(len(row) == 4 * size for row in rows):
        return np.frombuffer(b"".join(rows), dtype=np.float32).reshape(-1, size).astype(np.float64)
    return np.array([np.frombuffer(row, dtype=np.float32 if len(row) == 4 * size else np.float64) for row in rows], dtype=np.float64).reshape(-1, size)


@dataclass
class Points:
    """Vectors with the coordinate that gives them all the same length."""

    vectors: np.ndarray
    reach: float  # the square of that length

    def __post_init__(self):
        self.level = np.sqrt(np.maximum(0.0, self.reach - (self.vectors**2).sum(axis=1)))

    def distances(self, rows: np.ndarray, centres: Points, of: np.ndarray) -> np.ndarray:
        products = self.vectors[rows] @ centres.vectors[of].T + np.outer(self.level[rows], centres.level[of])
        return np.sqrt(np.maximum(0.0, 2 * self.reach - 2 * products))


@dataclass
class Node:
    """A leaf's rows, or split points with the distances of each one's rows."""

    rows: np.ndarray
    low: np.ndarray | None = None  # [i, j]: from split point i to the nearest row of child j
    high: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


def far_apart(points: Points, rows: np.ndarray, count: int) -> np.ndarray:
    """Rows that lie far from each other, each the farthest from those before."""
    chosen = [rows[0]]
    nearest = points.distances(rows, points, np.array(chosen))[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(rows[nearest.argmax()])
        nearest = np.minimum(nearest, points.distances(rows, points, np.array(chosen[-1:]))[:, 0])
    return np.array(chosen)


def build_node(points: Points, rows: np.ndarray, chooser: np.random.Generator) -> Node:
    if len(rows) > LEAF_ROWS:
        some = chooser.choice(rows, min(len(rows), 4 * SPLIT_POINTS), replace=False)
        splits = far_apart(points, some, SPLIT_POINTS)
        away = points.distances(rows, points, splits)
        nearest = away.argmin(axis=1)
        used = np.unique(nearest)
        if len(used) > 1:
            groups = [nearest == k for k in used]
            low = np.array([away[group][:, used].min(axis=0) for group in groups]).T
            high = np.array([away[group][:, used].max(axis=0) for group in groups]).T
            return Node(splits[used], low, high, [build_node(points, rows[group], chooser) for group in groups])
    return Node(rows)


@dataclass
class Questions:
    """Anchors with the range of scores that each asks for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    reach: float

    def __post_init__(self):
        self.total = (self.vectors**2).sum(axis=1) + self.reach
        self.slack = 1e-6 * (1 + np.sqrt(self.total))

    def outer(self, who) -> np.ndarray:
        """The greatest distance at which a score can still be wanted."""
        return np.sqrt(np.maximum(0.0, self.total[who] - 2 * self.low[who])) + self.slack[who]

    def inner(self, who) -> np.ndarray:
        return np.sqrt(np.maximum(0.0, self.total[who] - 2 * self.high[who])) - self.slack[who]

    def least_distances(self, who: np.ndarray, centres: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """How near each child's rows may come to each anchor; infinite where
        all of them lie inside the ring."""
        away = np.sqrt(np.maximum(0.0, self.total[who, None] - 2 * self.vectors[who] @ centres.T))
        near = np.maximum(low[None] - away[:, :, None], away[:, :, None] - high[None]).max(axis=1)
        far = (away[:, :, None] + high[None]).min(axis=1)
        return np.where(far < self.inner(who)[:, None], np.inf, near)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        keep = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[keep], ids[keep]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_tree(root: Node, points: Points, ids: np.ndarray, labels: np.ndarray, asked: Questions, same: bool, k: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """For each question the ``k`` highest scores in its range, as (scores,
    ids), ties to smaller ids, and how many pairs were compared. Raises
    ``asked.low`` as it finds better ones."""
    found = [(np.zeros(0), np.zeros(0, dtype=np.int64)) for _ in asked.ids]
    compared = 0
    waiting = [(root, np.arange(len(asked.ids)), np.zeros(len(asked.ids)))]
    while waiting:
        node, who, nearest = waiting.pop()
        who = who[nearest <= asked.outer(who)]
        if not len(who):
            continue
        if node.children:
            near = asked.least_distances(who, points.vectors[node.rows], node.low, node.high)
            for child in np.argsort(-np.minimum(near, 1e300).mean(axis=0)).tolist():
                waiting.append((node.children[child], who, near[:, child]))
            continue
        compared += len(who) * len(node.rows)
        scores = asked.vectors[who] @ points.vectors[node.rows].T
        fits = (scores >= asked.low[who, None]) & (scores <= asked.high[who, None])
        fits &= (asked.labels[who, None] == labels[node.rows]) == same
        fits &= asked.ids[who, None] != ids[node.rows]
        for at in np.flatnonzero(fits.any(axis=1)).tolist():
            one, rows = who[at], node.rows[fits[at]]
            before = found[one]
            found[one] = _best(np.append(before[0], scores[at][fits[at]]), np.append(before[1], ids[rows]), k)
            if len(found[one][0]) == k:
                asked.low[one] = max(asked.low[one], found[one][0][-1])
    return found, compared


@dataclass
class Cells:
    """The split points that vectors are dealt by, and a sample for first
    bounds. Its size doesn't depend on how many vectors there are."""

    size: int
    reach: float
    splits: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    sample: np.ndarray
    shares: np.ndarray  # parts of each cell, and of vectors of another size
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def _whole_numbers(scale: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column(3))
            for size in pc.unique(sizes).to_pylist():
                if size:
                    rows, matrix = valid_rows(batch, 3, size)
                    whole = np.floor(matrix * scale)
                    fits = np.isfinite(whole).all(axis=1)
                    kept = batch.select([0, 1, 2]).take(pa.array(rows[fits]))
                    sized = pa.array(np.full(kept.num_rows, size, dtype=np.int32))
                    yield pa.RecordBatch.from_arrays([*kept.columns, sized, pa.array(pack_rows(whole[fits]), pa.binary())], names=["id", "label", "asked", "size", "vector"])

    return run


def choose_cells(whole: DataFrame) -> Cells | None:
    """Split points for all vectors, from a sample of the most common size."""
    sizes = whole.groupBy("size").count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return None
    size, count = sizes[0]
    sample = whole.where(F.col("size") == size).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
    vectors = unpack_rows(sample.column("vector").to_pylist(), size)
    squares = whole.where(F.col("size") == size).mapInArrow(_greatest_square(size), "square double").agg(F.max("square")).first()[0]
    points = Points(vectors, squares)
    chosen = far_apart(points, np.arange(len(vectors)), min(MOST_CELLS, 1 + count // PART_ROWS))
    members = np.bincount(points.distances(np.arange(len(vectors)), points, chosen).argmin(axis=1), minlength=len(chosen))
    # No cell is likely to have more than this share of all vectors.
    share = np.minimum(1.0, (members + 4 * np.sqrt(members) + 8) / len(vectors)) if count > len(vectors) else members / len(vectors)
    others = whole.where(F.col("size") != size).count()
    parts = np.append(np.ceil(share * count / PART_ROWS), others // PART_ROWS + 1).astype(np.int64)
    return Cells(size, squares, vectors[chosen], sample.column("id").to_numpy(), sample.column("label").to_numpy(), vectors, np.maximum(parts, 1))


def _greatest_square(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = unpack_rows(batch.column("vector").to_pylist(), size)
                yield pa.RecordBatch.from_arrays([pa.array([float((matrix**2).sum(axis=1).max())])], names=["square"])

    return run


def _dealing(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = shared.value
        splits = Points(cells.splits, cells.reach)
        every = np.arange(len(cells.splits))
        for batch in batches:
            cell = np.full(batch.num_rows, len(every), dtype=np.int32)
            usual = np.flatnonzero(batch.column("size").to_numpy() == cells.size)
            if len(usual):
                own = Points(unpack_rows(batch.column("vector").take(pa.array(usual)).to_pylist(), cells.size), cells.reach)
                cell[usual] = own.distances(np.arange(len(usual)), splits, every).argmin(axis=1)
            part = batch.column("id").to_numpy() * 0x9E3779B1 % 0x7FFFFFFF % cells.shares[cell]
            arrays = [batch.column(name) for name in ("size", "id", "label", "vector")] + [pa.array(cell), pa.array(part.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(arrays, names=["size", "id", "label", "vector", "cell", "part"])

    return run


def _planting(shared) -> Callable:
    def plant(part: pa.Table) -> pa.Table:
        cells = shared.value
        part = part.sort_by("id")
        size, cell = part.column("size")[0].as_py(), part.column("cell")[0].as_py()
        vectors = unpack_rows(part.column("vector").to_pylist(), size)
        usual = size == cells.size
        points = Points(vectors, cells.reach if usual else float((vectors**2).sum(axis=1).max()))
        root = build_node(points, np.arange(len(vectors)), np.random.default_rng(3))
        low = high = np.zeros(0)
        if usual:
            away = points.distances(np.arange(len(vectors)), Points(cells.splits, cells.reach), np.arange(len(cells.splits)))
            low, high = away.min(axis=0), away.max(axis=0)
        packed = pickle.dumps((root, b"".join(pack_rows(vectors)), points.reach, part.column("id").to_numpy(), part.column("label").to_numpy()))
        return pa.table({"size": pa.array([size], pa.int32()), "cell": pa.array([cell], pa.int32()), "low": [low], "high": [high], "tree": [packed]})

    return plant


def _first_floors(cells: Cells, asked: Questions, same: bool, k: int) -> None:
    """Raise the lower bounds to what the sample alone can offer."""
    for start in range(0, len(asked.ids), 256):
        who = slice(start, start + 256)
        scores = asked.vectors[who] @ cells.sample.T
        fits = (scores >= asked.low[who, None]) & (scores <= asked.high[who, None])
        fits &= ((asked.labels[who, None] == cells.labels) == same) & (asked.ids[who, None] != cells.ids)
        if scores.shape[1] >= k:
            asked.low[who] = np.maximum(asked.low[who], np.partition(np.where(fits, scores, -np.inf), -k, axis=1)[:, -k])


def _questions(ids, labels, vectors: np.ndarray, lows, highs, reach: float) -> tuple[Questions, np.ndarray]:
    """One question for each range of each anchor, and that anchor's place."""
    owner = np.repeat(np.arange(len(ids)), [len(own) for own in lows])
    low, high = (np.array([value for own in bounds for value in own], dtype=np.float64) for bounds in (lows, highs))
    return Questions(np.array(ids, dtype=np.int64)[owner], np.array(labels, dtype=np.int64)[owner], vectors[owner], low, high, reach), owner


def _routing(shared, same: bool, k: int) -> Callable:
    """Sends each anchor to the cells that may hold what it asks for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = shared.value
        for batch in batches:
            rows = batch.to_pydict()
            sent = [(at, len(cells.splits)) for at, size in enumerate(rows["size"]) if size != cells.size]
            usual = [at for at, size in enumerate(rows["size"]) if size == cells.size]
            if usual:
                vectors = unpack_rows([rows["vector"][at] for at in usual], cells.size)
                asked, owner = _questions(*([rows[name][at] for at in usual] for name in ("id", "label")), vectors, *([rows[name][at] for at in usual] for name in ("lows", "highs")), cells.reach)
                _first_floors(cells, asked, same, k)
                who = np.arange(len(owner))
                alive = asked.least_distances(who, cells.splits, cells.low, cells.high) <= asked.outer(who)[:, None]
                alive &= (asked.low <= asked.high)[:, None]
                starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, int)
                for at, any_alive, low in zip(owner[starts], np.logical_or.reduceat(alive, starts) if len(owner) else [], np.split(asked.low, starts[1:])):
                    rows["lows"][usual[at]] = low.tolist()
                    sent += [(usual[at], cell) for cell in np.flatnonzero(any_alive).tolist()]
            at = [one for one, _ in sent]
            columns = [[rows[name][one] for one in at] for name in ("size", "id", "label", "vector", "keys", "lows", "highs")]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            arrays.insert(1, pa.array([cell for _, cell in sent], pa.int32()))
            yield pa.RecordBatch.from_arrays(arrays, names=["size", "cell", "id", "label", "vector", "keys", "lows", "highs"])

    return run


def _searching(same: bool, k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size = batch.column("size")[row].as_py()
                root, data, reach, ids, labels = pickle.loads(batch.column("tree")[row].as_py())
                width = len(data) // len(ids)
                points = Points(unpack_rows([data[at : at + width] for at in range(0, len(data), width)], size), reach)
                block = batch.column("block")[row].as_py()
                vectors = unpack_rows([one["vector"] for one in block], size)
                asked, owner = _questions(*([one[name] for one in block] for name in ("id", "label")), vectors, *([one[name] for one in block] for name in ("lows", "highs")), reach)
                keys = [key for one in block for key in one["keys"]]
                found, _ = search_tree(root, points, ids, labels, asked, same, k)
                sizes = [len(scores) for scores, _ in found]
                arrays = [
                    pa.array(np.repeat(asked.ids, sizes)), pa.array(np.repeat(np.array(keys, dtype=np.int64), sizes)), pa.array(np.repeat(asked.high, sizes)),
                    pa.array(np.concatenate([other for _, other in found]) if found else np.zeros(0, np.int64), pa.int64()),
                    pa.array(np.concatenate([scores for scores, _ in found]).astype(np.int64) if found else np.zeros(0, np.int64), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=["id", "key", "high", "other", "score"])

    return run


def _search(trees: DataFrame, questions: DataFrame, shared, blocks: int, same: bool, k: int) -> DataFrame:
    """The ``k`` best of every question: ``id, key, high, other, score, rank``."""
    sent = questions.mapInArrow(_routing(shared, same, k), ASKED)
    grouped = sent.groupBy("size", "cell", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("nth")).agg(F.collect_list(F.struct("id", "label", "vector", "keys", "lows", "highs")).alias("block"))
    found = trees.select("size", "cell", "tree").join(grouped, ["size", "cell"]).select("size", "tree", "block").mapInArrow(_searching(same, k), FOUND)
    best = Window.partitionBy("id", "key").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest_percent: int = 80, scale: int = 256,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """For each row where ``is_anchor`` holds, its nearest rows of the same
    label and, for each of those, the nearest rows of other labels that score
    from ``lowest_percent`` percent of the positive's score up to that score.

    A score is the inner product with the anchor, all numbers ``x`` taken as
    ``floor(scale * x)``; it is exact below 2**53. Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``, ranks from
    1 by score, ties to the smaller id; fewer rows where there are no more, and
    none for a positive whose score is below zero.

    Rows without an id or a label take no part, nor do vectors that are null,
    empty, or hold null or non-finite numbers. Vectors of different sizes are
    not compared. Of rows that repeat an id the first by size, label and vector
    counts. Other columns are left out.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asked"), F.col(vector_column).alias("vector")
    ).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    one = F.min(F.struct("size", "label", "vector")).alias("one")
    whole = rows.mapInArrow(_whole_numbers(scale), WHOLE).groupBy("id").agg(one, F.bool_or("asked").alias("asked")).select("id", "one.*", "asked").checkpoint(eager=True)
    cells = choose_cells(whole)
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if cells is None:
        return spark.createDataFrame([], columns)
    dealt = whole.mapInArrow(_dealing(spark.sparkContext.broadcast(cells)), "size int, id long, label long, vector binary, cell int, part int")
    trees = (
        dealt.groupBy("size", "cell", "part")
        .applyInArrow(_planting(spark.sparkContext.broadcast(cells)), "size int, cell int, low array<double>, high array<double>, tree binary")
        .checkpoint(eager=True)
    )
    # At most MOST_CELLS squared rows.
    ranges = trees.where(F.col("cell") < len(cells.splits)).select("cell", F.posexplode(F.arrays_zip("low", "high")).alias("split", "range"))
    cells.low, cells.high = np.full((2, len(cells.splits), len(cells.splits)), np.inf)
    for cell, split, low, high in ranges.groupBy("cell", "split").agg(F.min("range.low"), F.max("range.high")).collect():
        cells.low[split, cell], cells.high[split, cell] = low, high
    shared = spark.sparkContext.broadcast(cells)
    anchors = whole.where("asked").select("size", "id", "label", "vector")
    blocks = anchors.count() // QUERY_ROWS + 1
    everything = [F.array(F.lit(0).cast("long")).alias("keys"), F.array(F.lit(float("-inf"))).alias("lows"), F.array(F.lit(float("inf"))).alias("highs")]
    nearest = _search(trees, anchors.select("*", *everything), shared, blocks, True, positives)
    low = F.lit(lowest_percent) * F.col("score")
    windows = nearest.withColumn("low", (low + F.pmod(-low, F.lit(100))) / 100).groupBy("id").agg(F.collect_list(F.struct("other", "low", "score")).alias("own"))
    asked = anchors.join(windows, "id").select(
        "size", "id", "label", "vector", F.col("own.other").alias("keys"), F.col("own.low").cast("array<double>").alias("lows"), F.col("own.score").cast("array<double>").alias("highs")
    )
    return _search(trees, asked, shared, blocks, False, negatives).select(
        F.col("id").alias("anchor_id"), F.col("key").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        F.col("high").cast("long").alias("positive_score"), F.col("score").alias("negative_score"),
    )
