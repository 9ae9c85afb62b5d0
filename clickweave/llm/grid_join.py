"""Near-duplicate vectors: an epsilon grid order join.

Vectors of length 1 with a cosine of ``t`` or more lie within
``epsilon = sqrt(2 - 2 t)`` of each other. Equal vectors of a label are merged
into one with a count. The different ones are sorted by label and by the cells
of a grid with that spacing on their leading principal directions, then cut
into blocks. Two blocks of a label meet only if their ranges on these
directions come within ``epsilon``. In a task, both sequences are halved again
and again, and any two intervals that are provably too far apart are skipped;
what remains is compared exactly. Tasks return links per vector, never the
pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.jaccard_join import smallest_linked
from clickweave.llm.vectors import matrix_of, valid_rows, valid_rows_by_size
from clickweave.operators.graphs import connected_components
from clickweave.session import checkpoint_root

DIRECTIONS = 4
SAMPLE_ROWS = 4000
BLOCK_ROWS = 2048
COMPARED_ROWS = 256


@dataclass
class Directions:
    """Orthonormal directions to sort vectors along: fitted ones for the most
    common size, the leading coordinates for other sizes."""

    size: int
    fitted: np.ndarray

    def of(self, size: int) -> np.ndarray:
        return self.fitted if size == self.size else np.eye(size, DIRECTIONS)


def principal_directions(vectors: DataFrame) -> Directions:
    """The directions in which vectors spread most, from a bounded sample. They
    only steer the order of comparison."""
    sized = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    row = sized.orderBy(F.desc("count"), "size").select("size").first()
    size = row[0] if row else 1
    sample = vectors.where(F.size("vector") == size).orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE_ROWS).toArrow()
    matrix = np.concatenate([valid_rows(batch, 0, size)[1] for batch in sample.to_batches()] + [np.eye(size)[:DIRECTIONS]])
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    found = np.linalg.svd(matrix - matrix.mean(axis=0), full_matrices=False)[2][:DIRECTIONS].T
    return Directions(size, np.pad(found, ((0, 0), (0, DIRECTIONS - found.shape[1]))))


def _placing(directions: Directions) -> Callable:
    """Vectors brought to length 1, with their places along the directions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("vector")
            for size, rows, matrix in valid_rows_by_size(batch, at):
                matrix = matrix / np.maximum(np.abs(matrix).max(axis=1, keepdims=True), 5e-324)  # squares neither overflow nor vanish
                lengths = np.linalg.norm(matrix, axis=1)
                rows, matrix = rows[lengths > 0], matrix[lengths > 0] / lengths[lengths > 0, None]
                places = pa.array(list(matrix @ directions.of(size)), pa.list_(pa.float64()))
                columns = batch.take(pa.array(rows)).columns[:at]
                vectors = pa.array([row.tobytes() for row in matrix], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(rows), size, np.int32)), places, vectors], names=[*batch.schema.names[:at], "size", "place", "vector"])

    return run


BLOCK = pa.schema(
    [("label", pa.int64()), ("size", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]
    + [(name, pa.binary()) for name in ("numbers", "copies", "vectors")]
)


def _cutting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted vectors as blocks of one label and size each."""
    rest: pa.Table | None = None

    def block(rows: pa.Table) -> pa.RecordBatch:
        places = np.array(rows.column("place").to_pylist())
        return pa.RecordBatch.from_pydict(
            {
                "label": [rows.column("label")[0].as_py()], "size": [rows.column("size")[0].as_py()],
                "low": [places.min(axis=0)], "high": [places.max(axis=0)],
                "numbers": [rows.column("number").to_numpy().tobytes()], "copies": [rows.column("copies").to_numpy().tobytes()],
                "vectors": [b"".join(rows.column("vector").to_pylist())],
            },
            schema=BLOCK,
        )

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        labels, sizes = table.column("label").to_numpy(), table.column("size").to_numpy()
        starts = np.flatnonzero(np.append(True, (labels[1:] != labels[:-1]) | (sizes[1:] != sizes[:-1]))) if len(labels) else np.zeros(0, int)
        cuts = [at for start, end in zip(starts, np.append(starts[1:], len(labels))) for at in range(start, end, BLOCK_ROWS)]
        for start, end in zip(cuts, cuts[1:]):
            yield block(table.slice(start, end - start))
        rest = table.slice(cuts[-1]) if cuts else None
    if rest is not None and rest.num_rows:
        yield block(rest)


def near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs ``block <= other`` of blocks of a label and size whose ranges come
    within ``epsilon``. They meet by the grid cells that they cover on the first
    two directions, at the first cell that both cover."""
    reach = epsilon + 1e-9

    def by_cell(margin: float) -> DataFrame:
        """Each block once for every cell that it covers with that margin."""
        first = [F.floor((F.col("low")[k] - margin) / reach) for k in (0, 1)]
        last = [F.floor((F.col("high")[k] + margin) / reach) for k in (0, 1)]
        spread = blocks.select("label", "size", "block", "low", "high", first[0].alias("x0"), first[1].alias("y0"), last[1].alias("y1"), F.explode(F.sequence(first[0], last[0])).alias("x"))
        return spread.withColumn("y", F.explode(F.sequence("y0", "y1"))).drop("y1")

    ours = by_cell(0.0)
    theirs = by_cell(reach).withColumnsRenamed({"block": "other", "low": "other_low", "high": "other_high", "x0": "other_x0", "y0": "other_y0"})
    gaps = [F.greatest(F.lit(0.0), F.col("low")[k] - F.col("other_high")[k], F.col("other_low")[k] - F.col("high")[k]) for k in range(DIRECTIONS)]
    return (
        ours.join(theirs, ["label", "size", "x", "y"])
        .where((F.col("block") <= F.col("other")) & (F.col("x") == F.greatest("x0", "other_x0")) & (F.col("y") == F.greatest("y0", "other_y0")))
        .where(sum(gap * gap for gap in gaps) <= reach * reach)
        .select("block", "other")
    )


def close_pairs(left: np.ndarray, right: np.ndarray, directions: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs of unit vectors with a cosine of ``threshold`` or
    more; each pair once if both sides are the same."""
    reach = 2 - 2 * threshold + 1e-9
    places = left @ directions, right @ directions
    found = [(np.zeros(0, int), np.zeros(0, int))]
    waiting = [(0, len(left), 0, len(right))]
    while waiting:
        a, b, c, d = waiting.pop()
        if same and c + 1 >= b and d <= a + 1 or same and d <= a:
            continue
        ours, theirs = places[0][a:b], places[1][c:d]
        apart = np.maximum(0, np.maximum(ours.min(axis=0) - theirs.max(axis=0), theirs.min(axis=0) - ours.max(axis=0)))
        if (apart**2).sum() > reach:
            continue
        if max(b - a, d - c) > COMPARED_ROWS:
            middle, centre = (a + b) // 2, (c + d) // 2
            ours = [(a, middle), (middle, b)] if b - a > COMPARED_ROWS else [(a, b)]
            theirs = [(c, centre), (centre, d)] if d - c > COMPARED_ROWS else [(c, d)]
            waiting += [(*own, *other) for own in ours for other in theirs]
            continue
        first, second = np.nonzero(left[a:b] @ right[c:d].T >= threshold)
        first, second = first + a, second + c
        if same:
            first, second = first[first < second], second[first < second]
        found.append((first, second))
    return np.concatenate([one for one, _ in found]), np.concatenate([two for _, two in found])


def _joining(directions: Directions, threshold: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                same, size = row["block"] == row["other"], row["size"]
                left = matrix_of(row["vectors"], size)
                right = left if same else matrix_of(row["other_vectors"], size)
                numbers, copies = (np.frombuffer(row[name], dtype=np.int64) for name in ("numbers", "copies"))
                first, second = close_pairs(left, right, directions.of(size), threshold, same)
                if not same:
                    numbers = np.concatenate([numbers, np.frombuffer(row["other_numbers"], dtype=np.int64)])
                    copies = np.concatenate([copies, np.frombuffer(row["other_copies"], dtype=np.int64)])
                    second = second + len(left)
                links = np.zeros(len(numbers), dtype=np.int64)
                np.add.at(links, first, copies[second])
                np.add.at(links, second, copies[first])
                has = links > 0
                root = numbers[smallest_linked(len(numbers), first, second)]
                yield pa.RecordBatch.from_arrays([pa.array(numbers[has]), pa.array(links[has]), pa.array(root[has])], names=["number", "links", "root"])

    return run


def join_close_vectors(
    vectors: DataFrame, threshold: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """Vectors of equal label and size linked by a cosine of ``threshold`` or
    more.

    Returns the id column, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links, its own included) and
    ``kept`` (whether that is its own id) for every row. Vectors that are null,
    zero, or that hold null or non-finite numbers link with nothing, nor do
    rows without a label or an id. Ids and labels are whole numbers; rows that
    repeat an id are vectors of their own. Other columns are left out.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    epsilon = max(float(np.sqrt(max(0.0, 2 - 2 * threshold))), 1e-6)
    plain = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector")
    )
    usable = F.expr("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    # Two hashes of 64 bits stand for a label and a vector.
    content = ["label", F.size("vector"), "vector"]
    keys = [F.when(usable, F.xxhash64(*content)).alias("key1"), F.when(usable, F.xxhash64(F.lit(1), *content)).alias("key2")]
    directions = principal_directions(plain.where(usable))
    different = (
        plain.where(usable)
        .groupBy(*keys)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .mapInArrow(_placing(directions), "key1 long, key2 long, first_id long, copies long, label long, size int, place array<double>, vector binary")
        .withColumn("number", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    order = ["label", "size", *[F.floor(F.col("place")[k] / epsilon) for k in range(DIRECTIONS)], "number"]
    blocks = (
        different.select("number", "copies", "label", "size", "place", "vector")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_cutting, "label long, size int, low array<double>, high array<double>, numbers binary, copies binary, vectors binary")
        .withColumn("block", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    contents = blocks.select("block", "size", "numbers", "copies", "vectors")
    others = blocks.select(F.col("block").alias("other"), *[F.col(name).alias(f"other_{name}") for name in ("numbers", "copies", "vectors")])
    links = (
        near_blocks(blocks, epsilon)
        .join(contents, "block")
        .join(others, "other")
        .mapInArrow(_joining(directions, threshold), "number long, links long, root long")
        .checkpoint(eager=True)
    )
    counts = links.groupBy("number").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("number").alias("a"), F.col("root").alias("b"))).withColumnRenamed("vertex", "number")
    members = different.select("number", "key1", "key2", "first_id", "copies").join(groups, "number", "left").join(counts, "number", "left")
    # The hint keeps the grouping out of the join's stage, so that Spark can split a very large component there.
    smallest = members.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("smallest")).hint("rebalance")
    found = members.join(smallest, "component", "left").select(
        "key1", "key2", F.coalesce("smallest", "first_id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component_id", "id")
    return (
        plain.select("id", *keys)
        .join(found, ["key1", "key2"], "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            (component == F.col("id")).alias("kept"),
        )
    )
