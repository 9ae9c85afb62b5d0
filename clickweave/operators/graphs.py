"""Iterative graph computations as DataFrame loops: PageRank over the page
navigation graph and connected components of users linked by shared sessions.

Each round is a join and an aggregation; the edge list is shuffled once by its
source key and kept partitioned across rounds. Lineage is cut with reliable
checkpoints in the cluster's shared checkpoint folder every few rounds, so a
lost executor recomputes at most those rounds and the plan stays small. The
driver sees one number per round (the change), never the graph.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.session import checkpoint_root

CHECKPOINT_EVERY = 5


def page_rank(
    transitions: DataFrame,
    damping: float = 0.85,
    relative_error: float = 1e-4,
) -> DataFrame:
    """PageRank of the graph given by ``from_page, to_page, transitions``.

    Self-loops are dropped; each edge is weighted by its share of its source's
    out-weight. Dangling pages spread their rank evenly. No rank is below
    ``(1 - damping) / pages``, and after a summed change of ``c`` the summed
    error is at most ``c * damping / (1 - damping)``; rounds go on until that
    is within ``relative_error`` of the smallest rank. Each round shrinks the
    change by ``damping`` at least, which bounds their number.
    """
    spark = transitions.sparkSession
    checkpoint_root(spark)
    edges = transitions.where(F.col("from_page") != F.col("to_page")).select(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst"), F.col("transitions").cast("double").alias("w")
    )
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
        .repartition("src")
        .checkpoint(eager=True)
    )
    nodes = (
        edges.select(F.col("src").alias("page_id"))
        .union(edges.select(F.col("dst").alias("page_id")))
        .distinct()
        .join(out_weight.select(F.col("src").alias("page_id"), F.lit(False).alias("dangling")), "page_id", "left")
        .select("page_id", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "page_id bigint, rank double")
    ranks = kept = nodes.select("page_id", "dangling", F.lit(1.0 / n).alias("rank")).persist(StorageLevel.MEMORY_AND_DISK)
    base = (1.0 - damping) / n
    tolerance = relative_error * base * (1.0 - damping) / damping / 4
    for round_no in range(1, math.ceil(math.log(tolerance / 2) / math.log(damping)) + 1):
        dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        contrib = (
            links.join(ranks.select(F.col("page_id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("page_id"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("incoming"))
        )
        new = ranks.select("page_id", "dangling", F.col("rank").alias("old")).join(contrib, "page_id", "left").select(
            "page_id",
            "dangling",
            "old",
            (F.lit(base) + F.lit(damping) * (F.coalesce("incoming", F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank"),
        )
        new = new.checkpoint(eager=True) if round_no % CHECKPOINT_EVERY == 0 else new.persist(StorageLevel.MEMORY_AND_DISK)
        change = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        kept.unpersist()
        kept, ranks = new, new.drop("old")
        if change < tolerance:
            break
    result = ranks.select("page_id", "rank").checkpoint(eager=True)
    kept.unpersist()
    return result


def _smallest_lower(edges: DataFrame) -> DataFrame:
    """Each vertex with the smallest of its ``lower`` ones, ready to be joined
    with ``edges``. The hint keeps the grouping out of the join's own stage:
    only then can Spark split a vertex with very many neighbours there."""
    return edges.groupBy("vertex").agg(F.min("lower").alias("smallest")).hint("rebalance")


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Point each vertex's larger neighbours at the smallest vertex it knows."""
    both = edges.union(edges.select(F.col("lower").alias("vertex"), F.col("vertex").alias("lower")))
    return (
        both.join(_smallest_lower(both), "vertex")
        .where(F.col("lower") > F.col("vertex"))
        .select(F.col("lower").alias("vertex"), F.least("vertex", "smallest").alias("lower"))
        .distinct()
    )


def _to_smallest_lower(edges: DataFrame) -> DataFrame:
    """Point each vertex and its lower neighbours at the smallest of these."""
    smallest = _smallest_lower(edges)
    others = edges.join(smallest, "vertex").where(F.col("lower") > F.col("smallest"))
    return others.select(F.col("lower").alias("vertex"), F.col("smallest").alias("lower")).union(smallest).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as ``a, b`` vertex pairs.

    Returns ``vertex, component`` with the component's smallest vertex id, for
    every vertex that is linked with another. Rows with a null end are ignored.
    Two steps alternate until nothing changes: each vertex hands the smallest
    vertex it knows first to its larger neighbours, then to its lower ones.
    Paths shorten as in pointer jumping, so a long chain takes few rounds, and
    the loop ends only with finished components.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("vertex"), F.least("a", "b").alias("lower"))
        .distinct()
        .checkpoint(eager=True)
    )
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("vertex", "lower")), F.sum(F.xxhash64("vertex", "lower").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            break
        state = found
        edges = _to_smallest_lower(_to_smallest_neighbour(edges)).checkpoint(eager=True)
    roots = edges.select(F.col("lower").alias("vertex"), F.col("lower").alias("component")).distinct()
    return edges.select("vertex", F.col("lower").alias("component")).union(roots)
