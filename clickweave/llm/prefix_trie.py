"""The trie of conversations that begin alike, by time-forward processing.

Conversations that share their first turns share those turns' nodes, so a
model can keep what it computed for them. Texts stay where they are: what
moves between tasks is a digest and a length for each turn, and a node is
named by a digest of the turns that lead to it.

Conversations are dealt into shards, one for each Spark partition. A shard
knows the paths of its conversations; each node's own figures go to the shard
of its smallest member. Spark sorts a shard's nodes from the deepest level up,
spilling to disk where needed, and every node sends its subtree's totals to
its parent through a priority queue that hands messages over in the same order
and writes those that don't fit in memory to a temporary file. Then the nodes
that several shards know, the root above all, add up what the shards found.
So neither a very common first turn nor a node with millions of children
gathers in one task.

One conversation's turns are sorted and numbered in one task, as a stream.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.session import checkpoint_root

# Messages that a shard's queue holds in memory, and how many it reads back from a file at once.
QUEUED_MESSAGES, MESSAGES_AT_ONCE = 400_000, 10_000
NODE = ["depth", "path_1", "path_2"]
TOTALS = "depth int, path_1 long, path_2 long, n_children long, n_leaves long, saved_units long"


class MessageQueue:
    """A priority queue of tuples that moves the later ones to a temporary
    file when it holds more than ``size``."""

    def __init__(self, size: int = QUEUED_MESSAGES):
        self.size = size
        self.near: list[tuple] = []
        self.runs: list[tuple[tuple, int]] = []  # each file's next message
        self.files: list[tuple[object, Iterator[tuple]]] = []

    def push(self, message: tuple) -> None:
        heapq.heappush(self.near, message)
        if len(self.near) > self.size:
            self.near.sort()
            self.spill(self.near[self.size // 4 :])
            del self.near[self.size // 4 :]

    def spill(self, messages: list[tuple]) -> None:
        file = tempfile.TemporaryFile()
        for start in range(0, len(messages), MESSAGES_AT_ONCE):
            pickle.dump(messages[start : start + MESSAGES_AT_ONCE], file)
        file.seek(0)

        def read() -> Iterator[tuple]:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    file.close()
                    return

        self.files.append((file, read()))
        self.advance(len(self.files) - 1)

    def advance(self, run: int) -> None:
        if (message := next(self.files[run][1], None)) is not None:
            heapq.heappush(self.runs, (message, run))

    def pop_for(self, node: tuple) -> Iterator[tuple]:
        """Takes the messages whose first three values are ``node``."""
        while self.near and self.near[0][:3] == node:
            yield heapq.heappop(self.near)
        while self.runs and self.runs[0][0][:3] == node:
            message, run = heapq.heappop(self.runs)
            self.advance(run)
            yield message


def pass_totals_up(batches: Iterator[pa.RecordBatch], queue: MessageQueue | None = None) -> Iterator[pa.RecordBatch]:
    """Subtree totals of one shard's nodes.

    Rows come from the deepest level up and within it in order of their path.
    Columns: level (the negative depth), path, parent's path, then the node's
    own figures if this is the shard that counts them, else zeros.
    """
    queue = queue or MessageQueue()
    found: list[tuple] = []
    node = parent = None
    own = leaves = saved = 0

    def finish() -> None:
        nonlocal leaves, saved
        children = 0
        for *_, child, below, spared in queue.pop_for(node):
            children, leaves, saved = children + child, leaves + below, saved + spared
        if own or leaves or saved or children:
            found.append((-node[0], node[1], node[2], children, leaves, saved))
            if node[0]:
                queue.push((*parent, own, leaves, saved))

    def batch() -> pa.RecordBatch:
        kinds = [pa.int32()] + [pa.int64()] * 5
        names = [*NODE, "n_children", "n_leaves", "saved_units"]
        columns = list(zip(*found)) or [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    for rows in batches:
        for level, path_1, path_2, up_1, up_2, counted, leaf, units in zip(*(column.to_pylist() for column in rows.columns)):
            if node != (level, path_1, path_2):
                if node is not None:
                    finish()
                node, parent = (level, path_1, path_2), (level + 1, up_1, up_2)
                own = leaves = saved = 0
            own, leaves, saved = own + counted, leaves + leaf, saved + units
        yield batch()
        found.clear()
    if node is not None:
        finish()
        yield batch()


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sorted rows of node and id, the SHA-256 of each node's ids, comma
    between them. A node's ids pass by one at a time, however many they are."""
    node, digest = None, hashlib.sha256()
    for rows in batches:
        done = []
        for depth, path_1, path_2, member in zip(*(column.to_pylist() for column in rows.columns)):
            if node == (depth, path_1, path_2):
                digest.update(b",%d" % member)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (depth, path_1, path_2), hashlib.sha256(b"%d" % member)
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 4, kinds)], names=[*NODE, "ends_sha256"])


def digest_turns(
    conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """Each turn as ``conv_id, turn, turn_1, turn_2, n_bytes``: a 128-bit digest
    of role and text, and the text's length in UTF-8. Null counts as empty.
    Turns without a conversation are left out, as are other columns."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_column, text_column))
    return conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conv_id"),
        F.col(turn_column).cast("long").alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("turn_1"),
        F.xxhash64(F.lit(2), role, text).alias("turn_2"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )


def _halves(value: Column) -> list[Column]:
    return [F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF))]


def _joined(high: Column, low: Column) -> Column:
    return F.shiftleft(high, 32).bitwiseXOR(low)


def trie_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every conversation's way through the trie: a row for the root and for
    each turn, with the node's path, its parent's and whether it ends there.

    A path is the sum of one hash for each (place, turn); sums of 32-bit
    halves can't overflow."""
    members = turns.select("conv_id") if ids is None else turns.select("conv_id").union(ids.where("conv_id IS NOT NULL").select("conv_id"))
    none = F.lit(None).cast("long")
    starts = members.distinct().select("conv_id", F.lit(0).alias("kind"), none.alias("turn"), none.alias("turn_1"), none.alias("turn_2"), F.lit(0).cast("long").alias("n_bytes"))
    rows = starts.unionByName(turns.select("conv_id", F.lit(1).alias("kind"), "turn", "turn_1", "turn_2", "n_bytes"))
    order = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), "turn_1", "turn_2")
    placed = rows.select("*", (F.row_number().over(order) - 1).alias("depth"), F.lead("kind").over(order).isNull().alias("ends"))
    step = [F.when(F.col("kind") == 1, F.xxhash64(F.lit(seed), "depth", "turn_1", "turn_2")).otherwise(F.lit(0).cast("long")) for seed in (1, 2)]
    parts = placed.select("*", *[half.alias(f"step_{at}") for at, half in enumerate(_halves(step[0]) + _halves(step[1]))])
    summed = parts.select("*", *[F.sum(f"step_{at}").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"sum_{at}") for at in range(4)])
    here = [F.col(f"sum_{at}") for at in range(4)]
    above = [F.col(f"sum_{at}") - F.col(f"step_{at}") for at in range(4)]
    return summed.select(
        "conv_id", "depth", _joined(*here[:2]).alias("path_1"), _joined(*here[2:]).alias("path_2"),
        _joined(*above[:2]).alias("up_1"), _joined(*above[2:]).alias("up_2"), "n_bytes", "ends",
    )


def build_prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``,
    which has the columns of ``digest_turns``; the root is the empty one.

    Returns ``conv_id`` (the smallest member: a conversation that begins so),
    ``depth`` in turns, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes of the subtree that nothing follows),
    ``saved_tokens`` (over the subtree, what need not be computed again: each
    node's last turn's ``n_bytes`` for every member but one) and ``ends_sha256``
    (of the ids, ascending with commas between, of the members that end here).

    Turns come in order of ``turn``, null first, and those of equal number in
    order of their digests; a repeated turn counts each time. ``ids`` may name
    conversations without turns in a column ``conv_id``: they end at the root.
    Without any conversation there is no node.
    """
    checkpoint_root(turns.sparkSession)
    paths = trie_paths(turns, ids).checkpoint(eager=True)
    nodes = (
        paths.groupBy(*NODE)
        .agg(
            F.min("conv_id").alias("conv_id"), F.max("up_1").alias("up_1"), F.max("up_2").alias("up_2"),
            F.count(F.lit(1)).alias("n_convs"), F.max("n_bytes").alias("n_bytes"), F.bool_and("ends").alias("leaf"),
        )
        .checkpoint(eager=True)
    )
    place = [(-F.col("depth")).alias("level"), "path_1", "path_2", "up_1", "up_2"]
    nothing = F.lit(0).cast("long")
    known = paths.select("conv_id", *place, nothing.alias("counted"), nothing.alias("leaf"), nothing.alias("units"))
    counted = nodes.select("conv_id", *place, F.lit(1).cast("long"), F.col("leaf").cast("long"), (F.col("n_convs") - 1) * F.col("n_bytes"))
    totals = (
        known.union(counted)
        .repartition("conv_id")
        .sortWithinPartitions("level", "path_1", "path_2")
        .drop("conv_id")
        .mapInArrow(pass_totals_up, TOTALS)
    )
    ends = (
        paths.where("ends").select(*NODE, "conv_id").repartition("path_1", "path_2").sortWithinPartitions("path_1", "path_2", "depth", "conv_id")
        .mapInArrow(_digest_members, "depth int, path_1 long, path_2 long, ends_sha256 string")
    )
    figures = (
        nodes.drop("n_bytes", "leaf").unionByName(totals, allowMissingColumns=True).unionByName(ends, allowMissingColumns=True)
        .groupBy(*NODE)
        .agg(
            *[F.max(name).alias(name) for name in ("conv_id", "up_1", "up_2", "n_convs", "ends_sha256")],
            *[F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_units")],
        )
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("path_1").alias("up_1"), F.col("path_2").alias("up_2"), F.col("conv_id").alias("parent_conv_id"))
    return figures.join(parents, ["depth", "up_1", "up_2"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_units").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
