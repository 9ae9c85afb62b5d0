"""Packing of token sequences into training examples of several lengths.

Long documents are cut into pieces of the greatest length; all pieces then go,
longest first, into the fullest open bin that still has room. If none has, a
bin is opened in the length that costs least per token, judged by how well the
pieces still to come would fill each permitted length. In the end each bin
shrinks to the least length that holds what it got.

Only ids and lengths travel. Pieces are dealt by hash into parts of bounded
size, each packed on its own; the room lost by that is less than one bin a part.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickweave.llm.batches import text_slices
from clickweave.llm.byte_bpe import SPLIT_PATTERN

CAPACITIES = (512, 1024, 2048, 4096)
PIECES_PER_PART = 20_000
BINS = "bin_id long, capacity int, n_tokens int, doc_ids array<long>, starts array<long>, lengths array<int>"


def _highest(mask: int, at_most: int) -> int:
    """The highest bit set in ``mask`` up to ``at_most``; -1 if none."""
    return (mask & ((2 << at_most) - 1)).bit_length() - 1


def cheapest_capacity(length: int, left: list[int], lengths: int, capacities: tuple[int, ...], bin_cost: int) -> int:
    """The capacity with the least cost per token for a bin that starts with
    ``length``, filled greedily from the lengths still ``left``."""
    best = (math.inf, 0)
    for capacity in capacities:
        if capacity < length:
            continue
        room, taken, mask = capacity - length, {}, lengths
        while room > 0 and (next_length := _highest(mask, room)) > 0:
            some = min(room // next_length, left[next_length] - taken.get(next_length, 0))
            taken[next_length] = some
            room -= some * next_length
            mask &= ~(1 << next_length)
        best = min(best, ((capacity + bin_cost) / max(capacity - room, 1), -capacity))
    return -best[1]


def pack_pieces(lengths: np.ndarray, capacities: tuple[int, ...], bin_cost: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece, pieces given longest first, and the bins' capacities."""
    capacities = tuple(sorted(capacities))
    left = np.bincount(lengths, minlength=capacities[-1] + 1).tolist()
    waiting = sum(1 << length for length, some in enumerate(left) if some)
    open_bins: list[list[int]] = [[] for _ in range(capacities[-1] + 1)]
    rooms = 0
    bins, used = [], []
    for length in lengths.tolist():
        left[length] -= 1
        if not left[length]:
            waiting &= ~(1 << length)
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = cheapest_capacity(length, left, waiting, capacities, bin_cost), len(used)
            used.append(0)
        bins.append(chosen)
        used[chosen] += length
        open_bins[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return np.array(bins, dtype=np.int64), np.array(capacities)[np.searchsorted(capacities, used)]


def _packing(capacities: tuple[int, ...], bin_cost: int) -> Callable:
    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        bins, sizes = pack_pieces(part["length"].to_numpy(), capacities, bin_cost)
        grouped = part.assign(bin=bins).groupby("bin")
        return pd.DataFrame(
            {
                "bin_id": (int(part["part"].iloc[0]) << 32) + np.arange(len(sizes)),
                "capacity": sizes,
                "n_tokens": grouped["length"].sum().to_numpy(),
                "doc_ids": grouped["doc_id"].agg(list).to_numpy(),
                "starts": grouped["start"].agg(list).to_numpy(),
                "lengths": grouped["length"].agg(list).to_numpy(),
            }
        )

    return pack


def pack_documents(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES, bin_cost: int = 16) -> DataFrame:
    """Bins for rows of ``doc_id, n_tokens``.

    Returns ``bin_id``, its ``capacity`` and ``n_tokens``, and for each piece
    in it the document, the piece's first token and its length. A bin costs its
    capacity and ``bin_cost`` tokens. Every token of every row is in one bin.
    Rows that repeat are packed each time. A row with no tokens, or a null
    count, is an empty piece in some bin. A null id packs as a null id.
    """
    greatest = max(capacities)
    pieces = lengths.select(
        "doc_id",
        F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.coalesce("n_tokens", F.lit(0)) - 1, F.lit(0)).cast("long"), F.lit(greatest).cast("long"))).alias("start"),
        F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
    ).select("doc_id", "start", F.least(F.col("n_tokens") - F.col("start"), F.lit(greatest)).cast("int").alias("length")).checkpoint(eager=True)
    parts = pieces.count() // PIECES_PER_PART + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    return dealt.groupBy("part").applyInPandas(_packing(tuple(capacities), bin_cost), BINS)


def _measuring(shared, schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("lengths", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for batch, texts in text_slices(batches, 1):
            counts = pa.array([len(encoding.encode_ordinary(text)) if text else 0 for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], schema=schema)

    return run


def token_lengths(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_tokens`` of every row, in tokens of a rank file."""
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_column)
    schema = StructType([StructField("doc_id", LongType()), StructField("n_tokens", LongType())])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return rows.mapInArrow(_measuring(shared, to_arrow_schema(schema)), schema)
