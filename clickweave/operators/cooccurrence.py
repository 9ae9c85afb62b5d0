"""Category co-occurrence within sessions, as a sparse matrix product.

For the session-by-category incidence matrix X (1 where a session clicked a
category), the sessions clicking both a and b are the entry (a, b) of X'X.
Each partition holds whole sessions (the log is shuffled by ``session_id``),
cuts them into blocks of at most ``BLOCK_ROWS`` incidence entries, and
multiplies each block densely with numpy over the categories present in that
block. Only the non-zero upper-triangle counts leave a block, and Spark sums
the block results per pair, partially before its shuffle. Nothing enumerates
the pairs of a session, so a session's cost is a matrix product, and what
crosses the network is bounded by the number of category pairs, not by the
number of sessions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.actions import is_action

# Largest number of (session, category) entries multiplied as one dense block.
BLOCK_ROWS = 4096

PAIR_SCHEMA = "category_a bigint, category_b bigint, sessions bigint"


def _block_pairs(sessions: np.ndarray, cats: np.ndarray) -> pd.DataFrame:
    s_codes, _ = pd.factorize(sessions)
    c_codes, c_values = pd.factorize(cats, sort=True)
    x = np.zeros((int(s_codes.max()) + 1, len(c_values)), dtype=np.float32)
    x[s_codes, c_codes] = 1.0
    co = x.T @ x
    a, b = np.nonzero(np.triu(co, k=1))
    return pd.DataFrame(
        {
            "category_a": np.asarray(c_values)[a].astype("int64"),
            "category_b": np.asarray(c_values)[b].astype("int64"),
            "sessions": co[a, b].astype("int64"),
        }
    )


def _partition_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows arrive sorted by session; a session cut by a batch boundary is
    carried into the next batch before its block is multiplied."""
    carry = None
    for batch in batches:
        frame = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
        if frame.empty:
            carry = None
            continue
        last = frame["session_id"].iloc[-1]
        tail = (frame["session_id"] == last).to_numpy()
        complete, carry = frame[~tail], frame[tail]
        yield from _blocks(complete)
    if carry is not None and not carry.empty:
        yield from _blocks(carry)


def _blocks(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    if frame.empty:
        return
    sessions = frame["session_id"].to_numpy()
    cats = frame["category_id"].to_numpy()
    # Block boundaries fall on session starts, every BLOCK_ROWS rows or so.
    starts = np.flatnonzero(np.r_[True, sessions[1:] != sessions[:-1]])
    begin = 0
    while begin < len(sessions):
        limit = begin + BLOCK_ROWS
        later = starts[starts >= limit]
        end = int(later[0]) if len(later) else len(sessions)
        if end <= begin:
            end = len(sessions)
        out = _block_pairs(sessions[begin:end], cats[begin:end])
        if not out.empty:
            yield out
        begin = end


def category_co_click_pairs(actions: DataFrame) -> DataFrame:
    """Per unordered pair of different categories (``category_a`` below
    ``category_b``), the sessions that clicked both."""
    clicked = (
        actions.where(is_action("click") & F.col("session_id").isNotNull() & F.col("click_category_id").isNotNull())
        .select("session_id", F.col("click_category_id").alias("category_id"))
        .distinct()
        .repartition("session_id")
        .sortWithinPartitions("session_id")
    )
    blocks = clicked.mapInPandas(_partition_pairs, PAIR_SCHEMA)
    return blocks.groupBy("category_a", "category_b").agg(F.sum("sessions").cast("bigint").alias("sessions"))
