"""Streams that hand over each result once, when nothing can change it.

Rows count if they arrive within an hour of their own time. The stream's clock
is the arrival time of whatever has reached the log, so a visit or an order is
settled once the clock is far enough past it; rows that don't count move the
clock too. Spark keeps what is unsettled as state, sets a timer for it, and
forgets it when it is handed over. Results are appended to a Parquet table,
each exactly once, whatever the batches and restarts.

Sessions and users are dealt into buckets, and a bucket is one key of the
state: a call of Python then settles thousands of visits with a few pandas
steps, where a key for each session would cost a call for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickweave import schema
from clickweave.functions.times import epoch_micros
from clickweave.operators.sessions import action_ts
from clickweave.streaming.runner import run_available

COUNTED_SECONDS = 3600  # from an action's time to its arrival
IDLE_SECONDS = 1800  # between two actions of one visit
PAID_WITHIN_SECONDS = 3600  # from an order to its payment
# Keys of the state. The unsettled rows of one, about two hours of the log by this many, must fit in a task's memory;
# a checkpoint stays with the number that it began with.
BUCKETS = 256

VISITS = "session_id string, start_time timestamp_ntz, end_time timestamp_ntz, actions bigint, orders bigint, payments bigint"
OUTCOMES = "user_id bigint, product_id bigint, order_time timestamp_ntz, paid_time timestamp_ntz"


def counted_rows(stream: DataFrame, usable: Column, settled_after: int, *columns: Column) -> DataFrame:
    """Usable rows that arrived in time, with their time in ``second`` and a
    watermark that trails the latest arrival by ``settled_after`` seconds.

    Arrivals are rounded up to milliseconds, the watermark's unit. All checks
    are one condition on the clock: Spark would move any other below the
    watermark, and rows that fail it would no longer advance the clock.
    """
    second = F.when(usable, (epoch_micros(action_ts(stream)) / 1_000_000).cast("bigint"))
    clock = F.timestamp_millis(F.ceil(F.unix_micros("arrival_ts") / 1000))
    timed = stream.select(clock.alias("clock"), second.alias("second"), *columns).withWatermark("clock", f"{settled_after} seconds")
    return timed.where(F.unix_millis("clock") <= (F.coalesce("second", F.lit(-COUNTED_SECONDS)) + COUNTED_SECONDS) * 1000)


def _wake_at(state: GroupState, second: int) -> None:
    state.setTimeoutTimestamp(max(int(second) * 1000, state.getCurrentWatermarkMs()))


def _moments(seconds: pd.Series) -> pd.Series:
    return pd.to_datetime(seconds, unit="s")


def _gathered(columns: list[str], batches: Iterator[pd.DataFrame], state: GroupState) -> pd.DataFrame:
    """The bucket's rows, those kept as state first, each once."""
    kept = [pd.DataFrame(dict(zip(columns, state.get)))] if state.exists else []
    frames = [frame for frame in [*kept, *(rows[columns] for rows in batches)] if len(frame)]
    return pd.concat(frames, ignore_index=True).drop_duplicates(ignore_index=True) if frames else pd.DataFrame(columns=columns)


def _keep(rows: pd.DataFrame, wake_at: pd.Series, state: GroupState) -> None:
    if len(rows):
        state.update(tuple(rows[column].tolist() for column in rows.columns))
        _wake_at(state, wake_at.min())
    elif state.exists:
        state.remove()


def close_visits(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The visits of a bucket of sessions that are over; the actions of open
    ones stay as state."""
    columns = ["session_id", "digest", "second", "action"]
    rows = _gathered(columns, batches, state)
    if not len(rows):
        return
    rows = rows.sort_values(["session_id", "second"], ignore_index=True)
    begins = (rows["session_id"] != rows["session_id"].shift()) | (rows["second"].diff() > IDLE_SECONDS)
    marked = rows.assign(visit=begins.cumsum(), ordered=rows["action"] == "order", paid=rows["action"] == "pay")
    visits = marked.groupby("visit").agg(
        session_id=("session_id", "first"), start_time=("second", "min"), end_time=("second", "max"),
        actions=("second", "size"), orders=("ordered", "sum"), payments=("paid", "sum"),
    )
    last = marked["visit"].map(visits["end_time"])
    is_open = last * 1000 >= state.getCurrentWatermarkMs()
    _keep(rows[is_open], last[is_open], state)
    over = visits[visits["end_time"] * 1000 < state.getCurrentWatermarkMs()]
    if len(over):
        yield over.assign(start_time=_moments(over["start_time"]), end_time=_moments(over["end_time"])).reset_index(drop=True)


def settle_orders(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The final outcomes of the orders of a bucket of users. Later orders, and
    payments that may still settle one, stay as state."""
    columns = ["user_id", "product_id", "second", "action"]
    rows = _gathered(columns, batches, state)
    if not len(rows):
        return
    is_open = rows["second"] * 1000 >= state.getCurrentWatermarkMs()
    rows = rows.sort_values("second")
    final = rows[(rows["action"] == "order") & ~is_open]
    _keep(rows[is_open], rows["second"][is_open], state)
    if len(final):
        payments = rows[rows["action"] == "pay"][columns[:3]].assign(paid_time=lambda own: _moments(own["second"]))
        found = pd.merge_asof(final[columns[:3]], payments, on="second", by=columns[:2], direction="forward", tolerance=PAID_WITHIN_SECONDS)
        yield pd.DataFrame({"user_id": found["user_id"], "product_id": found["product_id"], "order_time": _moments(found["second"]), "paid_time": found["paid_time"]})


def _bucket(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets)).alias("bucket")


def start_closed_visits(stream: DataFrame, table: str, checkpoint: str, buckets: int = BUCKETS) -> None:
    """Append each visit to ``table`` once its session has been idle for
    IDLE_SECONDS and no row that counts can still belong to it."""
    columns = [_bucket("session_id", buckets), F.col("session_id"), F.xxhash64(F.to_json(F.struct(*schema.ACTION_IDENTITY))).alias("digest"), F.col("action")]
    rows = counted_rows(stream, F.col("session_id").isNotNull(), IDLE_SECONDS + COUNTED_SECONDS, *columns)
    state = "sessions array<string>, digests array<bigint>, seconds array<bigint>, kinds array<string>"
    visits = rows.groupBy("bucket").applyInPandasWithState(close_visits, VISITS, state, "append", GroupStateTimeout.EventTimeTimeout)
    run_available(visits.writeStream.outputMode("append").format("parquet").option("path", table), checkpoint)


def start_order_outcomes(stream: DataFrame, table: str, checkpoint: str, buckets: int = BUCKETS) -> None:
    """Append each order to ``table`` once it is final whether the user paid
    for the product within PAID_WITHIN_SECONDS, with the earliest payment."""
    product = F.when(F.col("action") == "order", F.col("order_product_id")).when(F.col("action") == "pay", F.col("pay_product_id"))
    usable = F.col("user_id").isNotNull() & product.isNotNull()
    rows = counted_rows(stream, usable, PAID_WITHIN_SECONDS + COUNTED_SECONDS, _bucket("user_id", buckets), F.col("user_id"), product.alias("product_id"), F.col("action"))
    state = "users array<bigint>, products array<bigint>, seconds array<bigint>, kinds array<string>"
    outcomes = rows.groupBy("bucket").applyInPandasWithState(settle_orders, OUTCOMES, state, "append", GroupStateTimeout.EventTimeTimeout)
    run_available(outcomes.writeStream.outputMode("append").format("parquet").option("path", table), checkpoint)
