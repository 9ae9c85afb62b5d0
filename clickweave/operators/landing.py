"""How the figures of a day grow while its late rows land."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.operators.cohort import action_day
from clickweave.operators.traffic import timed_rows
from clickweave.schema import ACTION_IDENTITY

FIGURES = ["actions", "sessions", "users"]


def daily_figures_as_landed(actions: DataFrame) -> DataFrame:
    """Per day of action and log day on which rows of it landed: the distinct
    actions, sessions and users known by then, and ``completeness``, the share
    of the actions that the whole log has for the day.

    Each action, session and user counts from the log day on which it was first
    seen, so the running totals add up a few rows per day.
    """
    rows = timed_rows(actions).withColumns({"day": F.to_date("ts"), "landed": action_day(actions)}).where("landed IS NOT NULL")
    visits = rows.select("day", "landed", "session_id", "user_id").distinct()

    def first_seen(frame: DataFrame, keys: list[str], figure: str) -> DataFrame:
        first = frame.groupBy("day", *keys).agg(F.min("landed").alias("landed"))
        return first.groupBy("day", "landed").agg(F.count(F.lit(1)).alias(figure))

    grown = [
        first_seen(rows, ACTION_IDENTITY, "actions"),
        first_seen(visits.where("session_id IS NOT NULL"), ["session_id"], "sessions"),
        first_seen(visits.where("user_id IS NOT NULL"), ["user_id"], "users"),
    ]
    landings = visits.select("day", "landed").distinct()
    known = reduce(lambda left, right: left.join(right, ["day", "landed"], "left"), grown, landings)
    so_far = Window.partitionBy("day").orderBy("landed")
    totals = known.select(
        "day",
        F.col("landed").alias("landed_through"),
        *[F.sum(F.coalesce(F.col(figure), F.lit(0))).over(so_far).cast("bigint").alias(figure) for figure in FIGURES],
    )
    return totals.withColumn("completeness", F.col("actions") / F.max("actions").over(Window.partitionBy("day")))
