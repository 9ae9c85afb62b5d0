"""Data-quality views of the raw tables: repeats, redeliveries, late rows,
orphaned and conflicting user records, and shared session ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.times import epoch_micros, floor_seconds, parse_action_time
from clickweave.operators.graphs import connected_components
from clickweave.schema import ACTION_COLUMNS, ACTION_IDENTITY, USER_COLUMNS


def dedup_actions(actions: DataFrame) -> DataFrame:
    """Each action once, at its first arrival.

    Rows that agree on every column but ``arrival_ts`` and ``action_date``
    (nulls equal) are one action; it keeps the smallest ``arrival_ts`` and the
    ``action_date`` of that row (the smallest on ties). Grouping aggregates
    partially before the shuffle, so an action's copies merge map-side; the
    result is its own fixed point.
    """
    first = F.min(F.struct("arrival_ts", "action_date")).alias("_first")
    return (
        actions.groupBy(*ACTION_IDENTITY)
        .agg(first)
        .select(
            *[
                F.col("_first.action_date").alias(c)
                if c == "action_date"
                else F.col("_first.arrival_ts").alias(c)
                if c == "arrival_ts"
                else F.col(c)
                for c in ACTION_COLUMNS
            ]
        )
    )


def duplicate_action_report(actions: DataFrame) -> DataFrame:
    """One row: all rows, distinct rows, distinct actions, and the two kinds
    of repeats.

    Copies of a row merge where they are read, before the first shuffle, and
    the deliveries of an action before the second: an action repeated very
    often reaches no task as more than one row from each other task.
    """
    per_row = actions.groupBy(*ACTION_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_action = per_row.groupBy(*ACTION_IDENTITY).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
    )
    totals = per_action.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_actions"),
    )
    return totals.select(
        "rows",
        "distinct_rows",
        "distinct_actions",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("distinct_actions")).alias("redeliveries"),
    )


def late_actions_by_day(actions: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per log day: rows, rows that arrived more than ``late_after_s`` seconds
    after their valid action time, the worst delay, and rows without a valid
    time. The action time is wall-clock UTC; ``arrival_ts`` is an instant."""
    ts = parse_action_time(F.col("action_time"))
    delay_us = F.unix_micros(F.col("arrival_ts")) - epoch_micros(ts)
    rows = actions.select(
        F.try_to_date(F.col("action_date"), "yyyy-MM-dd").alias("action_date"),
        ts.alias("_ts"),
        delay_us.alias("_delay_us"),
    )
    return rows.groupBy("action_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_ts").isNotNull() & (F.col("_delay_us") > F.lit(late_after_s * 1_000_000))).alias("late"),
        floor_seconds(F.max(F.when(F.col("_ts").isNotNull(), F.col("_delay_us")))).alias("max_delay_s"),
        F.count_if(F.col("_ts").isNull()).alias("invalid_time"),
    )


def orphan_action_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Acting users without a user record, with their rows and sessions.

    Actions are first reduced to one row per user (partial aggregation keeps
    a hot user from travelling row by row), and only then compared with the
    user ids, so the anti join works on per-user rows.
    """
    per_user = (
        actions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("session_id").alias("sessions"))
    )
    known = users.select("user_id").where(F.col("user_id").isNotNull())
    return per_user.join(known, "user_id", "left_anti").select("user_id", "actions", "sessions")


def conflicting_user_records(users: DataFrame) -> DataFrame:
    """Users with two or more different records (nulls equal to nulls)."""
    per_record = users.repartition("user_id").groupBy(*USER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_user = per_record.groupBy("user_id").agg(
        F.sum("_n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("versions"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )
    return per_user.where(F.col("versions") >= 2)


def shared_session_ids(actions: DataFrame) -> DataFrame:
    """Session ids used by two or more distinct users."""
    per_session = (
        actions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("actions"))
    )
    return per_session.where(F.col("users") >= 2)


def linked_user_groups(actions: DataFrame) -> DataFrame:
    """Users linked through shared session ids, grouped transitively.

    Only sessions used by two or more users can link anyone, so the graph is
    built from those sessions alone: each such session links its users to its
    smallest user id (a star, not all pairs), which keeps the same components.
    """
    pairs = actions.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull()).select(
        "session_id", "user_id"
    ).distinct()
    hub = pairs.groupBy("session_id").agg(F.min("user_id").alias("hub"), F.count(F.lit(1)).alias("users"))
    star = pairs.join(hub.where(F.col("users") >= 2), "session_id").select(
        F.col("hub").alias("a"), F.col("user_id").alias("b")
    )
    components = connected_components(star)
    sized = components.withColumn("group_size", F.count(F.lit(1)).over(Window.partitionBy("component")))
    return sized.select(F.col("vertex").alias("user_id"), F.col("component").alias("group_id"), "group_size")
