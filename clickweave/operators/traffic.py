"""Traffic and user activity over the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.actions import is_action
from clickweave.functions.times import seconds_between
from clickweave.operators.sessions import action_ts


def timed_rows(actions: DataFrame) -> DataFrame:
    """Rows with a valid action time, as ``ts``."""
    return actions.withColumn("ts", action_ts(actions)).where(F.col("ts").isNotNull())


def daily_active_users(actions: DataFrame) -> DataFrame:
    """Per day the actions happened: distinct users, sessions and rows."""
    return (
        timed_rows(actions)
        .groupBy(F.to_date("ts").alias("day"))
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("session_id").alias("sessions"),
            F.count(F.lit(1)).alias("actions"),
        )
    )


def hourly_traffic_profile(actions: DataFrame) -> DataFrame:
    """Per clock hour over all days: rows, distinct sessions and payments."""
    return (
        timed_rows(actions)
        .groupBy(F.hour("ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("actions"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_if(is_action("pay")).alias("pays"),
        )
    )


def user_activity_summary(actions: DataFrame) -> DataFrame:
    """Per acting user: rows, sessions, the three purchase-path actions, and
    the first and last valid time.

    A hot user (a crawler) is no problem: the counts combine map-side and the
    distinct sessions are counted from (user, session) pairs.
    """
    ts = action_ts(actions)
    return (
        actions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("actions"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_if(is_action("click")).alias("clicks"),
            F.count_if(is_action("order")).alias("orders"),
            F.count_if(is_action("pay")).alias("pays"),
            F.min(ts).alias("first_time"),
            F.max(ts).alias("last_time"),
        )
    )


def user_retention_by_first_day(actions: DataFrame) -> DataFrame:
    """Users per first active day and day offset of a later active day.

    Rows reduce to distinct (user, day) pairs before anything is keyed by
    user, so a user's share of the log never moves; a user then holds one row
    per active day, which the window over the user sees at once.
    """
    days = (
        timed_rows(actions)
        .where(F.col("user_id").isNotNull())
        .select("user_id", F.to_date("ts").alias("day"))
        .distinct()
    )
    with_first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    return with_first.groupBy(
        "first_day", F.datediff("day", "first_day").cast("int").alias("day_offset")
    ).agg(F.count(F.lit(1)).alias("users"))


def resessionize_by_inactivity(actions: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Visits within each given session, split where the gap between
    consecutive times exceeds ``gap_s`` seconds.

    Ordering runs per session (at most a few hundred rows); the visit
    aggregate reuses the session partitioning, so there is one shuffle.
    """
    rows = timed_rows(actions).where(F.col("session_id").isNotNull()).select("session_id", "ts")
    order = Window.partitionBy("session_id").orderBy("ts")
    prev = F.lag("ts").over(order)
    starts = rows.withColumn(
        "_new", F.when(prev.isNull() | (seconds_between(prev, F.col("ts")) > F.lit(gap_s)), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "visit_no",
        F.sum("_new").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"),
    )
    return numbered.groupBy("session_id", "visit_no").agg(
        F.min("ts").alias("start_time"), F.max("ts").alias("end_time"), F.count(F.lit(1)).alias("actions")
    )


def crawler_users(actions: DataFrame, min_actions: int = 200, min_per_minute: float = 20.0) -> DataFrame:
    """Users whose volume and pace look automated.

    Active time is the sum of session spans (last minus first valid time).
    Rows are reduced per (user, session) before the per-user step.
    """
    per_session = (
        timed_rows(actions)
        .where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy("user_id", "session_id")
        .agg(F.count(F.lit(1)).alias("n"), seconds_between(F.min("ts"), F.max("ts")).alias("span"))
    )
    per_user = per_session.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("actions"), F.sum("span").cast("bigint").alias("active_seconds")
    )
    pace = F.try_divide(F.col("actions") * F.lit(60.0), F.col("active_seconds").cast("double"))
    scored = per_user.withColumn("actions_per_minute", F.when(F.col("active_seconds") != 0, pace))
    return scored.where(
        (F.col("actions") >= F.lit(min_actions)) & (F.col("actions_per_minute") >= F.lit(min_per_minute))
    )


def normalized_keyword():
    """A search phrase without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(F.col("search_keyword"), r"(?U)^\s+|\s+\z", ""))


def search_keyword_counts(actions: DataFrame) -> DataFrame:
    rows = actions.where(is_action("searchkeys")).withColumn("keyword", normalized_keyword())
    return (
        rows.where(F.col("keyword").isNotNull() & (F.col("keyword") != F.lit("")))
        .groupBy("keyword")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
        )
    )
