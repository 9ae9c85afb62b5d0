"""Cohort selection: the actions of users whose age lies in a task's range.

The join keeps multiplicities on purpose: a user with two records in range
has each action twice, as the reports have always counted it. Users without a
record, null user ids and null ages drop out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from clickweave.schema import ACTION_COLUMNS

# The task table is tiny (tens of rows) and never grows with the log; beyond
# this many tasks the multi-task plan is run in batches, so the broadcast side
# of the task join stays bounded.
MAX_TASKS_PER_BATCH = 512


def filter_age_range(users: DataFrame, min_age: int, max_age: int) -> DataFrame:
    """User records with a non-null age from ``min_age`` to ``max_age`` inclusive."""
    return users.where(F.col("age").between(F.lit(min_age), F.lit(max_age)))


def action_day(actions: DataFrame) -> Column:
    """The log day of a row as a date (null when the text is not yyyy-MM-dd)."""
    if isinstance(actions.schema["action_date"].dataType, DateType):
        return F.col("action_date")
    return F.try_to_date(F.col("action_date"), "yyyy-MM-dd")


def date_range_condition(actions: DataFrame, min_date: dt.date | None, max_date: dt.date | None) -> Column:
    """Inclusive bounds on the log day; a missing bound does not limit its side.

    On the raw log the day is ``yyyy-MM-dd`` text, which sorts like the date it
    names. The text comparison is added next to the exact date comparison so
    Parquet can skip row groups (and a day-partitioned table whole folders).
    """
    typed = isinstance(actions.schema["action_date"].dataType, DateType)
    day = action_day(actions)
    cond = F.lit(True)
    if min_date is not None:
        cond = cond & (day >= F.lit(min_date))
        if not typed:
            cond = cond & (F.col("action_date") >= F.lit(min_date.isoformat()))
    if max_date is not None:
        cond = cond & (day <= F.lit(max_date))
        if not typed:
            cond = cond & (F.col("action_date") <= F.lit(max_date.isoformat()))
    return cond


def filter_date_range(actions: DataFrame, min_date: dt.date | None, max_date: dt.date | None) -> DataFrame:
    """Rows whose log day lies within the bounds, both inclusive."""
    if min_date is None and max_date is None:
        return actions
    return actions.where(date_range_condition(actions, min_date, max_date))


def cohort_actions(
    actions: DataFrame,
    users: DataFrame,
    min_age: int,
    max_age: int,
    min_date: dt.date | None = None,
    max_date: dt.date | None = None,
) -> DataFrame:
    """The action rows of users aged ``min_age`` to ``max_age``, once per
    matching user record, optionally limited to a range of log days."""
    members = filter_age_range(users, min_age, max_age).select("user_id")
    dated = filter_date_range(actions, min_date, max_date)
    return dated.join(members, "user_id", "inner").select(*actions.columns)


def user_tasks(users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each user record matched to every task whose age range holds its age:
    ``user_id, task_id, min_date, max_date``.

    ``tasks`` holds ``task_id, min_age, max_age, min_date, max_date`` of valid
    tasks, at most ``MAX_TASKS_PER_BATCH`` rows (the caller checks), so it is
    broadcast and the range test runs on the user table only. The log then
    meets the tasks through an equi-join on ``user_id``.
    """
    t = F.broadcast(
        tasks.select(
            "task_id",
            F.col("min_age").alias("_min_age"),
            F.col("max_age").alias("_max_age"),
            "min_date",
            "max_date",
        )
    )
    # Dealt by number, so that a small user table is matched in several tasks;
    # the join by user shuffles for itself, which lets Spark split a hot user.
    parts = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = users.where(F.col("age").isNotNull()).select("user_id", "age").repartition(parts)
    matched = members.join(t, F.col("age").between(F.col("_min_age"), F.col("_max_age")), "inner")
    return matched.select("user_id", "task_id", "min_date", "max_date")


def in_dates(day: Column, first: Column, last: Column) -> Column:
    """Whether optional, inclusive bounds hold a log day."""
    return (first.isNull() | (day >= first)) & (last.isNull() | (day <= last))


def in_task_dates(day: Column) -> Column:
    """The task's optional, inclusive bounds on the log day."""
    return in_dates(day, F.col("min_date"), F.col("max_date"))


def fan_out(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Rows (with ``user_id`` and the log day as a date in ``day``) repeated
    once per matching (user record, task) pair whose date bounds hold the
    day; adds ``task_id``. Rows are expected to be reduced per user and day
    already, so that a heavy user reaches the join as a few rows, and the day
    is parsed once per row before the fan-out multiplies them."""
    joined = rows.join(matches, "user_id", "inner")
    return joined.where(in_task_dates(F.col("day"))).drop("min_date", "max_date")


def task_cohort(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """The cohorts of many tasks in one plan, each row tagged with ``task_id``:
    every action row once per matching user record and task."""
    dated = actions.withColumn("day", action_day(actions))
    return fan_out(dated, user_tasks(users, tasks)).select("task_id", *actions.columns)


def raw_action_columns(df: DataFrame) -> list[str]:
    return [c for c in ACTION_COLUMNS if c in df.columns]
