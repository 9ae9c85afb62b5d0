"""Bringing task reports up to date after new log days have landed.

A task's reports change only if its cohort gained actions. A refresh counts
those gains for all tasks in one pass over the new days alone, and reruns only
the tasks that have any; the others keep their report rows.

Before it changes a report, a refresh writes down what it is going to do, in
the table ``task_refreshes``. If it stops part way, the next call finds that
plan, skips the tasks whose four reports have been replaced since, and finishes
the rest. It returns the same rows as a refresh that never stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from clickweave.operators import cohort
from clickweave.plans.task_jobs import write_task_reports
from clickweave.plans.tasks import TaskParams, collect_valid_tasks, task_frame
from clickweave.sinks.runs import commit_times, read_latest, write_run
from clickweave.sinks.tables import REPORT_TABLES, table_location

REFRESHES = StructType(
    [StructField("refresh", StringType()), StructField("task_id", LongType()), StructField("new_actions", LongType()), StructField("rerun", BooleanType())]
)


def new_cohort_actions(actions: DataFrame, users: DataFrame, params: list[TaskParams], covered_through: dt.date) -> DataFrame:
    """Per task, the actions of its cohort on log days after ``covered_through``,
    counted as the reports count them: repeats and second user records each
    time. The log is reduced to a count per user and day before it meets the
    tasks."""
    spark = actions.sparkSession
    landed = cohort.filter_date_range(actions, covered_through + dt.timedelta(days=1), None)
    per_user_day = landed.where(F.col("user_id").isNotNull()).groupBy("user_id", cohort.action_day(actions).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    gains = spark.createDataFrame([], "task_id bigint, new_actions bigint")
    for start in range(0, len(params), cohort.MAX_TASKS_PER_BATCH):
        tasks = task_frame(spark, params[start : start + cohort.MAX_TASKS_PER_BATCH])
        counted = cohort.fan_out(per_user_day, cohort.user_tasks(users, tasks)).groupBy("task_id").agg(F.sum("rows").alias("gained"))
        gains = gains.union(tasks.join(counted, "task_id", "left").select("task_id", F.coalesce("gained", F.lit(0)).cast("bigint")))
    return gains


def planned_refresh(spark: SparkSession, database: str, refresh: str) -> DataFrame | None:
    """What a refresh decided to do, or None if it hasn't got that far."""
    location = table_location(database, "task_refreshes")
    if refresh not in commit_times(spark, location):
        return None
    return read_latest(spark, location, REFRESHES, "refresh").where(F.col("refresh") == refresh).drop("refresh")


def refresh_name(actions: DataFrame, covered_through: dt.date) -> str:
    """A refresh is known by the log days that it takes in."""
    return f"{covered_through}..{actions.agg(F.max('action_date')).first()[0]}"


def unfinished_tasks(spark: SparkSession, database: str, refresh: str, stale: set[int]) -> set[int]:
    """The stale tasks that still have a report from before the refresh."""
    begun = commit_times(spark, table_location(database, "task_refreshes"))[refresh]
    left = set()
    for table in REPORT_TABLES:
        written = commit_times(spark, table_location(database, table))
        left |= {task for task in stale if written.get(str(task), 0) <= begun}
    return left


def refresh_stale_tasks(spark: SparkSession, actions: DataFrame, users: DataFrame, tasks: DataFrame, database: str, covered_through: dt.date) -> DataFrame:
    """Rerun the valid tasks whose cohort has actions on log days after
    ``covered_through``, the last day that the reports in ``database`` know.

    Returns ``task_id, new_actions, rerun`` for every valid task. Afterwards
    all four report tables are as a run of all tasks over the whole log would
    leave them.
    """
    params = collect_valid_tasks(tasks)
    refresh = refresh_name(actions, covered_through)
    if planned_refresh(spark, database, refresh) is None:
        gains = new_cohort_actions(actions, users, params, covered_through)
        plan = gains.select(F.lit(refresh).alias("refresh"), "task_id", "new_actions", (F.col("new_actions") > 0).alias("rerun"))
        write_run(plan, table_location(database, "task_refreshes"), [refresh])
    plan = planned_refresh(spark, database, refresh)
    # One row for each task; a task table is small.
    stale = {row.task_id for row in plan.where("rerun").collect()}
    left = unfinished_tasks(spark, database, refresh, stale)
    if left:
        write_task_reports(spark, actions, users, [one for one in params if one.task_id in left], database)
    return plan
