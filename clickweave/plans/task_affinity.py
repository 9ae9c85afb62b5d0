"""How a task's cohort differs from all users in what it clicks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave import sources
from clickweave.functions.actions import is_action
from clickweave.operators import cohort
from clickweave.plans.tasks import collect_valid_tasks, task_frame


def task_category_index(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per valid task and category that its cohort clicked: the category's
    share of the cohort's clicks, its share of everyone's clicks on the task's
    log days, and the ratio of the two.

    Clicks are counted per user, day and category before the cohorts are
    joined. Everyone's clicks reach the tasks as one row per day and category,
    and at most ``MAX_TASKS_PER_BATCH`` tasks are broadcast to them.
    """
    spark = actions.sparkSession
    clicks = actions.where(is_action("click") & F.col("click_category_id").isNotNull()).select(
        "user_id", cohort.action_day(actions).alias("day"), F.col("click_category_id").alias("category_id")
    )
    per_user = clicks.where(F.col("user_id").isNotNull()).groupBy("user_id", "day", "category_id").agg(F.count(F.lit(1)).alias("n"))
    per_day = clicks.groupBy("day", "category_id").agg(F.count(F.lit(1)).alias("n"))
    of_task = Window.partitionBy("task_id")

    def shares(rows: DataFrame, count: str, share: str) -> DataFrame:
        counted = rows.groupBy("task_id", "category_id").agg(F.sum("n").cast("bigint").alias(count))
        return counted.withColumn(share, F.col(count) / F.sum(count).over(of_task))

    params = collect_valid_tasks(tasks)
    frames = []
    for start in range(0, max(len(params), 1), cohort.MAX_TASKS_PER_BATCH):
        bounds = task_frame(spark, params[start : start + cohort.MAX_TASKS_PER_BATCH])
        own = shares(cohort.fan_out(per_user, cohort.user_tasks(users, bounds)), "clicks", "cohort_share")
        dates = F.broadcast(bounds.select("task_id", "min_date", "max_date"))
        everyone = shares(per_day.join(dates, cohort.in_task_dates(F.col("day"))), "all_clicks", "overall_share")
        frames.append(own.join(everyone, ["task_id", "category_id"]))
    return reduce(DataFrame.union, frames).select(
        "task_id", "category_id", "clicks", "all_clicks", "cohort_share", "overall_share",
        (F.col("cohort_share") / F.col("overall_share")).alias("affinity_index"),
    )


def task_category_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category index of every valid task of a data folder."""
    return task_category_index(
        sources.visit_actions(spark, data_dir), sources.site_users(spark, data_dir), sources.analysis_tasks(spark, data_dir)
    )
