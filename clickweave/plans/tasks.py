"""Analysis tasks: parameter parsing, validation and lookup.

A task is valid when its id occurs exactly once in the task table and its
parameters parse (see ``functions.taskparams``). ``minAge`` above ``maxAge``
or reversed dates stay valid and simply select nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions import taskparams as tp


class TaskError(ValueError):
    """An unknown, repeated or malformed task."""


@dataclass(frozen=True)
class TaskParams:
    task_id: int
    min_age: int
    max_age: int
    min_date: dt.date | None
    max_date: dt.date | None


def task_params(tasks: DataFrame) -> DataFrame:
    """One row per task row: ``valid`` and, when valid, the typed bounds."""
    j = tp.parsed_param(F.col("task_param"))
    occurrences = F.count(F.lit(1)).over(Window.partitionBy("task_id"))
    parsed = tasks.select(
        "task_id",
        occurrences.alias("_n"),
        tp.is_object(j).alias("_obj"),
        tp.age_value(j, "minAge").alias("_min_age"),
        tp.age_value(j, "maxAge").alias("_max_age"),
        tp.date_is_valid(j, "minDate").alias("_min_date_ok"),
        tp.date_is_valid(j, "maxDate").alias("_max_date_ok"),
        tp.date_value(j, "minDate").alias("_min_date"),
        tp.date_value(j, "maxDate").alias("_max_date"),
    )
    valid = (
        (F.col("_n") == 1)
        & F.col("_obj")
        & F.col("_min_age").isNotNull()
        & F.col("_max_age").isNotNull()
        & F.col("_min_date_ok")
        & F.col("_max_date_ok")
    )
    valid = F.coalesce(valid, F.lit(False))
    return parsed.select(
        "task_id",
        valid.alias("valid"),
        F.when(valid, F.col("_min_age")).cast("int").alias("min_age"),
        F.when(valid, F.col("_max_age")).cast("int").alias("max_age"),
        F.when(valid, F.col("_min_date")).alias("min_date"),
        F.when(valid, F.col("_max_date")).alias("max_date"),
    )


def valid_tasks(tasks: DataFrame) -> DataFrame:
    return task_params(tasks).where(F.col("valid")).drop("valid")


def collect_valid_tasks(tasks: DataFrame) -> list[TaskParams]:
    """The parameters of all valid tasks; a task table is small."""
    return [TaskParams(**row.asDict()) for row in valid_tasks(tasks).collect()]


def task_lookup(tasks: DataFrame, task_id: int) -> DataFrame:
    """The task's row (id and raw parameter text), failing on an unknown or
    repeated id. At most two rows are fetched to decide."""
    rows = tasks.where(F.col("task_id") == F.lit(task_id)).select("task_id", "task_param").limit(2).collect()
    if not rows:
        raise TaskError(f"task {task_id} does not exist")
    if len(rows) > 1:
        raise TaskError(f"task {task_id} occurs more than once")
    return tasks.where(F.col("task_id") == F.lit(task_id)).select("task_id", "task_param")


def load_task(tasks: DataFrame, task_id: int) -> TaskParams:
    """The validated parameters of one task; raises ``TaskError`` otherwise.

    Only this task's single parameter row reaches the driver.
    """
    task_lookup(tasks, task_id)
    one = tasks.where(F.col("task_id") == F.lit(task_id))
    row = task_params(one).collect()[0]
    if not row["valid"]:
        raise TaskError(f"task {task_id} has malformed parameters")
    return TaskParams(task_id, row["min_age"], row["max_age"], row["min_date"], row["max_date"])


def task_frame(spark, params: list[TaskParams]) -> DataFrame:
    """A small DataFrame of task bounds for the multi-task plans, built as
    literal rows in the plan (no Python-side data source to evaluate)."""
    kinds = {"task_id": "bigint", "min_age": "int", "max_age": "int", "min_date": "date", "max_date": "date"}
    if not params:
        return spark.createDataFrame([], ", ".join(f"{k} {v}" for k, v in kinds.items()))
    rows = [
        F.struct(
            F.lit(p.task_id).cast("bigint").alias("task_id"),
            F.lit(p.min_age).cast("int").alias("min_age"),
            F.lit(p.max_age).cast("int").alias("max_age"),
            F.lit(p.min_date).cast("date").alias("min_date"),
            F.lit(p.max_date).cast("date").alias("max_date"),
        )
        for p in params
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))
