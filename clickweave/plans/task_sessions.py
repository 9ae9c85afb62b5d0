"""The sessions of many tasks' cohorts, summarized in one pass over the log.

A row of the log belongs to a set of tasks: those whose ages its user meets and
whose dates hold its log day. Such a set is written as bits of whole numbers,
so a row stays one row, however many tasks want it. A session's rows meet in
one place, where they shrink to a row or two; only these are joined to the
users and, at last, repeated for each task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.operators.cohort import action_day, in_dates
from clickweave.operators.sessions import action_ts
from clickweave.plans.tasks import TaskParams

# Tasks in one number.
NUMBER_BITS = 63


def task_bits(params: list[TaskParams], bounds: Callable[[TaskParams], tuple], holds: Callable[..., Column]) -> list[Column]:
    """The set of the tasks whose bounds hold a row, 63 tasks to a number.
    Tasks with equal bounds share a test."""
    numbers = []
    for start in range(0, len(params), NUMBER_BITS):
        tests: dict[tuple, int] = {}
        for bit, task in enumerate(params[start : start + NUMBER_BITS]):
            tests[bounds(task)] = tests.get(bounds(task), 0) | 1 << bit
        held = [F.when(holds(*test), F.lit(bits).cast("bigint")).otherwise(F.lit(0).cast("bigint")) for test, bits in tests.items()]
        numbers.append(reduce(Column.bitwiseOR, held))
    return numbers


def _any_shared(left: list[Column], right: list[Column]) -> Column:
    return reduce(or_, [one.bitwiseAND(other) != 0 for one, other in zip(left, right)])


def _share_a_task(left: list[str], right: list[str]) -> Column:
    return _any_shared([F.col(name) for name in left], [F.col(name) for name in right])


def set_names(params: list[TaskParams], name: str) -> list[str]:
    """The columns that hold a set of these tasks."""
    return [f"_{name}_{i}" for i in range(-(-len(params) // NUMBER_BITS))]


def with_day_tasks(actions: DataFrame, params: list[TaskParams], names: list[str]) -> DataFrame:
    """The actions on log days that some task wants, with the tasks whose dates hold the day.

    Dates are read and compared once for each day of the log, not for each
    action: the log meets a table of its own days, which is broadcast.
    """
    days = actions.select("action_date").distinct().select(F.col("action_date").alias("_logged"), action_day(actions).alias("_day"))
    wanted = (
        days.join(F.broadcast(task_places(actions.sparkSession, params, names)), in_dates(F.col("_day"), F.col("min_date"), F.col("max_date")))
        .groupBy("_logged")
        .agg(*[F.bit_or(name).alias(name) for name in names])
    )
    return actions.join(F.broadcast(wanted), F.col("action_date").eqNullSafe(F.col("_logged"))).drop("_logged")


def record_task_sets(users: DataFrame, params: list[TaskParams], names: list[str]) -> DataFrame:
    """Per user record with an age, the tasks whose age range holds it."""
    ages = task_bits(params, lambda task: (task.min_age, task.max_age), lambda low, high: F.col("age").between(low, high))
    return users.where(F.col("age").isNotNull()).select("user_id", *[bits.alias(name) for bits, name in zip(ages, names)])


def for_user_records(rows: DataFrame, users: DataFrame, params: list[TaskParams], names: list[str]) -> DataFrame:
    """Rows with ``user_id``, once for each record of the user that shares a
    task with the row's set in ``names``, which shrinks to the shared tasks."""
    of_user = set_names(params, "of_user")
    shared = [F.col(row).bitwiseAND(F.col(user)).alias(row) for row, user in zip(names, of_user)]
    others = [name for name in rows.columns if name not in names]
    return rows.join(record_task_sets(users, params, of_user), "user_id").where(_share_a_task(names, of_user)).select(*others, *shared)


def task_places(spark: SparkSession, params: list[TaskParams], names: list[str]) -> DataFrame:
    """Each task with its dates and the set that holds only it."""
    each = [
        [task.task_id, task.min_date, task.max_date] + [1 << place % NUMBER_BITS if place // NUMBER_BITS == i else 0 for i in range(len(names))]
        for place, task in enumerate(params)
    ]
    return spark.createDataFrame(each, ", ".join(["task_id bigint, min_date date, max_date date", *[f"{name} bigint" for name in names]]))


def user_task_sets(users: DataFrame, params: list[TaskParams], names: list[str]) -> DataFrame:
    """Per user, the tasks whose age range holds the age in any of the user's records."""
    known = record_task_sets(users, params, names)
    # Dealt by number, so that the join by user shuffles for itself, which lets Spark split a hot user.
    parts = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return known.groupBy("user_id").agg(*[F.bit_or(name).alias(name) for name in names]).repartition(parts)


def session_task_sets(actions: DataFrame, users: DataFrame, params: list[TaskParams]) -> DataFrame:
    """The summaries of ``task_session_summary`` with tasks that see a session
    alike in one row, nearly always all of them: the form to keep.

    Rows shrink to one for each session and user before they meet the users,
    so a user with very many actions brings only sessions there. Pages are
    listed only where a session has several such rows, which may share some.
    """
    tasks, of_user = set_names(params, "tasks"), set_names(params, "of_user")
    numbers = range(len(tasks))
    visits = (
        with_day_tasks(actions.where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull()), params, tasks)
        .select("user_id", "session_id", "page_id", action_ts(actions).alias("ts"), *tasks)
        .repartition("session_id")
        .groupBy("session_id", "user_id", *tasks)
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.collect_set("page_id").alias("pages"))
    )
    several = F.count(F.lit(1)).over(Window.partitionBy("session_id")) > 1
    parts = (
        visits.select("session_id", "user_id", *tasks, "first", "last", F.size("pages").cast("bigint").alias("page_count"), F.when(several, F.col("pages")).alias("pages"))
        .join(user_task_sets(users, params, of_user), "user_id")
        .where(_share_a_task(tasks, of_user))
        .select("session_id", *[F.col(day).bitwiseAND(F.col(user)).alias(day) for day, user in zip(tasks, of_user)], "first", "last", "page_count", "pages")
        .groupBy("session_id")
        .agg(F.collect_list(F.struct(*tasks, "first", "last", "page_count", "pages")).alias("parts"))
    )

    def summary(sets: list[Column], own: Column) -> Column:
        """What these parts of a session add up to."""
        listed = F.size(F.array_distinct(F.flatten(F.transform(own, lambda part: part["pages"])))).cast("bigint")
        return F.struct(
            *[bits.alias(name) for bits, name in zip(sets, tasks)],
            F.array_min(F.transform(own, lambda part: part["first"])).alias("start_time"),
            F.array_max(F.transform(own, lambda part: part["last"])).alias("end_time"),
            F.when(F.size(own) == 1, F.get(own, F.lit(0))["page_count"]).otherwise(listed).alias("page_count"),
        )

    def of_one_task(place: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place % NUMBER_BITS)
        task = [F.when(F.floor(place / NUMBER_BITS) == i, bit).otherwise(F.lit(0).cast("bigint")) for i in numbers]
        return summary(task, F.filter("parts", lambda part: _any_shared([part[name] for name in tasks], task)))

    sets = F.array_distinct(F.transform("parts", lambda part: F.struct(*[part[name] for name in tasks])))
    alike = F.array(summary([F.col("parts")[0][name] for name in tasks], F.col("parts")))
    each = F.transform(F.sequence(F.lit(0), F.lit(len(params) - 1)), of_one_task)
    return parts.select("session_id", F.inline(F.when(F.size(sets) == 1, alike).otherwise(each))).where(F.col("start_time").isNotNull())


def for_each_task(rows: DataFrame, params: list[TaskParams]) -> DataFrame:
    """Rows with a set of tasks, repeated for each task in it as ``task_id``."""
    tasks, one = set_names(params, "tasks"), set_names(params, "one")
    return rows.join(F.broadcast(task_places(rows.sparkSession, params, one).drop("min_date", "max_date")), _share_a_task(tasks, one)).drop(*tasks, *one)


def sessions_by_task(sets: DataFrame, params: list[TaskParams]) -> DataFrame:
    """The rows of ``session_task_sets``, one for each task."""
    return for_each_task(sets, params).select("task_id", "session_id", "start_time", "end_time", "page_count")


def task_session_summary(actions: DataFrame, users: DataFrame, params: list[TaskParams]) -> DataFrame:
    """Per task and session of its cohort: first and last valid time and
    distinct pages (sessions without a valid time drop out)."""
    return sessions_by_task(session_task_sets(actions, users, params), params)
