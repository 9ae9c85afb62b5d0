"""The session analysis job: task id(s) in, four report tables out.

For every task to run, the job selects the cohort (users in the task's age
range, actions within its log days) and writes:

* ``session_aggr_stat``      - the session count and the duration and
  page-depth histograms (one row per task, zeros for an empty cohort);
* ``session_random_extract`` - the hour-stratified session sample;
* ``top10_category``         - the ten leading categories;
* ``top10_category_session`` - every cohort click on those categories.

All tasks of a run share one plan: the log is scanned and joined to the users
once, each row carries the set of tasks that want it, and only what is left
after counting is repeated for each task. Thirty tasks therefore cost about
one pass over the log, not thirty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave import sources
from clickweave.functions.actions import is_action
from clickweave.operators import categories, cohort, sampling, sessions
from clickweave.plans.task_sessions import (
    for_each_task,
    for_user_records,
    session_task_sets,
    sessions_by_task,
    set_names,
    task_session_summary,
    with_day_tasks,
)
from clickweave.plans.tasks import TaskParams, collect_valid_tasks, load_task, task_frame, task_params
from clickweave.session import dataset_tag, warehouse_root
from clickweave.sinks.runs import read_run, write_run
from clickweave.sinks.tables import (
    REPORT_TABLES,
    read_report,
    replace_task_rows,
    report_row_counts,
)

BY = ("task_id",)
SAMPLE_TARGET = 50
SAMPLE_SEED = 42
TOP_CATEGORIES = 10


def report_database(spark: SparkSession, data_dir: str) -> str:
    """Where the reports of one source folder live: a folder in the session's
    warehouse, named after the source so different sources never mix."""
    return f"{warehouse_root(spark)}/clickweave_{dataset_tag(data_dir)}"


def _batches(params: list[TaskParams], size: int) -> list[list[TaskParams]]:
    return [params[i : i + size] for i in range(0, len(params), size)]


def task_category_counts(actions: DataFrame, users: DataFrame, params: list[TaskParams]) -> DataFrame:
    """Per task and category: click, order and pay rows of the cohort.

    Rows are counted per user before they meet the users, and then per set of
    tasks that see them alike; only these few counts are repeated for each task.
    """
    tasks, counts = set_names(params, "tasks"), [f"{a}_count" for a in ("click", "order", "pay")]
    dated = with_day_tasks(actions.where(F.col("user_id").isNotNull()), params, tasks)
    per_user = categories.category_action_counts(dated, by=("user_id", *tasks))
    alike = for_user_records(per_user, users, params, tasks).groupBy(*tasks, "category_id").agg(*[F.sum(c).alias(c) for c in counts])
    return for_each_task(alike, params).groupBy("task_id", "category_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def task_top_clicks(actions: DataFrame, users: DataFrame, params: list[TaskParams], top: DataFrame) -> DataFrame:
    """One row per cohort click on one of its task's leading categories,
    with that category's click total. ``top`` holds at most ten rows per task
    of the batch, so it is broadcast; clicks on categories that lead no task
    are dropped before they meet the users."""
    tasks = set_names(params, "tasks")
    leading = F.broadcast(top.select("category_id").distinct())
    clicks = actions.where(
        is_action("click")
        & F.col("session_id").isNotNull()
        & F.col("click_category_id").isNotNull()
        & F.col("user_id").isNotNull()
    ).select("action_date", "user_id", "session_id", F.col("click_category_id").alias("category_id"))
    wanted = with_day_tasks(clicks.join(leading, "category_id", "left_semi"), params, tasks).drop("action_date")
    leaders = F.broadcast(top.select("task_id", "category_id", "click_count"))
    return (
        for_each_task(for_user_records(wanted, users, params, tasks), params)
        .join(leaders, ["task_id", "category_id"], "inner")
        .select("task_id", "category_id", "session_id", "click_count")
    )


def write_task_reports(
    spark: SparkSession,
    actions: DataFrame,
    users: DataFrame,
    params: list[TaskParams],
    database: str,
    tables: Sequence[str] = tuple(REPORT_TABLES),
) -> dict[str, DataFrame]:
    """Compute and write the named reports for the given valid tasks; returns
    the rows that this run wrote, by report."""
    written: dict[str, DataFrame] = {}

    def write(frame: DataFrame, table: str) -> None:
        if table in tables:
            rows = replace_task_rows(frame, database, table, ids)
            written[table] = written[table].union(rows) if table in written else rows

    for batch in _batches(params, cohort.MAX_TASKS_PER_BATCH):
        ids = [p.task_id for p in batch]
        tasks = task_frame(spark, batch)
        # Kept with about one row per session, which is repeated for its tasks whenever it is read.
        sets = session_task_sets(actions, users, batch).persist(StorageLevel.MEMORY_AND_DISK)
        profile = sessions.session_profile(sessions_by_task(sets, batch))
        scores = categories.category_scores(task_category_counts(actions, users, batch))
        top = categories.top_categories(scores, TOP_CATEGORIES, BY).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write(sessions.histogram_for_keys(sessions.session_histogram(profile, BY), tasks, BY), "session_aggr_stat")
            quotas = sampling.hourly_quota(sessions.sessions_per_hour(profile, BY), SAMPLE_TARGET, BY)
            write(sampling.stratified_session_sample(profile, quotas, SAMPLE_TARGET, SAMPLE_SEED, BY), "session_random_extract")
            sets.unpersist()
            write(top, "top10_category")
            write(task_top_clicks(actions, users, batch, top), "top10_category_session")
        finally:
            for kept in (sets, top):
                kept.unpersist()
    return written or {table: read_report(spark, database, table, []) for table in tables}


def run_session_task(
    spark: SparkSession, actions: DataFrame, users: DataFrame, tasks: DataFrame, task_id: int, database: str
) -> DataFrame:
    """Run one task; fails with ``TaskError`` on an unknown, repeated or
    malformed task before anything is written. Returns ``report, row_count``."""
    params = load_task(tasks, task_id)
    counts = report_row_counts(write_task_reports(spark, actions, users, [params], database))
    names = spark.createDataFrame([(t,) for t in REPORT_TABLES], "report string")
    return names.join(counts.drop("task_id"), "report", "left").select(
        "report", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def run_all_tasks(spark: SparkSession, actions: DataFrame, users: DataFrame, tasks: DataFrame, database: str) -> DataFrame:
    """Run every valid task once and record the outcome of every task id.

    Invalid or repeated tasks are rejected without stopping the others. The
    outcome is written to the ``task_runs`` table and returned. Rerunning, also
    after a stop part way, replaces each task's rows and so ends with the same
    tables as one uninterrupted run.
    """
    checked = task_params(tasks)
    # One row per task row; the task table is small and fixed in size.
    rows = checked.collect()
    valid = [
        TaskParams(r["task_id"], r["min_age"], r["max_age"], r["min_date"], r["max_date"])
        for r in rows
        if r["valid"]
    ]
    counts = (
        report_row_counts(write_task_reports(spark, actions, users, valid, database))
        .groupBy("task_id")
        .pivot("report", REPORT_TABLES)
        .agg(F.first("row_count"))
    )
    status = checked.groupBy("task_id").agg(F.bool_and("valid").alias("valid"))
    done = F.col("valid")
    outcome = status.join(counts, "task_id", "left").select(
        "task_id",
        F.when(done, F.lit("done")).otherwise(F.lit("rejected")).alias("status"),
        *[
            F.when(done, F.coalesce(F.col(t), F.lit(0))).cast("bigint").alias(alias)
            for t, alias in zip(
                REPORT_TABLES, ["stat_rows", "sample_rows", "category_rows", "category_session_rows"]
            )
        ],
    )
    location = f"{database}/task_runs"
    return read_run(spark, location, write_run(outcome, location, {r["task_id"] for r in rows}), outcome.schema)


def task_cohort_sizes(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per valid task: distinct users, cohort rows and sessions (zeros when empty)."""
    spark = actions.sparkSession
    params = collect_valid_tasks(tasks)
    frames = []
    for batch in _batches(params, cohort.MAX_TASKS_PER_BATCH):
        bounds = task_frame(spark, batch)
        matches = cohort.user_tasks(users, bounds)
        per_user_day = (
            actions.where(F.col("user_id").isNotNull())
            .groupBy("user_id", cohort.action_day(actions).alias("day"))
            .agg(F.count(F.lit(1)).alias("_rows"))
        )
        sizes = (
            cohort.fan_out(per_user_day, matches)
            .groupBy("task_id")
            .agg(F.count_distinct("user_id").alias("users"), F.sum("_rows").alias("actions"))
        )
        session_counts = task_session_summary(actions, users, batch).groupBy("task_id").agg(
            F.count(F.lit(1)).alias("sessions")
        )
        frames.append(
            bounds.select("task_id")
            .join(sizes, "task_id", "left")
            .join(session_counts, "task_id", "left")
            .select(
                "task_id",
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("users", "actions", "sessions")],
            )
        )
    if not frames:
        return spark.createDataFrame([], "task_id bigint, users bigint, actions bigint, sessions bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- entry points over a data folder -------------------------------------------


def _inputs(spark: SparkSession, data_dir: str):
    return (
        sources.visit_actions(spark, data_dir),
        sources.site_users(spark, data_dir),
        sources.analysis_tasks(spark, data_dir),
    )


def run_session_task_report(spark: SparkSession, data_dir: str, task_id: int = 1) -> DataFrame:
    """Run task ``task_id`` over a data folder; rows written per report."""
    actions, users, tasks = _inputs(spark, data_dir)
    return run_session_task(spark, actions, users, tasks, task_id, report_database(spark, data_dir))


def run_all_tasks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every task of a data folder; outcome per task id."""
    actions, users, tasks = _inputs(spark, data_dir)
    return run_all_tasks(spark, actions, users, tasks, report_database(spark, data_dir))


def _written_report(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    actions, users, tasks = _inputs(spark, data_dir)
    database = report_database(spark, data_dir)
    return write_task_reports(spark, actions, users, collect_valid_tasks(tasks), database, [table])[table]


def session_aggr_stat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The histogram row of every valid task, as written to session_aggr_stat."""
    return _written_report(spark, data_dir, "session_aggr_stat")


def session_random_extract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session sample of every valid task, as written to session_random_extract."""
    return _written_report(spark, data_dir, "session_random_extract")


def top10_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading categories of every valid task, as written to top10_category."""
    return _written_report(spark, data_dir, "top10_category")


def top10_category_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-category clicks of every valid task, as written to top10_category_session."""
    return _written_report(spark, data_dir, "top10_category_session")


def task_cohort_sizes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort sizes of every valid task of a data folder."""
    actions, users, tasks = _inputs(spark, data_dir)
    return task_cohort_sizes(actions, users, tasks)
