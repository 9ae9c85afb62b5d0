"""Reports over one task's cohort, read straight from a data folder.

Each function takes a session and the folder holding ``visit_actions`` and
``site_users`` and returns a lazy DataFrame. The cohort is the users aged 20 to
50 on all days; category scores and the date filter look at one week of it.
Other bounds can be passed, such as those of a task (``plans.tasks.load_task``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave import sources
from clickweave.functions.times import epoch_millis
from clickweave.functions.times import parse_action_time as parse_time_text
from clickweave.operators import categories, cohort, sampling, sessions
from clickweave.plans.tasks import TaskParams, task_lookup as lookup_task_row, task_params as parse_tasks

LOOKED_UP_TASK = 2
COHORT = TaskParams(1, 20, 50, None, None)
WEEK = TaskParams(2, 20, 50, dt.date(2026, 3, 8), dt.date(2026, 3, 14))
SAMPLE_TARGET = 50
SAMPLE_SEED = 42
TOP_CATEGORIES = 10
TOP_SESSIONS = 10


def task_cohort_actions(spark: SparkSession, data_dir: str, t: TaskParams = COHORT) -> DataFrame:
    """The actions of users in the age bounds, within the date bounds."""
    return cohort.cohort_actions(
        sources.visit_actions(spark, data_dir),
        sources.site_users(spark, data_dir),
        t.min_age,
        t.max_age,
        t.min_date,
        t.max_date,
    )


# --- tasks -----------------------------------------------------------------


def task_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every task row with its validity and typed bounds."""
    return parse_tasks(sources.analysis_tasks(spark, data_dir))


def task_lookup(spark: SparkSession, data_dir: str, task_id: int = LOOKED_UP_TASK) -> DataFrame:
    """One task's raw parameter text; fails on an unknown or repeated id."""
    return lookup_task_row(sources.analysis_tasks(spark, data_dir), task_id)


# --- scans, filters and typing -----------------------------------------------


def parse_action_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null time string with the time it names (or null)."""
    texts = sources.visit_actions(spark, data_dir).select("action_time").where(F.col("action_time").isNotNull()).distinct()
    ts = parse_time_text(F.col("action_time"))
    return texts.select("action_time", ts.alias("action_ts"), epoch_millis(ts).alias("epoch_ms"))



def filter_age_range(spark: SparkSession, data_dir: str, t: TaskParams = COHORT) -> DataFrame:
    """User records in the age range."""
    return cohort.filter_age_range(sources.site_users(spark, data_dir), t.min_age, t.max_age)


def filter_date_range(spark: SparkSession, data_dir: str, t: TaskParams = WEEK) -> DataFrame:
    """The log limited to a range of log days."""
    return cohort.filter_date_range(sources.visit_actions(spark, data_dir), t.min_date, t.max_date)


def action_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click, order and pay row of the log with its category."""
    return categories.action_categories(sources.visit_actions(spark, data_dir))


def filter_nonzero_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``action_categories`` without the unknown category 0."""
    return categories.action_categories(sources.visit_actions(spark, data_dir), drop_zero=True)


def cohort_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The actions of the default cohort."""
    return task_cohort_actions(spark, data_dir)


# --- sessions ----------------------------------------------------------------


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_summary(cohort_actions(spark, data_dir))


def session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_profile(session_summary(spark, data_dir))


def session_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_histogram(session_profile(spark, data_dir))


def session_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    shares = sessions.session_shares(session_histogram(spark, data_dir))
    return shares.orderBy("position").drop("position")


def sessions_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sessions_per_hour(session_profile(spark, data_dir))


def hourly_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.hourly_quota(sessions_per_hour(spark, data_dir), SAMPLE_TARGET)


def stratified_session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = session_profile(spark, data_dir)
    quotas = sampling.hourly_quota(sessions.sessions_per_hour(profile), SAMPLE_TARGET)
    return sampling.stratified_session_sample(profile, quotas, SAMPLE_TARGET, SAMPLE_SEED)


# --- categories ----------------------------------------------------------------


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_action_counts(cohort_actions(spark, data_dir))


def category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories with clicks, orders and payments in the one-week cohort."""
    week = task_cohort_actions(spark, data_dir, WEEK)
    return categories.category_scores(categories.category_action_counts(week))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = categories.category_scores(category_action_counts(spark, data_dir))
    return categories.top_categories(scores, TOP_CATEGORIES)


def top_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    members = cohort_actions(spark, data_dir)
    top = categories.top_categories(
        categories.category_scores(categories.category_action_counts(members)), TOP_CATEGORIES
    )
    return categories.top_category_clicks(members, top)


def category_session_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_session_clicks(top_category_clicks(spark, data_dir))


def top_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.top_sessions_per_category(category_session_clicks(spark, data_dir), TOP_SESSIONS)


def top_session_details(spark: SparkSession, data_dir: str) -> DataFrame:
    members = cohort_actions(spark, data_dir)
    top = categories.top_categories(
        categories.category_scores(categories.category_action_counts(members)), TOP_CATEGORIES
    )
    ranked = categories.top_sessions_per_category(
        categories.category_session_clicks(categories.top_category_clicks(members, top)), TOP_SESSIONS
    )
    return categories.top_session_details(members, ranked)
