"""Data-quality reports over a data folder's raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave import sources
from clickweave.operators import quality


def dedup_visit_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_actions(sources.visit_actions(spark, data_dir))


def duplicate_action_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_action_report(sources.visit_actions(spark, data_dir))


def late_actions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_actions_by_day(sources.visit_actions(spark, data_dir))


def orphan_action_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_action_users(sources.visit_actions(spark, data_dir), sources.site_users(spark, data_dir))


def conflicting_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_user_records(sources.site_users(spark, data_dir))


def shared_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shared_session_ids(sources.visit_actions(spark, data_dir))
