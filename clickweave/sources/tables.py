"""Typed readers for the three source tables.

Each table lives under a data folder as ``<folder>/<name>.parquet`` (a file or
a directory of part files). Reading with the declared schema avoids schema
inference over the whole table and fixes the column types the jobs expect;
Parquet still prunes columns and receives pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickweave import schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, table_schema: StructType) -> DataFrame:
    return spark.read.schema(table_schema).parquet(table_path(data_dir, name))


def visit_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw action log: one row per logged action, times as text."""
    return read_table(spark, data_dir, "visit_actions", schema.VISIT_ACTIONS)


def site_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension, every record as delivered."""
    return read_table(spark, data_dir, "site_users", schema.SITE_USERS)


def analysis_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task table: one row per analysis task with its JSON parameters."""
    return read_table(spark, data_dir, "analysis_tasks", schema.ANALYSIS_TASKS)
