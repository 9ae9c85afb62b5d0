"""Report tables: their columns, and writing and reading them by task.

Every report row carries the task id it belongs to. A task's rows are replaced
as a whole by the latest run that covered the task (see ``sinks.runs``), also
by one that found no rows for it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType, StringType

from clickweave.functions.buckets import HISTOGRAM_COLUMNS
from clickweave.sinks.runs import read_latest, read_run, write_run

TASK_ID = StructField("task_id", LongType())

REPORT_SCHEMAS = {
    "session_aggr_stat": StructType([TASK_ID] + [StructField(c, LongType()) for c in HISTOGRAM_COLUMNS]),
    "session_random_extract": StructType(
        [
            TASK_ID,
            StructField("session_id", StringType()),
            StructField("start_time", TimestampNTZType()),
            StructField("end_time", TimestampNTZType()),
        ]
    ),
    "top10_category": StructType(
        [
            TASK_ID,
            StructField("category_id", LongType()),
            StructField("click_count", LongType()),
            StructField("order_count", LongType()),
            StructField("pay_count", LongType()),
        ]
    ),
    "top10_category_session": StructType(
        [
            TASK_ID,
            StructField("category_id", LongType()),
            StructField("session_id", StringType()),
            StructField("click_count", LongType()),
        ]
    ),
}

REPORT_TABLES = list(REPORT_SCHEMAS)


def table_location(database: str, table: str) -> str:
    return f"{database.rstrip('/')}/{table}"


def read_report(spark: SparkSession, database: str, table: str, task_ids: Iterable[int] | None = None) -> DataFrame:
    """A report table with ``task_id`` first; optionally only some tasks."""
    frame = read_latest(spark, table_location(database, table), REPORT_SCHEMAS[table], "task_id")
    return frame if task_ids is None else frame.where(F.col("task_id").isin(list(task_ids)))


def replace_task_rows(frame: DataFrame, database: str, table: str, task_ids: Iterable[int]) -> DataFrame:
    """Write ``frame`` (with ``task_id``) so that the listed tasks hold exactly
    its rows afterwards; returns what was written."""
    schema, location = REPORT_SCHEMAS[table], table_location(database, table)
    ordered = frame.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return read_run(frame.sparkSession, location, write_run(ordered, location, task_ids), schema)


def report_row_counts(reports: dict[str, DataFrame]) -> DataFrame:
    """Rows per task in each of the given reports: ``task_id, row_count, report``."""
    parts = [
        frame.groupBy("task_id").agg(F.count(F.lit(1)).alias("row_count")).withColumn("report", F.lit(table))
        for table, frame in reports.items()
    ]
    return reduce(DataFrame.unionByName, parts)
