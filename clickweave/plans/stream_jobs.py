"""The streaming queries over a data folder's action log.

Each function runs its query over everything in the folder's log that has
not been processed yet (resuming from its checkpoint), then returns the
query's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave import sources
from clickweave.operators.cohort import filter_age_range
from clickweave.sinks.warehouse import database_for, read_or_empty
from clickweave.streaming import reports
from clickweave.streaming.runner import action_stream, stream_checkpoint, table_stream_path

COHORT_MIN_AGE = 20
COHORT_MAX_AGE = 50
# A first run takes its backlog in batches of this many files.
FILES_PER_BATCH = 1000


def _setup(spark: SparkSession, data_dir: str, query: str, max_files_per_trigger: int = FILES_PER_BATCH):
    stream = action_stream(spark, table_stream_path(data_dir), max_files_per_trigger)
    tables = database_for(spark, data_dir)
    return stream, tables, stream_checkpoint(spark, data_dir, tables, query)


def _ingest(spark: SparkSession, data_dir: str, query: str) -> str:
    """Run the stream ingest over what has arrived. Each query has its own
    tables and checkpoint, so they can run side by side."""
    stream, tables, checkpoint = _setup(spark, data_dir, query)
    reports.start_ingest(stream, f"{tables}/{query}", checkpoint)
    return f"{tables}/{query}"


def stream_ingest_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid actions of the streamed log, each once at its first arrival."""
    tables = _ingest(spark, data_dir, "stream_ingest_actions")
    return read_or_empty(spark, f"{tables}/stream_visit_actions", reports.INGESTED).drop("batch_id")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream ingest's quarantine, with the table's own name."""
    tables = _ingest(spark, data_dir, "stream_quarantine")
    return read_or_empty(spark, f"{tables}/stream_visit_actions_quarantine", reports.QUARANTINED).drop("batch_id")


def stream_quarantine_invalid_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invalid actions of the streamed log, each once at its first
    arrival, with the first check that it failed."""
    tables = _ingest(spark, data_dir, "stream_quarantine_invalid_actions")
    return read_or_empty(spark, f"{tables}/stream_visit_actions_quarantine", reports.QUARANTINED).drop("batch_id")


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, tables, checkpoint = _setup(spark, data_dir, "stream_category_counts")
    reports.start_category_counts(stream, f"{tables}/stream_category_counts", checkpoint)
    return spark.read.parquet(f"{tables}/stream_category_counts")


def stream_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, tables, checkpoint = _setup(spark, data_dir, "stream_top_categories")
    reports.start_top_categories(stream, f"{tables}/stream_top_categories", checkpoint)
    return spark.read.parquet(f"{tables}/stream_top_categories")


def stream_hourly_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, tables, checkpoint = _setup(spark, data_dir, "stream_hourly_action_counts")
    reports.start_hourly_action_counts(stream, f"{tables}/stream_hourly_action_counts", checkpoint)
    return spark.read.parquet(f"{tables}/stream_hourly_action_counts")


def stream_hourly_counts_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, tables, checkpoint = _setup(spark, data_dir, "stream_hourly_counts_with_watermark")
    location = f"{tables}/stream_hourly_counts_with_watermark"
    reports.start_hourly_counts_with_watermark(stream, location, checkpoint)
    return spark.read.schema(
        "window_start timestamp_ntz, window_end timestamp_ntz, action string, actions bigint"
    ).parquet(location)


def stream_active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, tables, checkpoint = _setup(spark, data_dir, "stream_active_sessions")
    reports.start_active_sessions(stream, f"{tables}/stream_active_sessions", checkpoint)
    return spark.read.parquet(f"{tables}/stream_active_sessions")


def stream_session_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, tables, checkpoint = _setup(spark, data_dir, "stream_session_histogram")
    members = filter_age_range(sources.site_users(spark, data_dir), COHORT_MIN_AGE, COHORT_MAX_AGE).select("user_id")
    reports.start_session_histogram(stream, members, tables, checkpoint)
    pages = read_or_empty(spark, f"{tables}/stream_session_pages", reports.SESSION_PAGES)
    return reports.session_pages_histogram(pages).select(*[F.col(c) for c in reports.HISTOGRAM.fieldNames()])
