"""Loading the raw tables into typed tables.

``ingest_actions`` validates every row of the raw log once. Valid rows are
typed (the day becomes a date, the time a ``timestamp_ntz``) and written to a
table partitioned by day; the others keep their raw values and go to a
quarantine table with the first check they failed. A load replaces each log
day that it covers in both tables (see ``sinks.runs``), so rerunning it, also
after a failure part way or beside another load, leaves a day's rows once.

``load_users`` types the user dimension and flags implausible ages, keeping
every record: cohort joins use all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from clickweave import schema, sources
from clickweave.functions.times import parse_action_time
from clickweave.functions.validation import age_ok, invalid_reason
from clickweave.sinks.runs import read_run, write_run
from clickweave.sinks.warehouse import database_for

TYPED_USERS = StructType(schema.SITE_USERS.fields + [StructField("age_ok", BooleanType())])
QUARANTINE = StructType(schema.VISIT_ACTIONS.fields + [StructField("reason", StringType())])


def checked_actions(actions: DataFrame) -> DataFrame:
    """The raw rows with ``reason`` (null for valid rows)."""
    return actions.select(*schema.ACTION_COLUMNS, invalid_reason().alias("reason"))


def typed_actions(checked: DataFrame) -> DataFrame:
    """The valid rows with typed day and time columns."""
    valid = checked.where(F.col("reason").isNull())
    return valid.select(
        *[
            F.try_to_date(F.col("action_date"), "yyyy-MM-dd").alias(c)
            if c == "action_date"
            else parse_action_time(F.col("action_time")).alias(c)
            if c == "action_time"
            else F.col(c)
            for c in schema.ACTION_COLUMNS
        ]
    )


def quarantined_actions(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


def ingest_actions(actions: DataFrame, database: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed valid rows to ``<database>/visit_actions`` and the
    rejected rows to ``<database>/visit_actions_quarantine``, both by day;
    returns the rows written to each.

    The two writes each scan the raw log once; validation is a projection, so
    both stay single map-only stages with no shuffle. Only the labels of the
    log's days reach the driver.
    """
    checked = checked_actions(actions)
    days = [row[0] for row in actions.select("action_date").distinct().collect()]
    written = []
    for rows, table, schema_ in (
        (typed_actions(checked), "visit_actions", schema.TYPED_ACTIONS),
        (quarantined_actions(checked), "visit_actions_quarantine", QUARANTINE),
    ):
        location = f"{database}/{table}"
        written.append(read_run(actions.sparkSession, location, write_run(rows, location, days, "action_date"), schema_))
    return written[0], written[1]


def typed_users(users: DataFrame) -> DataFrame:
    return users.select(*schema.USER_COLUMNS, age_ok().alias("age_ok"))


def load_users(users: DataFrame, database: str) -> DataFrame:
    """Write the typed users, all as one part; returns the rows written."""
    location = f"{database}/site_users"
    return read_run(users.sparkSession, location, write_run(typed_users(users), location, [None]), TYPED_USERS)


# --- entry points over a data folder -------------------------------------------


def ingest_visit_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's raw log; the typed table of valid rows."""
    return ingest_actions(sources.visit_actions(spark, data_dir), database_for(spark, data_dir))[0]


def quarantine_invalid_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's raw log; the quarantined rows with their reason."""
    return ingest_actions(sources.visit_actions(spark, data_dir), database_for(spark, data_dir))[1]


def load_site_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's user dimension; the typed users table."""
    return load_users(sources.site_users(spark, data_dir), database_for(spark, data_dir))
