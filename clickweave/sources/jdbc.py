"""Reading the task table from a relational database.

Tasks are usually kept in an operational database. Spark's JDBC reader pushes
the ``task_id`` predicate down into the database query, so fetching one task
reads one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave import schema


def jdbc_tasks(
    spark: SparkSession, url: str, table: str = "task", properties: dict[str, str] | None = None
) -> DataFrame:
    """The task table behind a JDBC URL, projected to the task columns it has.

    ``properties`` carries the driver class, user and password; they come from
    the caller, never from this library.
    """
    frame = spark.read.jdbc(url, table, properties=properties or {})
    wanted = [f.name for f in schema.ANALYSIS_TASKS.fields if f.name in frame.columns]
    out = frame.select(*wanted)
    for field in schema.ANALYSIS_TASKS.fields:
        if field.name in out.columns:
            out = out.withColumn(field.name, out[field.name].cast(field.dataType))
    return out
