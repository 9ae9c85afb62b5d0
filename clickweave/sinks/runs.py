"""Tables written run by run, each part replaced as a whole.

A table's rows belong to parts: the tasks of a report table, the days of a log
table. Every run writes its rows to a folder of its own and then commits: one
small file names the run and the parts that it covers, also those it has no
rows for. Readers take each part from the latest committed run that covers it.

So overlapping runs never touch each other's files, a report stays readable
while others run, a stopped run changes nothing, and a new result without rows
replaces the old one. Files of earlier runs stay until ``list_unused_runs``
says that they can go and their owner removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "part string, run string, committed_at bigint"


def part_key(column: str) -> Column:
    """A part's name: the column as text, empty for null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def write_run(frame: DataFrame, location: str, parts: Iterable[object], partition_by: str | None = None) -> str:
    """Write ``frame`` as a new run that covers ``parts``; returns the run.

    ``parts`` are the values of the part column, None for null, as few as a
    table has tasks or days. ``partition_by`` gives each part a folder.
    """
    spark = frame.sparkSession
    run = uuid.uuid4().hex
    writer = frame.write.partitionBy(partition_by) if partition_by else frame.write
    writer.parquet(f"{location}/runs/{run}")
    rows = [("" if part is None else str(part), run, time.time_ns()) for part in parts]
    spark.createDataFrame(rows, COMMITS).coalesce(1).write.parquet(f"{location}/commits/{run}")
    return run


def _commits(spark: SparkSession, location: str) -> DataFrame:
    try:
        return spark.read.schema(COMMITS).parquet(f"{location}/commits/*")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], COMMITS)


def latest_runs(spark: SparkSession, location: str) -> dict[str, list[str]]:
    """The runs that hold current parts, each with those parts."""
    latest = _commits(spark, location).groupBy("part").agg(F.max(F.struct("committed_at", "run")).run.alias("run"))
    found: dict[str, list[str]] = {}
    for part, run in latest.collect():
        found.setdefault(run, []).append(part)
    return found


def commit_times(spark: SparkSession, location: str) -> dict[str, int]:
    """When each part was last committed, in nanoseconds."""
    return dict(_commits(spark, location).groupBy("part").agg(F.max("committed_at")).collect())


def read_run(spark: SparkSession, location: str, run: str, schema: StructType) -> DataFrame:
    """The rows of one run, columns in the schema's order."""
    return spark.read.schema(schema).parquet(f"{location}/runs/{run}").select(*schema.fieldNames())


def read_latest(spark: SparkSession, location: str, schema: StructType, part_column: str) -> DataFrame:
    """Every part's rows as its latest committed run left them."""
    frames = [
        read_run(spark, location, run, schema).where(part_key(part_column).isin(parts))
        for run, parts in latest_runs(spark, location).items()
    ]
    return reduce(DataFrame.union, frames) if frames else spark.createDataFrame([], schema)


def list_unused_runs(spark: SparkSession, location: str) -> list[str]:
    """Folders of committed runs that no longer hold a current part."""
    used = latest_runs(spark, location)
    runs = [row[0] for row in _commits(spark, location).select("run").distinct().collect()]
    return [f"{location}/runs/{run}" for run in sorted(runs) if run not in used]
