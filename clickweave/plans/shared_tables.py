"""Tables that others read: the traffic cube behind dashboards, and the copy of
the action log for outside analysts. Every run writes its own files and then
commits (see ``sinks.runs``), so readers are never disturbed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave import sources
from clickweave.operators.cube import traffic_cube
from clickweave.operators.release import released_actions
from clickweave.sinks.runs import read_run, write_run
from clickweave.sinks.warehouse import database_for

# For trying the release out; codes made with a known secret can be traced back.
TRIAL_SECRET = "blue-kite"


def _written(frame: DataFrame, location: str) -> DataFrame:
    return read_run(frame.sparkSession, location, write_run(frame, location, [None]), frame.schema)


def write_traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the folder's traffic cube; returns the rows written."""
    cube = traffic_cube(sources.visit_actions(spark, data_dir), sources.site_users(spark, data_dir))
    return _written(cube, f"{database_for(spark, data_dir)}/traffic_cube")


def release_action_log(spark: SparkSession, data_dir: str, secret: str = TRIAL_SECRET, min_users: int = 5) -> DataFrame:
    """Write the shareable copy of the folder's action log; returns its rows."""
    released = released_actions(sources.visit_actions(spark, data_dir), secret, min_users)
    return _written(released, f"{database_for(spark, data_dir)}/released_actions")
