"""Tables written run by run, strict parsing, and loops that must finish. The
log rows and task parameters are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from clickweave import schema
from clickweave.functions.times import parse_action_time
from clickweave.operators import cohort, traffic
from clickweave.operators.graphs import connected_components
from clickweave.plans import task_jobs
from clickweave.plans.tasks import TaskParams, task_params
from clickweave.sinks import runs
from clickweave.sinks.tables import read_report
from tests.test_operators import actions_frame

ROWS = StructType([StructField("task_id", LongType()), StructField("n", IntegerType())])


def place():
    return os.path.join(tempfile.mkdtemp(prefix="runs-"), "table")


def test_latest_run_wins_and_readers_keep_their_rows(spark):
    where = place()
    first = runs.write_run(spark.createDataFrame([(1, 10), (2, 20)], ROWS), where, [1, 2])
    early_reader = runs.read_run(spark, where, first, ROWS)
    runs.write_run(spark.createDataFrame([(2, 21)], ROWS), where, [2])
    assert {tuple(r) for r in runs.read_latest(spark, where, ROWS, "task_id").collect()} == {(1, 10), (2, 21)}
    runs.write_run(spark.createDataFrame([], ROWS), where, [1])
    assert {tuple(r) for r in runs.read_latest(spark, where, ROWS, "task_id").collect()} == {(2, 21)}
    assert {tuple(r) for r in early_reader.collect()} == {(1, 10), (2, 20)}
    assert runs.list_unused_runs(spark, where) == [f"{where}/runs/{first}"]


def test_a_run_without_commit_changes_nothing(spark):
    where = place()
    runs.write_run(spark.createDataFrame([(1, 10)], ROWS), where, [1])
    spark.createDataFrame([(1, 99)], ROWS).write.parquet(f"{where}/runs/stopped")
    assert [tuple(r) for r in runs.read_latest(spark, where, ROWS, "task_id").collect()] == [(1, 10)]
    assert runs.read_latest(spark, place(), ROWS, "task_id").count() == 0


def test_rerun_with_an_empty_cohort_replaces_the_task(spark):
    actions = actions_frame(spark, [("2026-03-02", 1, "s", 1, "2026-03-02 10:00:00", a, 5) for a in ("click", "order", "pay")])
    users = spark.createDataFrame([(1, "a", "f", 30, "x", 1)], schema.SITE_USERS)
    database = place()
    for ages, sampled in (((20, 50), 1), ((60, 70), 0)):
        task_jobs.write_task_reports(spark, actions, users, [TaskParams(1, *ages, None, None)], database)
        for table in ("session_random_extract", "top10_category", "top10_category_session"):
            assert read_report(spark, database, table, [1]).count() == sampled
        assert read_report(spark, database, "session_aggr_stat", [1]).first()["session_count"] == sampled


@pytest.mark.parametrize("text,valid", [
    ('{"minAge":20,"maxAge":50}', True), (' {"minAge":"+20"}\n', True), ('{"minAge":20} junk', False), ('{"minAge":20},{"a":1}', False),
    ('{"minAge":20}]', False), ('{"minAge":"20\\n"}', False), ('{"minDate":"2026-03-08\\n"}', False), ("", False), ('{"minAge":20}, "end of parameters"] [', False),
])
def test_task_parameters_are_one_json_object(spark, text, valid):
    tasks = spark.createDataFrame([(1, None, None, None, None, None, None, text)], schema.ANALYSIS_TASKS)
    assert task_params(tasks).first()["valid"] is valid


def test_text_forms_with_line_breaks_and_wide_spaces(spark):
    frame = spark.createDataFrame([("2026-03-02 07:05:09\n", "　Red Shoes  ")], "t string, search_keyword string")
    assert tuple(frame.select(parse_action_time(F.col("t")), traffic.normalized_keyword()).first()) == (None, "red shoes")


def test_a_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(150)], "a long, b long")
    assert {r["component"] for r in connected_components(chain).collect()} == {0}


def test_hot_user_is_split(spark):
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(0, 60000, 1, 8).select(F.when(F.col("id") % 5 < 3, 1).otherwise(F.col("id")).alias("user_id"), F.md5(F.col("id").cast("string")).alias("x"), F.lit(dt.date(2026, 3, 2)).alias("day"))
        users = spark.range(60000).select(F.col("id").alias("user_id"), F.lit(30).alias("age"))
        tasks = spark.createDataFrame([(1, 20, 50, None, None)], "task_id long, min_age int, max_age int, min_date date, max_date date")
        joined = cohort.fan_out(rows, cohort.user_tasks(users, tasks))
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
