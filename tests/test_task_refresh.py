"""Refreshing task reports after new log days. The log rows are made up for
the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from clickweave import schema
from clickweave.plans import task_jobs, task_refresh
from clickweave.sinks import tables
from clickweave.sinks.runs import latest_runs
from tests.test_operators import actions_frame

COVERED = dt.date(2026, 3, 3)
# Task 1 covers all days, task 2 only the first two, task 3 ages that nobody has; task 4 is malformed.
TASKS = [(1, '{"minAge":20,"maxAge":50}'), (2, '{"minAge":20,"maxAge":50,"maxDate":"2026-03-03"}'), (3, '{"minAge":90,"maxAge":95}'), (4, "{oops")]


@pytest.fixture(scope="module")
def inputs(spark):
    rows = [
        (f"2026-03-0{day}", user, f"s{user}{day % 2}", page, f"2026-03-0{day} 10:0{page}:00", action, 5)
        for day in (2, 3, 4, 5) for user in (1, 2, 3) for page, action in enumerate(("click", "order", "pay"))
    ]
    users = [(1, "a", "f", 30, "x", 1), (1, "a", "f", 31, "x", 1), (2, "b", "m", 60, "x", 1)]
    tasks = [(task, None, None, None, None, None, None, param) for task, param in TASKS]
    return actions_frame(spark, rows), spark.createDataFrame(users, schema.SITE_USERS), spark.createDataFrame(tasks, schema.ANALYSIS_TASKS)


def started(spark, inputs):
    actions, users, tasks = inputs
    database = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "reports")
    task_jobs.run_all_tasks(spark, actions.where(f"action_date <= '{COVERED}'"), users, tasks, database)
    return database


def contents(spark, database):
    return {name: sorted(map(tuple, tables.read_report(spark, database, name).collect()), key=str) for name in tables.REPORT_TABLES}


@pytest.fixture(scope="module")
def whole(spark, inputs):
    database = os.path.join(tempfile.mkdtemp(prefix="whole-"), "reports")
    task_jobs.run_all_tasks(spark, *inputs, database)
    return contents(spark, database)


WANTED = {(1, 12, True), (2, 0, False), (3, 0, False)}  # user 1 has two records, so each of six rows counts twice


def test_only_tasks_that_gained_actions_run_again(spark, inputs, whole):
    database = started(spark, inputs)
    location = tables.table_location(database, "session_aggr_stat")
    before = latest_runs(spark, location)
    assert contents(spark, database) != whole
    assert set(map(tuple, task_refresh.refresh_stale_tasks(spark, *inputs, database, COVERED).collect())) == WANTED
    assert contents(spark, database) == whole
    after = latest_runs(spark, location)
    assert sorted(after.values()) == [["1"], ["2", "3"]] and set(before) < set(after)
    assert set(map(tuple, task_refresh.refresh_stale_tasks(spark, *inputs, database, COVERED).collect())) == WANTED
    assert latest_runs(spark, location) == after


def test_a_stopped_refresh_is_finished(spark, inputs, whole, monkeypatch):
    database = started(spark, inputs)
    write, written = task_jobs.replace_task_rows, []

    def stop_at_the_third(frame, where, table, ids):
        if len(written) == 2:
            raise KeyboardInterrupt
        written.append(table)
        return write(frame, where, table, ids)

    monkeypatch.setattr(task_jobs, "replace_task_rows", stop_at_the_third)
    with pytest.raises(KeyboardInterrupt):
        task_refresh.refresh_stale_tasks(spark, *inputs, database, COVERED)
    monkeypatch.setattr(task_jobs, "replace_task_rows", write)
    assert set(map(tuple, task_refresh.refresh_stale_tasks(spark, *inputs, database, COVERED).collect())) == WANTED
    assert contents(spark, database) == whole
