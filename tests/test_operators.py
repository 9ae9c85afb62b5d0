"""Operators on small hand-built rows: bucket edges, time parsing, task
parameters, sampling laws, co-click pairs and the daily session merge."""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickweave import schema
from clickweave.functions.times import parse_action_time
from clickweave.operators import category_mix, cooccurrence, sampling, sessions, traffic
from clickweave.plans.tasks import TaskError, load_task, task_params


def actions_frame(spark, rows):
    """Rows of (action_date, user_id, session_id, page_id, action_time, action,
    click_category_id); the other columns are filled in. Made up for the tests."""
    full = []
    for i, (day, user, session, page, time_text, action, cat) in enumerate(rows):
        full.append(
            (day, user, session, page, time_text, action, "", cat if action == "click" else 0, 1,
             cat if action == "order" else 0, 1, cat if action == "pay" else 0, 1,
             dt.datetime(2026, 3, 20) + dt.timedelta(seconds=i))
        )
    return spark.createDataFrame(full, schema.VISIT_ACTIONS)


def test_parse_action_time_rejects_odd_shapes(spark):
    texts = ["2026-03-02 07:05:09", "2026-03-02 7:05:09", "2026-03-02T07:05:09", "2026-03-02 07:05:09.250",
             "0000-00-00 00:00:00", "", None, "2026-02-30 10:00:00", "2026-03-02 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_action_time(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2026, 3, 2, 7, 5, 9)
    assert got[1:] == [None] * 8


@pytest.mark.parametrize(
    "seconds,label",
    [(0, "1s_3s"), (3, "1s_3s"), (4, "4s_6s"), (9, "7s_9s"), (10, "10s_30s"), (29, "10s_30s"),
     (30, "30s_60s"), (59, "30s_60s"), (60, "1m_3m"), (179, "1m_3m"), (180, "3m_10m"), (599, "3m_10m"),
     (600, "10m_30m"), (1799, "10m_30m"), (1800, "30m"), (100000, "30m")],
)
def test_duration_bucket_edges(spark, seconds, label):
    start = dt.datetime(2026, 3, 2, 23, 59, 0)
    end = start + dt.timedelta(seconds=seconds)
    summary = spark.createDataFrame([("s", start, end, 5)], "session_id string, start_time timestamp_ntz, end_time timestamp_ntz, page_count bigint")
    row = sessions.session_profile(summary).first()
    assert row["duration_s"] == seconds and row["duration_bucket"] == label and row["step_bucket"] == "4_6"


def test_histogram_of_empty_cohort_is_zeros(spark):
    empty = spark.createDataFrame([], "session_id string, start_time timestamp_ntz, end_time timestamp_ntz, page_count bigint")
    row = sessions.session_histogram(sessions.session_profile(empty)).collect()
    assert len(row) == 1 and all(v == 0 for v in row[0])


def test_task_params_cases(spark):
    # Made-up task rows covering the accepted and rejected parameter shapes.
    rows = [
        (1, '{"minAge": 20, "maxAge": 50}'),
        (2, ' {"minAge": "21", "maxAge": 30.0, "minDate": "2026-03-08", "maxDate": "2026-03-14", "x": 1} '),
        (3, '{"minAge": 20.5, "maxAge": 50}'),
        (4, "{}"),
        (5, "[1, 2]"),
        (6, "not json"),
        (7, '{"minAge": 20, "maxAge": 50, "minDate": "03/08/2026"}'),
        (8, '{"minAge": 20}'),
        (8, '{"minAge": 30}'),
        (9, None),
    ]
    tasks = spark.createDataFrame([(i, None, None, None, None, None, None, p) for i, p in rows], schema.ANALYSIS_TASKS)
    got = {r["task_id"]: (r["valid"], r["min_age"], r["max_age"], r["min_date"], r["max_date"]) for r in task_params(tasks).collect()}
    assert got[1] == (True, 20, 50, None, None)
    assert got[2] == (True, 21, 30, dt.date(2026, 3, 8), dt.date(2026, 3, 14))
    assert got[3][0] is False and got[5][0] is False and got[6][0] is False and got[7][0] is False
    assert got[4] == (True, 0, 0, None, None)
    assert got[8][0] is False and got[9][0] is False
    with pytest.raises(TaskError):
        load_task(tasks, 8)
    with pytest.raises(TaskError):
        load_task(tasks, 42)


def test_sample_meets_quotas_and_ignores_partitioning(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [(f"s{i:04d}", base + dt.timedelta(hours=i % 7, minutes=i % 50), base + dt.timedelta(hours=i % 7, minutes=i % 50 + 1), 3)
            for i in range(700)]
    summary = spark.createDataFrame(rows, "session_id string, start_time timestamp_ntz, end_time timestamp_ntz, page_count bigint")
    results = []
    for parts in (1, 5, 13):
        profile = sessions.session_profile(summary.repartition(parts))
        quotas = sampling.hourly_quota(sessions.sessions_per_hour(profile), 50)
        sample = sampling.stratified_session_sample(profile, quotas, 50, 42)
        results.append(sorted(r["session_id"] for r in sample.collect()))
        per_hour = {r["session_hour"]: r["quota"] for r in quotas.collect()}
        counts = {r[0]: r[1] for r in sample.groupBy("session_hour").count().collect()}
        assert counts == per_hour
    assert results[0] == results[1] == results[2]
    assert len(set(results[0])) == len(results[0]) and 50 <= len(results[0]) <= 56


def test_sample_ranks_only_sessions_with_small_draws(spark):
    """Of a busy hour's sessions, made up for the test, few may be moved and ranked."""
    names = [f"s{i}" for i in range(20_000)]
    summary = spark.createDataFrame([(name,) for name in names], "session_id string").selectExpr(
        "session_id", "timestamp_ntz'2026-03-02 10:00:00' start_time", "timestamp_ntz'2026-03-02 10:05:00' end_time", "3L page_count")
    profile = sessions.session_profile(summary.repartition(64))
    quotas = sampling.hourly_quota(sessions.sessions_per_hour(profile), 50)
    sample = sampling.stratified_session_sample(profile, quotas, 50, 42)
    smallest = sorted(names, key=lambda name: hashlib.md5(f"42:{name}".encode()).hexdigest())[:50]
    assert sorted(row.session_id for row in sample.collect()) == sorted(smallest)
    ranked = sampling.sessions_near_quota(profile, quotas, 42)
    assert 50 <= ranked.count() <= 50 * 40


def test_co_click_pairs_match_brute_force(spark):
    rows = []
    for s in range(60):
        for c in range(s % 9 + 1):
            rows.append(("2026-03-02", 1, f"s{s}", 1, "2026-03-02 10:00:00", "click", (c * 7 + s) % 11))
    rows.append(("2026-03-02", 1, None, 1, "2026-03-02 10:00:00", "click", 3))
    rows.append(("2026-03-02", 1, "s1", 1, "2026-03-02 10:00:00", "Click", 10))
    actions = actions_frame(spark, rows)
    sets = {}
    for _, _, s, _, _, a, c in rows:
        if s is not None and a == "click":
            sets.setdefault(s, set()).add(c)
    want = {}
    for cats in sets.values():
        for a, b in itertools.combinations(sorted(cats), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    old = cooccurrence.BLOCK_ROWS
    cooccurrence.BLOCK_ROWS = 7
    try:
        got = {(r[0], r[1]): r[2] for r in cooccurrence.category_co_click_pairs(actions.repartition(3)).collect()}
    finally:
        cooccurrence.BLOCK_ROWS = old
    assert got == want


def test_resessionize_splits_after_thirty_minutes(spark):
    times = ["2026-03-02 10:00:00", "2026-03-02 10:30:00", "2026-03-02 11:00:01", "2026-03-02 11:00:01", "bad"]
    actions = actions_frame(spark, [("2026-03-02", 1, "s", 1, t, "click", 1) for t in times])
    got = sorted(tuple(r) for r in traffic.resessionize_by_inactivity(actions).collect())
    assert got == [
        ("s", 1, dt.datetime(2026, 3, 2, 10, 0), dt.datetime(2026, 3, 2, 10, 30), 2),
        ("s", 2, dt.datetime(2026, 3, 2, 11, 0, 1), dt.datetime(2026, 3, 2, 11, 0, 1), 2),
    ]


def test_top_categories_without_keeps_anonymous_rows(spark):
    rows = [("2026-03-02", u, "s", 1, "2026-03-02 10:00:00", a, c)
            for u, a, c in [(1, "click", 5), (1, "order", 5), (1, "pay", 5), (None, "click", 6), (None, "order", 6),
                            (None, "pay", 6), (2, "click", 6), (2, "click", 6)]]
    actions = actions_frame(spark, rows)
    excluded = spark.createDataFrame([(2,)], "user_id bigint")
    got = [tuple(r) for r in category_mix.top_categories_without(actions, excluded).orderBy("rank").collect()]
    assert got == [(5, 1, 1, 1, 1), (6, 1, 1, 1, 2)]
