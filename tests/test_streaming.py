"""Streaming queries over a landing folder that receives files one by one,
stopped and restarted between arrivals, against the same rows in batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from clickweave import schema
from clickweave.operators import categories, sessions
from clickweave.streaming import reports
from clickweave.streaming.runner import action_stream

ARROW = pa.schema(
    [(f.name, pa.string() if f.dataType.simpleString() == "string" else pa.int64()) for f in schema.VISIT_ACTIONS.fields[:-1]]
    + [("arrival_ts", pa.timestamp("us", tz="UTC"))]
)


def row(day, user, session, page, time_text, action, cat, arrival_minute):
    """A made-up log row; category and product sit in the action's own columns."""
    return {
        "action_date": day, "user_id": user, "session_id": session, "page_id": page, "action_time": time_text,
        "action": action, "search_keyword": "",
        "click_category_id": cat if action == "click" else 0, "click_product_id": 1,
        "order_category_id": cat if action == "order" else 0, "order_product_id": 1,
        "pay_category_id": cat if action == "pay" else 0, "pay_product_id": 1,
        "arrival_ts": dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=arrival_minute),
    }


FILES = [
    [row("2026-03-02", 1, "a", 1, "2026-03-02 10:00:00", "click", 5, 1),
     row("2026-03-02", 1, "a", 1, "2026-03-02 10:00:00", "click", 5, 1),
     row("2026-03-02", 2, "b", 2, "2026-03-02 10:01:00", "order", 5, 2),
     row("2026-03-02", None, "c", 2, "2026-03-02 10:02:00", "pay", 5, 3)],
    [row("2026-03-02", 1, "a", 3, "2026-03-02 10:20:00", "pay", 6, 30),
     row("2026-03-02", 2, "b", 2, "2026-03-02 10:01:00", "order", 5, 31),
     row("2026-03-02", 3, "d", 4, "2026-03-02 7:00:00", "click", 6, 32)],
    [row("2026-03-03", 1, "a", 4, "2026-03-02 09:59:58", "click", 6, 1500),
     row("2026-03-03", 2, "b", 5, "2026-03-02 11:30:00", "pay", 5, 1501),
     row("2026-03-03", 3, "d", 4, "2026-03-02 7:00:00", "click", 6, 1502)],
]


def land(folder, index):
    pq.write_table(pa.Table.from_pylist(FILES[index], schema=ARROW), os.path.join(folder, f"part-{index:03d}.parquet"))


def all_rows(spark):
    return spark.createDataFrame([tuple(r.values()) for f in FILES for r in f], schema.VISIT_ACTIONS)


def run_in_two_parts(spark, start):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    checkpoint = os.path.join(work, "checkpoint")
    land(landing, 0)
    land(landing, 1)
    start(action_stream(spark, landing, 1), work, checkpoint)
    land(landing, 2)
    start(action_stream(spark, landing, 1), work, checkpoint)
    return work


def test_category_counts_survive_restart(spark):
    work = run_in_two_parts(spark, lambda s, w, c: reports.start_category_counts(s, os.path.join(w, "out"), c))
    got = {tuple(r) for r in spark.read.parquet(os.path.join(work, "out")).collect()}
    want = {tuple(r) for r in categories.category_action_counts(all_rows(spark)).collect()}
    assert got == want


def test_ingest_keeps_first_arrival_once(spark):
    work = run_in_two_parts(spark, reports.start_ingest)
    valid = spark.read.parquet(os.path.join(work, "stream_visit_actions")).drop("batch_id")
    got = sorted((r["session_id"], r["page_id"], r["arrival_ts"].replace(tzinfo=None)) for r in valid.collect())
    base = dt.datetime(2026, 3, 2)
    assert got == [
        ("a", 1, base + dt.timedelta(minutes=1)),
        ("a", 3, base + dt.timedelta(minutes=30)),
        ("a", 4, base + dt.timedelta(minutes=1500)),
        ("b", 2, base + dt.timedelta(minutes=2)),
        ("b", 5, base + dt.timedelta(minutes=1501)),
    ]
    quarantine = spark.read.parquet(os.path.join(work, "stream_visit_actions_quarantine")).collect()
    assert sorted(r["reason"] for r in quarantine) == ["bad_action_time", "null_user_id"]


def test_session_histogram_follows_late_rows(spark):
    members = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    work = run_in_two_parts(spark, lambda s, w, c: reports.start_session_histogram(s, members, w, c))
    got = spark.read.parquet(os.path.join(work, "stream_session_histogram")).first()
    cohort = all_rows(spark).join(members, "user_id")
    want = sessions.session_histogram(sessions.session_profile(sessions.session_summary(cohort))).first()
    assert got.asDict() == want.asDict()
    assert want["session_count"] == 2 and want["dur_10s_30s"] == 0 and want["dur_30m"] == 1


def test_hourly_counts_include_late_rows(spark):
    work = run_in_two_parts(spark, lambda s, w, c: reports.start_hourly_action_counts(s, os.path.join(w, "out"), c))
    got = {(r["window_start"], r["action"]): r["actions"] for r in spark.read.parquet(os.path.join(work, "out")).collect()}
    assert got[(dt.datetime(2026, 3, 2, 9), "click")] == 1
    assert got[(dt.datetime(2026, 3, 2, 10), "click")] == 2
    assert sum(got.values()) == sum(1 for f in FILES for r in f if " 7:" not in r["action_time"])
