"""Visits and order outcomes of a log that lands in pieces, with the streams
stopped in between, against plain Python over the whole log."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest

from clickweave import schema, sources
from clickweave.streaming import followups
from clickweave.streaming.runner import action_stream
from tests.conftest import data_dir, duck_for
from tests.test_journeys import parsed

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def log(request):
    columns = ", ".join(schema.ACTION_IDENTITY)
    rows = duck_for(data_dir(request.param)).execute(f"SELECT arrival_ts AT TIME ZONE 'UTC', {columns} FROM visit_actions").fetchall()
    return request.param, [dict(zip(["arrival", *schema.ACTION_IDENTITY], row)) for row in rows]


def run_in_pieces(spark, folder, start, pieces):
    """Lands the log up to each arrival day, running the stream each time."""
    place = tempfile.mkdtemp(prefix="followups-")
    actions, before = sources.visit_actions(spark, data_dir(folder)), ""
    for day in pieces:
        landed = actions.where(f"action_date > '{before}' AND action_date <= '{day}'")
        landed.coalesce(2).write.parquet(f"{place}/log/{day}")
        start(action_stream(spark, f"{place}/log/*", 1 if day == pieces[0] else None), os.path.join(place, "out"), os.path.join(place, "checkpoint"))
        before = day
    return place


def in_time(row):
    time = parsed(row["action_time"])
    return time if time and row["arrival"] <= time + HOUR else None


def test_visits(spark, log):
    folder, rows = log
    place = run_in_pieces(spark, folder, followups.start_closed_visits, ["2026-03-05", "2026-03-10", "2026-04-01"])
    sessions, now = defaultdict(set), max(row["arrival"] for row in rows)
    for row in rows:
        if row["session_id"] is not None and (time := in_time(row)):
            sessions[row["session_id"]].add((time, tuple(str(row[name]) for name in schema.ACTION_IDENTITY), row["action"]))
    want = set()
    for session, actions in sessions.items():
        visits = []
        for time, _, action in sorted(actions, key=lambda one: one[0]):
            if not visits or time - visits[-1][-1][0] > HOUR / 2:
                visits.append([])
            visits[-1].append((time, action))
        for visit in visits:
            if now > visit[-1][0] + 1.5 * HOUR:
                kinds = [action for _, action in visit]
                want.add((session, visit[0][0], visit[-1][0], len(visit), kinds.count("order"), kinds.count("pay")))
    found = [tuple(row) for row in spark.read.schema(followups.VISITS).parquet(f"{place}/out").collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_orders(spark, log):
    folder, rows = log
    place = run_in_pieces(spark, folder, followups.start_order_outcomes, ["2026-03-07", "2026-04-01"])
    orders, payments, now = set(), defaultdict(set), max(row["arrival"] for row in rows)
    for row in rows:
        if row["user_id"] is not None and row["action"] in ("order", "pay") and (time := in_time(row)):
            product = row[f"{row['action']}_product_id"]
            if product is not None and row["action"] == "order":
                orders.add((row["user_id"], product, time))
            elif product is not None:
                payments[row["user_id"], product].add(time)
    want = {
        (user, product, time, min((paid for paid in payments[user, product] if time <= paid <= time + HOUR), default=None))
        for user, product, time in orders
        if now > time + 2 * HOUR
    }
    found = [tuple(row) for row in spark.read.schema(followups.OUTCOMES).parquet(f"{place}/out").collect()]
    assert len(found) == len(set(found)) and set(found) == want


START = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def made_up(session, time, action, arrival, product=1):
    return ("2026-03-02", 1, session, 1, time, action, "", 1, 1, 1, product, 1, product, arrival)


def land(spark, place, start, name, *rows):
    """Lands made-up rows as one file and runs the stream over it."""
    spark.createDataFrame(rows, schema.VISIT_ACTIONS).coalesce(1).write.parquet(f"{place}/log/{name}")
    start(action_stream(spark, f"{place}/log/*"), f"{place}/out", f"{place}/checkpoint")


def test_rows_that_do_not_count_move_the_clock(spark):
    place = tempfile.mkdtemp(prefix="clock-")

    def closed_after(name, *row):
        land(spark, place, followups.start_closed_visits, name, made_up(*row))
        return spark.read.schema(followups.VISITS).parquet(f"{place}/out").count()

    assert closed_after("1", "a", "2026-03-02 10:00:00", "click", START) == 0
    assert closed_after("2", None, "", "click", START + 1.5 * HOUR) == 0
    assert closed_after("3", None, "", "click", START + 1.5 * HOUR + dt.timedelta(microseconds=1)) == 1
    assert closed_after("4", "a", "2026-03-02 10:00:00", "click", START + 3 * HOUR) == 1  # a late copy doesn't count


def test_payments_that_arrive_before_their_order(spark):
    place = tempfile.mkdtemp(prefix="orders-")
    second = dt.timedelta(seconds=1)
    pay = [made_up("b", f"2026-03-02 {time}", "pay", START + HOUR) for time in ("10:59:59", "11:00:00", "10:30:00")]
    land(spark, place, followups.start_order_outcomes, "1", *pay, made_up("b", "2026-03-02 10:10:00", "pay", START + HOUR, 2))
    ordered = [made_up("a", f"2026-03-02 {time}", "order", START + HOUR + second) for time in ("10:00:01", "10:30:00", "10:30:01", "11:00:01")]
    land(spark, place, followups.start_order_outcomes, "2", *ordered, made_up("a", "2026-03-02 10:10:01", "order", START + HOUR + second, 2))
    land(spark, place, followups.start_order_outcomes, "3", made_up(None, None, None, START + 3 * HOUR + second))
    found = {(r.product_id, str(r.order_time)[11:]): r.paid_time and str(r.paid_time)[11:] for r in spark.read.schema(followups.OUTCOMES).parquet(f"{place}/out").collect()}
    assert found == {(1, "10:00:01"): "10:30:00", (1, "10:30:00"): "10:30:00", (1, "10:30:01"): "10:59:59", (2, "10:10:01"): None}
