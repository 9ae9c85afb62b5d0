"""Stored daily summaries and heavy hitters against exact counts. The log rows
are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickweave import schema, sources
from clickweave.operators import sketches
from clickweave.plans import active_users
from tests.conftest import data_dir, duck_for
from tests.test_journeys import parsed
from tests.test_operators import actions_frame


def place():
    return os.path.join(tempfile.mkdtemp(prefix="summaries-"), "tables")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranges_are_close_to_exact_counts(spark, folder):
    users = defaultdict(set)
    for user, text in duck_for(data_dir(folder)).execute("SELECT user_id, action_time FROM visit_actions WHERE user_id IS NOT NULL").fetchall():
        if time := parsed(text):
            users[time.date()].add(user)
    summaries = active_users.update_summaries(sources.visit_actions(spark, data_dir(folder)), place())
    found = {(row.day, row.range_days): row.est_users for row in active_users.users_over_ranges(summaries, [1, 7, 30]).collect()}
    assert set(found) == {(day, length) for day in users for length in (1, 7, 30)}
    for (day, length), estimate in found.items():
        exact = len(set().union(*(own for other, own in users.items() if dt.timedelta(0) <= day - other < dt.timedelta(days=length))))
        assert abs(estimate - exact) <= 0.05 * exact


def test_landed_days_are_read_once_and_may_land_twice(spark):
    # Users 0 to 9 on the first day, one of them in a row that lands two days later; others on each later day.
    rows = [(f"2026-03-0{day}", user, "s", 1, f"2026-03-0{day} 10:00:00", "click", 1) for day in (2, 3, 4) for user in range(10 * (day - 2), 10 * (day - 1))]
    rows += [("2026-03-04", 99, "s", 1, "2026-03-02 10:00:00", "click", 1), ("2026-03-04", 98, "s", 1, "", "click", 1), ("2026-03-04", None, "s", 1, "2026-03-02 10:00:00", "click", 1)]
    log, database = actions_frame(spark, rows), place()

    def counts(summaries):
        return {(row.day.day, row.range_days): round(row.est_users) for row in active_users.users_over_ranges(summaries, [1, 2]).collect()}

    first = active_users.update_summaries(log.where("action_date <= '2026-03-03'"), database)
    assert counts(first) == {(2, 1): 10, (2, 2): 10, (3, 1): 10, (3, 2): 20}
    # The earlier days are no longer in the log.
    whole = {(2, 1): 11, (2, 2): 11, (3, 1): 10, (3, 2): 21, (4, 1): 10, (4, 2): 20}
    assert counts(active_users.update_summaries(log.where("action_date > '2026-03-03'"), database)) == whole
    active_users.add_log_days(log, database, ["2026-03-03", "2026-03-04"])
    assert counts(active_users.update_summaries(log, database)) == whole
    assert active_users.update_summaries(spark.createDataFrame([], schema.VISIT_ACTIONS), place()).count() == 0


def test_heavy_hitters_stay_within_their_error(spark):
    # Value v of the first hundred occurs 100 * v times; between them come 60,000 values that occur once.
    common = spark.range(1, 101).select(F.explode(F.array_repeat("id", (F.col("id") * 100).cast("int"))).alias("value"))
    rare = spark.range(1000, 61_000).select(F.col("id").alias("value"))
    rows = common.union(rare).union(spark.range(5000).select(F.lit(None).cast("long"))).repartition(8, F.rand(1))
    error = 3.5 / 1000 * 565_000
    found = {row.value: row.estimate for row in sketches.most_frequent(rows, "value", 20, tracked=1000).collect()}
    assert len(found) == 20 and all(abs(estimate - 100 * value) <= error for value, estimate in found.items())
    assert {value for value in range(81, 101) if 100 * value > 8100 + 2 * error} <= set(found)


def test_few_different_values_are_counted_exactly(spark):
    log = sources.visit_actions(spark, data_dir("odd"))
    exact = dict(log.where("page_id IS NOT NULL").groupBy("page_id").count().collect())
    found = dict(sketches.approx_top_pages(log).collect())
    assert sorted(found.values()) == sorted(exact.values())[-20:] and all(exact[page] == estimate for page, estimate in found.items())
    assert sketches.approx_top_search_phrases(spark.createDataFrame([], schema.VISIT_ACTIONS)).count() == 0
