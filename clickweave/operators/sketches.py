"""Approximate aggregates with bounded memory per task.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) with a
1% relative standard deviation, so a 5% error is five deviations away; a
sketch is a few kilobytes per group whatever the number of rows. Quantiles use
Spark's Greenwald-Khanna summaries (``percentile_approx``) with a rank error of
1 / accuracy. The busiest pages and phrases come from Spark's heavy-hitter
summaries (``approx_top_k``), which drop rare values when they are full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.actions import is_action
from clickweave.functions.times import hour_start
from clickweave.operators.sessions import action_ts
from clickweave.operators.traffic import normalized_keyword

DISTINCT_RSD = 0.01
# Values that a heavy-hitter summary keeps; estimates are off by 0.04% of all rows at most.
TRACKED_ITEMS = 10_000
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_per_category(actions: DataFrame) -> DataFrame:
    clicks = actions.where(
        is_action("click") & F.col("click_category_id").isNotNull() & F.col("user_id").isNotNull()
    )
    return clicks.groupBy(F.col("click_category_id").alias("category_id")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("est_users")
    )


def approx_distinct_sessions_per_hour(actions: DataFrame) -> DataFrame:
    ts = action_ts(actions)
    rows = actions.where(ts.isNotNull()).select(hour_start(ts).alias("hour_start"), "session_id", "user_id")
    return rows.groupBy("hour_start").agg(
        F.approx_count_distinct("session_id", DISTINCT_RSD).cast("double").alias("est_sessions"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("est_users"),
    )


def approx_duration_quantiles(profile: DataFrame) -> DataFrame:
    """Per day of session end: sessions and approximate 50/90/99th
    percentiles of ``duration_s``."""
    q = F.percentile_approx(F.col("duration_s").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_day = profile.groupBy(F.to_date("end_time").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q")
    )
    return per_day.select(
        "day", "sessions", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def most_frequent(rows: DataFrame, column: str, k: int, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The ``k`` most frequent values of ``column``, nulls left out, with
    estimated counts in ``estimate``.

    One pass, in which every task remembers at most ``tracked`` values. An
    estimate is off by at most 3.5 / ``tracked`` of all rows, and exact while
    there are no more than ``tracked`` different values.
    """
    top = rows.where(F.col(column).isNotNull()).select(F.expr(f"approx_top_k({column}, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias(column), F.col("count").alias("estimate"))


def approx_top_pages(actions: DataFrame, k: int = 20) -> DataFrame:
    """The busiest pages with estimated action counts."""
    return most_frequent(actions, "page_id", k).select("page_id", F.col("estimate").cast("double").alias("est_actions"))


def approx_top_search_phrases(actions: DataFrame, k: int = 50) -> DataFrame:
    """The busiest search phrases with estimated searches, for a log with more
    different phrases than a task could hold. Case and surrounding spaces are
    ignored."""
    searches = actions.where(F.col("action") == "searchkeys").select(normalized_keyword().alias("keyword")).where("keyword <> ''")
    return most_frequent(searches, "keyword", k).select("keyword", F.col("estimate").cast("double").alias("est_searches"))
