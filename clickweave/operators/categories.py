"""Category counts, rankings and the sessions behind the leading categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.actions import is_action, is_category_action, matching_category



def rank_order() -> list:
    """Clicks, then orders, then payments, all descending; then category id."""
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]


def action_categories(actions: DataFrame, drop_zero: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Every click, order or pay row with the category from its own column.

    Matching is exact (``Click`` is not a click). Rows whose matching column is
    null drop out. Category 0, the "unknown category" code, stays unless
    ``drop_zero``.
    """
    category = matching_category()
    rows = actions.where(is_category_action() & category.isNotNull())
    if drop_zero:
        rows = rows.where(category != F.lit(0))
    return rows.select(*by, "session_id", "action", category.alias("category_id"))


def category_action_counts(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per category, the number of click, order and pay rows (0 when none).

    One grouping pass replaces three counts and two joins; the counts are
    combined map-side, so a hot category never travels row by row.
    """
    rows = action_categories(actions, by=by)
    return rows.groupBy(*by, "category_id").agg(
        F.count_if(F.col("action") == F.lit("click")).alias("click_count"),
        F.count_if(F.col("action") == F.lit("order")).alias("order_count"),
        F.count_if(F.col("action") == F.lit("pay")).alias("pay_count"),
    )


def category_scores(counts: DataFrame) -> DataFrame:
    """Categories that were clicked, ordered and paid for."""
    return counts.where((F.col("click_count") > 0) & (F.col("order_count") > 0) & (F.col("pay_count") > 0))


def rank_top(frame: DataFrame, order, k: int, partition: Sequence[str] = (), rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows per partition in ``order`` with their 1-based rank.

    Per partition, the literal bound lets Spark apply a partial group limit
    in every task before the shuffle, so only ``k`` rows per group and task
    move. Without partition keys this is a plain top-k (each task keeps its
    best ``k``, then one task merges them) and the rank is numbered over
    those ``k`` rows.
    """
    if not partition:
        top = frame.orderBy(*order).limit(k)
        return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    window = Window.partitionBy(*partition).orderBy(*order)
    return frame.withColumn(rank_name, F.row_number().over(window)).where(F.col(rank_name) <= F.lit(k))


def top_categories(scores: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` categories by clicks, orders, payments (all descending),
    then category id ascending."""
    return rank_top(scores, rank_order(), k, by).select(
        *by, "category_id", "click_count", "order_count", "pay_count", F.col("rank").cast("int").alias("rank")
    )


def top_category_clicks(cohort: DataFrame, top: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per cohort click on a leading category, with that category's
    total clicks (the same on all its rows).

    ``top`` holds at most k rows per task, so broadcasting it is bounded.
    """
    clicks = cohort.where(
        is_action("click") & F.col("session_id").isNotNull() & F.col("click_category_id").isNotNull()
    ).select(*by, F.col("click_category_id").alias("category_id"), "session_id")
    leaders = F.broadcast(top.select(*by, "category_id", "click_count"))
    return clicks.join(leaders, [*by, "category_id"], "inner").select(*by, "category_id", "session_id", "click_count")


def category_session_clicks(clicks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clicks per leading category and session."""
    return clicks.groupBy(*by, "category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count"))


def top_sessions_per_category(session_clicks: DataFrame, m: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The ``m`` sessions with most clicks in each category, ties by session id."""
    order = [F.desc("click_count"), F.asc("session_id")]
    return rank_top(session_clicks, order, m, [*by, "category_id"], "session_rank").select(
        *by, "category_id", "session_id", "click_count", F.col("session_rank").cast("int").alias("session_rank")
    )


def top_session_details(cohort: DataFrame, top_sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All cohort rows of the ranked sessions, each row once even when its
    session ranks in several categories (a semi join). The ranked set holds at
    most m * k ids per task, so it is broadcast."""
    ids = F.broadcast(top_sessions.select(*by, "session_id").distinct())
    return cohort.join(ids, [*by, "session_id"], "left_semi").select(*cohort.columns)
