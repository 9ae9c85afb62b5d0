"""Page flow over the whole log: visits, transitions, entries and exits,
bounces and the pages that lead to a payment.

All of these work on rows with a session, a page and a valid time. Sessions
are short (hundreds of actions at most), so every per-session step runs in the
partition holding that session; shuffles are keyed by ``session_id`` first and
re-keyed by ``page_id`` only after each session has been reduced to a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.operators.sessions import action_ts
from clickweave.schema import ACTION_IDENTITY


def timed_page_rows(actions: DataFrame) -> DataFrame:
    """Rows with a session, a page and a valid time, with ``ts``."""
    return actions.withColumn("ts", action_ts(actions)).where(
        F.col("session_id").isNotNull() & F.col("page_id").isNotNull() & F.col("ts").isNotNull()
    )


def page_visit_counts(actions: DataFrame) -> DataFrame:
    """Per page: rows, distinct sessions and distinct users."""
    return (
        actions.where(F.col("page_id").isNotNull())
        .groupBy("page_id")
        .agg(
            F.count(F.lit(1)).alias("actions"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def page_transitions(actions: DataFrame) -> DataFrame:
    """Consecutive page pairs within sessions, counted.

    Redelivered and repeated rows are one action. The log is shuffled once by
    ``session_id``: that partitioning serves the de-duplication (its key holds
    ``session_id``) and the per-session ordering. Rows of equal time and page
    may come in any order without changing the page sequence.
    """
    rows = timed_page_rows(actions).repartition("session_id")
    distinct_actions = rows.dropDuplicates(ACTION_IDENTITY)
    order = Window.partitionBy("session_id").orderBy("ts", "page_id")
    steps = distinct_actions.select(
        F.col("page_id").alias("from_page"), F.lead("page_id").over(order).alias("to_page")
    ).where(F.col("to_page").isNotNull())
    return steps.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions"))


def session_ends(actions: DataFrame) -> DataFrame:
    """Per session: entry page (earliest action, smallest page on ties), exit
    page (latest action, largest page on ties) and whether it saw one page."""
    return (
        timed_page_rows(actions)
        .groupBy("session_id")
        .agg(
            F.min(F.struct("ts", "page_id")).page_id.alias("entry_page"),
            F.max(F.struct("ts", "page_id")).page_id.alias("exit_page"),
            (F.min("page_id") == F.max("page_id")).alias("bounced"),
        )
    )


def entry_exit_pages(actions: DataFrame) -> DataFrame:
    ends = session_ends(actions)
    marks = ends.select(
        F.explode(
            F.array(
                F.struct(F.col("entry_page").alias("page_id"), F.lit(1).alias("e"), F.lit(0).alias("x")),
                F.struct(F.col("exit_page").alias("page_id"), F.lit(0).alias("e"), F.lit(1).alias("x")),
            )
        ).alias("m")
    )
    return marks.groupBy(F.col("m.page_id").alias("page_id")).agg(
        F.sum("m.e").cast("bigint").alias("entries"), F.sum("m.x").cast("bigint").alias("exits")
    )


def bounce_rate_by_entry_page(actions: DataFrame) -> DataFrame:
    per_page = session_ends(actions).groupBy(F.col("entry_page").alias("page_id")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("bounced").alias("bounces")
    )
    return per_page.withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))


def page_to_pay_rate(actions: DataFrame) -> DataFrame:
    """Per page: sessions that visited it, and those paying strictly after
    their first visit to it.

    One pass reduces the log to a row per (session, page) with its first visit
    and last payment; the session's last payment is their greatest.
    """
    paid = F.when(F.col("action") == F.lit("pay"), F.col("ts"))
    visits = (
        timed_page_rows(actions)
        .groupBy("session_id", "page_id")
        .agg(F.min("ts").alias("first_ts"), F.max(paid).alias("page_pay"))
        .withColumn("last_pay", F.max("page_pay").over(Window.partitionBy("session_id")))
    )
    per_page = visits.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("last_pay") > F.col("first_ts")).alias("paying"),
    )
    return per_page.withColumn("pay_rate", F.col("paying") / F.col("sessions"))
