"""Session summaries, profiles and histograms.

Sessions are keyed by the given ``session_id``; nothing re-sessionizes here.
A session counts only when it has at least one valid action time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickweave.functions import buckets
from clickweave.functions.times import date_hour_label, parse_action_time, seconds_between


def action_ts(df: DataFrame) -> Column:
    """The parsed action time, whether the frame holds raw text or typed times."""
    if isinstance(df.schema["action_time"].dataType, StringType):
        return parse_action_time(F.col("action_time"))
    return F.col("action_time")


def session_summary(cohort: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per session: first and last valid action time and distinct pages.

    ``page_count`` covers every row of the session, with or without a valid
    time; ``count(DISTINCT)`` skips null pages, so all-null gives 0. Repeated
    rows and duplicate user records change nothing. Spark aggregates partially
    before the shuffle on the session key, so long sessions never travel whole.
    """
    rows = cohort.where(F.col("session_id").isNotNull()).select(
        *by, "session_id", action_ts(cohort).alias("action_ts"), "page_id"
    )
    summary = rows.groupBy(*by, "session_id").agg(
        F.min("action_ts").alias("start_time"),
        F.max("action_ts").alias("end_time"),
        F.count_distinct("page_id").alias("page_count"),
    )
    return summary.where(F.col("start_time").isNotNull())


def session_profile(summary: DataFrame) -> DataFrame:
    """Adds elapsed seconds, the two bucket labels and the end-hour stratum."""
    duration = seconds_between(F.col("start_time"), F.col("end_time"))
    return (
        summary.withColumn("duration_s", duration)
        .withColumn("duration_bucket", buckets.duration_bucket(F.col("duration_s")))
        .withColumn("step_bucket", buckets.step_bucket(F.col("page_count")))
        .withColumn("session_hour", date_hour_label(F.col("end_time")))
    )


def session_histogram(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Session count plus nine duration and six page-depth bucket counts.

    With ``by=()`` this is one global aggregate and returns exactly one row,
    zeros included. With grouping keys, groups without sessions are absent;
    ``histogram_for_keys`` fills them in.
    """
    aggs = buckets.histogram_aggregates(F.col("duration_bucket"), F.col("step_bucket"))
    if by:
        return profile.groupBy(*by).agg(*aggs)
    return profile.agg(*aggs)


def histogram_for_keys(histogram: DataFrame, keys: DataFrame, by: Sequence[str]) -> DataFrame:
    """One histogram row per row of ``keys``; keys without sessions get zeros."""
    filled = keys.select(*by).join(histogram, list(by), "left")
    return filled.select(
        *by, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in buckets.HISTOGRAM_COLUMNS]
    )


def session_shares(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per bucket: its session count and its share of all sessions.

    The share is null when there are no sessions (``try_divide`` by zero).
    """
    stack_args = ", ".join(
        f"'{dim}', '{label}', {pos}, " + (f"dur_{label}" if dim == "duration" else f"step_{label}")
        for dim, label, pos in buckets.bucket_catalog()
    )
    long = histogram.selectExpr(
        *by, "session_count", f"stack(15, {stack_args}) as (dimension, bucket, position, sessions)"
    )
    return long.select(
        *by,
        "dimension",
        "bucket",
        F.col("sessions").cast("bigint").alias("sessions"),
        F.try_divide(F.col("sessions").cast("double"), F.col("session_count").cast("double")).alias("share"),
        "position",
    )


def sessions_per_hour(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sessions per date-hour stratum of their last action."""
    return profile.groupBy(*by, "session_hour").agg(F.count(F.lit(1)).alias("sessions"))


def bucket_grid() -> Column:
    """A literal array of the 15 (dimension, bucket, position) structs."""
    return F.array(
        *[
            F.struct(F.lit(dim).alias("dimension"), F.lit(label).alias("bucket"), F.lit(pos).alias("position"))
            for dim, label, pos in buckets.bucket_catalog()
        ]
    )


def daily_histogram(profile: DataFrame) -> DataFrame:
    """Per day of the session's end and per bucket, the session count; all 15
    buckets appear for every day with sessions (0 when empty).

    Each session adds 1 to two of the 15 slots of its day; the per-day slot
    counts are summed with partial aggregation, so a day's sessions are never
    gathered in one task.
    """
    day = F.to_date(F.col("end_time")).alias("day")
    slots = [
        F.when(F.col("duration_bucket") == F.lit(label), 1).otherwise(0)
        if dim == "duration"
        else F.when(F.col("step_bucket") == F.lit(label), 1).otherwise(0)
        for dim, label, _ in buckets.bucket_catalog()
    ]
    per_day = profile.groupBy(day).agg(
        *[F.sum(s).alias(f"s{i}") for i, s in enumerate(slots)]
    )
    grid = per_day.select("day", F.posexplode(bucket_grid()).alias("i", "b"), *[f"s{i}" for i in range(len(slots))])
    pick = F.element_at(F.array(*[F.col(f"s{i}") for i in range(len(slots))]), F.col("i") + 1)
    return grid.select(
        "day",
        F.col("b.dimension").alias("dimension"),
        F.col("b.bucket").alias("bucket"),
        pick.cast("bigint").alias("sessions"),
        F.col("b.position").alias("position"),
    )


def session_length_by_band(actions: DataFrame, bands: DataFrame) -> DataFrame:
    """Per user band: sessions, mean elapsed seconds and mean distinct pages.

    ``bands`` holds ``user_id, age_band``, one row per user record. A band's
    cohort is the actions of its users; a session is summarized per band from
    the band's rows only. Rows first reduce to one per (session, user, page)
    with that group's first and last time, so the join with the user records
    moves those rows instead of every action.
    """
    ts = action_ts(actions)
    per_page = (
        actions.where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("session_id", "user_id", "page_id")
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    )
    per_band = (
        per_page.join(bands, "user_id", "inner")
        .groupBy("age_band", "session_id")
        .agg(
            F.min("_first").alias("start_time"),
            F.max("_last").alias("end_time"),
            F.count_distinct("page_id").alias("page_count"),
        )
        .where(F.col("start_time").isNotNull())
    )
    return per_band.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(seconds_between(F.col("start_time"), F.col("end_time"))).alias("avg_duration_s"),
        F.avg("page_count").alias("avg_page_count"),
    )
