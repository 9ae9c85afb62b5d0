"""How long users take to do something for the first time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.times import seconds_between
from clickweave.operators.sessions import action_ts


def time_to_first_payment(actions: DataFrame) -> DataFrame:
    """The share of users who have not paid yet, by hours since their first
    visit (a Kaplan-Meier estimate).

    Users who never paid count as long as they could be watched, to the last
    time in the log. The log is reduced to a row per user, then to one per
    duration, of which there are no more than hours in the log.
    """
    timed = actions.where(F.col("user_id").isNotNull()).select("user_id", "action", action_ts(actions).alias("ts")).where("ts IS NOT NULL")
    users = timed.groupBy("user_id").agg(F.min("ts").alias("start"), F.min(F.when(F.col("action") == "pay", F.col("ts"))).alias("first_pay"))
    last = timed.agg(F.max("ts").alias("last"))  # one row
    watched = users.crossJoin(F.broadcast(last)).select(
        F.floor(seconds_between(F.col("start"), F.coalesce("first_pay", "last")) / 3600).alias("hours"), F.col("first_pay").isNotNull().alias("has_paid")
    )
    durations = watched.groupBy("hours").agg(F.count(F.lit(1)).alias("users"), F.count_if("has_paid").alias("paid"))
    later = Window.orderBy(F.desc("hours"))
    at_risk = durations.select("hours", F.sum("users").over(later).alias("at_risk"), "paid").where("paid > 0")
    left = F.product(1 - F.col("paid") / F.col("at_risk")).over(Window.orderBy("hours"))
    return at_risk.select("hours", "at_risk", "paid", left.alias("unpaid_share"))
