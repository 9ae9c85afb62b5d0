"""Traffic by day, age band and city, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.actions import is_action
from clickweave.operators.category_mix import age_band
from clickweave.operators.traffic import timed_rows

TOTAL_FLAGS = {"day": "all_days", "age_band": "all_bands", "city_id": "all_cities"}


def traffic_cube(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct users, sessions and buyers for all combinations of day, age
    band and city. A flag marks each dimension that is totalled; null without
    the flag is the group of unknown values.

    A user with several records counts in the groups of each. The log is
    reduced to one row per day, user and session before it meets the users and
    before the combinations multiply it.
    """
    bought = F.bool_or(F.coalesce(is_action("pay"), F.lit(False)))
    visits = timed_rows(actions).groupBy(F.to_date("ts").alias("day"), "user_id", "session_id").agg(bought.alias("bought"))
    homes = users.select("user_id", F.when(F.col("age").between(0, 149), age_band()).alias("age_band"), "city_id").distinct()
    groups = visits.join(homes, "user_id", "left").cube(*TOTAL_FLAGS)
    return groups.agg(
        *[(F.grouping(dimension) == 1).alias(flag) for dimension, flag in TOTAL_FLAGS.items()],
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(F.col("bought"), F.col("user_id"))).alias("buyers"),
    )
