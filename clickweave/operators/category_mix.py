"""Category and product views over the whole log and over user segments.

Segment views (age bands, cities) join the log to the user records. Actions
are first counted per user and category, so a hot user turns into a handful of
rows before the join instead of travelling row by row; a user with two records
then counts in both, as the cohort join does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.actions import is_action, matching_product
from clickweave.functions.times import hour_start
from clickweave.operators.categories import action_categories, category_scores, rank_order, rank_top
from clickweave.operators.sessions import action_ts

COUNT_COLUMNS = ["click_count", "order_count", "pay_count"]


def _action_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.groupBy(*key).agg(
        F.count_if(F.col("action") == F.lit("click")).alias("click_count"),
        F.count_if(F.col("action") == F.lit("order")).alias("order_count"),
        F.count_if(F.col("action") == F.lit("pay")).alias("pay_count"),
    )


def product_action_counts(actions: DataFrame) -> DataFrame:
    """Per product: click, order and pay rows, each from its own column."""
    product = matching_product()
    rows = actions.where(F.col("action").isin("click", "order", "pay") & product.isNotNull()).select(
        "action", product.alias("product_id")
    )
    return _action_counts(rows, ["product_id"])


def top_products_per_category(actions: DataFrame, k: int = 3) -> DataFrame:
    clicks = actions.where(
        is_action("click") & F.col("click_category_id").isNotNull() & F.col("click_product_id").isNotNull()
    )
    per_pair = clicks.groupBy(
        F.col("click_category_id").alias("category_id"), F.col("click_product_id").alias("product_id")
    ).agg(F.count(F.lit(1)).alias("clicks"))
    ranked = rank_top(per_pair, [F.desc("clicks"), F.asc("product_id")], k, ["category_id"])
    return ranked.select("category_id", "product_id", "clicks", F.col("rank").cast("int").alias("rank"))


def category_conversion_funnel(actions: DataFrame) -> DataFrame:
    """Per category: distinct sessions clicking, ordering and paying, and the
    click-to-order and order-to-pay ratios.

    Rows reduce to distinct (category, action, session) triples map-side
    first; the per-category step then counts those.
    """
    touches = (
        action_categories(actions.where(F.col("session_id").isNotNull()))
        .groupBy("category_id", "action", "session_id")
        .agg(F.lit(1).alias("_one"))
    )
    per_category = _action_counts(touches, ["category_id"]).select(
        "category_id",
        F.col("click_count").alias("click_sessions"),
        F.col("order_count").alias("order_sessions"),
        F.col("pay_count").alias("pay_sessions"),
    )
    return per_category.select(
        "*",
        F.try_divide(F.col("order_sessions").cast("double"), F.col("click_sessions").cast("double")).alias("order_rate"),
        F.try_divide(F.col("pay_sessions").cast("double"), F.col("order_sessions").cast("double")).alias("pay_rate"),
    )


def hourly_category_trend(actions: DataFrame, k: int = 10) -> DataFrame:
    """Clicks per hour for the ``k`` most clicked categories.

    The ranking holds ``k`` rows, so it is broadcast into the hourly count.
    """
    clicks = actions.where(is_action("click") & F.col("click_category_id").isNotNull()).select(
        F.col("click_category_id").alias("category_id"), action_ts(actions).alias("ts")
    )
    totals = clicks.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    leaders = rank_top(totals, [F.desc("n"), F.asc("category_id")], k).select("category_id")
    timed = clicks.where(F.col("ts").isNotNull()).join(F.broadcast(leaders), "category_id", "left_semi")
    return timed.groupBy(hour_start(F.col("ts")).alias("hour_start"), "category_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )


def user_category_counts(actions: DataFrame) -> DataFrame:
    """Click, order and pay rows per (user, category)."""
    rows = action_categories(actions.where(F.col("user_id").isNotNull()).select(
        "user_id", "session_id", "action", "click_category_id", "order_category_id", "pay_category_id"
    ), by=("user_id",))
    return _action_counts(rows, ["user_id", "category_id"])


def age_band() -> F.Column:
    return (F.floor(F.col("age") / F.lit(10)) * F.lit(10)).cast("int")


def banded_users(users: DataFrame) -> DataFrame:
    """One row per user record with an age from 0 to 149, with its band."""
    return users.where(F.col("age").between(0, 149)).select("user_id", age_band().alias("age_band"))


def top_categories_by_age_band(actions: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    per_user = user_category_counts(actions)
    joined = per_user.join(banded_users(users), "user_id", "inner")
    per_band = joined.groupBy("age_band", "category_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    ranked = rank_top(category_scores(per_band), rank_order(), k, ["age_band"])
    return ranked.select("age_band", "category_id", *COUNT_COLUMNS, F.col("rank").cast("int").alias("rank"))


def city_top_categories(actions: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    clicks = (
        actions.where(is_action("click") & F.col("click_category_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", F.col("click_category_id").alias("category_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    homes = users.where(F.col("city_id").isNotNull()).select("user_id", "city_id")
    per_city = clicks.join(homes, "user_id", "inner").groupBy("city_id", "category_id").agg(
        F.sum("n").cast("bigint").alias("clicks")
    )
    ranked = rank_top(per_city, [F.desc("clicks"), F.asc("category_id")], k, ["city_id"])
    return ranked.select("city_id", "category_id", "clicks", F.col("rank").cast("int").alias("rank"))


def top_categories_without(actions: DataFrame, excluded_users: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` categories after dropping the rows of some users; rows
    without a user stay. Counts are taken per (user, category) before the
    anti join, so the excluded users' volume never crosses the network."""
    with_user = user_category_counts(actions).join(excluded_users.select("user_id"), "user_id", "left_anti")
    anonymous = _action_counts(
        action_categories(actions.where(F.col("user_id").isNull())), ["category_id"]
    )
    counts = (
        with_user.select("category_id", *COUNT_COLUMNS)
        .unionByName(anonymous)
        .groupBy("category_id")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    )
    ranked = rank_top(category_scores(counts), rank_order(), k)
    return ranked.select("category_id", *COUNT_COLUMNS, F.col("rank").cast("int").alias("rank"))
