"""Reports over the whole action log of a data folder (all users, all days),
and over user segments of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave import sources
from clickweave.operators import (
    category_mix,
    cooccurrence,
    graphs,
    journeys,
    landing,
    misspellings,
    pages,
    purchases,
    quality,
    sessions,
    sketches,
    survival,
    traffic,
)


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.visit_actions(spark, data_dir)


def session_histogram_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = sessions.session_profile(sessions.session_summary(_actions(spark, data_dir)))
    return sessions.daily_histogram(profile).drop("position")


def page_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_visit_counts(_actions(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_transitions(_actions(spark, data_dir))


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.entry_exit_pages(_actions(spark, data_dir))


def bounce_rate_by_entry_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.bounce_rate_by_entry_page(_actions(spark, data_dir))


def page_to_pay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_to_pay_rate(_actions(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.daily_active_users(_actions(spark, data_dir))


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hourly_traffic_profile(_actions(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.user_activity_summary(_actions(spark, data_dir))


def user_retention_by_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.user_retention_by_first_day(_actions(spark, data_dir))


def resessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.resessionize_by_inactivity(_actions(spark, data_dir))


def crawler_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.crawler_users(_actions(spark, data_dir))


def search_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.search_keyword_counts(_actions(spark, data_dir))


def product_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_mix.product_action_counts(_actions(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_mix.top_products_per_category(_actions(spark, data_dir))


def category_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_mix.category_conversion_funnel(_actions(spark, data_dir))


def hourly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_mix.hourly_category_trend(_actions(spark, data_dir))


def category_co_click_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cooccurrence.category_co_click_pairs(_actions(spark, data_dir))


def top_categories_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_mix.top_categories_by_age_band(_actions(spark, data_dir), sources.site_users(spark, data_dir))


def city_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_mix.city_top_categories(_actions(spark, data_dir), sources.site_users(spark, data_dir))


def crawler_free_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    actions = _actions(spark, data_dir)
    return category_mix.top_categories_without(actions, traffic.crawler_users(actions))


def session_length_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    bands = category_mix.banded_users(sources.site_users(spark, data_dir))
    return sessions.session_length_by_band(_actions(spark, data_dir), bands)


def approx_distinct_users_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_users_per_category(_actions(spark, data_dir))


def approx_distinct_sessions_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_sessions_per_hour(_actions(spark, data_dir))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = sessions.session_profile(sessions.session_summary(_actions(spark, data_dir)))
    return sketches.approx_duration_quantiles(profile)


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_pages(_actions(spark, data_dir))


def approx_top_search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_search_phrases(_actions(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.page_rank(pages.page_transitions(_actions(spark, data_dir)))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.linked_user_groups(_actions(spark, data_dir))


def payments_by_search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.payments_by_search_phrase(_actions(spark, data_dir))


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.unpaid_orders(_actions(spark, data_dir))


def daily_figures_as_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.daily_figures_as_landed(_actions(spark, data_dir))


def search_to_payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.search_to_payment_funnel(_actions(spark, data_dir))


def frequent_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.frequent_page_paths(_actions(spark, data_dir))


def peak_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.peak_open_sessions(_actions(spark, data_dir))


def time_to_first_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.time_to_first_payment(_actions(spark, data_dir))


def misspelt_search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return misspellings.misspelt_search_phrases(_actions(spark, data_dir))
