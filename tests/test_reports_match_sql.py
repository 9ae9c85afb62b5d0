"""Every report with a DuckDB statement of its result, compared on the small
scale folder and on the odd tables (nulls, repeats, conflicting records)."""

from __future__ import annotations

import pytest

from clickweave.plans import cohort_reports, ingest, log_reports, quality_reports, shared_tables, task_affinity, task_jobs
from clickweave.plans import cohort_reports_sql as cr_sql
from clickweave.plans import log_reports_sql as log_sql
from clickweave.plans import quality_reports_sql as q_sql
from clickweave.plans import shared_tables_sql as shared_sql
from clickweave.plans import task_jobs_sql as tj_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir, duck_for

REPORTS = [
    (task_jobs.run_session_task_report, tj_sql.RUN_SESSION_TASK_SQL),
    (task_jobs.session_aggr_stat_report, tj_sql.SESSION_AGGR_STAT_REPORT_SQL),
    (task_jobs.session_random_extract_report, tj_sql.SESSION_RANDOM_EXTRACT_REPORT_SQL),
    (task_jobs.top10_category_report, tj_sql.TOP10_CATEGORY_REPORT_SQL),
    (task_jobs.top10_category_session_report, tj_sql.TOP10_CATEGORY_SESSION_REPORT_SQL),
    (task_jobs.task_cohort_sizes_report, tj_sql.TASK_COHORT_SIZES_SQL),
    (task_affinity.task_category_index_report, tj_sql.TASK_CATEGORY_INDEX_SQL),
    (shared_tables.write_traffic_cube, shared_sql.TRAFFIC_CUBE_SQL),
    (shared_tables.release_action_log, shared_sql.RELEASE_ACTION_LOG_SQL),
    (cohort_reports.task_params, cr_sql.TASK_PARAMS_SQL),
    (cohort_reports.task_lookup, cr_sql.TASK_LOOKUP_SQL),
    (cohort_reports.parse_action_time, cr_sql.PARSE_ACTION_TIME_SQL),
    (cohort_reports.filter_age_range, cr_sql.FILTER_AGE_RANGE_SQL),
    (cohort_reports.action_categories, cr_sql.ACTION_CATEGORIES_SQL),
    (cohort_reports.filter_nonzero_category, cr_sql.FILTER_NONZERO_CATEGORY_SQL),
    (cohort_reports.filter_date_range, cr_sql.FILTER_DATE_RANGE_SQL),
    (cohort_reports.cohort_actions, cr_sql.COHORT_ACTIONS_SQL),
    (cohort_reports.session_summary, cr_sql.SESSION_SUMMARY_SQL),
    (cohort_reports.session_profile, cr_sql.SESSION_PROFILE_SQL),
    (cohort_reports.session_histogram, cr_sql.SESSION_HISTOGRAM_SQL),
    (cohort_reports.session_shares, cr_sql.SESSION_SHARES_SQL),
    (cohort_reports.sessions_per_hour, cr_sql.SESSIONS_PER_HOUR_SQL),
    (cohort_reports.hourly_quota, cr_sql.HOURLY_QUOTA_SQL),
    (cohort_reports.stratified_session_sample, cr_sql.STRATIFIED_SESSION_SAMPLE_SQL),
    (cohort_reports.category_action_counts, cr_sql.CATEGORY_ACTION_COUNTS_SQL),
    (cohort_reports.category_scores, cr_sql.CATEGORY_SCORES_SQL),
    (cohort_reports.top_categories, cr_sql.TOP_CATEGORIES_SQL),
    (cohort_reports.top_category_clicks, cr_sql.TOP_CATEGORY_CLICKS_SQL),
    (cohort_reports.category_session_clicks, cr_sql.CATEGORY_SESSION_CLICKS_SQL),
    (cohort_reports.top_sessions_per_category, cr_sql.TOP_SESSIONS_PER_CATEGORY_SQL),
    (cohort_reports.top_session_details, cr_sql.TOP_SESSION_DETAILS_SQL),
    (ingest.ingest_visit_actions, q_sql.INGEST_VISIT_ACTIONS_SQL),
    (ingest.quarantine_invalid_actions, q_sql.QUARANTINE_INVALID_ACTIONS_SQL),
    (ingest.load_site_users, q_sql.LOAD_SITE_USERS_SQL),
    (quality_reports.dedup_visit_actions, q_sql.DEDUP_VISIT_ACTIONS_SQL),
    (quality_reports.duplicate_action_report, q_sql.DUPLICATE_ACTION_REPORT_SQL),
    (quality_reports.late_actions_by_day, q_sql.LATE_ACTIONS_BY_DAY_SQL),
    (quality_reports.orphan_action_users, q_sql.ORPHAN_ACTION_USERS_SQL),
    (quality_reports.conflicting_user_records, q_sql.CONFLICTING_USER_RECORDS_SQL),
    (quality_reports.shared_session_ids, q_sql.SHARED_SESSION_IDS_SQL),
] + [
    (getattr(log_reports, name), getattr(log_sql, name.upper() + "_SQL"))
    for name in [
        "session_histogram_by_day", "page_visit_counts", "page_transitions", "entry_exit_pages",
        "bounce_rate_by_entry_page", "page_to_pay_rate", "daily_active_users", "hourly_traffic_profile",
        "user_activity_summary", "user_retention_by_first_day", "resessionize_by_inactivity",
        "crawler_users", "search_keyword_counts", "product_action_counts", "top_products_per_category",
        "category_conversion_funnel", "hourly_category_trend", "category_co_click_pairs",
        "top_categories_by_age_band", "city_top_categories", "crawler_free_top_categories",
        "session_length_by_age_band", "payments_by_search_phrase", "unpaid_orders", "daily_figures_as_landed",
    ]
]

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(data_dir(folder))


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_report_matches_sql(spark, duck, folder, report, sql):
    assert_same_rows(spark_rows(report(spark, data_dir(folder))), duck_rows(duck, sql))
