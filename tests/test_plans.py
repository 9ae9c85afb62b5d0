"""Physical plans of the core reports: no Python evaluation, filters reach
the scan, and rankings trim rows before their shuffle."""

from __future__ import annotations

import pytest

from clickweave.plans import cohort_reports, log_reports
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [
        cohort_reports.session_histogram,
        cohort_reports.stratified_session_sample,
        cohort_reports.top_categories,
        cohort_reports.top_session_details,
        log_reports.page_transitions,
        log_reports.user_activity_summary,
    ],
)
def test_no_python_evaluation(spark, report):
    plan = plan_text(report(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rankings_limit_before_the_shuffle(spark):
    plan = plan_text(cohort_reports.top_categories(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    plan = plan_text(log_reports.top_products_per_category(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_date_filter_reaches_the_scan(spark):
    plan = plan_text(cohort_reports.filter_date_range(spark, data_dir("sf0.001")))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(action_date" in plan
