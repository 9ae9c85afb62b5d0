"""Session summaries of many tasks at once. Log rows, users and tasks are made up for the tests."""

from __future__ import annotations

import datetime as dt

from clickweave import schema
from clickweave.plans.task_jobs import task_category_counts, task_top_clicks
from clickweave.plans.task_sessions import session_task_sets, task_session_summary
from clickweave.plans.tasks import TaskParams
from tests.test_operators import actions_frame

DAYS = ["2026-03-02", "2026-03-03", "2026-03-04"]


def made_up_tables(spark):
    """Sessions over several days, shared by users, with pages seen again and again."""
    rows = [
        (day, user, f"s{session}", page if page % 5 else None, f"{day} 1{session}:0{user}:0{page % 7}", "click", 1)
        for i, day in enumerate(DAYS) for user in range(4) for session in range(3) for page in range(i, i + 2 * session + user)
    ] + [(DAYS[0], 1, "timeless", 1, "never", "click", 1), ("no day", 1, "s0", 99, "2026-03-05 10:00:00", "click", 1)]
    users = [(1, 20), (1, 40), (2, 30), (3, None), (0, 64)]
    return rows, users, actions_frame(spark, rows), spark.createDataFrame([(u, "a", "f", age, "x", 1) for u, age in users], schema.SITE_USERS)


def test_summaries_of_more_tasks_than_one_number_holds(spark):
    rows, users, actions, people = made_up_tables(spark)
    bounds = [None, *map(dt.date.fromisoformat, DAYS)]
    tasks = [TaskParams(i, i % 65, i % 65 + i % 30, bounds[i % 4], bounds[i // 4 % 4]) for i in range(130)]
    expected = {}
    for task in tasks:
        members = {user for user, age in users if age is not None and task.min_age <= age <= task.max_age}
        for day, user, session, page, time, *_ in rows:
            dated = day in DAYS and (task.min_date is None or day >= str(task.min_date)) and (task.max_date is None or day <= str(task.max_date))
            if user in members and (dated or task.min_date is task.max_date is None):
                times, pages = expected.setdefault((task.task_id, session), (set(), set()))
                times |= {time} - {"never"}
                pages |= {page} - {None}
    found = {(r.task_id, r.session_id): (str(r.start_time), str(r.end_time), r.page_count) for r in task_session_summary(actions, people, tasks).collect()}
    assert found == {key: (min(times), max(times), len(pages)) for key, (times, pages) in expected.items() if times}


def test_rows_are_not_moved_once_for_each_task(spark):
    _, _, actions, people = made_up_tables(spark)
    summary = task_session_summary(actions, people, [TaskParams(i, 0, 99, None, None) for i in range(20)])
    summary.collect()
    assert "hashpartitioning(task_id" not in summary._jdf.queryExecution().executedPlan().toString()


def test_a_session_is_kept_once_for_all_tasks(spark):
    _, _, actions, people = made_up_tables(spark)
    kept = session_task_sets(actions.where("page_id is not null"), people, [TaskParams(i, 0, 99, None, None) for i in range(20)])
    assert sorted(row.session_id for row in kept.collect()) == ["s0", "s1", "s2"]


def test_users_are_joined_to_sessions_not_to_actions(spark):
    _, _, actions, people = made_up_tables(spark)
    plan = session_task_sets(actions, people, [TaskParams(1, 0, 99, None, None)])._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [session_id" in plan.split("Join Inner")[1]


def test_dates_are_read_once_for_each_day_not_for_each_action(spark):
    _, _, actions, people = made_up_tables(spark)
    tasks = [TaskParams(i, 0, 99, dt.date.fromisoformat(DAYS[i % 2]), None) for i in range(20)]
    for frame in (session_task_sets(actions, people, tasks), task_category_counts(actions, people, tasks)):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        dated = [line for line in plan.splitlines() if "gettimestamp" in line.lower() or "to_date" in line.lower()]
        assert len(dated) == 1 and "Aggregate [action_date" in dated[0]


def test_category_counts_of_many_tasks(spark):
    rows, users, actions, people = made_up_tables(spark)
    tasks = [TaskParams(i, i % 65, i % 65 + 20, None, dt.date.fromisoformat(DAYS[i % 3])) for i in range(130)]
    expected = {}
    for task in tasks:
        # A user with two records in range counts twice.
        clicks = sum(task.min_age <= (age or -1) <= task.max_age for day, user, *_ in rows if day in DAYS and day <= str(task.max_date) for one, age in users if one == user)
        if clicks:
            expected[task.task_id] = clicks
    assert {r.task_id: r.click_count for r in task_category_counts(actions, people, tasks).collect()} == expected
    top = spark.createDataFrame([(task.task_id, 1, 5) for task in tasks], "task_id long, category_id long, click_count long")
    listed = task_top_clicks(actions, people, tasks, top).groupBy("task_id").count().collect()
    assert {r.task_id: r["count"] for r in listed} == expected
