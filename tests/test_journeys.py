"""Session journeys, first payments and misspelt phrases against plain Python
over whole tables, and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickweave import sources
from clickweave.operators import journeys, misspellings, survival
from tests.conftest import data_dir, duck_for
from tests.test_operators import actions_frame

TIME = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
FOLDERS = ["sf0.001", "odd"]


def parsed(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text and TIME.fullmatch(text) else None
    except ValueError:
        return None


@pytest.fixture(scope="module", params=FOLDERS)
def log(request, spark):
    """The folder's log as a table and as plain rows with parsed times."""
    rows = duck_for(data_dir(request.param)).execute("SELECT user_id, session_id, page_id, action_time, action, search_keyword FROM visit_actions").fetchall()
    return sources.visit_actions(spark, data_dir(request.param)), [(u, s, p, parsed(t), a, k) for u, s, p, t, a, k in rows]


def by_session(rows):
    sessions = defaultdict(list)
    for user, session, page, time, action, _ in rows:
        if session is not None and time is not None:
            sessions[session].append((time, page, action))
    return sessions


def rounded(rows):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows}


def plain_funnel(sessions):
    reached = Counter()
    for rows in sessions.values():
        day = min(time for time, *_ in rows).date()
        for step in range(1, 5):
            for start in {time for time, _, action in rows if action == "searchkeys"}:
                at = start
                for action in journeys.FUNNEL[1:step]:
                    at = min((time for time, _, own in rows if own == action and at and time > at), default=None)
                if at and (at - start).total_seconds() <= 1800:
                    reached[day, step] += 1
                    break
    return {(day, step, journeys.FUNNEL[step - 1], reached[day, step], round(reached[day, step] / reached[day, 1], 9)) for day, _ in reached for step in range(1, 5)}


def test_funnel(log):
    assert rounded(journeys.search_to_payment_funnel(log[0]).collect()) == plain_funnel(by_session(log[1]))


def test_funnel_takes_the_search_that_still_fits(spark):
    def session(name, *steps):
        return [("2026-03-02", 1, name, 1, f"2026-03-02 {time}", action, 1) for time, action in steps]

    rows = session("late", ("10:00:00", "searchkeys"), ("10:20:00", "searchkeys"), ("10:21:00", "click"), ("10:22:00", "order"), ("10:50:00", "pay"))
    rows += session("just", ("10:00:00", "searchkeys"), ("10:00:00", "click"), ("10:00:01", "click"), ("10:00:02", "order"), ("10:30:00", "pay"))
    rows += session("over", ("10:00:00", "searchkeys"), ("10:00:01", "click"), ("10:00:02", "order"), ("10:30:01", "pay"))
    rows += session("mixed", ("10:00:00", "pay"), ("10:00:01", "order"), ("10:00:02", "searchkeys"), ("10:00:03", "order"), ("10:00:04", "click"), ("10:00:04", "pay"))
    found = {row.step: row.sessions for row in journeys.search_to_payment_funnel(actions_frame(spark, rows)).collect()}
    assert found == {1: 4, 2: 4, 3: 3, 4: 2}


def plain_paths(sessions, needed):
    found = {}

    def extend(path, ends):
        followers = defaultdict(dict)
        for session, end in ends.items():
            for time, page, _ in sessions[session]:
                if page is not None and (end is None or time > end):
                    followers[page][session] = min(time, followers[page].get(session, time))
        for page, own in followers.items():
            if len(own) >= needed:
                found[(*path, page)] = len(own)
                extend((*path, page), own)

    extend((), dict.fromkeys(sessions))
    return {(">".join(map(str, path)), len(path), count) for path, count in found.items() if len(path) > 1}


@pytest.mark.parametrize("percent", [1, 3])
def test_frequent_paths(log, percent):
    sessions = {name: rows for name, rows in by_session(log[1]).items() if any(page is not None for _, page, _ in rows)}
    needed = max(10, -(-len(sessions) * percent // 100))
    found = journeys.frequent_page_paths(log[0], percent).collect()
    assert {(row.path, row.pages, row.sessions) for row in found} == plain_paths(sessions, needed)
    assert all(abs(row.share - row.sessions / len(sessions)) < 1e-12 for row in found)


def test_paths_are_as_long_as_sessions_are(spark):
    rows = [("2026-03-02", 1, f"s{name}", 1 + step % 2, f"2026-03-02 10:00:{step:02d}", "click", 1) for name in range(12) for step in range(13)]
    found = {row.path: row.sessions for row in journeys.frequent_page_paths(actions_frame(spark, rows)).collect()}
    assert found[">".join(str(1 + step % 2) for step in range(13))] == 12
    assert journeys.frequent_page_paths(actions_frame(spark, rows[:13])).count() == 0


def test_peak_open_sessions(log):
    times = [[time for time, *_ in rows] for rows in by_session(log[1]).values()]
    spans = [(min(own), max(own)) for own in times]
    want = set()
    for hour in {start.replace(minute=0, second=0) for start, _ in spans}:
        until = hour + dt.timedelta(hours=1)
        own = [(start, end) for start, end in spans if start < until and end >= hour]
        moments = {hour} | {start for start, _ in own if start >= hour}
        counts = {at: sum(start <= at <= end for start, end in own) for at in moments}
        most = max(counts.values())
        want.add((hour, most, min(at for at, count in counts.items() if count == most)))
    assert {tuple(row) for row in journeys.peak_open_sessions(log[0]).collect()} == want


def test_time_to_first_payment(log):
    times, paid = defaultdict(list), defaultdict(list)
    for user, _, _, time, action, _ in log[1]:
        if user is not None and time is not None:
            times[user].append(time)
            if action == "pay":
                paid[user].append(time)
    last = max(map(max, times.values()))
    hours = {user: int((min(paid.get(user, [last])) - min(own)).total_seconds() // 3600) for user, own in times.items()}
    want, left = set(), 1.0
    for hour in sorted({hours[user] for user in paid}):
        at_risk, now = sum(value >= hour for value in hours.values()), sum(hours[user] == hour for user in paid)
        left *= 1 - now / at_risk
        want.add((hour, at_risk, now, round(left, 9)))
    assert rounded(survival.time_to_first_payment(log[0]).collect()) == want


def one_edit_apart(one, other):
    if abs(len(one) - len(other)) > 1 or one == other:
        return False
    start = next((at for at, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))
    a, b = one[start:], other[start:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:] or (a[:2] == b[1::-1] and a[2:] == b[2:] and len(a) > 1)


def plain_misspellings(counts):
    want = set()
    for phrase, searches in counts.items():
        near = [(-n, other) for other, n in counts.items() if n >= 5 * searches and one_edit_apart(phrase, other)]
        if len(phrase) >= 5 and near:
            want.add((phrase, searches, min(near)[1], -min(near)[0]))
    return want


def test_misspelt_phrases(log):
    counts = Counter()
    for *_, action, keyword in log[1]:
        if action == "searchkeys" and keyword and (plain := keyword.strip().lower()):
            counts[plain] += 1
    assert {tuple(row) for row in misspellings.misspelt_search_phrases(log[0]).collect()} == plain_misspellings(counts)


def test_every_kind_of_edit(spark):
    common = {"headphones": 25, "café": 10, "shoes": 5, "日本語の本": 5, "x" * 700: 5, "abcd": 5}
    rare = ["headphone", "headphonnes", "haedphones", "headphomes", "heaphonse", "cafeé", "cafe", "shose", "shoe", "日本の語本", "x" * 350 + "y" + "x" * 350, "xy" + "x" * 699, "abcde", "aabcd", "bcda"]
    counts = Counter(common) + Counter(rare)
    rows = [("2026-03-02", 1, "s", 1, "2026-03-02 10:00:00", "searchkeys", 1)] * sum(counts.values())
    phrases = spark.createDataFrame([(phrase,) for phrase, count in counts.items() for _ in range(count)], "phrase string")
    one = actions_frame(spark, rows[:1])
    actions = phrases.crossJoin(one).withColumn("search_keyword", F.col("phrase")).select(*one.columns)
    found = {tuple(row) for row in misspellings.misspelt_search_phrases(actions).collect()}
    assert found == plain_misspellings(counts) and len(found) >= 9
