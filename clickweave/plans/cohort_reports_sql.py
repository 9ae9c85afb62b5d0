"""Reference SQL for the cohort reports, written for DuckDB.

Each constant states, in plain SQL over views named ``visit_actions``,
``site_users`` and ``analysis_tasks``, what the report of the same name in
``cohort_reports`` returns. The test suite runs both and compares them.
"""

# A log time string names a time only in the exact yyyy-MM-dd HH:mm:ss shape.
VALID_TIME = (
    "CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') "
    "THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END"
)

COHORT = """cohort AS (
  SELECT a.* FROM visit_actions a JOIN site_users u ON a.user_id = u.user_id
  WHERE u.age BETWEEN 20 AND 50
)"""

SESSIONS = f"""sessions AS (
  SELECT session_id, min(ts) AS start_time, max(ts) AS end_time, count(DISTINCT page_id) AS page_count
  FROM (SELECT *, {VALID_TIME} AS ts FROM cohort WHERE session_id IS NOT NULL)
  GROUP BY session_id HAVING min(ts) IS NOT NULL
)"""

DURATION_CASE = """CASE WHEN d BETWEEN 0 AND 3 THEN '1s_3s' WHEN d BETWEEN 4 AND 6 THEN '4s_6s'
  WHEN d BETWEEN 7 AND 9 THEN '7s_9s' WHEN d BETWEEN 10 AND 29 THEN '10s_30s'
  WHEN d BETWEEN 30 AND 59 THEN '30s_60s' WHEN d BETWEEN 60 AND 179 THEN '1m_3m'
  WHEN d BETWEEN 180 AND 599 THEN '3m_10m' WHEN d BETWEEN 600 AND 1799 THEN '10m_30m'
  WHEN d >= 1800 THEN '30m' END"""

STEP_CASE = """CASE WHEN p BETWEEN 0 AND 3 THEN '1_3' WHEN p BETWEEN 4 AND 6 THEN '4_6'
  WHEN p BETWEEN 7 AND 9 THEN '7_9' WHEN p BETWEEN 10 AND 29 THEN '10_30'
  WHEN p BETWEEN 30 AND 59 THEN '30_60' WHEN p >= 60 THEN '60' END"""

PROFILE = f"""profile AS (
  SELECT session_id, start_time, end_time, page_count, d AS duration_s,
    {DURATION_CASE} AS duration_bucket,
    {STEP_CASE} AS step_bucket,
    strftime(end_time, '%Y-%m-%d %H') AS session_hour
  FROM (SELECT *, date_diff('second', start_time, end_time) AS d, page_count AS p FROM sessions)
)"""

HISTOGRAM_SELECT = """count(*) AS session_count,
  count(*) FILTER (WHERE duration_bucket = '1s_3s') AS dur_1s_3s,
  count(*) FILTER (WHERE duration_bucket = '4s_6s') AS dur_4s_6s,
  count(*) FILTER (WHERE duration_bucket = '7s_9s') AS dur_7s_9s,
  count(*) FILTER (WHERE duration_bucket = '10s_30s') AS dur_10s_30s,
  count(*) FILTER (WHERE duration_bucket = '30s_60s') AS dur_30s_60s,
  count(*) FILTER (WHERE duration_bucket = '1m_3m') AS dur_1m_3m,
  count(*) FILTER (WHERE duration_bucket = '3m_10m') AS dur_3m_10m,
  count(*) FILTER (WHERE duration_bucket = '10m_30m') AS dur_10m_30m,
  count(*) FILTER (WHERE duration_bucket = '30m') AS dur_30m,
  count(*) FILTER (WHERE step_bucket = '1_3') AS step_1_3,
  count(*) FILTER (WHERE step_bucket = '4_6') AS step_4_6,
  count(*) FILTER (WHERE step_bucket = '7_9') AS step_7_9,
  count(*) FILTER (WHERE step_bucket = '10_30') AS step_10_30,
  count(*) FILTER (WHERE step_bucket = '30_60') AS step_30_60,
  count(*) FILTER (WHERE step_bucket = '60') AS step_60"""

CATEGORY_ROWS = """cat_rows AS (
  SELECT session_id, action, CASE action WHEN 'click' THEN click_category_id
    WHEN 'order' THEN order_category_id WHEN 'pay' THEN pay_category_id END AS category_id
  FROM {source} WHERE action IN ('click', 'order', 'pay')
)"""

COUNTS = """counts AS (
  SELECT category_id,
    count(*) FILTER (WHERE action = 'click') AS click_count,
    count(*) FILTER (WHERE action = 'order') AS order_count,
    count(*) FILTER (WHERE action = 'pay') AS pay_count
  FROM cat_rows WHERE category_id IS NOT NULL GROUP BY category_id
)"""

TOP = """top AS (
  SELECT category_id, click_count, order_count, pay_count,
    CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank
  FROM counts WHERE click_count > 0 AND order_count > 0 AND pay_count > 0
  QUALIFY rank <= 10
)"""

TOP_CLICKS = """clicks AS (
  SELECT t.category_id, c.session_id, t.click_count
  FROM cohort c JOIN top t ON c.click_category_id = t.category_id
  WHERE c.action = 'click' AND c.session_id IS NOT NULL
)"""

SESSION_CLICKS = """session_clicks AS (
  SELECT category_id, session_id, count(*) AS click_count FROM clicks GROUP BY category_id, session_id
)"""

TOP_SESSIONS = """top_sessions AS (
  SELECT category_id, session_id, click_count,
    CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS INTEGER) AS session_rank
  FROM session_clicks QUALIFY session_rank <= 10
)"""

ALL_ACTION_COLUMNS = (
    "action_date, user_id, session_id, page_id, action_time, action, search_keyword, "
    "click_category_id, click_product_id, order_category_id, order_product_id, "
    "pay_category_id, pay_product_id, arrival_ts"
)

PARSE_ACTION_TIME_SQL = f"""
SELECT action_time, ts AS action_ts, CAST(epoch_ms(ts) AS BIGINT) AS epoch_ms
FROM (SELECT DISTINCT action_time, {VALID_TIME} AS ts FROM visit_actions WHERE action_time IS NOT NULL)
"""

FILTER_AGE_RANGE_SQL = """
SELECT user_id, user_name, sex, age, profession, city_id FROM site_users WHERE age BETWEEN 20 AND 50
"""

FILTER_DATE_RANGE_SQL = f"""
SELECT {ALL_ACTION_COLUMNS} FROM visit_actions
WHERE try_strptime(action_date, '%Y-%m-%d') BETWEEN DATE '2026-03-08' AND DATE '2026-03-14'
"""

ACTION_CATEGORIES_SQL = f"""
WITH {CATEGORY_ROWS.format(source='visit_actions')}
SELECT session_id, action, category_id FROM cat_rows WHERE category_id IS NOT NULL
"""

FILTER_NONZERO_CATEGORY_SQL = f"""
WITH {CATEGORY_ROWS.format(source='visit_actions')}
SELECT session_id, action, category_id FROM cat_rows WHERE category_id IS NOT NULL AND category_id <> 0
"""

COHORT_ACTIONS_SQL = f"""
WITH {COHORT}
SELECT {ALL_ACTION_COLUMNS} FROM cohort
"""

SESSION_SUMMARY_SQL = f"""
WITH {COHORT}, {SESSIONS}
SELECT session_id, start_time, end_time, page_count FROM sessions
"""

SESSION_PROFILE_SQL = f"""
WITH {COHORT}, {SESSIONS}, {PROFILE}
SELECT session_id, start_time, end_time, page_count, duration_s, duration_bucket, step_bucket, session_hour
FROM profile
"""

SESSION_HISTOGRAM_SQL = f"""
WITH {COHORT}, {SESSIONS}, {PROFILE}
SELECT {HISTOGRAM_SELECT} FROM profile
"""

SESSION_SHARES_SQL = f"""
WITH {COHORT}, {SESSIONS}, {PROFILE},
buckets(dimension, bucket, pos) AS (VALUES
  ('duration', '1s_3s', 0), ('duration', '4s_6s', 1), ('duration', '7s_9s', 2),
  ('duration', '10s_30s', 3), ('duration', '30s_60s', 4), ('duration', '1m_3m', 5),
  ('duration', '3m_10m', 6), ('duration', '10m_30m', 7), ('duration', '30m', 8),
  ('step', '1_3', 9), ('step', '4_6', 10), ('step', '7_9', 11),
  ('step', '10_30', 12), ('step', '30_60', 13), ('step', '60', 14)),
total AS (SELECT count(*) AS n FROM profile),
counted AS (
  SELECT 'duration' AS dimension, duration_bucket AS bucket, count(*) AS c FROM profile GROUP BY 2
  UNION ALL
  SELECT 'step', step_bucket, count(*) FROM profile GROUP BY 2
)
SELECT b.dimension, b.bucket, coalesce(c.c, 0) AS sessions,
  CASE WHEN t.n = 0 THEN NULL ELSE coalesce(c.c, 0) / t.n END AS share
FROM buckets b CROSS JOIN total t LEFT JOIN counted c ON b.dimension = c.dimension AND b.bucket = c.bucket
ORDER BY b.pos
"""

SESSIONS_PER_HOUR_SQL = f"""
WITH {COHORT}, {SESSIONS}, {PROFILE}
SELECT session_hour, count(*) AS sessions FROM profile GROUP BY session_hour
"""

HOURLY_QUOTA_SQL = f"""
WITH {COHORT}, {SESSIONS}, {PROFILE},
per_hour AS (SELECT session_hour, count(*) AS sessions FROM profile GROUP BY session_hour)
SELECT session_hour, sessions,
  CAST(least(sessions, (sessions * 50 + sum(sessions) OVER () - 1) // sum(sessions) OVER ()) AS BIGINT) AS quota
FROM per_hour
"""

STRATIFIED_SESSION_SAMPLE_SQL = f"""
WITH {COHORT}, {SESSIONS}, {PROFILE},
per_hour AS (SELECT session_hour, count(*) AS sessions FROM profile GROUP BY session_hour),
quota AS (
  SELECT session_hour,
    least(sessions, (sessions * 50 + sum(sessions) OVER () - 1) // sum(sessions) OVER ()) AS quota
  FROM per_hour
),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY session_hour ORDER BY md5('42:' || session_id), session_id) AS rn
  FROM profile p
)
SELECT r.session_id, r.session_hour, r.start_time, r.end_time
FROM ranked r JOIN quota q ON r.session_hour = q.session_hour
WHERE r.rn <= q.quota
"""

CATEGORY_ACTION_COUNTS_SQL = f"""
WITH {COHORT}, {CATEGORY_ROWS.format(source='cohort')}, {COUNTS}
SELECT category_id, click_count, order_count, pay_count FROM counts
"""

CATEGORY_SCORES_SQL = f"""
WITH cohort AS (
  SELECT a.* FROM visit_actions a JOIN site_users u ON a.user_id = u.user_id
  WHERE u.age BETWEEN 20 AND 50
    AND try_strptime(a.action_date, '%Y-%m-%d') BETWEEN DATE '2026-03-08' AND DATE '2026-03-14'
), {CATEGORY_ROWS.format(source='cohort')}, {COUNTS}
SELECT category_id, click_count, order_count, pay_count FROM counts
WHERE click_count > 0 AND order_count > 0 AND pay_count > 0
"""

TOP_CATEGORIES_SQL = f"""
WITH {COHORT}, {CATEGORY_ROWS.format(source='cohort')}, {COUNTS}, {TOP}
SELECT category_id, click_count, order_count, pay_count, rank FROM top
"""

TOP_CATEGORY_CLICKS_SQL = f"""
WITH {COHORT}, {CATEGORY_ROWS.format(source='cohort')}, {COUNTS}, {TOP}, {TOP_CLICKS}
SELECT category_id, session_id, click_count FROM clicks
"""

CATEGORY_SESSION_CLICKS_SQL = f"""
WITH {COHORT}, {CATEGORY_ROWS.format(source='cohort')}, {COUNTS}, {TOP}, {TOP_CLICKS}, {SESSION_CLICKS}
SELECT category_id, session_id, click_count FROM session_clicks
"""

TOP_SESSIONS_PER_CATEGORY_SQL = f"""
WITH {COHORT}, {CATEGORY_ROWS.format(source='cohort')}, {COUNTS}, {TOP}, {TOP_CLICKS}, {SESSION_CLICKS},
{TOP_SESSIONS}
SELECT category_id, session_id, click_count, session_rank FROM top_sessions
"""

TOP_SESSION_DETAILS_SQL = f"""
WITH {COHORT}, {CATEGORY_ROWS.format(source='cohort')}, {COUNTS}, {TOP}, {TOP_CLICKS}, {SESSION_CLICKS},
{TOP_SESSIONS}
SELECT {ALL_ACTION_COLUMNS} FROM cohort
WHERE session_id IN (SELECT session_id FROM top_sessions)
"""

TASK_PARAMS_SQL = """
WITH t AS (
  SELECT task_id, trim(task_param) AS p, count(*) OVER (PARTITION BY task_id) AS n FROM analysis_tasks
),
s AS (
  SELECT task_id, n, CASE WHEN coalesce(json_valid(p), false) THEN p ELSE 'null' END AS p FROM t
),
o AS (
  SELECT task_id, n, p, coalesce(json_type(p) = 'OBJECT', false) AS obj FROM s
),
f AS (
  SELECT task_id, n, obj,
    CASE WHEN obj THEN json_type(p, '$.minAge') END AS ta, CASE WHEN obj THEN json_extract_string(p, '$.minAge') END AS sa,
    CASE WHEN obj THEN json_type(p, '$.maxAge') END AS tb, CASE WHEN obj THEN json_extract_string(p, '$.maxAge') END AS sb,
    CASE WHEN obj THEN json_type(p, '$.minDate') END AS tc, CASE WHEN obj THEN json_extract_string(p, '$.minDate') END AS sc,
    CASE WHEN obj THEN json_type(p, '$.maxDate') END AS td, CASE WHEN obj THEN json_extract_string(p, '$.maxDate') END AS sd
  FROM o
),
v AS (
  SELECT task_id, n, obj,
    CASE WHEN ta IS NULL OR ta = 'NULL' THEN 0
      WHEN ta IN ('UBIGINT', 'BIGINT') THEN try_cast(sa AS INTEGER)
      WHEN ta = 'DOUBLE' AND try_cast(sa AS DOUBLE) = floor(try_cast(sa AS DOUBLE)) THEN try_cast(try_cast(sa AS DOUBLE) AS INTEGER)
      WHEN ta = 'VARCHAR' AND regexp_full_match(sa, '[+-]?[0-9]+') THEN try_cast(sa AS INTEGER) END AS a,
    CASE WHEN tb IS NULL OR tb = 'NULL' THEN 0
      WHEN tb IN ('UBIGINT', 'BIGINT') THEN try_cast(sb AS INTEGER)
      WHEN tb = 'DOUBLE' AND try_cast(sb AS DOUBLE) = floor(try_cast(sb AS DOUBLE)) THEN try_cast(try_cast(sb AS DOUBLE) AS INTEGER)
      WHEN tb = 'VARCHAR' AND regexp_full_match(sb, '[+-]?[0-9]+') THEN try_cast(sb AS INTEGER) END AS b,
    tc IS NULL OR tc = 'NULL' OR (tc = 'VARCHAR' AND regexp_full_match(sc, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(sc, '%Y-%m-%d') IS NOT NULL) AS c_ok,
    CASE WHEN tc = 'VARCHAR' AND regexp_full_match(sc, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sc, '%Y-%m-%d') AS DATE) END AS c,
    td IS NULL OR td = 'NULL' OR (td = 'VARCHAR' AND regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(sd, '%Y-%m-%d') IS NOT NULL) AS d_ok,
    CASE WHEN td = 'VARCHAR' AND regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sd, '%Y-%m-%d') AS DATE) END AS d
  FROM f
),
w AS (
  SELECT *, coalesce(n = 1 AND obj AND a IS NOT NULL AND b IS NOT NULL AND c_ok AND d_ok, false) AS valid FROM v
)
SELECT task_id, valid,
  CASE WHEN valid THEN a END AS min_age, CASE WHEN valid THEN b END AS max_age,
  CASE WHEN valid THEN c END AS min_date, CASE WHEN valid THEN d END AS max_date
FROM w
"""

TASK_LOOKUP_SQL = """
SELECT task_id, task_param FROM analysis_tasks WHERE task_id = 2
"""
