"""Reference SQL for the per-task reports, written for DuckDB.

The constants state what ``task_jobs`` writes for every valid task, in plain
SQL over the views ``visit_actions``, ``site_users`` and ``analysis_tasks``.
"""

from clickweave.plans.cohort_reports_sql import (
    DURATION_CASE,
    HISTOGRAM_SELECT,
    STEP_CASE,
    TASK_PARAMS_SQL,
    VALID_TIME,
)

TASK_COHORT = f"""tp AS ({TASK_PARAMS_SQL}),
vt AS (SELECT task_id, min_age, max_age, min_date, max_date FROM tp WHERE valid),
tcohort AS (
  SELECT t.task_id, a.*
  FROM visit_actions a
  JOIN site_users u ON a.user_id = u.user_id
  JOIN vt t ON u.age BETWEEN t.min_age AND t.max_age
    AND (t.min_date IS NULL OR CAST(try_strptime(a.action_date, '%Y-%m-%d') AS DATE) >= t.min_date)
    AND (t.max_date IS NULL OR CAST(try_strptime(a.action_date, '%Y-%m-%d') AS DATE) <= t.max_date)
),
tsessions AS (
  SELECT task_id, session_id, min(ts) AS start_time, max(ts) AS end_time, count(DISTINCT page_id) AS page_count
  FROM (SELECT *, {VALID_TIME} AS ts FROM tcohort WHERE session_id IS NOT NULL)
  GROUP BY task_id, session_id HAVING min(ts) IS NOT NULL
),
tprofile AS (
  SELECT task_id, session_id, start_time, end_time, page_count,
    {DURATION_CASE} AS duration_bucket,
    {STEP_CASE} AS step_bucket,
    strftime(end_time, '%Y-%m-%d %H') AS session_hour
  FROM (SELECT *, date_diff('second', start_time, end_time) AS d, page_count AS p FROM tsessions)
)"""

TASK_TOP = """tcat AS (
  SELECT task_id, session_id, action, CASE action WHEN 'click' THEN click_category_id
    WHEN 'order' THEN order_category_id WHEN 'pay' THEN pay_category_id END AS category_id
  FROM tcohort WHERE action IN ('click', 'order', 'pay')
),
tcounts AS (
  SELECT task_id, category_id,
    count(*) FILTER (WHERE action = 'click') AS click_count,
    count(*) FILTER (WHERE action = 'order') AS order_count,
    count(*) FILTER (WHERE action = 'pay') AS pay_count
  FROM tcat WHERE category_id IS NOT NULL GROUP BY task_id, category_id
),
ttop AS (
  SELECT task_id, category_id, click_count, order_count, pay_count
  FROM tcounts WHERE click_count > 0 AND order_count > 0 AND pay_count > 0
  QUALIFY row_number() OVER (PARTITION BY task_id
    ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) <= 10
)"""

SESSION_AGGR_STAT_REPORT_SQL = f"""
WITH {TASK_COHORT},
joined AS (SELECT v.task_id, p.duration_bucket, p.step_bucket, p.session_id FROM vt v LEFT JOIN tprofile p ON v.task_id = p.task_id)
SELECT task_id, {HISTOGRAM_SELECT.replace('count(*) AS session_count', 'count(session_id) AS session_count')}
FROM joined GROUP BY task_id
"""

SESSION_RANDOM_EXTRACT_REPORT_SQL = f"""
WITH {TASK_COHORT},
per_hour AS (SELECT task_id, session_hour, count(*) AS n FROM tprofile GROUP BY task_id, session_hour),
quota AS (
  SELECT task_id, session_hour,
    least(n, (n * 50 + sum(n) OVER (PARTITION BY task_id) - 1) // sum(n) OVER (PARTITION BY task_id)) AS quota
  FROM per_hour
),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY task_id, session_hour ORDER BY md5('42:' || session_id), session_id) AS rn
  FROM tprofile p
)
SELECT r.task_id, r.session_id, r.start_time, r.end_time
FROM ranked r JOIN quota q ON r.task_id = q.task_id AND r.session_hour = q.session_hour
WHERE r.rn <= q.quota
"""

TOP10_CATEGORY_REPORT_SQL = f"""
WITH {TASK_COHORT}, {TASK_TOP}
SELECT task_id, category_id, click_count, order_count, pay_count FROM ttop
"""

TOP10_CATEGORY_SESSION_REPORT_SQL = f"""
WITH {TASK_COHORT}, {TASK_TOP}
SELECT c.task_id, t.category_id, c.session_id, t.click_count
FROM tcohort c JOIN ttop t ON c.task_id = t.task_id AND c.click_category_id = t.category_id
WHERE c.action = 'click' AND c.session_id IS NOT NULL
"""

TASK_COHORT_SIZES_SQL = f"""
WITH {TASK_COHORT},
sizes AS (SELECT task_id, count(DISTINCT user_id) AS users, count(*) AS actions FROM tcohort GROUP BY task_id),
scount AS (SELECT task_id, count(*) AS sessions FROM tsessions GROUP BY task_id)
SELECT v.task_id, coalesce(s.users, 0) AS users, coalesce(s.actions, 0) AS actions, coalesce(c.sessions, 0) AS sessions
FROM vt v LEFT JOIN sizes s ON v.task_id = s.task_id LEFT JOIN scount c ON v.task_id = c.task_id
"""

RUN_SESSION_TASK_SQL = f"""
WITH {TASK_COHORT}, {TASK_TOP},
sample AS ({SESSION_RANDOM_EXTRACT_REPORT_SQL.replace(f'WITH {TASK_COHORT},', 'WITH')}),
clicks AS (
  SELECT c.task_id FROM tcohort c JOIN ttop t ON c.task_id = t.task_id AND c.click_category_id = t.category_id
  WHERE c.action = 'click' AND c.session_id IS NOT NULL
)
SELECT 'session_aggr_stat' AS report, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'session_random_extract', count(*) FROM sample WHERE task_id = 1
UNION ALL SELECT 'top10_category', count(*) FROM ttop WHERE task_id = 1
UNION ALL SELECT 'top10_category_session', count(*) FROM clicks WHERE task_id = 1
"""

TASK_CATEGORY_INDEX_SQL = f"""
WITH {TASK_COHORT},
own AS (
  SELECT task_id, click_category_id AS category_id, count(*) AS clicks
  FROM tcohort WHERE action = 'click' AND click_category_id IS NOT NULL GROUP BY 1, 2
),
everyone AS (
  SELECT v.task_id, a.click_category_id AS category_id, count(*) AS all_clicks
  FROM vt v JOIN visit_actions a ON
    (v.min_date IS NULL OR CAST(try_strptime(a.action_date, '%Y-%m-%d') AS DATE) >= v.min_date)
    AND (v.max_date IS NULL OR CAST(try_strptime(a.action_date, '%Y-%m-%d') AS DATE) <= v.max_date)
  WHERE a.action = 'click' AND a.click_category_id IS NOT NULL GROUP BY 1, 2
),
own_shares AS (SELECT *, clicks / sum(clicks) OVER (PARTITION BY task_id) AS cohort_share FROM own),
all_shares AS (SELECT *, all_clicks / sum(all_clicks) OVER (PARTITION BY task_id) AS overall_share FROM everyone)
SELECT task_id, category_id, clicks, all_clicks, cohort_share, overall_share, cohort_share / overall_share AS affinity_index
FROM own_shares JOIN all_shares USING (task_id, category_id)
"""
