"""Reference SQL for the data-quality reports and the loaders, for DuckDB."""

from clickweave.plans.cohort_reports_sql import ALL_ACTION_COLUMNS, VALID_TIME

IDENTITY_COLUMNS = (
    "user_id, session_id, page_id, action_time, action, search_keyword, "
    "click_category_id, click_product_id, order_category_id, order_product_id, "
    "pay_category_id, pay_product_id"
)

REASON = f"""CASE WHEN user_id IS NULL THEN 'null_user_id'
  WHEN session_id IS NULL THEN 'null_session_id'
  WHEN ({VALID_TIME}) IS NULL THEN 'bad_action_time'
  WHEN action IS NULL OR action NOT IN ('click', 'searchkeys', 'order', 'pay') THEN 'bad_action' END"""

INGEST_VISIT_ACTIONS_SQL = f"""
SELECT CAST(try_strptime(action_date, '%Y-%m-%d') AS DATE) AS action_date, user_id, session_id, page_id,
  {VALID_TIME} AS action_time, action, search_keyword, click_category_id, click_product_id,
  order_category_id, order_product_id, pay_category_id, pay_product_id, arrival_ts
FROM visit_actions WHERE ({REASON}) IS NULL
"""

QUARANTINE_INVALID_ACTIONS_SQL = f"""
SELECT {ALL_ACTION_COLUMNS}, reason FROM (SELECT *, {REASON} AS reason FROM visit_actions) WHERE reason IS NOT NULL
"""

LOAD_SITE_USERS_SQL = """
SELECT user_id, user_name, sex, age, profession, city_id, coalesce(age BETWEEN 0 AND 150, false) AS age_ok
FROM site_users
"""

DEDUP_VISIT_ACTIONS_SQL = f"""
SELECT f.action_date, {IDENTITY_COLUMNS}, f.arrival_ts FROM (
  SELECT {IDENTITY_COLUMNS}, min({{'arrival_ts': arrival_ts, 'action_date': action_date}}) AS f
  FROM visit_actions GROUP BY ALL
)
"""

DUPLICATE_ACTION_REPORT_SQL = f"""
SELECT rows, distinct_rows, distinct_actions, rows - distinct_rows AS exact_repeats,
  distinct_rows - distinct_actions AS redeliveries
FROM (SELECT
  (SELECT count(*) FROM visit_actions) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT {ALL_ACTION_COLUMNS} FROM visit_actions)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {IDENTITY_COLUMNS} FROM visit_actions)) AS distinct_actions)
"""

LATE_ACTIONS_BY_DAY_SQL = f"""
SELECT action_date, count(*) AS rows,
  count(*) FILTER (WHERE ts IS NOT NULL AND delay_us > 3600000000) AS late,
  CAST(floor(max(delay_us) FILTER (WHERE ts IS NOT NULL) / 1000000) AS BIGINT) AS max_delay_s,
  count(*) FILTER (WHERE ts IS NULL) AS invalid_time
FROM (
  SELECT CAST(try_strptime(action_date, '%Y-%m-%d') AS DATE) AS action_date, ts,
    epoch_us(arrival_ts) - epoch_us(ts) AS delay_us
  FROM (SELECT *, {VALID_TIME} AS ts FROM visit_actions)
) GROUP BY action_date
"""

ORPHAN_ACTION_USERS_SQL = """
SELECT user_id, count(*) AS actions, count(DISTINCT session_id) AS sessions
FROM visit_actions a
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM site_users u WHERE u.user_id = a.user_id)
GROUP BY user_id
"""

CONFLICTING_USER_RECORDS_SQL = """
SELECT user_id, sum(n) AS records, count(*) AS versions, min(age) AS min_age, max(age) AS max_age
FROM (SELECT user_id, user_name, sex, age, profession, city_id, count(*) AS n FROM site_users GROUP BY ALL)
GROUP BY user_id HAVING count(*) >= 2
"""

SHARED_SESSION_IDS_SQL = """
SELECT session_id, count(DISTINCT user_id) AS users, count(*) AS actions
FROM visit_actions WHERE session_id IS NOT NULL
GROUP BY session_id HAVING count(DISTINCT user_id) >= 2
"""
