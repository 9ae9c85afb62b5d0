"""Reference SQL for the tables that others read, for DuckDB."""

from clickweave.plans.log_reports_sql import KEYWORD, TIMED

TRAFFIC_CUBE_SQL = f"""
SELECT day, age_band, city_id, grouping(day) = 1 AS all_days, grouping(age_band) = 1 AS all_bands,
  grouping(city_id) = 1 AS all_cities, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
  count(DISTINCT user_id) FILTER (WHERE action = 'pay') AS buyers
FROM (
  SELECT CAST(a.ts AS DATE) AS day, CASE WHEN u.age BETWEEN 0 AND 149 THEN CAST(u.age // 10 * 10 AS INTEGER) END AS age_band,
    u.city_id, a.user_id, a.session_id, a.action
  FROM {TIMED} a LEFT JOIN site_users u ON a.user_id = u.user_id WHERE a.ts IS NOT NULL
) GROUP BY CUBE (day, age_band, city_id)
"""

RELEASE_ACTION_LOG_SQL = f"""
WITH a AS (SELECT *, CASE WHEN action = 'searchkeys' THEN {KEYWORD} END AS keyword FROM visit_actions),
frequent AS (SELECT keyword FROM a WHERE keyword <> '' GROUP BY keyword HAVING count(DISTINCT user_id) >= 5)
SELECT action_date, sha256('blue-kite:' || user_id) AS user_key, sha256('blue-kite:' || session_id) AS session_key,
  page_id, action_time, action, f.keyword AS search_keyword, click_category_id, click_product_id,
  order_category_id, order_product_id, pay_category_id, pay_product_id
FROM a LEFT JOIN frequent f ON a.keyword = f.keyword
"""
