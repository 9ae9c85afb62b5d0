"""Reference SQL for the whole-log reports, written for DuckDB."""

from clickweave.plans.cohort_reports_sql import DURATION_CASE, STEP_CASE, VALID_TIME
from clickweave.plans.quality_reports_sql import IDENTITY_COLUMNS

TIMED = f"(SELECT *, {VALID_TIME} AS ts FROM visit_actions)"

KEYWORD = "lower(regexp_replace(search_keyword, '^\\s+|\\s+$', '', 'g'))"

PAGE_ROWS = f"(SELECT * FROM {TIMED} WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND ts IS NOT NULL)"

CAT_ROWS = """(SELECT user_id, session_id, action, CASE action WHEN 'click' THEN click_category_id
    WHEN 'order' THEN order_category_id WHEN 'pay' THEN pay_category_id END AS category_id
  FROM visit_actions WHERE action IN ('click', 'order', 'pay'))"""

SESSION_HISTOGRAM_BY_DAY_SQL = f"""
WITH s AS (
  SELECT session_id, min(ts) AS start_time, max(ts) AS end_time, count(DISTINCT page_id) AS page_count
  FROM {TIMED} WHERE session_id IS NOT NULL GROUP BY session_id HAVING min(ts) IS NOT NULL
),
p AS (
  SELECT CAST(end_time AS DATE) AS day, {DURATION_CASE} AS duration_bucket, {STEP_CASE} AS step_bucket
  FROM (SELECT *, date_diff('second', start_time, end_time) AS d, page_count AS p FROM s)
),
buckets(dimension, bucket) AS (VALUES
  ('duration', '1s_3s'), ('duration', '4s_6s'), ('duration', '7s_9s'), ('duration', '10s_30s'),
  ('duration', '30s_60s'), ('duration', '1m_3m'), ('duration', '3m_10m'), ('duration', '10m_30m'),
  ('duration', '30m'), ('step', '1_3'), ('step', '4_6'), ('step', '7_9'), ('step', '10_30'),
  ('step', '30_60'), ('step', '60')),
days AS (SELECT DISTINCT day FROM p)
SELECT d.day, b.dimension, b.bucket,
  (SELECT count(*) FROM p WHERE p.day = d.day AND
     CASE b.dimension WHEN 'duration' THEN p.duration_bucket ELSE p.step_bucket END = b.bucket) AS sessions
FROM days d CROSS JOIN buckets b
"""

PAGE_VISIT_COUNTS_SQL = """
SELECT page_id, count(*) AS actions, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM visit_actions WHERE page_id IS NOT NULL GROUP BY page_id
"""

PAGE_TRANSITIONS_SQL = f"""
WITH d AS (SELECT DISTINCT {IDENTITY_COLUMNS}, ts FROM {PAGE_ROWS}),
o AS (SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS to_page FROM d)
SELECT from_page, to_page, count(*) AS transitions FROM o WHERE to_page IS NOT NULL GROUP BY ALL
"""

SESSION_ENDS = f"""ends AS (
  SELECT session_id, arg_min(page_id, (ts, page_id)) AS entry_page, arg_max(page_id, (ts, page_id)) AS exit_page,
    count(DISTINCT page_id) = 1 AS bounced
  FROM {PAGE_ROWS} GROUP BY session_id
)"""

ENTRY_EXIT_PAGES_SQL = f"""
WITH {SESSION_ENDS},
pages AS (SELECT entry_page AS page_id FROM ends UNION SELECT exit_page FROM ends)
SELECT page_id,
  (SELECT count(*) FROM ends WHERE entry_page = pages.page_id) AS entries,
  (SELECT count(*) FROM ends WHERE exit_page = pages.page_id) AS exits
FROM pages
"""

BOUNCE_RATE_BY_ENTRY_PAGE_SQL = f"""
WITH {SESSION_ENDS}
SELECT entry_page AS page_id, count(*) AS sessions, count(*) FILTER (WHERE bounced) AS bounces,
  (count(*) FILTER (WHERE bounced)) / count(*) AS bounce_rate
FROM ends GROUP BY entry_page
"""

PAGE_TO_PAY_RATE_SQL = f"""
WITH r AS {PAGE_ROWS},
v AS (SELECT session_id, page_id, min(ts) AS first_ts FROM r GROUP BY ALL)
SELECT page_id, count(*) AS sessions,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM r WHERE r.session_id = v.session_id AND r.action = 'pay' AND r.ts > v.first_ts)) AS paying,
  (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM r WHERE r.session_id = v.session_id AND r.action = 'pay' AND r.ts > v.first_ts))) / count(*) AS pay_rate
FROM v GROUP BY page_id
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions, count(*) AS actions
FROM {TIMED} WHERE ts IS NOT NULL GROUP BY 1
"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS actions, count(DISTINCT session_id) AS sessions,
  count(*) FILTER (WHERE action = 'pay') AS pays
FROM {TIMED} WHERE ts IS NOT NULL GROUP BY 1
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS actions, count(DISTINCT session_id) AS sessions,
  count(*) FILTER (WHERE action = 'click') AS clicks, count(*) FILTER (WHERE action = 'order') AS orders,
  count(*) FILTER (WHERE action = 'pay') AS pays, min(ts) AS first_time, max(ts) AS last_time
FROM {TIMED} WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_RETENTION_BY_FIRST_DAY_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM {TIMED} WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id)
SELECT f.first_day, CAST(d.day - f.first_day AS INTEGER) AS day_offset, count(*) AS users
FROM d JOIN f USING (user_id) GROUP BY 1, 2
"""

RESESSIONIZE_BY_INACTIVITY_SQL = f"""
WITH r AS (SELECT session_id, ts FROM {TIMED} WHERE session_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR date_diff('second', lag(ts) OVER w, ts) > 1800 THEN 1 ELSE 0 END AS nv
  FROM r WINDOW w AS (PARTITION BY session_id ORDER BY ts)),
n AS (SELECT *, CAST(sum(nv) OVER (PARTITION BY session_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS visit_no FROM g)
SELECT session_id, visit_no, min(ts) AS start_time, max(ts) AS end_time, count(*) AS actions FROM n GROUP BY 1, 2
"""

CRAWLER_USERS = f"""crawlers AS (
  SELECT user_id, actions, active_seconds,
    CASE WHEN active_seconds <> 0 THEN actions * 60.0 / active_seconds END AS actions_per_minute
  FROM (
    SELECT user_id, sum(n) AS actions, sum(span) AS active_seconds FROM (
      SELECT user_id, session_id, count(*) AS n, date_diff('second', min(ts), max(ts)) AS span
      FROM {TIMED} WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
    ) GROUP BY user_id
  )
  WHERE actions >= 200 AND actions * 60.0 / nullif(active_seconds, 0) >= 20
)"""

CRAWLER_USERS_SQL = f"""
WITH {CRAWLER_USERS}
SELECT user_id, CAST(actions AS BIGINT), CAST(active_seconds AS BIGINT), actions_per_minute FROM crawlers
"""

SEARCH_KEYWORD_COUNTS_SQL = """
SELECT keyword, count(*) AS searches, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM (SELECT *, lower(regexp_replace(search_keyword, '^\\s+|\\s+$', '', 'g')) AS keyword FROM visit_actions
      WHERE action = 'searchkeys')
WHERE keyword IS NOT NULL AND keyword <> '' GROUP BY keyword
"""

PRODUCT_ACTION_COUNTS_SQL = """
SELECT product_id, count(*) FILTER (WHERE action = 'click') AS click_count,
  count(*) FILTER (WHERE action = 'order') AS order_count, count(*) FILTER (WHERE action = 'pay') AS pay_count
FROM (SELECT action, CASE action WHEN 'click' THEN click_product_id WHEN 'order' THEN order_product_id
        WHEN 'pay' THEN pay_product_id END AS product_id
      FROM visit_actions WHERE action IN ('click', 'order', 'pay'))
WHERE product_id IS NOT NULL GROUP BY product_id
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category_id, product_id, clicks,
  CAST(row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, product_id) AS INTEGER) AS rank
FROM (SELECT click_category_id AS category_id, click_product_id AS product_id, count(*) AS clicks
      FROM visit_actions WHERE action = 'click' AND click_category_id IS NOT NULL AND click_product_id IS NOT NULL
      GROUP BY 1, 2)
QUALIFY rank <= 3
"""

CATEGORY_CONVERSION_FUNNEL_SQL = f"""
SELECT category_id, c AS click_sessions, o AS order_sessions, p AS pay_sessions,
  CASE WHEN c = 0 THEN NULL ELSE o / c END AS order_rate, CASE WHEN o = 0 THEN NULL ELSE p / o END AS pay_rate
FROM (
  SELECT category_id, count(DISTINCT session_id) FILTER (WHERE action = 'click') AS c,
    count(DISTINCT session_id) FILTER (WHERE action = 'order') AS o,
    count(DISTINCT session_id) FILTER (WHERE action = 'pay') AS p
  FROM {CAT_ROWS} WHERE session_id IS NOT NULL AND category_id IS NOT NULL GROUP BY category_id
)
"""

HOURLY_CATEGORY_TREND_SQL = f"""
WITH c AS (SELECT click_category_id AS category_id, ts FROM {TIMED} WHERE action = 'click' AND click_category_id IS NOT NULL),
top AS (SELECT category_id FROM c GROUP BY category_id ORDER BY count(*) DESC, category_id LIMIT 10)
SELECT date_trunc('hour', ts) AS hour_start, category_id, count(*) AS clicks
FROM c WHERE ts IS NOT NULL AND category_id IN (SELECT category_id FROM top) GROUP BY 1, 2
"""

CATEGORY_CO_CLICK_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT session_id, click_category_id AS c FROM visit_actions
           WHERE action = 'click' AND session_id IS NOT NULL AND click_category_id IS NOT NULL)
SELECT a.c AS category_a, b.c AS category_b, count(*) AS sessions
FROM s a JOIN s b ON a.session_id = b.session_id AND a.c < b.c GROUP BY 1, 2
"""

TOP_CATEGORIES_BY_AGE_BAND_SQL = f"""
WITH j AS (
  SELECT CAST(floor(u.age / 10) * 10 AS INTEGER) AS age_band, r.action, r.category_id
  FROM {CAT_ROWS} r JOIN site_users u ON r.user_id = u.user_id
  WHERE u.age BETWEEN 0 AND 149 AND r.category_id IS NOT NULL
),
c AS (
  SELECT age_band, category_id, count(*) FILTER (WHERE action = 'click') AS click_count,
    count(*) FILTER (WHERE action = 'order') AS order_count, count(*) FILTER (WHERE action = 'pay') AS pay_count
  FROM j GROUP BY 1, 2
)
SELECT age_band, category_id, click_count, order_count, pay_count,
  CAST(row_number() OVER (PARTITION BY age_band ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank
FROM c WHERE click_count > 0 AND order_count > 0 AND pay_count > 0
QUALIFY rank <= 5
"""

CITY_TOP_CATEGORIES_SQL = """
SELECT city_id, category_id, clicks,
  CAST(row_number() OVER (PARTITION BY city_id ORDER BY clicks DESC, category_id) AS INTEGER) AS rank
FROM (SELECT u.city_id, a.click_category_id AS category_id, count(*) AS clicks
      FROM visit_actions a JOIN site_users u ON a.user_id = u.user_id
      WHERE u.city_id IS NOT NULL AND a.action = 'click' AND a.click_category_id IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 3
"""

CRAWLER_FREE_TOP_CATEGORIES_SQL = f"""
WITH {CRAWLER_USERS},
c AS (
  SELECT category_id, count(*) FILTER (WHERE action = 'click') AS click_count,
    count(*) FILTER (WHERE action = 'order') AS order_count, count(*) FILTER (WHERE action = 'pay') AS pay_count
  FROM {CAT_ROWS} r
  WHERE category_id IS NOT NULL AND (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM crawlers))
  GROUP BY category_id
)
SELECT category_id, click_count, order_count, pay_count,
  CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank
FROM c WHERE click_count > 0 AND order_count > 0 AND pay_count > 0
QUALIFY rank <= 10
"""

SESSION_LENGTH_BY_AGE_BAND_SQL = f"""
WITH j AS (
  SELECT CAST(floor(u.age / 10) * 10 AS INTEGER) AS age_band, a.*
  FROM {TIMED} a JOIN site_users u ON a.user_id = u.user_id WHERE u.age BETWEEN 0 AND 149
),
s AS (
  SELECT age_band, session_id, min(ts) AS start_time, max(ts) AS end_time, count(DISTINCT page_id) AS page_count
  FROM j WHERE session_id IS NOT NULL GROUP BY 1, 2 HAVING min(ts) IS NOT NULL
)
SELECT age_band, count(*) AS sessions, avg(date_diff('second', start_time, end_time)) AS avg_duration_s,
  avg(page_count) AS avg_page_count
FROM s GROUP BY age_band
"""

MERGE_DAILY_SESSION_SUMMARY_SQL = f"""
SELECT session_id, min(ts) AS start_time, max(ts) AS end_time, count(DISTINCT page_id) AS page_count,
  count(DISTINCT ({IDENTITY_COLUMNS})) AS actions
FROM {TIMED} WHERE session_id IS NOT NULL GROUP BY session_id HAVING min(ts) IS NOT NULL
"""

DAILY_MERGE_LEDGER_SQL = f"""
WITH days AS (SELECT DISTINCT action_date FROM visit_actions),
s AS (
  SELECT d.action_date, session_id, row(min(ts), max(ts), count(DISTINCT page_id), count(DISTINCT ({IDENTITY_COLUMNS}))) AS figures
  FROM days d JOIN {TIMED} r ON r.action_date <= d.action_date
  WHERE session_id IS NOT NULL GROUP BY 1, 2 HAVING min(ts) IS NOT NULL
),
c AS (
  SELECT action_date, session_id, figures, lag(figures) OVER (PARTITION BY session_id ORDER BY action_date) AS earlier FROM s
)
SELECT CAST(d.action_date AS DATE) AS action_date, count(c.session_id) FILTER (WHERE earlier IS NULL) AS inserted,
  count(c.session_id) FILTER (WHERE earlier IS NOT NULL AND figures <> earlier) AS updated, count(c.session_id) AS total
FROM days d LEFT JOIN c ON c.action_date = d.action_date GROUP BY 1
"""

STREAM_INGEST_ACTIONS_SQL = f"""
SELECT CAST(try_strptime(f.action_date, '%Y-%m-%d') AS DATE) AS action_date, user_id, session_id, page_id,
  ({VALID_TIME}) AS action_time, action, search_keyword, click_category_id, click_product_id,
  order_category_id, order_product_id, pay_category_id, pay_product_id, f.arrival_ts
FROM (
  SELECT {IDENTITY_COLUMNS}, min({{'arrival_ts': arrival_ts, 'action_date': action_date}}) AS f
  FROM visit_actions GROUP BY ALL
)
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ({VALID_TIME}) IS NOT NULL
  AND action IN ('click', 'searchkeys', 'order', 'pay')
"""

STREAM_CATEGORY_COUNTS_SQL = f"""
SELECT category_id, count(*) FILTER (WHERE action = 'click') AS click_count,
  count(*) FILTER (WHERE action = 'order') AS order_count, count(*) FILTER (WHERE action = 'pay') AS pay_count
FROM {CAT_ROWS} WHERE category_id IS NOT NULL GROUP BY category_id
"""

STREAM_TOP_CATEGORIES_SQL = f"""
SELECT category_id, click_count, order_count, pay_count,
  CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank
FROM ({STREAM_CATEGORY_COUNTS_SQL}) WHERE click_count > 0 AND order_count > 0 AND pay_count > 0
QUALIFY rank <= 10
"""

STREAM_HOURLY_ACTION_COUNTS_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, action,
  count(*) AS actions
FROM {TIMED} WHERE ts IS NOT NULL GROUP BY ALL
"""

STREAM_ACTIVE_SESSIONS_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE AS window_end,
  count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM {TIMED} WHERE ts IS NOT NULL GROUP BY ALL
"""

STREAM_QUARANTINE_SQL = f"""
SELECT f.action_date, {IDENTITY_COLUMNS}, f.arrival_ts, reason FROM (
  SELECT *, CASE WHEN user_id IS NULL THEN 'null_user_id'
      WHEN session_id IS NULL THEN 'null_session_id'
      WHEN ({VALID_TIME}) IS NULL THEN 'bad_action_time'
      WHEN action IS NULL OR action NOT IN ('click', 'searchkeys', 'order', 'pay') THEN 'bad_action' END AS reason
  FROM (
    SELECT {IDENTITY_COLUMNS}, min({{'arrival_ts': arrival_ts, 'action_date': action_date}}) AS f
    FROM visit_actions GROUP BY ALL
  )
) WHERE reason IS NOT NULL
"""

DISTINCT_TIMED = f"(SELECT DISTINCT {IDENTITY_COLUMNS}, ts FROM {TIMED} WHERE ts IS NOT NULL)"

PAYMENTS_BY_SEARCH_PHRASE_SQL = f"""
WITH a AS (SELECT *, {KEYWORD} AS keyword FROM {DISTINCT_TIMED} WHERE session_id IS NOT NULL),
s AS (SELECT session_id, ts, min(keyword) AS keyword FROM a WHERE action = 'searchkeys' AND keyword <> '' GROUP BY 1, 2),
p AS (SELECT session_id, ts, row_number() OVER () AS n FROM a WHERE action = 'pay'),
credited AS (
  SELECT p.session_id, s.keyword, date_diff('second', s.ts, p.ts) AS lag_s
  FROM p LEFT JOIN s ON p.session_id = s.session_id AND s.ts < p.ts
  QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY s.ts DESC NULLS LAST) = 1
)
SELECT keyword, count(*) AS payments, count(DISTINCT session_id) AS sessions, avg(lag_s) AS avg_lag_s
FROM credited GROUP BY keyword
"""

UNPAID_ORDERS_SQL = f"""
WITH a AS {DISTINCT_TIMED}
SELECT user_id, order_product_id AS product_id, count(*) AS orders, min(ts) AS first_time, max(ts) AS last_time
FROM a o
WHERE action = 'order' AND user_id IS NOT NULL AND order_product_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM a p
  WHERE p.action = 'pay' AND p.user_id = o.user_id AND p.pay_product_id = o.order_product_id AND p.ts >= o.ts)
GROUP BY 1, 2
"""

DAILY_FIGURES_AS_LANDED_SQL = f"""
WITH r AS (
  SELECT *, CAST(ts AS DATE) AS day, CAST(try_strptime(action_date, '%Y-%m-%d') AS DATE) AS landed
  FROM {TIMED} WHERE ts IS NOT NULL
),
d AS (SELECT DISTINCT day, landed AS landed_through FROM r WHERE landed IS NOT NULL),
f AS (
  SELECT d.day, landed_through, count(DISTINCT row({IDENTITY_COLUMNS})) AS actions,
    count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
  FROM d JOIN r ON r.day = d.day AND r.landed <= d.landed_through GROUP BY 1, 2
)
SELECT *, actions / max(actions) OVER (PARTITION BY day) AS completeness FROM f
"""
