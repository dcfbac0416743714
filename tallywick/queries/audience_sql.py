"""Reference DuckDB SQL for the audience queries, over views named after the app's tables."""

from tallywick.queries.reports_sql import ACTION_COUNTS, unpivot_dimensions_sql

_VALID_FEED = "(SELECT * FROM feed_actions WHERE user_id NOTNULL AND time NOTNULL)"

_FEED_USER_DAYS = f"(SELECT DISTINCT user_id, time::DATE AS date FROM {_VALID_FEED})"

_SERVICE_USAGE = """(
    SELECT user_id, time::DATE AS date, date_trunc('week', time)::DATE AS week_start, in_feed
    FROM (SELECT user_id, time, true AS in_feed FROM feed_actions
          UNION ALL SELECT user_id, time, false FROM message_actions)
    WHERE user_id NOTNULL AND time NOTNULL)"""

SERVICE_OVERLAP = f"""
SELECT date, count(*) FILTER (NOT messenger) AS feed_only,
       count(*) FILTER (NOT feed) AS messenger_only,
       count(*) FILTER (feed AND messenger) AS both_services, count(*) AS active_users
FROM (SELECT user_id, date, bool_or(in_feed) AS feed, bool_or(NOT in_feed) AS messenger
      FROM {_SERVICE_USAGE} GROUP BY ALL)
GROUP BY date"""

WEEKLY_LIFECYCLE = f"""
WITH active AS (
    SELECT DISTINCT user_id, week_start,
           week_start = min(week_start) OVER (PARTITION BY user_id) AS is_new
    FROM {_SERVICE_USAGE})
SELECT week_start, count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (NOT is_new AND was_active) AS retained_users,
       count(*) FILTER (NOT is_new AND was_active ISNULL) AS returned_users,
       count(*) FILTER (is_new ISNULL) AS gone_users, count(is_new) AS active_users
FROM active
FULL JOIN (SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM active)
USING (user_id, week_start)
WHERE week_start <= (SELECT max(week_start) FROM active) GROUP BY week_start"""

TRAILING_ACTIVE_USERS = f"""
SELECT days.date, count(DISTINCT user_id) FILTER (visits.date = days.date) AS dau,
       count(DISTINCT user_id) FILTER (visits.date > days.date - 7) AS wau,
       count(DISTINCT user_id) AS mau, dau / mau AS stickiness
FROM (SELECT DISTINCT date FROM {_FEED_USER_DAYS}) days
JOIN {_FEED_USER_DAYS} visits ON visits.date BETWEEN days.date - 29 AND days.date
GROUP BY days.date"""

USER_TABLE = f"""
SELECT user_id, min(time) AS first_time,
       first(source ORDER BY time, source NULLS LAST) AS first_source,
       max(time) AS last_time, count(*) AS n_rows
FROM {_VALID_FEED} GROUP BY user_id"""

_USER_COHORTS = f"""(
    SELECT user_id, first_time::DATE AS cohort_day, coalesce(first_source, 'Unknown') AS source
    FROM ({USER_TABLE}))"""

_CAMPAIGN_COHORTS = f"""(
    SELECT *, CASE WHEN cohort_day = '2026-01-10' THEN 'baseline_all'
                   WHEN cohort_day = '2026-01-15' AND source IN ('ads', 'organic')
                   THEN 'campaign_' || source END AS cohort
    FROM {_USER_COHORTS} WHERE cohort NOTNULL)"""

NEW_USERS = f"SELECT cohort_day, source, count(*) AS new_users FROM {_USER_COHORTS} GROUP BY ALL"


def _retention_sql(user_cohorts: str, cohort_keys: str) -> str:
    return f"""
SELECT {cohort_keys}, (date - cohort_day)::INT AS day_offset, cohort_size, count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY {cohort_keys}) AS cohort_size FROM {user_cohorts})
JOIN {_FEED_USER_DAYS} USING (user_id) GROUP BY {cohort_keys}, day_offset, cohort_size"""


COHORT_RETENTION = _retention_sql(_USER_COHORTS, "cohort_day, source")

CAMPAIGN_RETENTION = f"""
SELECT *, 1 - coalesce(max(retention) FILTER (day_offset = 1) OVER (PARTITION BY cohort), 0)
          AS next_day_loss
FROM ({_retention_sql(_CAMPAIGN_COHORTS, "cohort")})"""

CAMPAIGN_USAGE_FREQUENCY = f"""
SELECT cohort, return_days, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share
FROM (SELECT cohort, user_id, (count(*) FILTER (date > cohort_day))::INT AS return_days
      FROM {_CAMPAIGN_COHORTS} JOIN {_FEED_USER_DAYS} USING (user_id) GROUP BY cohort, user_id)
GROUP BY cohort, return_days"""

EXACT_MONTHLY_REACH = f"""
SELECT date_trunc('month', time)::DATE AS month_start, dimension, dimension_value,
       count(DISTINCT user_id) AS users, {ACTION_COUNTS}
FROM {unpivot_dimensions_sql(_VALID_FEED)} GROUP BY ALL"""

EXACT_WEEKLY_OVERLAP = f"""
SELECT week_start, count(DISTINCT user_id) FILTER (in_feed) AS feed_users,
       count(DISTINCT user_id) FILTER (NOT in_feed) AS messenger_users,
       count(DISTINCT user_id) AS any_users, feed_users + messenger_users - any_users AS both_users
FROM {_SERVICE_USAGE} GROUP BY week_start"""

SORTED_DAILY_CTRS = f"""
SELECT date, exp_group, list_sort(list(likes / views)) AS ctrs
FROM (SELECT time::DATE AS date, exp_group, user_id, {ACTION_COUNTS} FROM {_VALID_FEED} GROUP BY ALL)
WHERE views > 0 AND exp_group NOTNULL GROUP BY ALL"""
