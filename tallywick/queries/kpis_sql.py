"""DuckDB reference SQL for the KPI queries, over views named after the app's tables."""

from tallywick.queries.reports_sql import (
    ACTION_COUNTS,
    MESSAGE_USER_DAY,
    unpivot_dimensions_sql,
)

_KPI_AGGREGATES = (
    f"count(DISTINCT user_id) AS dau, {ACTION_COUNTS}, likes / nullif(views, 0) AS ctr"
)

_LAST_WEEK_FILTER = "time::DATE BETWEEN '2026-02-28' AND '2026-03-06'"

_DIGEST_EXPR = """concat_ws(chr(10), 'Feed metrics for ' || date, 'DAU: ' || dau,
    'Views: ' || views, 'Likes: ' || likes,
    'CTR: ' || coalesce(printf('%.2f', round_even(ctr * 100, 0) / 100), 'n/a'))"""

DAILY_KPIS = f"SELECT time::DATE AS date, {_KPI_AGGREGATES} FROM feed_actions WHERE time NOTNULL GROUP BY 1"

DAILY_DIGESTS = f"SELECT *, {_DIGEST_EXPR} AS message FROM ({DAILY_KPIS})"

YESTERDAY_KPIS = f"""
SELECT DATE '2026-03-06' AS date, {_KPI_AGGREGATES} FROM feed_actions WHERE time::DATE = '2026-03-06'"""

LAST_WEEK_KPIS = f"""
SELECT time::DATE AS date, {_KPI_AGGREGATES} FROM feed_actions WHERE {_LAST_WEEK_FILTER} GROUP BY 1"""

MORNING_REPORT = f"""
SELECT date, unnest(['dau', 'views', 'likes', 'ctr']) AS metric,
       unnest([dau, views, likes, ctr]) AS metric_value, NULL::TEXT AS message
FROM ({LAST_WEEK_KPIS})
UNION ALL
SELECT date, 'digest', NULL, {_DIGEST_EXPR} FROM ({YESTERDAY_KPIS})"""

LAST_WEEK_SEGMENT_KPIS = f"""
SELECT time::DATE AS date, dimension, dimension_value, {_KPI_AGGREGATES}
FROM {unpivot_dimensions_sql("feed_actions")} WHERE {_LAST_WEEK_FILTER} GROUP BY 1, 2, 3"""

APP_KPIS = f"""
WITH events AS (
    SELECT user_id, time::DATE AS date, action, true AS in_feed FROM feed_actions
    UNION ALL
    SELECT user_id, time::DATE, NULL, false FROM message_actions)
SELECT date, count(DISTINCT user_id) AS app_dau,
       count(DISTINCT user_id) FILTER (in_feed) AS feed_dau,
       count(DISTINCT user_id) FILTER (NOT in_feed) AS messenger_dau,
       count(DISTINCT user_id) FILTER (date = first_date) AS new_users,
       {ACTION_COUNTS}, count(*) FILTER (NOT in_feed) AS messages, likes / nullif(views, 0) AS ctr
FROM (SELECT *, min(date) OVER (PARTITION BY user_id) AS first_date FROM events)
WHERE date NOTNULL GROUP BY date"""

FEED_KPIS_BY_MESSAGING_STATUS = f"""
SELECT time::DATE AS date,
       CASE WHEN messages_sent > 0 THEN 'sent' WHEN messages_received > 0 THEN 'received_only'
            ELSE 'none' END AS messaging,
       count(DISTINCT feed.user_id) AS users, {ACTION_COUNTS}, likes / nullif(views, 0) AS ctr
FROM feed_actions feed
LEFT JOIN ({MESSAGE_USER_DAY}) days ON days.user_id = feed.user_id AND event_date = time::DATE
WHERE time NOTNULL AND feed.user_id NOTNULL GROUP BY 1, 2"""
