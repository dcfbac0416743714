"""DuckDB reference SQL for the report queries, over views named after the app's tables."""

_COUNTERS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)

PROFILE_LABELS = {
    "gender": "CASE gender WHEN 0 THEN 'Man' WHEN 1 THEN 'Woman' ELSE 'Unknown' END",
    "os": "coalesce(os, 'Unknown')",
    "age": "coalesce(age::TEXT, 'Unknown')",
}

ACTION_COUNTS = """count(*) FILTER (action = 'view') AS views,
                   count(*) FILTER (action = 'like') AS likes"""

_VALID_FEED = """(SELECT *, time::DATE AS event_date FROM feed_actions
            WHERE time NOTNULL AND user_id NOTNULL)"""

_VALID_MESSAGES = """(SELECT *, time::DATE AS event_date FROM message_actions
                WHERE time NOTNULL AND user_id NOTNULL AND receiver_id NOTNULL)"""

_LOAD_CUTOFFS = """(SELECT report_day AS event_date, count(*) AS attempts,
                   max(started_at) FILTER (outcome = 'success') AS last_success_at
            FROM load_runs GROUP BY ALL)"""


def unpivot_dimensions_sql(table: str, labels: dict[str, str] = PROFILE_LABELS) -> str:
    """Build a subquery that unpivots ``table`` into one row per input row and dimension."""
    selects = [
        f"SELECT *, '{name}' AS dimension, {label_expr} AS dimension_value FROM {table}"
        for name, label_expr in labels.items()
    ]
    return f"({' UNION ALL '.join(selects)})"


def _message_user_day_sql(messages: str) -> str:
    return f"""
SELECT user_id, event_date,
       coalesce(sent.n, 0) AS messages_sent, coalesce(sent.partners, 0) AS users_sent,
       coalesce(got.n, 0) AS messages_received, coalesce(got.partners, 0) AS users_received
FROM (SELECT user_id, event_date, count(*) AS n, count(DISTINCT receiver_id) AS partners
      FROM {messages} GROUP BY ALL) sent
FULL JOIN (SELECT receiver_id AS user_id, event_date, count(*) AS n,
                  count(DISTINCT m.user_id) AS partners
           FROM {messages} m GROUP BY ALL) got USING (user_id, event_date)"""


def _user_day_activity_sql(
    dimensions: list[str], feed: str = _VALID_FEED, messages: str = _VALID_MESSAGES
) -> str:
    order_by = ", ".join(f"{name} NULLS LAST" for name in dimensions)
    message_counters = ", ".join(
        f"CASE WHEN place > 1 THEN 0 ELSE coalesce({name}, 0) END AS {name}"
        for name in _COUNTERS[2:]
    )
    return f"""
SELECT user_id, event_date, {", ".join(dimensions)},
       coalesce(views, 0) AS views, coalesce(likes, 0) AS likes, {message_counters}
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, event_date ORDER BY {order_by}) AS place
      FROM (SELECT user_id, event_date, {", ".join(dimensions)}, {ACTION_COUNTS}
            FROM {feed} GROUP BY ALL))
FULL JOIN ({_message_user_day_sql(messages)}) USING (user_id, event_date)"""


def _report_sql(
    condition: str = "true", labels: dict[str, str] = PROFILE_LABELS
) -> str:
    feed, messages = (
        f"(SELECT * FROM {log} LEFT JOIN {_LOAD_CUTOFFS} USING (event_date) WHERE {condition})"
        for log in (_VALID_FEED, _VALID_MESSAGES)
    )
    sum_exprs = ", ".join(f"sum({name})::INT AS {name}" for name in _COUNTERS)
    return f"""
WITH facts AS ({_user_day_activity_sql(list(labels), feed, messages)})
SELECT event_date, dimension, dimension_value, {sum_exprs} FROM {unpivot_dimensions_sql("facts", labels)} GROUP BY ALL"""


MESSAGE_USER_DAY = _message_user_day_sql(_VALID_MESSAGES)

USER_DAY_ACTIVITY = _user_day_activity_sql(list(PROFILE_LABELS))

ALL_DAYS_REPORT = _report_sql()

YESTERDAY_REPORT = _report_sql("event_date = '2026-03-06'")

LAST_TWO_DAYS_REPORT = _report_sql("event_date BETWEEN '2026-03-05' AND '2026-03-06'")

SCHEDULED_DAYS_REPORT = _report_sql("event_date BETWEEN '2025-12-07' AND '2026-03-06'")

REPORT_AS_OF_CUTOFFS = _report_sql("loaded_at <= last_success_at")

REPORT_BY_SOURCE_CITY_AND_GROUP = _report_sql(
    labels={
        name: f"coalesce({name}::TEXT, 'Unknown')"
        for name in ("source", "city", "exp_group")
    }
)

REPORT_CHANGES = f"""
SELECT event_date, dimension, dimension_value,
       {", ".join(f"coalesce(merged.{name}, stored.{name}) AS {name}" for name in _COUNTERS)},
       CASE WHEN stored.views ISNULL THEN 'inserted'
            WHEN merged.views ISNULL THEN 'deleted'
            WHEN {" AND ".join(f"stored.{name} = merged.{name}" for name in _COUNTERS)}
            THEN 'unchanged' ELSE 'updated' END AS change
FROM ({REPORT_AS_OF_CUTOFFS}) stored
FULL JOIN ({_report_sql("last_success_at NOTNULL")}) merged
USING (event_date, dimension, dimension_value)"""

_MISSED_ROWS_CONDITION = (
    "log.event_date = runs.event_date AND coalesce(loaded_at > last_success_at, true)"
)

STALE_DAYS = f"""
SELECT *, CASE WHEN last_success_at ISNULL THEN 'never_loaded'
               WHEN missed_feed_rows + missed_message_rows > 0 THEN 'stale'
               ELSE 'current' END AS state
FROM (SELECT event_date AS report_day, attempts, last_success_at,
             (SELECT count(*) FROM {_VALID_FEED} log WHERE {_MISSED_ROWS_CONDITION}) AS missed_feed_rows,
             (SELECT count(*) FROM {_VALID_MESSAGES} log WHERE {_MISSED_ROWS_CONDITION}) AS missed_message_rows
      FROM {_LOAD_CUTOFFS} runs)"""

RECONCILIATION = f"""
SELECT *, stored_views = log_views AND stored_likes = log_likes
          AND stored_sent = log_messages AND stored_received = log_messages AS agrees
FROM (SELECT event_date AS report_day, dimension,
             coalesce(sum(report.views), 0)::BIGINT AS stored_views,
             coalesce(sum(report.likes), 0)::BIGINT AS stored_likes,
             coalesce(sum(messages_sent), 0)::BIGINT AS stored_sent,
             coalesce(sum(messages_received), 0)::BIGINT AS stored_received,
             coalesce(feed.views, 0) AS log_views, coalesce(feed.likes, 0) AS log_likes,
             coalesce(messages, 0) AS log_messages
      FROM (SELECT event_date, unnest({list(PROFILE_LABELS)}) AS dimension FROM {_LOAD_CUTOFFS})
      LEFT JOIN ({REPORT_AS_OF_CUTOFFS}) report USING (event_date, dimension)
      LEFT JOIN (SELECT event_date, {ACTION_COUNTS} FROM {_VALID_FEED} GROUP BY ALL) feed
      USING (event_date)
      LEFT JOIN (SELECT event_date, count(*) AS messages FROM {_VALID_MESSAGES} GROUP BY ALL)
      USING (event_date)
      GROUP BY ALL)"""
