"""DuckDB reference SQL for the intake queries, over views named after the app's tables."""

from tallywick.queries.reports_sql import ACTION_COUNTS

# Export column names and SQL types, in file order.
_EXPORT_COLUMNS = {
    "user_id": "BIGINT",
    "post_id": "BIGINT",
    "time": "TIMESTAMP",
    "action": "TEXT",
    "gender": "INT",
    "os": "TEXT",
    "age": "INT",
    "exp_group": "INT",
    "source": "TEXT",
    "city": "TEXT",
}

_LINES = rf"""(
    SELECT *, string_split(line_text, chr(9)) = {list(_EXPORT_COLUMNS)} AS is_header,
           [nullif(nullif(field, ''), '\N') FOR field IN string_split(line_text, chr(9))] AS fields
    FROM feed_export_lines)"""


def _matches_type_sql(field: str, sql_type: str) -> str:
    if sql_type == "TEXT":
        return "true"
    cast_expr = f"TRY_CAST({field} AS {sql_type})"
    if sql_type == "TIMESTAMP":
        formatted_expr = f"strftime({cast_expr}, '%Y-%m-%d %H:%M:%S')"
        return f"(year({cast_expr}) BETWEEN 1 AND 9999 AND {formatted_expr} = {field})"
    return f"(regexp_full_match({field}, '-?[0-9]+') AND {cast_expr} NOTNULL)"


_ALL_FIELDS_VALID = " AND ".join(
    f"(fields[{index}] ISNULL OR {_matches_type_sql(f'fields[{index}]', sql_type)})"
    for index, sql_type in enumerate(_EXPORT_COLUMNS.values(), start=1)
)

_TYPED_FIELDS = ", ".join(
    f"CASE WHEN status = 'ok' THEN TRY_CAST(fields[{index}] AS {sql_type}) END AS {name}"
    for index, (name, sql_type) in enumerate(_EXPORT_COLUMNS.items(), start=1)
)

_VALIDATED_LINES = f"""(
    SELECT *, CASE WHEN is_header THEN 'header' WHEN len(fields) <> 10 THEN 'bad_shape'
                   WHEN {_ALL_FIELDS_VALID} THEN 'ok' ELSE 'bad_value' END AS status
    FROM {_LINES})"""

IMPORTED_LINES = f"""
SELECT line_id, status, {_TYPED_FIELDS} FROM {_VALIDATED_LINES} WHERE NOT is_header"""

LINES_PER_FILE = f"""
SELECT file_name, count(*) FILTER (status = 'header') AS header_lines,
       count(*) FILTER (status = 'ok') AS ok_lines,
       count(*) FILTER (status = 'bad_shape') AS bad_shape_lines,
       count(*) FILTER (status = 'bad_value') AS bad_value_lines
FROM {_VALIDATED_LINES} GROUP BY file_name"""

INFERRED_TYPES = rf"""
SELECT file_name, column_name,
       CASE WHEN bool_and({_matches_type_sql("field", "BIGINT")}) FILTER (field NOTNULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
            THEN 'double' ELSE 'string' END AS inferred_type,
       count(field) AS n_values, count(*) - count(field) AS n_missing
FROM (SELECT file_name, unnest({list(_EXPORT_COLUMNS)}) AS column_name, unnest(fields) AS field
      FROM {_LINES} WHERE NOT is_header AND len(fields) = 10)
GROUP BY file_name, column_name"""

FEED_ROWS_BY_STATUS = """
SELECT time::DATE AS event_date,
       CASE WHEN time ISNULL THEN 'no_time' WHEN user_id ISNULL THEN 'no_user'
            WHEN action ISNULL OR action NOT IN ('view', 'like') THEN 'bad_action'
            ELSE 'accepted' END AS status,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (loaded_at::DATE > time::DATE) AS n_late
FROM feed_actions GROUP BY 1, 2"""

MESSAGE_ROWS_BY_STATUS = """
SELECT time::DATE AS event_date,
       CASE WHEN time ISNULL THEN 'no_time' WHEN user_id ISNULL THEN 'no_sender'
            WHEN receiver_id ISNULL THEN 'no_receiver' ELSE 'accepted' END AS status,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_senders,
       count(DISTINCT receiver_id) AS n_receivers
FROM message_actions GROUP BY 1, 2"""

FEED_USER_DAYS = f"""
SELECT user_id, event_date, gender, os, age, likes, views
FROM (SELECT user_id, time::DATE AS event_date, gender, os, age, {ACTION_COUNTS}
      FROM feed_actions WHERE user_id NOTNULL AND time NOTNULL GROUP BY ALL)"""

GROUP_TOTALS = f"""
SELECT exp_group, count(*) AS users, sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
       avg(likes / nullif(views, 0)) AS mean_ctr
FROM (SELECT exp_group, user_id, {ACTION_COUNTS} FROM feed_actions
      WHERE time::DATE BETWEEN '2026-01-02' AND '2026-01-08' GROUP BY ALL)
WHERE exp_group NOTNULL AND user_id NOTNULL GROUP BY exp_group"""
