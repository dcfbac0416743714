"""DuckDB reference SQL for the forecast queries that do not fit a model."""

_SERIES_CTE = """
WITH RECURSIVE counts AS (
    SELECT city, time::DATE AS day, count(action) AS actions
    FROM feed_actions WHERE time < '2026-03-01' AND city NOTNULL GROUP BY ALL),
series AS MATERIALIZED (
    SELECT city, day, coalesce(actions, 0) AS actions,
           (row_number() OVER (PARTITION BY city ORDER BY day))::INT AS t,
           (count(*) OVER (PARTITION BY city))::INT AS n_days
    FROM (SELECT city, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
          FROM counts GROUP BY city)
    LEFT JOIN counts USING (city, day))"""

_PREDICTION_EXPR = (
    "trend_level + list_sum([pow(phi, i) FOR i IN generate_series(1, h)]) * local_slope"
)


def _trend_states_cte(damping_tenths: list[int]) -> str:
    """Build the ``series`` and ``states`` CTEs: daily level and slope at smoothing rates of 0.5."""
    return f"""{_SERIES_CTE},
states AS (
    SELECT *, damping_tenths / 10 AS phi, NULL::DOUBLE AS fitted, actions::DOUBLE AS trend_level,
           0::DOUBLE AS local_slope, 0::DOUBLE AS squared_changes
    FROM (SELECT *, unnest({damping_tenths}) AS damping_tenths FROM series WHERE t = 1)
    UNION ALL
    SELECT today.*, damping_tenths, phi, trend_level + phi * local_slope AS f,
           f + 0.5 * (today.actions - f), phi * local_slope + 0.25 * (today.actions - f),
           squared_changes + pow(today.actions - states.actions, 2)
    FROM states JOIN series today ON today.city = states.city AND today.t = states.t + 1)"""


def _splits_sql(min_train: int, step: int, train_start_expr: str) -> str:
    return f"""{_SERIES_CTE}
SELECT city, split_no,
       min(day) FILTER (t <= last) AS train_start, max(day) FILTER (t <= last) AS train_end,
       min(day) FILTER (t > last) AS test_start, max(day) FILTER (t > last) AS test_end,
       (sum(actions) FILTER (t <= last))::BIGINT AS train_actions,
       (sum(actions) FILTER (t > last))::BIGINT AS test_actions
FROM (SELECT city, t AS last, (t - {min_train}) // {step} AS split_no FROM series
      WHERE t >= {min_train} AND (t - {min_train}) % {step} = 0 AND t + 30 <= n_days)
JOIN series USING (city) WHERE t BETWEEN {train_start_expr} AND last + 30
GROUP BY city, split_no"""


DAILY_SERIES = f"""{_SERIES_CTE}
SELECT city, day, actions,
       (EXISTS (FROM unusual_periods WHERE day BETWEEN start_day AND end_day))::BIGINT
       AS unusual_day
FROM series"""

TOTAL_SERIES = """
WITH counts AS (
    SELECT time::DATE AS day, count(action) AS actions
    FROM feed_actions WHERE time < '2026-03-01' GROUP BY ALL)
SELECT day, coalesce(actions, 0) AS actions,
       (day BETWEEN '2026-01-15' AND '2026-01-22')::BIGINT AS unusual_day
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counts)
LEFT JOIN counts USING (day)"""

LATEST_DAYS = f"""{_SERIES_CTE}
SELECT city, day, actions, n_days - t + 1 AS recency FROM series WHERE recency <= 10"""

EXPANDING_SPLITS = _splits_sql(14, 1, "1")

ROLLING_SPLITS = _splits_sql(7, 7, "last - 6")

TREND_STATES = f"""{_trend_states_cte([8])}
SELECT city, day, actions, fitted, trend_level, local_slope FROM states"""

FINAL_STATES = f"""{_trend_states_cte([8])}
SELECT city, day AS last_day, n_days, trend_level, local_slope,
       trend_level + phi * local_slope AS next_day_prediction
FROM states WHERE t = n_days"""

ACTUAL_VS_FORECAST = f"""{_trend_states_cte([8])},
trained AS (
    SELECT * FROM states WHERE day < '2026-02-08' QUALIFY t = max(t) OVER (PARTITION BY city))
SELECT city, day,
       CASE WHEN actions ISNULL THEN 'future' WHEN day < '2026-02-08' THEN 'train'
            ELSE 'test' END AS phase,
       actions AS actual, prediction
FROM series
FULL JOIN (SELECT city, day + h AS day, {_PREDICTION_EXPR} AS prediction
           FROM (SELECT *, unnest(range(1, 31))::INT AS h FROM trained)) USING (city, day)"""

DAMPING_SCORES = f"""{_trend_states_cte(list(range(1, 10)))},
errors AS (
    SELECT *, {_PREDICTION_EXPR} AS p
    FROM (SELECT states.*, ahead.t - states.t AS h, ahead.actions AS y
          FROM states JOIN series ahead USING (city)
          WHERE states.t BETWEEN 14 AND states.n_days - 30 AND h BETWEEN 1 AND 30)),
scores AS (
    SELECT city, damping_tenths, count(*) AS n_points,
           avg(2 * abs(y - p) / nullif(abs(y) + abs(p), 0)) AS smape,
           avg(abs(y - p) / nullif(y, 0)) AS mape, sum(abs(y - p)) / nullif(sum(y), 0) AS wmape,
           avg(abs(y - p)) AS mae, avg(pow(y - p, 2)) AS mse, sqrt(mse) AS rmse,
           sqrt(mse / nullif(sum(squared_changes) / sum(t - 1), 0)) AS rmsse
    FROM errors GROUP BY city, damping_tenths)
SELECT *, 1 = row_number() OVER (PARTITION BY city ORDER BY round(smape, 9), damping_tenths)
          AS is_best
FROM scores"""
