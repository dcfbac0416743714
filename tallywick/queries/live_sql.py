"""DuckDB reference SQL for the only streaming query with no batch equivalent."""

ON_TIME_AND_LATE_ACTIONS = """
SELECT city, time::DATE AS day,
       count(*) FILTER (loaded_at <= time::DATE + INTERVAL 25 HOUR) AS on_time_actions,
       count(*) FILTER (loaded_at > time::DATE + INTERVAL 25 HOUR) AS late_actions
FROM feed_actions WHERE time NOTNULL AND city NOTNULL AND action NOTNULL GROUP BY 1, 2"""
