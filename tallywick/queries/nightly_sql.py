"""DuckDB reference SQL for the final state of the nightly run's tables, over the raw logs."""

from tallywick.queries.audience_sql import SERVICE_OVERLAP
from tallywick.queries.kpis_sql import DAILY_KPIS
from tallywick.queries.reports_sql import ALL_DAYS_REPORT


def _coalesce_zero_sql(column_names: str) -> str:
    return ", ".join(
        f"coalesce({name}, 0)::BIGINT AS {name}" for name in column_names.split()
    )


DAILY_OVERVIEW = f"""
SELECT date, {_coalesce_zero_sql("dau views likes")}, ctr,
       {_coalesce_zero_sql("feed_only messenger_only both_services actions")},
       {_coalesce_zero_sql("report_rows report_views report_likes messages_sent users_sent")}
FROM ({DAILY_KPIS})
FULL JOIN ({SERVICE_OVERLAP}) USING (date)
LEFT JOIN (SELECT time::DATE AS date, count(action) AS actions FROM feed_actions GROUP BY 1)
     USING (date)
LEFT JOIN (SELECT event_date AS date, count(*) AS report_rows,
                  sum(views) FILTER (dimension = 'os') AS report_views,
                  sum(likes) FILTER (dimension = 'os') AS report_likes,
                  sum(messages_sent) FILTER (dimension = 'os') AS messages_sent,
                  sum(users_sent) FILTER (dimension = 'os') AS users_sent
           FROM ({ALL_DAYS_REPORT}) GROUP BY 1) USING (date)"""
