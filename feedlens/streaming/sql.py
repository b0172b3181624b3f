"""DuckDB reference queries for each streaming job's output after it has processed all events."""

from feedlens.plans.monitoring.sql import (
    APP_QUARTER_HOURS_SQL,
    build_monitored_series_sql,
)
from feedlens.plans.sql import (
    ENGAGEMENT,
    FEED_DAYS_CTE,
    MESSAGE_DAYS_CTE,
    PLANNED_UNITS_CTE,
    QUARTER_HOUR,
    raw_and_linearized_tests_sql,
)

_ALL_EVENTS = """(SELECT 'feed' AS source, * FROM feed_actions
    UNION ALL BY NAME SELECT 'messenger' AS source, * FROM message_actions)"""

_IS_ON_TIME = f"loaded_at < {QUARTER_HOUR} + INTERVAL 30 MINUTES"


def _window_closed_sql(events: str) -> str:
    return f"""ts + INTERVAL 30 MINUTES
        <= (SELECT max(least(time, loaded_at)) FROM {events} WHERE {_IS_ON_TIME})"""


ARCHIVE_COUNTS_SQL = f"""
SELECT source, time::DATE AS event_date, count(*) AS events, count(DISTINCT user_id) AS users,
       min(time) AS first_time, max(time) AS last_time, max(loaded_at) AS last_loaded_at
FROM {_ALL_EVENTS} GROUP BY ALL"""

LIVE_USER_DAYS_SQL = f"""
WITH {FEED_DAYS_CTE}, {MESSAGE_DAYS_CTE}
SELECT event_date, user_id, coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
       coalesce(m.messages_sent, 0) AS messages_sent,
       coalesce(m.messages_received, 0) AS messages_received,
       coalesce(f.views IS NOT NULL AND m.messages_sent > 0, false) AS uses_both
FROM feed_days f FULL JOIN message_days m USING (event_date, user_id)"""

LIVE_QUARTER_HOURS_SQL = APP_QUARTER_HOURS_SQL

CLOSED_QUARTER_HOURS_SQL = f"""
SELECT *
FROM (SELECT {QUARTER_HOUR} AS ts, count(*) AS events, count(DISTINCT user_id) AS feed_users,
             {ENGAGEMENT}
      FROM feed_actions WHERE {_IS_ON_TIME} GROUP BY ALL)
WHERE {_window_closed_sql("feed_actions")}"""

CLOSED_POINTS_SQL = f"""
SELECT metric, ts, value, history FROM ({build_monitored_series_sql(sees=_IS_ON_TIME)})
WHERE {_window_closed_sql(_ALL_EVENTS)}"""

LIVE_TOP_POSTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY likes DESC, post_id))::INT AS rank, *
FROM (SELECT post_id, {ENGAGEMENT}, max(time) AS last_time
      FROM feed_actions WHERE post_id IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 30"""

LIVE_EXPERIMENTS_SQL = f"""
WITH {PLANNED_UNITS_CTE}
SELECT experiment, coalesce(n_control, 0) AS n_control, coalesce(n_treatment, 0) AS n_treatment,
       control_ctr, treatment_ctr, t_linearized AS t, p_linearized AS p_value
FROM plans LEFT JOIN ({raw_and_linearized_tests_sql("sides", "experiment")}) USING (experiment)"""
