"""DuckDB reference queries for the monitoring jobs with their default arguments.

Isolation forest scores are randomized, so for jobs that return scores, these queries return the
points to be scored and their histories instead.
"""

from feedlens.plans.sql import ENGAGEMENT, QUARTER_HOUR, change_pct

_LABELS = "ts, strftime(ts, '%H:%M') AS hm, ts::DATE AS day"

FEED_QUARTER_HOURS_SQL = f"""
SELECT {_LABELS}, count(DISTINCT user_id) AS feed_users, {ENGAGEMENT}
FROM (SELECT *, {QUARTER_HOUR} AS ts FROM feed_actions) GROUP BY ts"""

USER_QUARTER_HOURS_SQL = f"""
SELECT ts, user_id, coalesce(sent.n, 0) AS messages_sent,
       coalesce(received.n, 0) AS messages_received
FROM (SELECT {QUARTER_HOUR} AS ts, user_id, count(*) AS n FROM message_actions GROUP BY ALL) sent
FULL JOIN (SELECT {QUARTER_HOUR} AS ts, receiver_id AS user_id, count(*) AS n
           FROM message_actions WHERE receiver_id IS NOT NULL GROUP BY 1, 2) received
USING (ts, user_id)"""

MESSAGE_QUARTER_HOURS_SQL = f"""
SELECT {_LABELS}, count(*) AS message_users, count(*) FILTER (u.messages_sent > 0) AS senders,
       count(*) FILTER (u.messages_received > 0) AS recipients,
       sum(u.messages_sent)::BIGINT AS messages_sent,
       sum(u.messages_received)::BIGINT AS messages_received,
       max(u.messages_sent) AS max_sent, max(u.messages_received) AS max_received
FROM ({USER_QUARTER_HOURS_SQL}) u GROUP BY ts"""

APP_QUARTER_HOURS_SQL = f"""
SELECT ts, coalesce(feed_users, 0) AS feed_users, coalesce(views, 0) AS views,
       coalesce(likes, 0) AS likes, ctr, coalesce(message_users, 0) AS message_users,
       coalesce(messages_sent, 0) AS messages_sent,
       coalesce(messages_received, 0) AS messages_received
FROM ({FEED_QUARTER_HOURS_SQL}) FULL JOIN ({MESSAGE_QUARTER_HOURS_SQL}) USING (ts)"""


def _with_history(points_sql: str, partition_by: str) -> str:
    return f"""
    SELECT *, row_number() OVER in_order - 1 AS position, lag(value) OVER in_order AS previous,
           {change_pct("value", "previous")} AS change_pct,
           coalesce(list(value::DOUBLE) FILTER (value IS NOT NULL)
                      OVER (in_order ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING), []) AS history,
           lead(ts) OVER in_order IS NULL AS is_latest
    FROM ({points_sql}) WINDOW in_order AS (PARTITION BY {partition_by} ORDER BY ts)"""


def build_monitored_series_sql(
    runs_sql: str = "SELECT 0 AS run_id", sees: str = "true"
) -> str:
    """Build SQL for the six series per ``run_id`` in ``runs_sql``, joining events on ``sees``."""
    points_sql = f"""
    SELECT run_id, ts,
           unnest(['feed_users', 'views', 'likes', 'ctr', 'messages_sent', 'messages_received'])
             AS metric,
           unnest([feed_users, views, likes, ctr, messages_sent, messages_received]) AS value
    FROM (SELECT run_id, {QUARTER_HOUR} AS ts, count(DISTINCT user_id) AS feed_users, {ENGAGEMENT}
          FROM ({runs_sql}) JOIN feed_actions ON {sees} GROUP BY ALL)
    JOIN (SELECT run_id, {QUARTER_HOUR} AS ts, count(*) AS messages_sent,
                 count(receiver_id) AS messages_received
          FROM ({runs_sql}) JOIN message_actions ON {sees} GROUP BY ALL)
    USING (run_id, ts)"""
    return _with_history(points_sql, "run_id, metric")


MONITORED_SERIES_SQL = f"""
SELECT metric, ts, position, value, previous, change_pct, history, is_latest
FROM ({build_monitored_series_sql()})"""

BACKTESTED_POINTS_SQL = (
    f"SELECT metric, ts, value, history FROM ({build_monitored_series_sql()})"
)

_CHECKED_SERIES = build_monitored_series_sql(
    sees="time >= '2023-03-16' AND time < '2023-03-17 11:00:00'"
)

CHECKED_POINTS_SQL = f"""
SELECT metric, ts, value, previous, change_pct, history FROM ({_CHECKED_SERIES}) WHERE is_latest"""

ALERT_CHARTS_SQL = f"""
SELECT metric, (max(position) OVER (PARTITION BY metric) - position)::INT AS points_back,
       ts, strftime(ts, '%H:%M') AS hm, value
FROM ({_CHECKED_SERIES}) QUALIFY points_back < 20"""

_LATEST_CHECK_RUNS = """
    FROM report_runs WHERE job = 'alert_check' AND outcome = 'success'
    QUALIFY row_number() OVER (PARTITION BY scheduled_at ORDER BY started_at DESC, run_id DESC) = 1
"""

_VISIBLE_TO_CHECK = """loaded_at <= started_at AND time >= scheduled_at::DATE - 1
    AND time < time_bucket(INTERVAL 15 MINUTES, scheduled_at)"""

REPLAYED_POINTS_SQL = f"""
SELECT scheduled_at, metric, run_id, ts, value, history
FROM ({build_monitored_series_sql(_LATEST_CHECK_RUNS, _VISIBLE_TO_CHECK)}) JOIN report_runs USING (run_id) WHERE is_latest"""

_OS_SERIES = f"""
    SELECT os, ts, unnest(['feed_users', 'views', 'likes', 'ctr']) AS metric,
           unnest([feed_users, views, likes, ctr]) AS value
    FROM (SELECT os, {QUARTER_HOUR} AS ts, count(DISTINCT user_id) AS feed_users, {ENGAGEMENT}
          FROM feed_actions WHERE os IS NOT NULL GROUP BY ALL)"""

OS_POINTS_SQL = f"""
SELECT os, metric, ts, value, history FROM ({_with_history(_OS_SERIES, "os, metric")})"""

_POST_SERIES = """
    SELECT post_id, date_trunc('hour', time) AS ts, count(*) AS value FROM feed_actions
    WHERE action = 'view' AND post_id IS NOT NULL AND time < '2023-03-17 11:00:00' GROUP BY ALL"""

POST_POINTS_SQL = f"""
SELECT post_id, ts, value, previous, history FROM ({_with_history(_POST_SERIES, "post_id")})
WHERE ts >= '2023-03-17'"""

SILENT_SPANS_SQL = f"""
WITH logged AS (
    SELECT 'feed' AS source, {QUARTER_HOUR} AS ts FROM feed_actions
    UNION ALL SELECT 'messenger', {QUARTER_HOUR} FROM message_actions),
calendar AS (
    SELECT ts, unnest(['feed', 'messenger']) AS service
    FROM (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTES)) AS ts FROM logged)),
silent AS (
    SELECT service, ts, count(source) AS other_rows FROM calendar LEFT JOIN logged USING (ts)
    GROUP BY ALL HAVING count(*) FILTER (source = service) = 0)
SELECT service, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTES AS end_ts,
       count(*) AS quarters, sum(other_rows)::BIGINT AS other_rows
FROM (SELECT *, epoch(ts) / 900 - row_number() OVER (PARTITION BY service ORDER BY ts) AS span
      FROM silent)
GROUP BY service, span"""
