"""DuckDB reference queries for the ingestion jobs with their default arguments."""

from feedlens.plans.reports.sql import APP_REPORT_SQL, FEED_REPORT_SQL
from feedlens.plans.sql import ENGAGEMENT, LIKES, QUARTER_HOUR, VIEWS


def _parse_integer_sql(field: str, sql_type: str) -> str:
    return f"if(regexp_full_match({field}, '-?[0-9]+'), TRY_CAST({field} AS {sql_type}), NULL)"


def _parse_timestamp_sql(field: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"""if(regexp_full_match({field}, '{pattern}') AND {field} NOT LIKE '0000%',
                  TRY_CAST({field} AS TIMESTAMP), NULL)"""


def _fields(line: str) -> str:
    return rf"string_split(regexp_replace({line}, '\r\z', ''), chr(9))"


def _null_unless_ok(*columns: str) -> str:
    return ", ".join(
        f"if(status = 'ok', {column}, NULL) AS {column}" for column in columns
    )


PARSED_FEED_EXPORT_SQL = rf"""
WITH parsed AS (
    SELECT line_id, f, {_parse_integer_sql("f[1]", "BIGINT")} AS user_id,
           {_parse_integer_sql("f[2]", "BIGINT")} AS post_id, nullif(f[3], '\N') AS action,
           {_parse_timestamp_sql("f[4]")} AS time, {_parse_integer_sql("f[5]", "INT")} AS gender,
           {_parse_integer_sql("f[6]", "INT")} AS age, nullif(f[7], '\N') AS os,
           {_parse_integer_sql("f[8]", "INT")} AS exp_group
    FROM (SELECT line_id, {_fields("line")} AS f FROM feed_export_lines))
SELECT line_id, status,
       {_null_unless_ok("user_id", "post_id", "action", "time", "gender", "age", "os", "exp_group")}
FROM (SELECT *, CASE
          WHEN f = ['user_id', 'post_id', 'action', 'time', 'gender', 'age', 'os', 'exp_group']
            THEN 'header'
          WHEN f IS NULL OR len(f) <> 8 THEN 'bad_shape'
          WHEN time IS NULL OR (user_id IS NULL AND f[1] <> '\N')
            OR (post_id IS NULL AND f[2] <> '\N') OR (gender IS NULL AND f[5] <> '\N')
            OR (age IS NULL AND f[6] <> '\N') OR (exp_group IS NULL AND f[8] <> '\N')
            THEN 'bad_value'
          ELSE 'ok' END AS status
      FROM parsed)"""

PARSED_MESSAGE_EXPORT_SQL = rf"""
WITH batches AS (
    SELECT DISTINCT batch_id, string_split(body, chr(10)) AS lines
    FROM message_export_batches WHERE body IS NOT NULL),
numbered AS (
    SELECT batch_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no,
           list_transform({_fields("lines[1]")},
                          lambda name: if(name = 'reciever_id', 'receiver_id', name)) AS names
    FROM batches),
texts AS (
    SELECT *, f[list_position(names, 'user_id')] AS sender_text,
           f[list_position(names, 'receiver_id')] AS receiver_text,
           f[list_position(names, 'time')] AS time_text,
           f[list_position(names, 'gender')] AS gender_text,
           f[list_position(names, 'age')] AS age_text,
           nullif(f[list_position(names, 'os')], '\N') AS os,
           list_filter(names, lambda name:
                       name IN ('user_id', 'receiver_id', 'time', 'gender', 'age', 'os')) AS known
    FROM (SELECT *, {_fields("line")} AS f FROM numbered WHERE line_no > 1) WHERE f <> ['']),
parsed AS (
    SELECT *, {_parse_integer_sql("sender_text", "BIGINT")} AS user_id,
           {_parse_integer_sql("receiver_text", "BIGINT")} AS receiver_id, {_parse_timestamp_sql("time_text")} AS time,
           {_parse_integer_sql("gender_text", "INT")} AS gender, {_parse_integer_sql("age_text", "INT")} AS age
    FROM texts)
SELECT batch_id, line_no, status,
       {_null_unless_ok("user_id", "receiver_id", "time", "gender", "age", "os")}
FROM (SELECT *, CASE
          WHEN NOT list_has_all(known, ['user_id', 'receiver_id', 'time'])
            OR list_unique(known) < len(known) THEN 'bad_header'
          WHEN len(f) <> len(names) THEN 'bad_shape'
          WHEN user_id IS NULL OR time IS NULL OR (receiver_id IS NULL AND receiver_text <> '\N')
            OR (gender IS NULL AND gender_text <> '\N') OR (age IS NULL AND age_text <> '\N')
            THEN 'bad_value'
          ELSE 'ok' END AS status
      FROM parsed)"""

REPORTS_OF_EXPORTS_SQL = f"""
WITH feed_actions AS (FROM ({PARSED_FEED_EXPORT_SQL}) WHERE status = 'ok'),
message_actions AS (FROM ({PARSED_MESSAGE_EXPORT_SQL}) WHERE status = 'ok')
SELECT 'app' AS report, day, dau, views, likes, ctr, messages_sent FROM ({APP_REPORT_SQL})
UNION ALL SELECT 'feed', day, dau, views, likes, ctr, NULL FROM ({FEED_REPORT_SQL})"""


def _audit_sql(
    source: str, table: str, target_col: str, no_arm: str, no_action: str, odd: str
) -> str:
    no_profile = "gender IS NULL OR age IS NULL OR os IS NULL"
    return f"""
    SELECT '{source}' AS source, time::DATE AS day, count(*) AS events,
           count(*) FILTER (user_id IS NULL) AS missing_user,
           count(*) FILTER ({target_col} IS NULL) AS missing_target,
           count(*) FILTER ({no_profile}) AS missing_profile,
           count(*) FILTER ({no_arm}) AS missing_arm,
           count(*) FILTER ({no_action} OR {odd}) AS unknown_action,
           count(*) FILTER (NOT (user_id IS NULL OR {target_col} IS NULL OR {no_profile}
                                 OR {no_arm} OR {no_action})) AS complete,
           count(*) - max(different) AS repeats,
           count(*) FILTER (loaded_at > time + INTERVAL 15 MINUTES) AS late,
           count(*) FILTER (loaded_at < time) AS early
    FROM {table}
    JOIN (SELECT time::DATE AS event_date, count(*) AS different
          FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM {table}) GROUP BY ALL)
      ON event_date = time::DATE
    GROUP BY ALL"""


EVENT_QUALITY_SQL = " UNION ALL ".join(
    [
        _audit_sql(
            "feed",
            "feed_actions",
            "post_id",
            no_arm="exp_group IS NULL",
            no_action="action IS NULL",
            odd="action NOT IN ('view', 'like')",
        ),
        _audit_sql(
            "messenger", "message_actions", "receiver_id", "false", "false", "false"
        ),
    ]
)

MERGED_USER_DAYS_SQL = f"""
SELECT time::DATE AS event_date, user_id, {VIEWS} AS views, {LIKES} AS likes,
       count(DISTINCT post_id) AS posts, likes / nullif(views, 0) AS ctr,
       count(DISTINCT loaded_at::DATE) AS loads, max(loaded_at) AS last_loaded_at
FROM feed_actions WHERE user_id IS NOT NULL GROUP BY 1, 2"""

REPAIRED_QUARTER_HOURS_SQL = f"""
SELECT ts, count(*) FILTER (is_late) AS late_rows,
       count(DISTINCT user_id) FILTER (NOT is_late) AS first_users,
       count(*) FILTER (action = 'view' AND NOT is_late) AS first_views,
       count(*) FILTER (action = 'like' AND NOT is_late) AS first_likes,
       count(DISTINCT user_id) AS users, {ENGAGEMENT}
FROM (SELECT *, {QUARTER_HOUR} AS ts, loaded_at >= ts + INTERVAL 30 MINUTES AS is_late
      FROM feed_actions)
GROUP BY ts HAVING late_rows > 0"""
