"""DuckDB reference queries for the dashboard jobs with their default arguments."""

from feedlens.plans.sql import CTR, ENGAGEMENT, LIKES, QUARTER_HOUR, VIEWS

_USERS_AND_POSTS = "count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts"

_EVENTS_CTE = """events AS (
    SELECT 'feed' AS service, time::DATE AS day, user_id, action FROM feed_actions
    UNION ALL SELECT 'messenger', time::DATE, user_id, NULL FROM message_actions)"""

_SEGMENT = "if(min(service) = max(service), min(service) || '_only', 'both') AS segment"

FEED_BY_PERIOD_SQL = f"""
SELECT grain, period_start::DATE AS period_start, {_USERS_AND_POSTS}, count(*) AS actions,
       {ENGAGEMENT}
FROM (SELECT *, unnest(['day', 'week', 'month', 'total']) AS grain,
             unnest([time, date_trunc('week', time), date_trunc('month', time), first_time])
               AS period_start
      FROM (SELECT *, min(time) OVER () AS first_time FROM feed_actions))
GROUP BY 1, 2"""

FEED_TODAY_SQL = f"""
WITH today AS (
    SELECT *, {QUARTER_HOUR} AS ts FROM feed_actions
    WHERE time >= '2023-03-17' AND time < '2023-03-17 11:00:00'),
quarters AS (
    SELECT ts, strftime(ts, '%H:%M') AS hm, {_USERS_AND_POSTS}, {ENGAGEMENT} FROM today GROUP BY ts)
SELECT quarters.*, count(DISTINCT user_id) AS users_so_far, {VIEWS} AS views_so_far,
       {LIKES} AS likes_so_far, {CTR} AS ctr_so_far
FROM quarters JOIN today ON today.ts <= quarters.ts GROUP BY ALL"""

_ACTIVE_USER_COUNTS = """count(DISTINCT user_id) FILTER (active.day = calendar.day) AS dau,
    count(DISTINCT user_id) FILTER (active.day > calendar.day - 7) AS wau,
    count(DISTINCT user_id) AS mau"""

_DATE_SPINE = "unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day"

ACTIVE_USERS_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_id, time::DATE AS day,
           min(time::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM feed_actions WHERE user_id IS NOT NULL),
calendar AS (SELECT {_DATE_SPINE} FROM active)
SELECT calendar.day, {_ACTIVE_USER_COUNTS},
       count(DISTINCT user_id) FILTER (first_day = calendar.day) AS new_users
FROM calendar LEFT JOIN active ON active.day BETWEEN calendar.day - 29 AND calendar.day
GROUP BY calendar.day"""

EXACT_ROLLING_AUDIENCE_SQL = f"""
WITH {_EVENTS_CTE},
active AS (SELECT DISTINCT unnest([service, 'app']) AS service, day, user_id FROM events),
calendar AS (
    SELECT unnest(['feed', 'messenger', 'app']) AS service, day
    FROM (SELECT {_DATE_SPINE} FROM events))
SELECT calendar.service, calendar.day, {_ACTIVE_USER_COUNTS}
FROM calendar LEFT JOIN active
  ON active.service = calendar.service AND active.day BETWEEN calendar.day - 29 AND calendar.day
GROUP BY calendar.service, calendar.day"""

AUDIENCE_SEGMENTS_SQL = f"""
WITH profiles AS (
    SELECT user_id, gender, age, os FROM feed_actions WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY time DESC, gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST) = 1),
segments AS (
    SELECT user_id, unnest(['gender', 'age', 'os']) AS dimension,
           unnest([gender::TEXT, age::TEXT, os]) AS stated
    FROM profiles)
SELECT dimension, coalesce(stated, 'unknown') AS segment, count(DISTINCT user_id) AS users,
       users / (SELECT count(*) FROM profiles) AS share, {ENGAGEMENT}
FROM segments JOIN feed_actions USING (user_id) GROUP BY 1, 2"""

SERVICE_SEGMENTS_SQL = f"""
WITH {_EVENTS_CTE},
user_days AS (
    SELECT day, user_id, {_SEGMENT}, {ENGAGEMENT},
           count(*) FILTER (service = 'messenger') AS messages_sent
    FROM events WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT day, segment, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
       sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       sum(messages_sent)::BIGINT AS messages_sent
FROM user_days GROUP BY day, segment"""

RETENTION_SQL = f"""
WITH {_EVENTS_CTE},
cohorts AS (
    SELECT service, user_id, min(day) AS cohort_date,
           count(*) OVER (PARTITION BY service, min(day)) AS cohort_size
    FROM events WHERE user_id IS NOT NULL GROUP BY service, user_id)
SELECT service, cohort_date, (day - cohort_date)::INT AS days_since,
       count(DISTINCT user_id) AS users, cohort_size, users / cohort_size AS retention
FROM cohorts JOIN events USING (service, user_id) GROUP BY 1, 2, 3, cohort_size"""

SERVICE_MOVES_SQL = f"""
WITH {_EVENTS_CTE},
weekly AS (
    SELECT user_id, date_trunc('week', day)::DATE AS week_start, {_SEGMENT}
    FROM events GROUP BY ALL),
every_week AS (
    SELECT DISTINCT user_id,
           unnest(generate_series(first_week, last_week, INTERVAL 7 DAYS))::DATE AS week_start
    FROM (SELECT user_id, min(week_start) OVER () AS first_week,
                 max(week_start) OVER () AS last_week FROM weekly)
    WHERE user_id IS NOT NULL)
SELECT week_start, from_segment, to_segment, count(*) AS users
FROM (SELECT week_start, coalesce(segment, 'inactive') AS to_segment,
             lag(to_segment) OVER (PARTITION BY user_id ORDER BY week_start) AS from_segment
      FROM every_week LEFT JOIN weekly USING (user_id, week_start))
WHERE from_segment IS NOT NULL AND NOT (from_segment = 'inactive' AND to_segment = 'inactive')
GROUP BY ALL"""
