"""DuckDB reference queries for the report jobs with their default arguments."""

from feedlens.plans.sql import (
    ENGAGEMENT,
    FEED_DAYS_CTE,
    LIKES,
    MESSAGE_DAYS_CTE,
    VIEWS,
    change_pct,
)

_FEED_KPIS_CTE = f"""feed_kpis AS (
    SELECT time::DATE AS day, count(DISTINCT user_id) AS dau, {ENGAGEMENT}
    FROM feed_actions GROUP BY ALL)"""

_COMBINED_USER_DAYS_CTE = f"""{FEED_DAYS_CTE}, {MESSAGE_DAYS_CTE},
both_days AS (FROM feed_days JOIN message_days USING (event_date, user_id) WHERE messages_sent > 0),
report_days AS (FROM both_days WHERE event_date BETWEEN '2023-03-09' AND '2023-03-16')"""

_SUMS = """sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
    sum(messages_sent)::BIGINT AS messages_sent, sum(users_sent)::BIGINT AS users_sent,
    sum(users_received)::BIGINT AS users_received"""

_RATES = """likes / nullif(views, 0) AS ctr, views / dau AS views_per_user,
    likes / dau AS likes_per_user, messages_sent / dau AS messages_per_user"""

_APP_KPIS_CTE = f"""{_COMBINED_USER_DAYS_CTE},
app_kpis AS (
    SELECT *, {_RATES}
    FROM (SELECT event_date AS day, count(*) AS dau, {_SUMS} FROM report_days GROUP BY ALL))"""

FEED_REPORT_SQL = rf"""
WITH {_FEED_KPIS_CTE},
days AS (
    SELECT day, coalesce(dau, 0) AS dau, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
           ctr
    FROM feed_kpis FULL JOIN (SELECT DATE '2023-03-16' AS day) USING (day)
    WHERE day BETWEEN '2023-03-10' AND '2023-03-16')
SELECT DATE '2023-03-17' AS report_date, *,
       if(day = '2023-03-16',
          printf(e'News feed on %s\nDAU: %d\nViews: %d\nLikes: %d\nCTR: %s',
                 day::TEXT, dau, views, likes, coalesce(printf('%.2f', ctr), 'n/a')),
          NULL) AS summary
FROM days"""

APP_REPORT_SQL = rf"""
WITH {_APP_KPIS_CTE}
SELECT DATE '2023-03-17' AS report_date, *,
       if(day = '2023-03-16',
          printf(e'Feed and messenger on %s\nDAU: %d\nViews: %d\nLikes: %d\nCTR: %s\nMessages: %d',
                 day::TEXT, dau, views, likes, coalesce(printf('%.2f%%', 100 * ctr), 'n/a'),
                 messages_sent),
          NULL) AS summary
FROM app_kpis"""

_FEED_POINTS = """SELECT day, unnest(['dau', 'ctr', 'views', 'likes']) AS metric,
    unnest([dau, ctr, views, likes]) AS value FROM feed_kpis"""

CHART_SERIES_SQL = f"""
WITH {_FEED_KPIS_CTE}, {_APP_KPIS_CTE}
SELECT 'feed' AS report, metric AS panel, metric, day, value
FROM ({_FEED_POINTS}) WHERE day BETWEEN '2023-03-10' AND '2023-03-16'
UNION ALL
SELECT 'app',
       unnest(['dau', 'ctr', 'totals', 'totals', 'totals', 'per_user', 'per_user', 'per_user']),
       unnest(['dau', 'ctr', 'views', 'likes', 'messages',
               'views_per_user', 'likes_per_user', 'messages_per_user']),
       day,
       unnest([dau, ctr, views, likes, messages_sent,
               views_per_user, likes_per_user, messages_per_user])
FROM app_kpis"""

KPI_CHANGES_SQL = f"""
WITH {_FEED_KPIS_CTE}, points AS ({_FEED_POINTS})
SELECT p.*, d.value AS day_before, w.value AS week_before,
       {change_pct("p.value", "d.value")} AS day_change_pct,
       {change_pct("p.value", "w.value")} AS week_change_pct
FROM points p
LEFT JOIN points d ON d.metric = p.metric AND d.day = p.day - 1
LEFT JOIN points w ON w.metric = p.metric AND w.day = p.day - 7"""

FEED_REPORT_ARCHIVE_SQL = f"""
WITH runs AS (
    SELECT *, scheduled_at::DATE AS report_date FROM report_runs
    WHERE job = 'feed_report' AND outcome = 'success'
    QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY started_at DESC, run_id DESC) = 1)
SELECT report_date, time::DATE AS day, run_id, count(DISTINCT user_id) AS dau, {ENGAGEMENT}
FROM runs JOIN feed_actions
  ON loaded_at <= started_at AND time::DATE BETWEEN report_date - 7 AND report_date - 1
GROUP BY ALL"""

POST_DAYS_SQL = f"""
SELECT time::DATE AS day, post_id, count(DISTINCT user_id) AS coverage, {ENGAGEMENT}
FROM feed_actions WHERE post_id IS NOT NULL GROUP BY ALL"""

EXACT_POST_COVERAGE_SQL = f"""
SELECT post_id, min(time)::DATE AS first_day, max(time)::DATE AS last_day, {VIEWS} AS views,
       {LIKES} AS likes, count(DISTINCT user_id) AS coverage
FROM feed_actions WHERE post_id IS NOT NULL GROUP BY ALL"""

DAILY_TOP_POSTS_SQL = f"""
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY likes DESC, post_id))::INT AS rank,
       * EXCLUDE (day)
FROM ({POST_DAYS_SQL}) QUALIFY rank <= 30"""

TOP_POSTS_SQL = (
    f"SELECT * EXCLUDE (day) FROM ({DAILY_TOP_POSTS_SQL}) WHERE day = '2023-03-16'"
)

USER_TOTALS_SQL = f"""
WITH {_COMBINED_USER_DAYS_CTE}
SELECT *, likes / nullif(views, 0) AS pooled_ctr
FROM (SELECT user_id, count(*) AS days, {_SUMS}, avg(ctr) AS mean_ctr
      FROM report_days GROUP BY ALL)"""

_BY_MEAN_CTR = "ORDER BY round(mean_ctr, 9) DESC NULLS LAST, user_id"

TOP_USERS_SQL = f"""
SELECT (row_number() OVER ({_BY_MEAN_CTR}))::INT AS rank, * EXCLUDE (days, pooled_ctr)
FROM ({USER_TOTALS_SQL}) QUALIFY rank <= 30"""

DAILY_TOP_USERS_SQL = f"""
WITH {_COMBINED_USER_DAYS_CTE},
windows AS (
    SELECT report_date, user_id, count(*) AS days, sum(views)::BIGINT AS views,
           sum(likes)::BIGINT AS likes, avg(ctr) AS mean_ctr
    FROM (SELECT DISTINCT event_date + 1 AS report_date FROM both_days)
    JOIN both_days ON event_date BETWEEN report_date - 8 AND report_date - 1
    GROUP BY ALL)
SELECT report_date, (row_number() OVER (PARTITION BY report_date {_BY_MEAN_CTR}))::INT AS rank,
       * EXCLUDE (report_date)
FROM windows QUALIFY rank <= 30"""

USER_DAY_FEED_SQL = f"""
SELECT time::DATE AS event_date, user_id, gender, age, os, {VIEWS} AS views, {LIKES} AS likes
FROM feed_actions WHERE user_id IS NOT NULL GROUP BY ALL"""

USER_DAY_MESSAGES_SQL = f"WITH {MESSAGE_DAYS_CTE} SELECT * FROM message_days"

APP_USER_DAYS_SQL = f"""
WITH {_COMBINED_USER_DAYS_CTE},
profiles AS (
    SELECT time::DATE AS event_date, user_id, gender, age, os
    FROM (FROM feed_actions UNION ALL BY NAME FROM message_actions)
    QUALIFY row_number() OVER (
        PARTITION BY event_date, user_id
        ORDER BY time DESC, gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST) = 1)
SELECT profiles.*, views, likes, ctr, messages_sent, messages_received, users_sent, users_received
FROM profiles JOIN both_days USING (event_date, user_id)"""

ANY_SERVICE_KPIS_SQL = f"""
WITH {FEED_DAYS_CTE}, {MESSAGE_DAYS_CTE},
contacts AS (
    SELECT time::DATE AS day, count(DISTINCT (user_id, receiver_id)) AS pairs
    FROM message_actions WHERE receiver_id IS NOT NULL GROUP BY ALL),
days AS (
    SELECT event_date AS day, count(*) AS dau,
           count(*) FILTER (f.views IS NOT NULL AND m.messages_sent > 0) AS dau_both,
           coalesce(sum(f.views), 0)::BIGINT AS views, coalesce(sum(f.likes), 0)::BIGINT AS likes,
           coalesce(sum(m.messages_sent), 0)::BIGINT AS messages_sent
    FROM feed_days f FULL JOIN message_days m USING (event_date, user_id) GROUP BY ALL)
SELECT days.*, coalesce(pairs, 0) AS contacts, {_RATES} FROM days LEFT JOIN contacts USING (day)"""

SMOOTHED_USER_DAYS_SQL = f"""
WITH {FEED_DAYS_CTE}
SELECT *, (likes + 5 * day_ctr) / (views + 5) AS metric
FROM (SELECT event_date, user_id, likes, views,
             sum(likes) OVER same_day / nullif(sum(views) OVER same_day, 0) AS day_ctr
      FROM feed_days WINDOW same_day AS (PARTITION BY event_date))"""

PERIOD_SUMMARY_SQL = rf"""
WITH {_COMBINED_USER_DAYS_CTE},
figures AS (
    SELECT DATE '2023-03-17' AS report_date, DATE '2023-03-09' AS first_day,
           DATE '2023-03-16' AS last_day, count(DISTINCT user_id) AS users, count(*) AS user_days,
           count(*) / 8 AS mean_dau, coalesce(sum(views), 0)::BIGINT AS views,
           coalesce(sum(likes), 0)::BIGINT AS likes,
           coalesce(sum(messages_sent), 0)::BIGINT AS messages_sent
    FROM report_days)
SELECT *, likes / nullif(views, 0) AS ctr,
       printf(e'Feed and messenger from %s to %s\nUsers: %d\nMean DAU: %.2f\n',
              first_day::TEXT, last_day::TEXT, users, mean_dau)
       || printf(e'Views: %d\nLikes: %d\nCTR: %s\nMessages: %d', views, likes,
                 coalesce(printf('%.2f%%', 100 * ctr), 'n/a'), messages_sent) AS summary
FROM figures"""

USER_DAY_SENT_SQL = """
SELECT time::DATE AS event_date, user_id, gender, age, os,
       count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
FROM message_actions GROUP BY ALL"""

VISITS_SQL = f"""
WITH own_events AS (
    SELECT user_id, time, action, 'feed' AS service FROM feed_actions WHERE user_id IS NOT NULL
    UNION ALL SELECT user_id, time, NULL, 'messenger' FROM message_actions),
marked AS (
    SELECT *, time >= lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTES
                AS begins,
           if(count(DISTINCT service) OVER (PARTITION BY user_id, time) = 2, 'both', service)
                AS services
    FROM own_events)
SELECT user_id, min(time) AS first_time, max(time) AS last_time,
       count(*) FILTER (service = 'feed') AS feed_events, {VIEWS} AS views, {LIKES} AS likes,
       count(*) FILTER (service = 'messenger') AS messages_sent,
       arg_min(services, time) AS first_service, arg_max(services, time) AS last_service
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY time) AS visit
      FROM marked)
GROUP BY user_id, visit"""
