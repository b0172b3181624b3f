"""DuckDB reference queries for the experiment jobs that use no random sampling."""

from feedlens.plans.sql import (
    ENGAGEMENT,
    PLANNED_UNITS_CTE,
    ab_week_units_cte,
    mann_whitney,
    normal_tail,
    raw_and_linearized_tests_sql,
    welch_sql,
)

_IN_AB_WEEK = "time::DATE BETWEEN '2023-03-02' AND '2023-03-08'"

_SAMPLE_SIZES = (
    "coalesce(n_control, 0) AS n_control, coalesce(n_treatment, 0) AS n_treatment"
)

_VERDICT = """CASE WHEN p_greater < 0.05 THEN 'higher' WHEN p_less < 0.05 THEN 'lower'
    ELSE 'none' END AS verdict"""

_METRIC_NAMES = "unnest(['views', 'likes', 'posts', 'ctr']) AS metric"
_METRICS = f"{_METRIC_NAMES}, unnest([views, likes, posts, ctr]) AS value"

_POOLED_CTE = """pooled AS (
    SELECT *, sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS arm_ctr,
           sum(likes) FILTER (NOT treated) OVER pair
             / nullif(sum(views) FILTER (NOT treated) OVER pair, 0) AS control_ctr,
           (likes + 5 * arm_ctr) / (views + 5) AS smoothed_ctr,
           likes - control_ctr * views AS linearized_likes
    FROM sides
    WINDOW pair AS (PARTITION BY experiment), arm AS (PARTITION BY experiment, treated))"""

# The five primes of the XXH64 algorithm.
_P1 = "11400714785074694791::UHUGEINT"
_P2 = "14029467366897019727::UHUGEINT"
_P3 = "1609587929392839161::UHUGEINT"
_P4 = "9650029242287828579::UHUGEINT"
_P5 = "2870177450012600261::UHUGEINT"

_MOD_UINT64 = f"% {2**64}::UHUGEINT"

# Compute XXH64 of an eight-byte input with seed 0, one step per column.
_BUCKETS_CTE = f"""hashed AS (
    SELECT *, ((user_id::HUGEINT + {2**64})::UHUGEINT {_MOD_UINT64}) * {_P2} {_MOD_UINT64} AS h1,
           (((h1 << 31) | (h1 >> 33)) {_MOD_UINT64}) * {_P1} {_MOD_UINT64} AS h2,
           xor(h2, {_P5} + 8::UHUGEINT) AS h3,
           ((((h3 << 27) | (h3 >> 37)) {_MOD_UINT64}) * {_P1} + {_P4}) {_MOD_UINT64} AS h4,
           xor(h4, h4 >> 33) * {_P2} {_MOD_UINT64} AS h5,
           xor(h5, h5 >> 29) * {_P3} {_MOD_UINT64} AS h6
    FROM sides),
buckets AS (
    SELECT experiment, exp_group, treated, (xor(h6, h6 >> 32) % 50::UHUGEINT)::BIGINT AS bucket,
           count(*) AS users, sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
           sum(likes) / nullif(sum(views), 0) AS bucket_ctr
    FROM hashed GROUP BY ALL)"""


def _significance_tests_sql(samples: str, keys: str) -> str:
    def select_results(test_name: str, statistic_col: str, results_sql: str) -> str:
        is_defined = "least(n_control, n_treatment) >= 2 AND r.p_less IS NOT NULL"
        return f"""
        SELECT {keys}, '{test_name}' AS test, n_control, n_treatment,
               if({is_defined}, {statistic_col}, NULL) AS statistic,
               if({is_defined}, r.p_greater, NULL) AS p_greater,
               if({is_defined}, r.p_less, NULL) AS p_less
        FROM ({results_sql}) r"""

    welch_query = select_results("welch", "t", welch_sql(samples, keys))
    return f"{welch_query} UNION ALL {select_results('mann_whitney', 'u', mann_whitney(samples, keys))}"


EXPERIMENT_UNITS_SQL = f"""
WITH {PLANNED_UNITS_CTE} SELECT experiment, exp_group, user_id, likes, views, posts, ctr FROM units"""

ARM_CTR_SQL = f"""
SELECT exp_group, count(*) AS users, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       sum(likes) / nullif(sum(views), 0) AS pooled_ctr, avg(ctr) AS mean_user_ctr
FROM (SELECT exp_group, user_id, {ENGAGEMENT} FROM feed_actions
      WHERE {_IN_AB_WEEK} AND user_id IS NOT NULL AND exp_group IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

ARM_DAILY_CTR_SQL = f"""
SELECT day, exp_group, count(*) AS users, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       sum(likes) / nullif(sum(views), 0) AS pooled_ctr, avg(ctr) AS mean_user_ctr
FROM (SELECT time::DATE AS day, exp_group, user_id, {ENGAGEMENT} FROM feed_actions
      WHERE user_id IS NOT NULL AND exp_group IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

CROSSOVER_USERS_SQL = """
SELECT user_id, list(DISTINCT exp_group ORDER BY exp_group) AS arms, first_group,
       min(time) FILTER (exp_group <> first_group) AS crossed_at, count(*) AS events,
       count(*) FILTER (exp_group <> first_group) AS events_elsewhere
FROM (SELECT *, first(exp_group) OVER (PARTITION BY user_id ORDER BY time, exp_group) AS first_group
      FROM feed_actions WHERE user_id IS NOT NULL AND exp_group IS NOT NULL)
GROUP BY user_id, first_group HAVING events_elsewhere > 0"""

ARM_SUMMARIES_SQL = f"""
WITH units AS (
    SELECT exp_group, user_id, {ENGAGEMENT}, count(DISTINCT post_id) AS posts FROM feed_actions
    WHERE {_IN_AB_WEEK} AND user_id IS NOT NULL AND exp_group IS NOT NULL GROUP BY ALL)
SELECT exp_group, metric, count(*) AS n, avg(value) AS mean_value, stddev_samp(value) AS std_dev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (SELECT exp_group, {_METRICS} FROM units) WHERE value IS NOT NULL GROUP BY ALL"""

ARM_HISTOGRAMS_SQL = f"""
WITH {ab_week_units_cte((1, 2))}, {_POOLED_CTE},
samples AS (
    FROM (SELECT exp_group,
                 unnest(['views', 'likes', 'posts', 'ctr', 'smoothed_ctr', 'linearized_likes'])
                   AS metric,
                 unnest([views, likes, posts, ctr, smoothed_ctr, linearized_likes]) AS value
          FROM pooled)
    WHERE value IS NOT NULL),
grids AS (
    SELECT metric, count(*) AS n, min(value) AS low, max(value) - low AS span,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS interquartile,
           least(span / (log2(n) + 1), 2 * nullif(interquartile, 0) / cbrt(n)) AS width,
           if(span = 0, 1, ceil(span / width - 1e-9))::BIGINT AS bins
    FROM samples GROUP BY metric)
SELECT metric, exp_group, bin, bins, low + bin * span / bins AS bin_low,
       low + bin * span / bins + span / bins AS bin_high, count(*) AS users
FROM (SELECT *, if(span = 0, 0, least(bins - 1, floor(bins * (value - low) / span + 1e-9)))::BIGINT
                  AS bin
      FROM samples JOIN grids USING (metric))
GROUP BY ALL"""

SMOOTHED_CTR_SQL = f"""
WITH {ab_week_units_cte((1, 2))}, {_POOLED_CTE}
SELECT exp_group, user_id, likes, views, ctr, arm_ctr, smoothed_ctr FROM pooled"""

LINEARIZED_LIKES_SQL = f"""
WITH {ab_week_units_cte((0, 3), (1, 2))}, {_POOLED_CTE}
SELECT exp_group, user_id, control_group, likes, views, control_ctr, linearized_likes FROM pooled"""

BUCKET_CTR_SQL = f"""
WITH {ab_week_units_cte((1, 2))}, {_BUCKETS_CTE} SELECT * EXCLUDE (experiment, treated) FROM buckets"""

POSTS_BY_ARM_SQL = f"""
WITH shown AS (
    SELECT post_id, exp_group, {ENGAGEMENT} FROM feed_actions
    WHERE {_IN_AB_WEEK} AND post_id IS NOT NULL GROUP BY ALL)
SELECT post_id, coalesce(c.views, 0) AS control_views, coalesce(c.likes, 0) AS control_likes,
       coalesce(t.views, 0) AS treatment_views, coalesce(t.likes, 0) AS treatment_likes,
       c.ctr AS control_ctr, t.ctr AS treatment_ctr, t.ctr - c.ctr AS ctr_diff
FROM (FROM shown WHERE exp_group = 1) c FULL JOIN (FROM shown WHERE exp_group = 2) t
USING (post_id)"""

SCORECARD_SQL = f"""
WITH {ab_week_units_cte((1, 2))}, {_POOLED_CTE}, {_BUCKETS_CTE},
samples AS (
    SELECT treated, unnest(['ctr', 'smoothed_ctr']) AS metric, unnest([ctr, smoothed_ctr]) AS value
    FROM pooled
    UNION ALL SELECT treated, 'bucket_ctr', bucket_ctr FROM buckets)
SELECT metric, test, {_SAMPLE_SIZES}, statistic, p_greater, p_less, {_VERDICT}
FROM (VALUES ('ctr', 'welch'), ('ctr', 'mann_whitney'), ('smoothed_ctr', 'welch'),
             ('bucket_ctr', 'welch'), ('bucket_ctr', 'mann_whitney')) AS shown(metric, test)
LEFT JOIN ({_significance_tests_sql("samples", "metric")}) USING (metric, test)"""

LINEARIZED_SENSITIVITY_SQL = f"""
WITH {ab_week_units_cte((0, 3), (1, 2))}
SELECT control_group, treatment_group, {_SAMPLE_SIZES}, control_ctr,
       t_linearized, p_linearized, t_ctr, p_ctr,
       coalesce(p_linearized < 0.05, false) AS reject_linearized,
       coalesce(p_ctr < 0.05, false) AS reject_ctr,
       abs(t_linearized) > abs(t_ctr) AS linearized_stronger
FROM plans LEFT JOIN ({raw_and_linearized_tests_sql("sides", "experiment")}) USING (experiment)"""

SMOOTHING_STRENGTHS_SQL = f"""
WITH {ab_week_units_cte((1, 2))}, {_POOLED_CTE},
samples AS (
    SELECT alpha, treated, (likes + alpha * arm_ctr) / (views + alpha) AS value
    FROM (SELECT *, unnest([1, 5, 25, 100]) AS alpha FROM pooled))
SELECT alpha, mean_control, mean_treatment, t, p_greater, p_less, {_VERDICT}
FROM (SELECT unnest([1, 5, 25, 100]) AS alpha)
LEFT JOIN ({welch_sql("samples", "alpha")}) USING (alpha)"""

SEGMENT_TESTS_SQL = f"""
WITH samples AS (
    SELECT *, ctr AS value
    FROM (SELECT dimension, coalesce(stated, 'unknown') AS segment, exp_group = 2 AS treated,
                 user_id, {ENGAGEMENT}
          FROM (SELECT *, unnest(['gender', 'age', 'os']) AS dimension,
                       unnest([gender::TEXT, age::TEXT, os]) AS stated
                FROM feed_actions
                WHERE {_IN_AB_WEEK} AND exp_group IN (1, 2) AND user_id IS NOT NULL)
          GROUP BY ALL)
    WHERE views > 0)
SELECT dimension, segment, n_control, n_treatment, mean_control, mean_treatment, t,
       p_two_sided AS p_value, coalesce(p_two_sided < 0.05, false) AS reject
FROM ({welch_sql("samples", "dimension, segment")})"""

WELCH_TESTS_SQL = f"""
WITH {PLANNED_UNITS_CTE}, samples AS (SELECT experiment, treated, {_METRICS} FROM sides)
SELECT experiment, metric, {_SAMPLE_SIZES}, mean_control, mean_treatment, t, df,
       p_two_sided, p_greater, p_less, coalesce(p_two_sided < 0.05, false) AS reject
FROM (SELECT experiment, {_METRIC_NAMES} FROM plans)
LEFT JOIN ({welch_sql("samples", "experiment, metric")}) USING (experiment, metric)"""

RANK_TESTS_SQL = f"""
WITH {PLANNED_UNITS_CTE}, samples AS (SELECT experiment, treated, {_METRICS} FROM sides)
SELECT experiment, metric, {_SAMPLE_SIZES}, coalesce(u, 0) AS u,
       p_two_sided, p_greater, p_less, coalesce(p_two_sided < 0.05, false) AS reject
FROM (SELECT experiment, {_METRIC_NAMES} FROM plans)
LEFT JOIN ({mann_whitney("samples", "experiment, metric")}) USING (experiment, metric)"""

BUCKET_TESTS_SQL = f"""
WITH {PLANNED_UNITS_CTE}, {_BUCKETS_CTE}, samples AS (SELECT *, bucket_ctr AS value FROM buckets)
SELECT experiment, test, {_SAMPLE_SIZES}, statistic, p_greater, p_less, {_VERDICT}
FROM (SELECT experiment, unnest(['welch', 'mann_whitney']) AS test FROM plans)
LEFT JOIN ({_significance_tests_sql("samples", "experiment")}) USING (experiment, test)"""

CUMULATIVE_TESTS_SQL = f"""
WITH events AS (
    SELECT experiment, treated, user_id, action, time::DATE AS event_date
    FROM (SELECT *, unnest([false, true]) AS treated FROM experiment_plans)
    JOIN feed_actions ON exp_group = if(treated, treatment_group, control_group)
     AND time::DATE BETWEEN start_date AND end_date
    WHERE user_id IS NOT NULL),
so_far AS (
    SELECT experiment, day, treated, user_id, {ENGAGEMENT}
    FROM (SELECT DISTINCT experiment, event_date AS day FROM events) JOIN events USING (experiment)
    WHERE event_date <= day GROUP BY ALL)
SELECT * EXCLUDE (control_ctr, treatment_ctr)
FROM ({raw_and_linearized_tests_sql("so_far", "experiment, day")})"""

SPLIT_BALANCE_SQL = f"""
WITH {PLANNED_UNITS_CTE},
sizes AS (
    SELECT experiment, count(*) FILTER (NOT treated) AS n_control,
           count(*) FILTER (treated) AS n_treatment,
           count(user_id) - count(DISTINCT user_id) AS shared_users,
           (n_control - n_treatment) ** 2 / nullif(n_control + n_treatment, 0) AS chi_square
    FROM plans LEFT JOIN sides USING (experiment) GROUP BY experiment)
SELECT *, coalesce(p_value < 0.05, false) AS unbalanced
FROM (SELECT *, 2 * {normal_tail("sqrt(chi_square)")} AS p_value FROM sizes)"""
