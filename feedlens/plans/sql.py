"""DuckDB SQL fragments shared by the reference queries of several packages.

The queries expect each input table to be registered as a view of the same name. They deliberately
use plain joins and ignore scalability, so that they stay independent of the jobs' optimizations.
"""

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
CTR = f"{LIKES} / nullif({VIEWS}, 0)"
ENGAGEMENT = f"{VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr"

QUARTER_HOUR = "time_bucket(INTERVAL 15 MINUTES, time)"


def change_pct(value: str, baseline: str) -> str:
    """Build an expression for the absolute percent change from ``baseline`` to ``value``."""
    return f"""CASE WHEN {value} IS NULL OR {baseline} IS NULL THEN NULL
                    WHEN {baseline} = 0 THEN 0
                    ELSE 100 * abs({value} - {baseline}) / {baseline} END"""


FEED_DAYS_CTE = f"""feed_days AS (
    SELECT time::DATE AS event_date, user_id, {ENGAGEMENT}
    FROM feed_actions WHERE user_id IS NOT NULL GROUP BY ALL)"""

MESSAGE_DAYS_CTE = """sent AS (
    SELECT time::DATE AS event_date, user_id, count(*) AS n, count(DISTINCT receiver_id) AS partners
    FROM message_actions GROUP BY ALL),
received AS (
    SELECT time::DATE AS event_date, receiver_id AS user_id,
           count(*) AS n, count(DISTINCT message_actions.user_id) AS partners
    FROM message_actions WHERE receiver_id IS NOT NULL GROUP BY 1, 2),
message_days AS (
    SELECT event_date, user_id,
           coalesce(sent.n, 0) AS messages_sent, coalesce(sent.partners, 0) AS users_sent,
           coalesce(received.n, 0) AS messages_received,
           coalesce(received.partners, 0) AS users_received
    FROM sent FULL JOIN received USING (event_date, user_id))"""


def _units_cte(plans_query: str) -> str:
    return f"""plans AS ({plans_query}),
units AS (
    SELECT experiment, control_group, treatment_group, exp_group, user_id,
           {ENGAGEMENT}, count(DISTINCT post_id) AS posts
    FROM plans JOIN feed_actions
      ON exp_group IN (control_group, treatment_group)
     AND time::DATE BETWEEN start_date AND end_date
    WHERE user_id IS NOT NULL GROUP BY ALL),
sides AS (
    SELECT *, false AS treated FROM units WHERE exp_group = control_group
    UNION ALL SELECT *, true FROM units WHERE exp_group = treatment_group)"""


# The `plans`, `units` and `sides` (units with a `treated` flag) CTEs for all experiments.
PLANNED_UNITS_CTE = _units_cte("FROM experiment_plans")


def ab_week_units_cte(*arm_pairs: tuple[int, int]) -> str:
    """Build CTEs like `PLANNED_UNITS_CTE` for the given pairs of arms in the default A/B week."""
    rows = ", ".join(f"({index}, {c}, {t})" for index, (c, t) in enumerate(arm_pairs))
    return _units_cte(
        f"""SELECT *, DATE '2023-03-02' AS start_date, DATE '2023-03-08' AS end_date
        FROM (VALUES {rows}) AS pairs(experiment, control_group, treatment_group)"""
    )


def normal_tail(z: str) -> str:
    """Build an expression for the standard normal survival function, P(Z > z).

    Uses a power series near zero and Laplace's continued fraction in the tails.
    """
    density = f"exp(-({z}) * ({z}) / 2) / sqrt(2 * pi())"
    series = f"""({z}) * list_reduce(list_transform(range(60, 0, -1), lambda k: k::DOUBLE),
                                     lambda s, k: 1 + s * ({z}) * ({z}) / (2 * k + 1), 1::DOUBLE)"""
    fraction = f"""list_reduce(list_transform(range(200, 0, -1), lambda k: k::DOUBLE),
                               lambda s, k: abs({z}) + k / s, abs({z})::DOUBLE)"""
    return f"""CASE WHEN abs({z}) < 2 THEN 0.5 - {density} * {series}
                    WHEN ({z}) > 0 THEN {density} / {fraction}
                    ELSE 1 - {density} / {fraction} END"""


def _incomplete_beta(x: str, a: str, b: str) -> str:
    """Build an expression for the regularized incomplete beta function, I(x; a, b).

    Uses a continued fraction, which converges quickly for x < a / (a + b).
    """
    m = "(j // 2)"
    term = f"""CASE WHEN j % 2 = 0 THEN {m} * ({b} - {m}) ELSE -({a} + {m}) * ({a} + {b} + {m}) END
               * {x} / (({a} + j - 1) * ({a} + j))"""
    return f"""exp(lgamma({a} + {b}) - lgamma({a}) - lgamma({b}))
               * pow({x}, {a}) * pow(1 - {x}, {b}) / {a}
               / list_reduce(list_transform(range(400, 0, -1), lambda j: {term}),
                             lambda s, d: 1 + d / s, 1::DOUBLE)"""


def welch_sql(table: str, keys: str) -> str:
    """Build a query that runs Welch's t-test for each group of ``keys``.

    ``table`` must have ``treated`` and ``value`` columns.
    """

    def arm_stats_sql(arm: str, predicate: str) -> str:
        return f"""count(value) FILTER ({predicate}) AS n_{arm},
            avg(value) FILTER ({predicate}) AS mean_{arm},
            var_samp(value) FILTER ({predicate}) / n_{arm} AS error_{arm}"""

    central_prob = _incomplete_beta("(t * t / (df + t * t))", "0.5", "(df / 2)")
    tail_prob = _incomplete_beta("(df / (df + t * t))", "(df / 2)", "0.5")
    return f"""
    SELECT *, if(t > 0, p_two_sided / 2, 1 - p_two_sided / 2) AS p_greater,
              if(t < 0, p_two_sided / 2, 1 - p_two_sided / 2) AS p_less
    FROM (SELECT *, CASE WHEN t * t < 3 THEN 1 - {central_prob} ELSE {tail_prob} END AS p_two_sided
          FROM (SELECT *,
                       if(error_control + error_treatment > 1e-24,
                          error_control + error_treatment, NULL) AS error,
                       (mean_treatment - mean_control) / sqrt(error) AS t,
                       error ** 2 / (error_control ** 2 / (n_control - 1)
                                     + error_treatment ** 2 / (n_treatment - 1)) AS df
                FROM (SELECT {keys}, {arm_stats_sql("control", "NOT treated")},
                             {arm_stats_sql("treatment", "treated")}
                      FROM {table} GROUP BY {keys})))"""


def mann_whitney(table: str, keys: str) -> str:
    """Build a query that runs a Mann-Whitney U test for each group of ``keys``.

    ``table`` must have ``treated`` and ``value`` columns.
    """
    return f"""
    SELECT *, if(p_greater IS NULL, NULL, least(1, 2 * p_greater, 2 * p_less)) AS p_two_sided
    FROM (SELECT *, {normal_tail("z_greater")} AS p_greater, {normal_tail("z_less")} AS p_less
          FROM (SELECT *,
                       n_control * n_treatment AS pairs,
                       if(pairs > 0 AND varies,
                          sqrt(pairs / 12 * abs(n + 1 - ties / (n * (n - 1)))), NULL) AS deviation,
                       (u - pairs / 2 - 0.5) / deviation AS z_greater,
                       (pairs / 2 - u - 0.5) / deviation AS z_less
                FROM (SELECT {keys}, count(*) AS n,
                             count(*) FILTER (NOT treated) AS n_control,
                             count(*) FILTER (treated) AS n_treatment,
                             coalesce(sum(lowest + (tied - 1) / 2) FILTER (treated), 0)
                               - n_treatment * (n_treatment + 1) / 2 AS u,
                             sum(tied * tied - 1) AS ties, min(value) < max(value) AS varies
                      FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY value) AS lowest,
                                      count(*) OVER (PARTITION BY {keys}, value) AS tied
                            FROM {table} WHERE value IS NOT NULL)
                      GROUP BY {keys})))"""


def raw_and_linearized_tests_sql(table: str, keys: str) -> str:
    """Build a query that runs Welch's t-test on raw and linearized CTR for each group of ``keys``.

    ``table`` must have ``treated``, ``likes`` and ``views`` columns, like the `sides` CTE.
    """
    return f"""
    WITH pooled AS (
        SELECT {keys},
               count(*) FILTER (NOT treated) AS n_control, count(*) FILTER (treated) AS n_treatment,
               sum(likes) FILTER (NOT treated) / nullif(sum(views) FILTER (NOT treated), 0)
                 AS control_ctr,
               sum(likes) FILTER (treated) / nullif(sum(views) FILTER (treated), 0) AS treatment_ctr
        FROM {table} GROUP BY ALL),
    raw AS (SELECT *, likes / nullif(views, 0) AS value FROM {table}),
    linearized AS (
        SELECT {keys}, treated, likes - control_ctr * views AS value
        FROM {table} JOIN pooled USING ({keys}))
    SELECT pooled.*, r.t AS t_ctr, r.p_two_sided AS p_ctr,
           l.t AS t_linearized, l.p_two_sided AS p_linearized
    FROM pooled
    JOIN ({welch_sql("raw", keys)}) r USING ({keys})
    JOIN ({welch_sql("linearized", keys)}) l USING ({keys})"""
