"""Two-sample significance tests, computed for many groups at once.

A *samples* DataFrame has the grouping columns ``by`` (one test per group), ``treated`` and
``value``. An optional ``weight`` column holds the frequency of each value. Rows with a null
``value`` or ``treated`` are ignored. Results always describe the treatment relative to the control.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.distributions import normal_tail, student_t_two_sided
from feedlens.functions.measures import sum_or_zero, sum_columns
from feedlens.functions.statistics import moments
from feedlens.operators.descriptive import with_group_mean
from feedlens.operators.ranking import log_scale_bucket, exclusive_running_sum

SAMPLE_SIZE_COLUMNS = ("n_control", "n_treatment")
TESTS = ("welch", "mann_whitney")


def side_moments(weight_col: str | None) -> list[Column]:
    """Return the `moments` aggregate expressions for the ``control`` and ``treatment`` samples."""
    return [
        *moments("IF(NOT treated, value, NULL)", weight_col, "control"),
        *moments("IF(treated, value, NULL)", weight_col, "treatment"),
    ]


def welch_test(samples: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Run the unequal-variances t-test (Welch, 1947) and compute any ``extra_aggs`` per group.

    Returns the `side_moments`, ``t``, ``df``, ``p_two_sided``, ``p_greater`` and ``p_less``. The
    last five are null if either sample has fewer than two values or both have zero variance.
    """
    weight_col = "weight" if "weight" in samples.columns else None
    if weight_col:
        samples = with_group_mean(samples, [*by, "treated"])
    return (
        samples.groupBy(*by)
        .agg(*side_moments(weight_col), *extra_aggs)
        .selectExpr(
            "*",
            "try_divide(var_control, n_control) AS a",
            "try_divide(var_treatment, n_treatment) AS b",
        )
        .selectExpr(
            "* EXCEPT (a, b)",
            "try_divide(mean_treatment - mean_control, sqrt(a + b)) AS t",
            "IF(a + b > 0, pow(a + b, 2) / (a * a / (n_control - 1) + b * b / (n_treatment - 1)),"
            " NULL) AS df",
        )
        .withColumn("p_two_sided", student_t_two_sided("t", "df"))
        .selectExpr(
            "*",
            "IF(t > 0, p_two_sided / 2, 1 - p_two_sided / 2) AS p_greater",
            "IF(t < 0, p_two_sided / 2, 1 - p_two_sided / 2) AS p_less",
        )
    )


def mann_whitney_test(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run the rank-sum test (Mann and Whitney, 1947) per group.

    Returns sample sizes, the treatment's exact ``u`` and p-values. The p-values use the normal
    approximation with tie and continuity corrections, and are null if either sample is empty or
    all values are equal.
    """
    return (
        _compute_rank_sums(samples, by)
        .selectExpr(
            "*",
            "double(n_control) * n_treatment AS pairs",
            "n_control + n_treatment AS n",
        )
        .selectExpr(
            "*",
            "IF(pairs > 0 AND distinct_values > 1, sqrt(pairs / 12 * (n + 1 - ties / n / (n - 1))),"
            " NULL) AS deviation",
        )
        .withColumn(
            "p_greater", normal_tail("try_divide(u - pairs / 2 - 0.5, deviation)")
        )
        .withColumn("p_less", normal_tail("try_divide(pairs / 2 - u - 0.5, deviation)"))
        .selectExpr(
            *by,
            *SAMPLE_SIZE_COLUMNS,
            "u",
            "nvl2(deviation, least(2 * p_greater, 2 * p_less, 1), NULL) AS p_two_sided",
            "p_greater",
            "p_less",
        )
    )


def _compute_rank_sums(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the U statistic and tie correction without ranking a group in a single task.

    U counts the pairs where the treatment value exceeds the control value, with ties as half.
    Rows are aggregated by value and split into narrow buckets. Pairs within a bucket are counted
    with a per-bucket window; pairs across buckets are derived from the bucket sizes alone.
    """
    weight_expr = "weight" if "weight" in samples.columns else "1"
    bucket_stats = (
        samples.groupBy(*by, "value")
        .agg(
            sum_or_zero(weight_expr, where="value IS NOT NULL AND NOT treated").alias(
                "n_control"
            ),
            sum_or_zero(weight_expr, where="value IS NOT NULL AND treated").alias(
                "n_treatment"
            ),
        )
        .withColumn("block", log_scale_bucket("value"))
        .withColumn(
            "beaten", exclusive_running_sum("n_control", [*by, "block"], ["value"])
        )
        .groupBy(*by, "block")
        .agg(
            *sum_columns(*SAMPLE_SIZE_COLUMNS),
            F.expr("sum(n_treatment * (beaten + n_control / 2)) AS u"),
            F.expr(
                "sum(pow(n_control + n_treatment, 3) - n_control - n_treatment) AS ties"
            ),
            F.expr("count(value) AS distinct_values"),
        )
    )
    return (
        bucket_stats.withColumn(
            "beaten", exclusive_running_sum("n_control", by, ["block"])
        )
        .groupBy(*by)
        .agg(
            *sum_columns(*SAMPLE_SIZE_COLUMNS, "ties", "distinct_values"),
            F.expr("sum(u + double(n_treatment) * beaten) AS u"),
        )
    )


def run_significance_tests(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return sample sizes, ``statistic``, ``p_greater`` and ``p_less`` per group and ``test``.

    Both tests use the same validity rule: results are null unless each sample has at least two
    values and the statistic has nonzero variance.
    """
    is_defined = "least(n_control, n_treatment) >= 2 AND p_greater IS NOT NULL"

    def to_common_schema(
        results: DataFrame, test_name: str, statistic_col: str
    ) -> DataFrame:
        output_cols = {
            "statistic": statistic_col,
            "p_greater": "p_greater",
            "p_less": "p_less",
        }
        return results.selectExpr(
            *by,
            f"'{test_name}' AS test",
            *SAMPLE_SIZE_COLUMNS,
            *(
                f"IF({is_defined}, {column}, NULL) AS {name}"
                for name, column in output_cols.items()
            ),
        )

    return to_common_schema(welch_test(samples, by), "welch", "t").unionByName(
        to_common_schema(mann_whitney_test(samples, by), "mann_whitney", "u")
    )
