"""CTR comparisons between control and treatment arms, built from lower-level operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize
from feedlens.functions.clock import event_date
from feedlens.functions.distributions import chi_square_tail
from feedlens.functions.measures import ctr, pooled_ctr, sum_or_zero, sum_columns
from feedlens.operators.activity import (
    explode_segments,
    feed_per_user,
    filter_signed_in,
)
from feedlens.operators.frames import broadcast_if_small, to_long
from feedlens.operators.significance import welch_test
from feedlens.operators.units import (
    ExperimentPlans,
    linearized_likes,
    with_control_totals,
    filter_has_views,
)
from feedlens.sources.schemas import PROFILE_COLUMNS


def arm_unit_counts() -> list[Column]:
    """Return aggregates that sum cell weights into ``control_units`` and ``treatment_units``."""
    return [
        sum_or_zero("weight", where="NOT treated").alias("control_units"),
        sum_or_zero("weight", where="treated").alias("treatment_units"),
    ]


def raw_and_linearized_tests(
    cells: DataFrame, by: Sequence[str], max_comparisons: int
) -> DataFrame:
    """Run two-sided Welch's t-tests on raw and linearized CTR for each comparison.

    The result also includes each arm's sample size and pooled CTR.
    """
    metrics = {"ctr": ctr(), "linearized": linearized_likes()}
    cell_metrics = with_control_totals(cells, by, max_comparisons).withColumns(metrics)
    test_results = welch_test(
        to_long(
            cell_metrics, [*by, "treated", "likes", "views", "weight"], list(metrics)
        ),
        [*by, "metric"],
        *arm_unit_counts(),
        pooled_ctr("NOT treated", "weight").alias("control_ctr"),
        pooled_ctr("treated", "weight").alias("treatment_ctr"),
    )
    pivot_aggs = [
        F.expr(f"max({column}) FILTER (WHERE metric = '{metric}') AS {prefix}_{metric}")
        for metric in metrics
        for prefix, column in (("t", "t"), ("p", "p_two_sided"))
    ]
    return (
        test_results.groupBy(
            *by, "control_units", "treatment_units", "control_ctr", "treatment_ctr"
        )
        .agg(*pivot_aggs)
        .withColumnsRenamed(
            {"control_units": "n_control", "treatment_units": "n_treatment"}
        )
    )


def cumulative_tests(feed: DataFrame, plans: ExperimentPlans) -> DataFrame:
    """Run `raw_and_linearized_tests` per ``plan`` and ``day`` on the plan's events to date.

    Events are aggregated per user-day once, regardless of how many plans they match. A unit's
    running totals are valid from one active day until its next. Units with identical totals and
    validity intervals are grouped before the intervals are expanded to daily rows.
    """
    unit_window = Window.partitionBy("plan", "treated", "user_id").orderBy("event_date")
    running_totals = {
        name: F.sum(name).over(unit_window) for name in ("likes", "views")
    }
    intervals = materialize(
        plans.fitting(feed_per_user(feed, "exp_group", event_date()))
        .withColumns(
            {**running_totals, "next_date": F.lead("event_date").over(unit_window)}
        )
        .groupBy("plan", "treated", "event_date", "next_date", "likes", "views")
        .agg(F.count("*").alias("weight"))
    )
    analysis_days = intervals.selectExpr("plan", "event_date AS day").distinct()
    num_comparisons = analysis_days.count()
    cells = intervals.join(
        broadcast_if_small(analysis_days, num_comparisons), "plan"
    ).where("day >= event_date AND (next_date IS NULL OR day < next_date)")
    return raw_and_linearized_tests(cells, ["plan", "day"], num_comparisons)


def segment_tests(events: DataFrame) -> DataFrame:
    """Run Welch's t-test on user CTR per gender, age and os segment, as recorded on the events."""
    user_segment_counts = (
        explode_segments(feed_per_user(events, "treated", *PROFILE_COLUMNS))
        .groupBy("dimension", "segment", "treated", "user_id")
        .agg(*sum_columns("likes", "views"))
    )
    return welch_test(
        filter_has_views(user_segment_counts).withColumn("value", ctr()),
        ["dimension", "segment"],
    )


def sample_ratio_test(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run a chi-square test for sample ratio mismatch against a 50/50 split, per comparison.

    The result also includes the number of users in each arm and in both arms.
    """
    return (
        filter_signed_in(events)
        .groupBy(*by, "user_id")
        .agg(
            F.expr("any(NOT treated) AS in_control"),
            F.expr("any(treated) AS in_treatment"),
        )
        .groupBy(*by)
        .agg(
            F.expr("count_if(in_control) AS n_control"),
            F.expr("count_if(in_treatment) AS n_treatment"),
            F.expr("count_if(in_control AND in_treatment) AS shared_users"),
        )
        .selectExpr(
            "*",
            "pow(n_control - n_treatment, 2) / (n_control + n_treatment) AS chi_square",
        )
        .withColumn("p_value", chi_square_tail("chi_square"))
    )
