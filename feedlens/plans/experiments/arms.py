"""Exploratory analysis of experiment arms: units, distributions, trends and crossover users."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize
from feedlens.functions.clock import event_date
from feedlens.functions.measures import ctr, likes, pooled_ctr, sum_columns, views
from feedlens.operators.activity import (
    feed_per_user,
    filter_post_events,
    filter_signed_in,
)
from feedlens.operators.descriptive import describe, histogram, to_samples
from feedlens.operators.readout import build_user_samples
from feedlens.operators.units import (
    HASH_BUCKETS,
    PAIR_KEYS,
    SMOOTHING_STRENGTH,
    UNIT_METRICS,
    ArmPair,
    experiment_units,
    aggregate_hash_buckets,
    linearized_likes,
    expand_to_pairs,
    smoothed_ctr,
    to_weighted_cells,
    with_arm_totals,
    with_control_totals,
)
from feedlens.plans.defaults import AB_END, AB_PAIR, AB_PAIRS, AB_START
from feedlens.plans.experiments.inputs import read_arms, read_pair_units
from feedlens.sources.tables import read_feed


def arm_ctr(
    spark: SparkSession, data_dir: str, *, start: date = AB_START, end: date = AB_END
) -> DataFrame:
    """Compute each arm's user count, pooled CTR and mean user CTR over the test period."""
    return _compute_pooled_and_mean_ctr(
        read_arms(spark, data_dir, start, end), "exp_group"
    )


def arm_daily_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's daily pooled CTR and mean user CTR, including days outside of tests."""
    events = _read_assigned_events(spark, data_dir).withColumn("day", event_date())
    return _compute_pooled_and_mean_ctr(events, "day", "exp_group")


def _compute_pooled_and_mean_ctr(events: DataFrame, *by: str) -> DataFrame:
    return (
        feed_per_user(events, *by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("users"),
            *sum_columns("views", "likes"),
            pooled_ctr().alias("pooled_ctr"),
            F.avg(ctr()).alias("mean_user_ctr"),
        )
    )


def arm_crossover_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who were assigned to more than one arm."""
    assignments = F.col("stays")
    first_assignment = F.col("stays")[0]
    return (
        _read_assigned_events(spark, data_dir)
        .groupBy("user_id", "exp_group")
        .agg(F.min("time").alias("since"), F.count("*").alias("events"))
        .groupBy("user_id")
        .agg(
            # The list is bounded at one entry per arm, regardless of the user's event count.
            F.sort_array(
                F.collect_list(F.struct("since", "exp_group", "events"))
            ).alias("stays"),
            *sum_columns("events"),
        )
        .where(F.size(assignments) > 1)
        .select(
            "user_id",
            F.sort_array(assignments["exp_group"]).alias("arms"),
            first_assignment["exp_group"].alias("first_group"),
            assignments[1]["since"].alias("crossed_at"),
            "events",
            (F.col("events") - first_assignment["events"]).alias("events_elsewhere"),
        )
    )


def _read_assigned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_signed_in(read_feed(spark, data_dir)).where(
        F.col("exp_group").isNotNull()
    )


def arm_metric_summary(
    spark: SparkSession, data_dir: str, *, start: date = AB_START, end: date = AB_END
) -> DataFrame:
    """Summarize each per-user metric by arm: count, mean, dispersion and exact quartiles."""
    units = experiment_units(read_arms(spark, data_dir, start, end))
    samples = materialize(to_samples(units, ["exp_group"], UNIT_METRICS))
    return describe(samples, ["exp_group", "metric"])


def arm_metric_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AB_START,
    end: date = AB_END,
    pair: ArmPair = AB_PAIR,
    bins: int | None = None,
) -> DataFrame:
    """Build histograms of six per-user metrics, with bin edges shared by control and treatment."""
    units = read_pair_units(spark, data_dir, start, end, [pair])
    cells = materialize(
        expand_to_pairs(to_weighted_cells(units, ["exp_group", "posts"]), [pair])
    )
    samples = materialize(build_user_samples(cells, PAIR_KEYS, max_comparisons=1))
    return histogram(samples, ["metric"], ["exp_group"], bins).withColumnRenamed(
        "count", "users"
    )


def smoothed_user_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AB_START,
    end: date = AB_END,
    arms: Sequence[int] = AB_PAIR,
    strength: float = SMOOTHING_STRENGTH,
) -> DataFrame:
    """Shrink each user's CTR towards the arm's pooled CTR to limit outliers from low view counts."""
    units = experiment_units(read_arms(spark, data_dir, start, end, arms))
    return with_arm_totals(units, ["exp_group"], len(arms)).select(
        "exp_group",
        "user_id",
        "likes",
        "views",
        "ctr",
        ctr("arm_likes", "arm_views").alias("arm_ctr"),
        smoothed_ctr(strength),
    )


def linearized_user_likes(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AB_START,
    end: date = AB_END,
    pairs: Sequence[ArmPair] = AB_PAIRS,
) -> DataFrame:
    """Compute linearized likes per user: actual likes minus those expected at the control's CTR."""
    units = expand_to_pairs(read_pair_units(spark, data_dir, start, end, pairs), pairs)
    return with_control_totals(units, PAIR_KEYS, len(pairs)).select(
        "exp_group",
        "user_id",
        "control_group",
        "likes",
        "views",
        ctr("control_likes", "control_views").alias("control_ctr"),
        linearized_likes(),
    )


def hash_bucket_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AB_START,
    end: date = AB_END,
    arms: Sequence[int] = AB_PAIR,
    buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Group each arm's users into deterministic hash buckets and compute pooled CTR per bucket."""
    units = experiment_units(read_arms(spark, data_dir, start, end, arms))
    return aggregate_hash_buckets(units, ["exp_group"], buckets)


def post_arm_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AB_START,
    end: date = AB_END,
    pair: ArmPair = AB_PAIR,
) -> DataFrame:
    """Compare views, likes and CTR between control and treatment for each post."""

    def build_arm_aggs(prefix: str, arm: int) -> list[Column]:
        arm_filter = f"exp_group = {arm:d}"
        return [
            views(arm_filter).alias(f"{prefix}_views"),
            likes(arm_filter).alias(f"{prefix}_likes"),
        ]

    control, treatment = pair
    return (
        filter_post_events(read_arms(spark, data_dir, start, end, pair))
        .groupBy("post_id")
        .agg(
            *build_arm_aggs("control", control), *build_arm_aggs("treatment", treatment)
        )
        .withColumn("control_ctr", ctr("control_likes", "control_views"))
        .withColumn("treatment_ctr", ctr("treatment_likes", "treatment_views"))
        .withColumn("ctr_diff", F.col("treatment_ctr") - F.col("control_ctr"))
    )
