"""Batch jobs over all planned experiments. An event counts toward every experiment it matches."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize, resolve_output_dir
from feedlens.functions.statistics import SIGNIFICANCE_LEVEL, is_significant, verdict
from feedlens.operators.activity import filter_signed_in
from feedlens.operators.comparisons import cumulative_tests, sample_ratio_test
from feedlens.operators.descriptive import QUARTILES
from feedlens.operators.frames import (
    broadcast_if_small,
    complete,
    cross_join_values,
    to_long,
)
from feedlens.operators.readout import METRICS, Readout, is_diagnostic
from feedlens.operators.significance import (
    SAMPLE_SIZE_COLUMNS,
    TESTS,
    run_significance_tests,
    mann_whitney_test,
    welch_test,
)
from feedlens.operators.units import (
    HASH_BUCKETS,
    SIDE_KEYS,
    UNIT_METRICS,
    aggregate_hash_buckets,
)
from feedlens.plans.defaults import REPLICATES, SEED
from feedlens.plans.experiments.inputs import read_plans_and_events
from feedlens.session import run_concurrently
from feedlens.sinks.experiments import read_experiments, overwrite_experiments

# This accuracy bounds the relative rank error of the approximate quartiles at 0.05%.
_QUANTILE_ACCURACY = 2000


def experiment_user_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write likes, views, posts and CTR per unit, partitioned by experiment."""
    plans, feed = read_plans_and_events(spark, data_dir)
    units = plans.units_by_arm(feed)
    path = f"{resolve_output_dir(spark, output_dir)}/experiment_units"
    overwrite_experiments(units, plans.experiments, path)
    stored_units = filter_signed_in(read_experiments(spark, path, units.schema))
    planned_experiments = broadcast_if_small(plans.experiments, plans.count)
    return stored_units.join(planned_experiments, "experiment", "left_semi")


def approx_arm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of per-user metrics in both arms of every experiment, in one pass."""
    plans, feed = read_plans_and_events(spark, data_dir)
    arm_keys = ["experiment", "exp_group"]
    units = plans.units_by_arm(feed)
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        to_long(units, arm_keys, ["views", "likes", "ctr"])
        .where(F.col("value").isNotNull())
        .groupBy(*arm_keys, "metric")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("min_value"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("value").alias("max_value"),
        )
    )


def welch_metric_tests(
    spark: SparkSession, data_dir: str, *, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run Welch tests of views, likes, posts and CTR per user for every experiment."""
    samples, expected_keys = _read_unit_samples(spark, data_dir)
    return complete(
        welch_test(samples, expected_keys.columns), expected_keys, SAMPLE_SIZE_COLUMNS
    ).select(
        *expected_keys.columns,
        *SAMPLE_SIZE_COLUMNS,
        "mean_control",
        "mean_treatment",
        "t",
        "df",
        "p_two_sided",
        "p_greater",
        "p_less",
        is_significant("p_two_sided", alpha).alias("reject"),
    )


def mann_whitney_metric_tests(
    spark: SparkSession, data_dir: str, *, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run Mann-Whitney tests of views, likes, posts and CTR per experiment, ranking all users exactly."""
    samples, expected_keys = _read_unit_samples(spark, data_dir)
    results = complete(
        mann_whitney_test(samples, expected_keys.columns),
        expected_keys,
        [*SAMPLE_SIZE_COLUMNS, "u"],
    )
    return results.withColumn("reject", is_significant("p_two_sided", alpha))


def _read_unit_samples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return long-format samples of the four unit metrics and the expected (experiment, metric) keys."""
    plans, feed = read_plans_and_events(spark, data_dir)
    units = plans.units(feed)
    expected_keys = cross_join_values(plans.experiments, "metric", UNIT_METRICS)
    return to_long(units, SIDE_KEYS, UNIT_METRICS), expected_keys


def bucket_ctr_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = HASH_BUCKETS,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run Welch and Mann-Whitney tests on pooled CTR per user-hash bucket for every experiment."""
    plans, feed = read_plans_and_events(spark, data_dir)
    bucket_metrics = aggregate_hash_buckets(plans.units(feed), SIDE_KEYS, buckets)
    samples = materialize(bucket_metrics.selectExpr(*SIDE_KEYS, "bucket_ctr AS value"))
    results = run_significance_tests(samples, ["experiment"])
    expected_keys = cross_join_values(plans.experiments, "test", TESTS)
    return complete(results, expected_keys, SAMPLE_SIZE_COLUMNS).select(
        "*", verdict(alpha)
    )


def cumulative_daily_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test raw and linearized CTR on the cumulative data for each day of each experiment.

    The p-values are not corrected for repeated testing (peeking).
    """
    plans, feed = read_plans_and_events(spark, data_dir)
    return plans.named(cumulative_tests(feed, plans)).drop(
        "control_ctr", "treatment_ctr"
    )


def split_balance_check(
    spark: SparkSession, data_dir: str, *, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Check every experiment for sample ratio mismatch and for users present in both arms."""
    plans, feed = read_plans_and_events(spark, data_dir)
    balance = plans.named(sample_ratio_test(plans.events(feed), ["plan"]))
    return complete(
        balance, plans.experiments, [*SAMPLE_SIZE_COLUMNS, "shared_users"]
    ).withColumn("unbalanced", is_significant("p_value", alpha))


def experiment_readouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    alpha: float = SIGNIFICANCE_LEVEL,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Refresh the full readout of every experiment: summaries, histograms, bootstrap and tests.

    Each table under ``readouts`` is partitioned by experiment. Partitions of planned experiments
    are overwritten, and those no longer planned are retained. Returns the Welch and Mann-Whitney
    results and verdicts for every metric.
    """
    plans, feed = read_plans_and_events(spark, data_dir)
    units = materialize(
        plans.units(feed).select(*SIDE_KEYS, "exp_group", "user_id", *UNIT_METRICS)
    )
    readout = Readout.of(units, ["experiment"], plans.count, replicates, seed)
    readouts_dir = f"{resolve_output_dir(spark, output_dir)}/readouts"

    def write_table(name: str, df: DataFrame) -> None:
        overwrite_experiments(
            df, plans.experiments, f"{readouts_dir}/{name}", small=True
        )

    def write_test_results() -> DataFrame:
        expected_keys = cross_join_values(
            plans.experiments, ["metric", "test"], product(METRICS, TESTS)
        )
        results = complete(readout.tests(), expected_keys, SAMPLE_SIZE_COLUMNS)
        results = materialize(results.select("*", verdict(alpha), is_diagnostic()))
        write_table("tests", results)
        return results

    supporting_writes = [
        partial(write_table, *item) for item in readout.supporting_tables().items()
    ]
    results, *_ = run_concurrently(spark, write_test_results, *supporting_writes)
    return results
