"""Poisson bootstrap jobs for pooled CTR per experiment arm."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize
from feedlens.operators.bootstrap import (
    bootstrap_ctr,
    difference_interval,
    replicate_differences,
)
from feedlens.operators.significance import SAMPLE_SIZE_COLUMNS, run_significance_tests
from feedlens.operators.units import (
    PAIR_KEYS,
    ArmPair,
    experiment_units,
    to_weighted_cells,
)
from feedlens.plans.defaults import (
    AB_END,
    AB_PAIR,
    AB_PAIRS,
    AB_START,
    REPLICATES,
    SEED,
)
from feedlens.plans.experiments.inputs import read_arms, read_pair_cells


def poisson_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AB_START,
    end: date = AB_END,
    arms: Sequence[int] = AB_PAIR,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return bootstrap replicates of each arm's likes, views and pooled CTR."""
    cells = to_weighted_cells(
        experiment_units(read_arms(spark, data_dir, start, end, arms))
    )
    return bootstrap_ctr(cells, ["exp_group"], replicates, seed)


def bootstrap_paired_replicates(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AB_START,
    end: date = AB_END,
    pairs: Sequence[ArmPair] = AB_PAIRS,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return both arms' CTR and their difference for each replicate used by `bootstrap_difference`."""
    cells = read_pair_cells(spark, data_dir, start, end, pairs)
    return replicate_differences(
        bootstrap_ctr(cells, [*PAIR_KEYS, "treated"], replicates, seed), PAIR_KEYS
    )


def bootstrap_difference(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AB_START,
    end: date = AB_END,
    pairs: Sequence[ArmPair] = AB_PAIRS,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the pooled CTR difference in each arm pair."""
    cells = read_pair_cells(spark, data_dir, start, end, pairs)
    resampled = bootstrap_ctr(cells, [*PAIR_KEYS, "treated"], replicates, seed)
    return difference_interval(
        cells, replicate_differences(resampled, PAIR_KEYS), PAIR_KEYS
    )


def bootstrap_replicate_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AB_START,
    end: date = AB_END,
    pair: ArmPair = AB_PAIR,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Run Welch and Mann-Whitney tests on bootstrap replicates, for diagnostics only.

    The p-values shrink as replicates are added; use `bootstrap_difference` for decisions.
    """
    cells = read_pair_cells(spark, data_dir, start, end, [pair])
    resampled = bootstrap_ctr(cells, [*PAIR_KEYS, "treated"], replicates, seed)
    samples = materialize(resampled.withColumnRenamed("ctr", "value"))
    pair_stats = samples.groupBy(*PAIR_KEYS).agg(
        F.expr("avg(value) FILTER (WHERE NOT treated) AS mean_control"),
        F.expr("avg(value) FILTER (WHERE treated) AS mean_treatment"),
        F.expr("stddev_samp(value) FILTER (WHERE NOT treated) AS sd_control"),
        F.expr("stddev_samp(value) FILTER (WHERE treated) AS sd_treatment"),
    )
    return (
        run_significance_tests(samples, PAIR_KEYS)
        .where("n_control > 0 AND n_treatment > 0")
        .join(F.broadcast(pair_stats), list(PAIR_KEYS))
        .select(
            "test",
            *SAMPLE_SIZE_COLUMNS,
            *pair_stats.drop(*PAIR_KEYS).columns,
            "statistic",
            "p_greater",
            "p_less",
        )
    )
