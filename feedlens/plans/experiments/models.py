"""Models of the per-user CTR distribution within each arm."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlens.checkpoints import materialize
from feedlens.operators.beta_binomial import fit_beta_binomial
from feedlens.operators.mixture import fit_two_populations
from feedlens.operators.units import experiment_units, to_weighted_cells, to_trials
from feedlens.plans.defaults import AB_END, AB_START, TEST_ARMS
from feedlens.plans.experiments.inputs import read_arms


def smoothing_prior_fit(
    spark: SparkSession, data_dir: str, *, start: date = AB_START, end: date = AB_END
) -> DataFrame:
    """Fit a beta-binomial model per arm to estimate the CTR smoothing prior's strength and mean."""
    return fit_beta_binomial(_build_trials(read_arms(spark, data_dir, start, end)))


def ctr_mixture_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AB_START,
    end: date = AB_END,
    arms: Sequence[int] = TEST_ARMS,
) -> DataFrame:
    """Fit a two-component mixture of low-CTR and high-CTR users to each arm.

    A treatment that helps some users and hurts others can shift the ranks without changing the
    mean, so rank-based and mean-based tests may disagree.
    """
    return fit_two_populations(
        _build_trials(read_arms(spark, data_dir, start, end, arms))
    )


def _build_trials(feed: DataFrame) -> DataFrame:
    return materialize(to_trials(to_weighted_cells(experiment_units(feed))))
