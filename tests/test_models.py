"""Test fitted models against a grid search of the exact likelihood and known true parameters."""

import math

import numpy as np
import pytest

from feedlens.operators.beta_binomial import fit_beta_binomial
from feedlens.operators.mixture import fit_two_populations
from feedlens.plans.experiments import models
from tests.brute_force import read_ab_units, filter_has_views

log_gamma = np.vectorize(math.lgamma)


def beta_binomial_log_likelihood(hits, views, rate, strength) -> float:
    a, b = rate * strength, (1 - rate) * strength
    posterior_log_beta = (
        log_gamma(hits + a) + log_gamma(views - hits + b) - log_gamma(views + strength)
    )
    return (
        posterior_log_beta - math.lgamma(a) - math.lgamma(b) + math.lgamma(strength)
    ).sum()


def mixture_log_likelihood(hits, views, low_share, low_ctr, high_ctr) -> np.ndarray:
    low_share, low_ctr, high_ctr = (
        np.asarray(value)[..., None] for value in (low_share, low_ctr, high_ctr)
    )
    with np.errstate(divide="ignore"):
        component_log_probs = [
            np.log(weight) + hits * np.log(rate) + (views - hits) * np.log1p(-rate)
            for weight, rate in [(low_share, low_ctr), (1 - low_share, high_ctr)]
        ]
    return np.logaddexp(*component_log_probs).sum(axis=-1)


def assert_best_prior(fit, hits, views) -> None:
    assert fit.users == len(views)
    assert 0.001 <= fit.prior_ctr <= 0.999 and 0.1 <= fit.alpha <= 10_000
    log_likelihood = beta_binomial_log_likelihood(hits, views, fit.prior_ctr, fit.alpha)
    assert fit.log_likelihood == pytest.approx(log_likelihood, rel=1e-8)
    rates = [
        0.001,
        0.1,
        0.3,
        0.6,
        0.999,
        *(fit.prior_ctr * np.array([0.995, 1, 1.005])),
    ]
    strengths = [
        *np.geomspace(0.1, 10_000, 11),
        *(fit.alpha * np.array([0.97, 1, 1.03])),
    ]
    grid_max = max(
        beta_binomial_log_likelihood(hits, views, rate, strength)
        for rate in np.clip(rates, 0.001, 0.999)
        for strength in np.clip(strengths, 0.1, 10_000)
    )
    assert log_likelihood >= grid_max - 1e-6 * abs(grid_max)


def assert_best_mixture(fit, hits, views) -> None:
    assert fit.users == len(views)
    assert 0 <= fit.low_share <= 1 and 0.001 <= fit.low_ctr <= fit.high_ctr <= 0.999
    log_likelihood = mixture_log_likelihood(
        hits, views, fit.low_share, fit.low_ctr, fit.high_ctr
    )
    assert fit.log_likelihood == pytest.approx(log_likelihood, rel=1e-9)
    nearby_rates = np.outer([fit.low_ctr, fit.high_ctr], [0.98, 1, 1.02]).ravel()
    rates = np.clip([*np.linspace(0, 1, 41), *nearby_rates], 0.001, 0.999)
    grid_max = max(
        mixture_log_likelihood(hits, views, low_share, rates[:, None], rates).max()
        for low_share in [0.003, 0.02, 0.1, 0.2, 0.35, 0.5, fit.low_share]
    )
    assert log_likelihood >= grid_max - 1e-4 * abs(grid_max)


@pytest.mark.parametrize(
    ("job", "check"),
    [
        (models.smoothing_prior_fit, assert_best_prior),
        (models.ctr_mixture_fit, assert_best_mixture),
    ],
)
def test_fit_maximizes_likelihood_for_each_arm(spark, data_dir, job, check):
    fits = job(spark, data_dir).collect()
    assert {fit.exp_group for fit in fits} >= {0, 1, 2, 3}
    for fit in fits:
        units = filter_has_views(read_ab_units(data_dir, fit.exp_group))
        check(fit, np.minimum(units["likes"], units["views"]), units["views"])


def fit_arms(spark, fit, arms) -> list:
    rows = [
        (exp_group, int(k), int(n - k), 1)
        for exp_group, (hits, views) in enumerate(arms)
        for k, n in zip(hits, views)
    ]
    trials_df = spark.createDataFrame(
        rows, "exp_group int, hits long, misses long, weight long"
    )
    return sorted(fit(trials_df).collect())


@pytest.mark.parametrize(
    ("fit", "check"),
    [
        (fit_beta_binomial, assert_best_prior),
        (fit_two_populations, assert_best_mixture),
    ],
)
def test_fit_handles_edge_case_arms(spark, fit, check):
    rng = np.random.default_rng(2)
    views = rng.integers(1, 60, 200)
    hits = rng.binomial(views, rng.beta(3, 12, 200))
    arms = [
        (np.array([1]), np.array([3])),
        (0 * views, views),
        (views, views),
        (views * (views % 2), views),
        (views * 100, views * 500),
        (np.append(hits, 90_000_000), np.append(views, 100_000_000)),
        (np.append(hits, 0), np.append(views, 900)),
        (np.repeat([14_523, 15_135], 100), np.full(200, 29_658)),
        (rng.binomial(40_000, rng.beta(4000, 4000, 200)), np.full(200, 40_000)),
    ]
    for fit_result, arm in zip(fit_arms(spark, fit, arms), arms, strict=True):
        check(fit_result, *arm)


def test_fit_recovers_true_parameters_from_highly_active_users(spark):
    rng = np.random.default_rng(4)
    views = rng.lognormal(5, 1.5, 5000).astype(int) + 1

    rates = rng.beta(4, 16, 5000)
    [prior] = fit_arms(spark, fit_beta_binomial, [(rng.binomial(views, rates), views)])
    assert (prior.prior_ctr, prior.alpha) == pytest.approx((0.2, 20), rel=0.06)

    rates = np.where(rng.random(5000) < 0.3, 0.1, 0.3)
    [mixture] = fit_arms(
        spark, fit_two_populations, [(rng.binomial(views, rates), views)]
    )
    assert mixture[2:5] == pytest.approx((0.3, 0.1, 0.3), rel=0.06)
