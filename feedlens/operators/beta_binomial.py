"""Maximum-likelihood estimation of a beta-binomial model of likes given views."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.distributions import log_beta
from feedlens.functions.measures import sum_or_zero, sum_columns
from feedlens.operators.fitting import clamp, hill_climb
from feedlens.operators.frames import cross_join_values, to_long
from feedlens.operators.ranking import log_scale_bucket
from feedlens.session import register_module_by_value

register_module_by_value(__name__)

PRIOR_CTR_RANGE = (0.001, 0.999)
STRENGTH_RANGE = (0.1, 10_000.0)

# For the initial estimate, counts above this are bucketed with a relative width of about 1 / 64.
_START_RESOLUTION = 64
_STEP_SIZES = (0.001, 0.004, 0.016, 0.064, 0.25, 1.0)
_CONVERGENCE_TOLERANCE = 1e-8


def fit_beta_binomial(trials: DataFrame) -> DataFrame:
    """Fit ``prior_ctr`` and prior strength ``alpha`` per ``exp_group`` to `to_trials` output.

    The log-likelihood is a sum of three terms that depend only on the frequencies of the hit, miss
    and view counts. A global grid search over log-scale histograms of these counts, which have a
    few thousand rows per arm regardless of input size, gives an initial estimate. Hill climbing in
    Spark then refines it on the exact trials until no neighbour improves the likelihood.
    """
    counts = trials.selectExpr("*", "hits + misses AS views")
    initial_priors = (
        to_long(counts, ["exp_group", "weight"], ["hits", "misses", "views"])
        .groupBy(
            "exp_group",
            "metric",
            log_scale_bucket("value", _START_RESOLUTION).alias("block"),
        )
        .agg(
            F.expr("sum(weight * value) / sum(weight) AS value"), *sum_columns("weight")
        )
        .groupBy("exp_group")
        .applyInPandas(
            _grid_search_prior, "exp_group int, prior_ctr double, alpha double"
        )
    )
    initial_candidates = _generate_neighbours(
        initial_priors.withColumn("to_beat", F.lit(-math.inf))
    )
    best = hill_climb(
        trials,
        initial_candidates,
        _compute_log_likelihoods,
        _generate_neighbours,
        _CONVERGENCE_TOLERANCE,
    )
    return best.select("exp_group", "users", "prior_ctr", "alpha", "log_likelihood")


def _compute_log_likelihoods(tried: DataFrame) -> DataFrame:
    return (
        tried.selectExpr("*", "prior_ctr * alpha AS a", "(1 - prior_ctr) * alpha AS b")
        .withColumn("posterior", log_beta("hits + a", "misses + b"))
        .groupBy("exp_group", "prior_ctr", "alpha", "a", "b", "to_beat")
        .agg(
            sum_or_zero("weight").alias("users"),
            sum_or_zero("weight * posterior").alias("posterior"),
        )
        .withColumn(
            "log_likelihood", F.col("posterior") - F.col("users") * log_beta("a", "b")
        )
    )


def _generate_neighbours(priors: DataFrame) -> DataFrame:
    """Return each prior and its neighbours in eight directions at every step size."""
    steps = {
        (x * size, y * size)
        for size in _STEP_SIZES
        for x in (-1, 0, 1)
        for y in (-1, 0, 1)
    }
    rate = clamp("prior_ctr * (1 + (1 - prior_ctr) * across / 5)", *PRIOR_CTR_RANGE)
    strength = clamp("alpha * exp(along)", *STRENGTH_RANGE)
    return (
        cross_join_values(priors, ["across", "along"], sorted(steps))
        .select(
            "exp_group", rate.alias("prior_ctr"), strength.alias("alpha"), "to_beat"
        )
        .distinct()
    )


def _grid_search_prior(histograms: pd.DataFrame) -> pd.DataFrame:
    bins_by_metric = {
        metric: (rows["value"].to_numpy(), rows["weight"].to_numpy(float))
        for metric, rows in histograms.sort_values("block").groupby("metric")
    }

    def compute_term(metric: str, base: np.ndarray) -> np.ndarray:
        counts, weights = bins_by_metric[metric]
        return (
            _log_gamma(base[..., None] + counts) @ weights
            - _log_gamma(base) * weights.sum()
        )

    def optimize_rates(strengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def log_likelihood(rates: np.ndarray) -> np.ndarray:
            return compute_term("hits", rates * strengths) + compute_term(
                "misses", (1 - rates) * strengths
            )

        # For a fixed strength the log-likelihood is concave in the rate, so a coarse grid is safe.
        low, high = (np.full_like(strengths, bound) for bound in PRIOR_CTR_RANGE)
        rates = _argmax(log_likelihood, low, high, points=7, zooms=14)
        return rates, log_likelihood(rates) - compute_term("views", strengths)

    low, high = np.log(STRENGTH_RANGE)
    log_strength = _argmax(
        lambda x: optimize_rates(np.exp(x))[1], low, high, points=21, zooms=5
    )
    strength = np.clip(np.exp([log_strength]), *STRENGTH_RANGE)
    return pd.DataFrame(
        {
            "exp_group": histograms["exp_group"].iloc[0],
            "prior_ctr": optimize_rates(strength)[0],
            "alpha": strength,
        }
    )


def _argmax(
    objective: Callable[[np.ndarray], np.ndarray],
    low: np.ndarray,
    high: np.ndarray,
    points: int,
    zooms: int,
) -> np.ndarray:
    """Find the argmax of ``objective`` in each range using a coarse-to-fine grid search."""
    for _ in range(zooms):
        step = (high - low) / (points - 1)
        best_index = objective(np.linspace(low, high, points)).argmax(axis=0)
        best = np.minimum(low + step * best_index, high)
        low = np.maximum(low, best - step)
        high = np.minimum(high, best + step)
    return best


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma with Stirling's series, shifted by 6 for accuracy at small ``x``."""
    y = x + 6
    series = (1 / 12 - (1 / 360 - 1 / (1260 * y * y)) / (y * y)) / y
    rising_factorial = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (
        (y - 0.5) * np.log(y)
        - y
        + math.log(2 * math.pi) / 2
        + series
        - np.log(rising_factorial)
    )
