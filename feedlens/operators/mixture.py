"""A two-component binomial mixture model, fitted by expectation-maximisation (EM)."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize
from feedlens.functions.measures import sum_or_zero, sum_columns
from feedlens.operators.fitting import clamp, hill_climb
from feedlens.operators.frames import cross_join_values, broadcast_or_salted_join
from feedlens.operators.ranking import log_scale_bucket
from feedlens.session import register_module_by_value

register_module_by_value(__name__)

CTR_RANGE = (0.001, 0.999)

_MODEL = "exp_group int, low_share double, low_ctr double, high_ctr double"
_RANGES = {"low_share": (0, 1), "low_ctr": CTR_RANGE, "high_ctr": CTR_RANGE}
_START_RELATIVE_TOLERANCE = 1e-8

# During initialization, counts above this are bucketed with those within about 1 / 24 of them.
_START_RESOLUTION = 24
_START_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
_MAX_STEPS = 500
_EM_RELATIVE_TOLERANCE = 1e-9


def fit_two_populations(trials: DataFrame) -> DataFrame:
    """Fit ``low_share``, ``low_ctr`` and ``high_ctr`` per ``exp_group`` to `to_trials` output.

    EM finds only a local maximum and may take hundreds of steps, each of which would be a Spark
    job. It is therefore warm-started from the best of many fits to a log-scale grid of the trials,
    whose size is bounded for any input, and from threshold splits of the exact trials, which
    capture detail lost in bucketing. It then runs on the exact trials until convergence.
    """
    count_columns = ("hits", "misses")
    buckets = [
        log_scale_bucket(name, _START_RESOLUTION).alias(f"{name}_block")
        for name in count_columns
    ]
    means = [
        F.expr(f"sum(weight * {name}) / sum(weight) AS {name}")
        for name in count_columns
    ]
    coarse_models = materialize(
        trials.groupBy("exp_group", *buckets)
        .agg(*means, *sum_columns("weight"))
        .groupBy("exp_group")
        .applyInPandas(_fit_multi_start, _MODEL)
    )
    initial_models = (
        coarse_models.union(_splits(trials, coarse_models))
        .distinct()
        .withColumn("to_beat", F.lit(-np.inf))
    )
    return hill_climb(
        trials,
        initial_models,
        _run_em_step,
        _extrapolate_em_step,
        _START_RELATIVE_TOLERANCE,
    ).selectExpr(
        "exp_group",
        "users",
        "IF(low_ctr <= high_ctr, low_share, 1 - low_share) AS low_share",
        "least(low_ctr, high_ctr) AS low_ctr",
        "greatest(low_ctr, high_ctr) AS high_ctr",
        "log_likelihood",
    )


def _splits(trials: DataFrame, models: DataFrame) -> DataFrame:
    """Build initial models by splitting an arm's users at each fitted CTR and their weighted mean."""
    rates = ["low_ctr", "high_ctr", "low_share * low_ctr + (1 - low_share) * high_ctr"]
    thresholds = cross_join_values(models, "cut", map(F.expr, rates))
    return (
        broadcast_or_salted_join(trials, thresholds, ["exp_group"], thresholds.count())
        .withColumn("in_low", F.expr("IF(hits <= cut * (hits + misses), weight, 0)"))
        .withColumn("in_high", F.expr("weight - in_low"))
        .groupBy("exp_group", "cut")
        .agg(*_m_step_aggregates(prefix=""))
        .drop("cut")
    )


def _with_log_likelihood(tried: DataFrame) -> DataFrame:
    """Add each trial's joint log-probability per component, and the marginal (``log_any``)."""

    def log_joint(share: str, rate: str) -> str:
        log_share = f"coalesce(ln({share}), double('-inf'))"
        return f"{log_share} + hits * ln({rate}) + misses * log1p(-{rate})"

    return tried.selectExpr(
        "*",
        f"{log_joint('low_share', 'low_ctr')} AS log_low",
        f"{log_joint('1 - low_share', 'high_ctr')} AS log_high",
    ).selectExpr(
        "*",
        "greatest(log_low, log_high) + log1p(exp(-abs(log_low - log_high))) AS log_any",
    )


def _run_em_step(tried: DataFrame) -> DataFrame:
    """Compute each candidate's log-likelihood and its updated parameters after one EM step."""
    return (
        _with_log_likelihood(tried)
        .selectExpr(
            "*",
            "weight * exp(log_low - log_any) AS in_low",
            "weight * exp(log_high - log_any) AS in_high",
        )
        .groupBy("exp_group", *_RANGES, "to_beat")
        .agg(
            sum_or_zero("weight").alias("users"),
            sum_or_zero("weight * log_any").alias("log_likelihood"),
            *_m_step_aggregates(prefix="next_"),
        )
    )


def _m_step_aggregates(prefix: str) -> list[Column]:
    """Build M-step parameter estimates from the membership weights ``in_low`` and ``in_high``."""
    estimates = {"low_share": "sum(in_low) / sum(weight)"}
    for component in ("low", "high"):
        pooled_rate = f"try_divide(sum(in_{component} * hits), sum(in_{component} * (hits + misses)))"
        estimates[f"{component}_ctr"] = f"coalesce({pooled_rate}, max({component}_ctr))"
    return [
        clamp(estimates[name], *_RANGES[name]).alias(prefix + name) for name in _RANGES
    ]


def _extrapolate_em_step(best: DataFrame) -> DataFrame:
    """Propose candidates at multiples of the EM step, to cross plateaus in far fewer Spark jobs."""
    updated_params = [
        clamp(f"{name} + stride * (next_{name} - {name})", *bounds).alias(name)
        for name, bounds in _RANGES.items()
    ]
    strides = cross_join_values(best, "stride", [1, 4, 16, 64])
    return strides.select("exp_group", *updated_params, "to_beat").distinct()


def _fit_multi_start(grid: pd.DataFrame) -> pd.DataFrame:
    columns = ["hits", "misses", "weight"]
    hits, misses, weight = grid.sort_values(columns)[columns].to_numpy(float).T
    views = hits + misses

    # Initialize from all pairs of user-weighted quantiles, view-weighted quantiles and CTR bounds.
    rate_quantiles = [
        np.quantile(
            hits / views, _START_QUANTILES, weights=sample_weight, method="inverted_cdf"
        )
        for sample_weight in (weight, weight * views)
    ]
    candidates = np.unique(
        np.clip(np.concatenate([*rate_quantiles, CTR_RANGE]), *CTR_RANGE)
    )
    rates = np.array(list(combinations_with_replacement(candidates, 2)))
    shares = np.full_like(rates, 0.5)
    log_likelihood = np.full(len(rates), -np.inf)

    active = np.arange(len(rates))
    for _ in range(_MAX_STEPS):
        share = shares[active, :, None]
        rate = rates[active, :, None]
        log_joint = np.log(share) + hits * np.log(rate) + misses * np.log1p(-rate)
        log_marginal = np.logaddexp(log_joint[:, 0], log_joint[:, 1])
        # The lower bound prevents division by zero for an empty component.
        memberships = weight * np.exp(
            np.maximum(log_joint - log_marginal[:, None], -300)
        )
        shares[active] = np.minimum(memberships.sum(axis=2) / weight.sum(), 1)
        rates[active] = np.clip(
            (memberships @ hits) / (memberships @ views), *CTR_RANGE
        )

        new_log_likelihood = log_marginal @ weight
        improved = new_log_likelihood - log_likelihood[
            active
        ] > _EM_RELATIVE_TOLERANCE * np.abs(new_log_likelihood)
        log_likelihood[active] = new_log_likelihood
        active = active[improved]
        if not active.size:
            break

    best = log_likelihood.argmax()
    low, high = rates[best].argsort()
    return pd.DataFrame(
        {
            "exp_group": grid["exp_group"].iloc[:1],
            "low_share": shares[best, low],
            "low_ctr": rates[best, low],
            "high_ctr": rates[best, high],
        }
    )
