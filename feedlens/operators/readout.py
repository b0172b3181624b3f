"""The full analysis of any number of experiments, from one pass over their events."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize
from feedlens.functions.measures import ctr, sum_or_zero
from feedlens.operators.bootstrap import (
    bootstrap_ctr,
    difference_interval,
    replicate_differences,
)
from feedlens.operators.descriptive import describe, histogram, to_samples
from feedlens.operators.significance import run_significance_tests
from feedlens.operators.units import (
    UNIT_METRICS,
    aggregate_hash_buckets,
    linearized_likes,
    smoothed_ctr,
    to_weighted_cells,
    with_arm_totals,
    with_control_totals,
)
from feedlens.session import run_concurrently

USER_METRICS = (*UNIT_METRICS, "smoothed_ctr", "linearized_likes")

# Tests of `bootstrap_ctr` treat bootstrap replicates as observations. They are diagnostic only,
# since their p-values shrink without limit as replicates are added.
METRICS = (*USER_METRICS, "bucket_ctr", "bootstrap_ctr")

_ARM_KEYS = ("exp_group", "treated")

# There are so few hash buckets that automatic binning would make their histogram too coarse.
_BUCKET_CTR_BINS = 30


def build_user_samples(
    cells: DataFrame, by: Sequence[str], max_comparisons: int
) -> DataFrame:
    """Build samples of the `USER_METRICS` per arm and side, from cells also keyed by ``posts``."""
    with_totals = with_control_totals(
        with_arm_totals(cells, [*by, "treated"], 2 * max_comparisons),
        by,
        max_comparisons,
    )
    with_metrics = with_totals.select("*", ctr(), smoothed_ctr(), linearized_likes())
    return to_samples(with_metrics, [*by, *_ARM_KEYS], USER_METRICS)


def is_diagnostic() -> Column:
    """Flag tests of the diagnostic ``metric``, whose p-values must not be used for decisions."""
    return F.expr("metric = 'bootstrap_ctr' AS is_diagnostic")


@dataclass(frozen=True)
class Readout:
    """Three tables pre-aggregated per comparison, so that each result needs only a small job."""

    by: Sequence[str]
    cells: DataFrame
    samples: DataFrame
    differences: DataFrame

    @classmethod
    def of(
        cls,
        units: DataFrame,
        by: Sequence[str],
        max_comparisons: int,
        replicates: int,
        seed: int,
    ) -> Self:
        """Build a readout from materialized units with ``by``, ``exp_group`` and ``treated``."""
        group_keys = [*by, *_ARM_KEYS]
        cells = materialize(to_weighted_cells(units, [*group_keys, "posts"]))

        def build_observed_samples() -> DataFrame:
            buckets = _to_unit_weight_samples(
                aggregate_hash_buckets(units, group_keys),
                group_keys,
                "bucket_ctr",
                "bucket_ctr",
            )
            return materialize(
                build_user_samples(cells, by, max_comparisons).unionByName(buckets)
            )

        def run_bootstrap() -> tuple[DataFrame, DataFrame]:
            replicate_ctrs = materialize(
                bootstrap_ctr(cells, group_keys, replicates, seed)
            )
            return replicate_ctrs, materialize(
                replicate_differences(replicate_ctrs, by)
            )

        samples, (resampled, differences) = run_concurrently(
            units.sparkSession, build_observed_samples, run_bootstrap
        )
        samples = samples.unionByName(
            _to_unit_weight_samples(resampled, group_keys, "bootstrap_ctr", "ctr")
        )
        return cls(by, cells, samples, differences)

    def tests(self) -> DataFrame:
        """Apply `run_significance_tests` to each of the `METRICS`."""
        return run_significance_tests(self.samples, [*self.by, "metric"])

    def supporting_tables(self) -> dict[str, DataFrame]:
        """Return the descriptive and bootstrap tables that accompany the tests, keyed by name."""
        by, differences = self.by, self.differences
        histogram_samples = self.samples.unionByName(
            _to_unit_weight_samples(
                differences, by, "bootstrap_difference", "difference"
            ),
            allowMissingColumns=True,
        )
        bins = F.when(F.col("metric") == "bucket_ctr", _BUCKET_CTR_BINS)
        return {
            "unit_counts": self.cells.groupBy(*by, *_ARM_KEYS).agg(
                sum_or_zero("weight").alias("units")
            ),
            "summaries": describe(self.samples, [*by, "metric", *_ARM_KEYS]),
            "histograms": histogram(
                histogram_samples, [*by, "metric"], _ARM_KEYS, bins
            ),
            "bootstrap_replicates": differences,
            "bootstrap_interval": difference_interval(self.cells, differences, by),
        }


def _to_unit_weight_samples(
    df: DataFrame, keys: Sequence[str], metric: str, value: str
) -> DataFrame:
    return df.selectExpr(
        *keys, f"'{metric}' AS metric", f"{value} AS value", "1L AS weight"
    )
