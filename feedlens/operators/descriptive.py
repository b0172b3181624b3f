"""Exact summary statistics and histograms for samples with ``value`` and ``weight`` columns.

The samples are scanned more than once, so pass a materialized DataFrame. Null values are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.measures import sum_or_zero, sum_columns
from feedlens.functions.statistics import moments
from feedlens.operators.frames import join_null_safe, to_long
from feedlens.operators.ranking import log_scale_bucket, with_cumulative_offsets

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Guards floor and ceil against floating-point error when the exact result is an integer.
_TOLERANCE = 1e-9


def to_samples(df: DataFrame, by: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Compute the frequency of each ``value`` per ``metric`` from unit rows or weighted cells."""
    weighted_df = df if "weight" in df.columns else df.withColumn("weight", F.lit(1))
    long_df = to_long(weighted_df, [*by, "weight"], metrics)
    return long_df.groupBy(*by, "metric", "value").agg(*sum_columns("weight"))


def with_group_mean(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the group mean as ``centre``, used to avoid catastrophic cancellation in the variance."""
    mean = F.try_divide(
        sum_or_zero("weight * value"), sum_or_zero("weight", where="value IS NOT NULL")
    )
    return join_null_safe(samples, samples.groupBy(*by).agg(mean.alias("centre")), by)


def describe(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per group.

    Spark's exact ``percentile`` would hold all of a group's values in one task's memory. Instead,
    values are ranked using `with_cumulative_offsets`, and the quartiles are linearly interpolated
    during aggregation.
    """
    samples_with_mean = with_group_mean(samples, by)
    return _order_statistics(
        samples_with_mean, by, *moments("value", "weight", "value")
    ).selectExpr(
        *by,
        "n",
        "mean_value",
        "sqrt(var_value) AS std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def _order_statistics(
    samples: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    ranked = with_cumulative_offsets(
        samples.where("value IS NOT NULL"), by, log_scale_bucket("value"), ["value"]
    )
    return ranked.groupBy(*by).agg(
        sum_or_zero("weight").alias("n"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        *extra_aggs,
    )


def _quantile(probability: float) -> Column:
    position = f"double({probability}) * (total_weight - 1)"
    lower_value = f"max(IF(offset <= floor({position}), value, NULL))"
    upper_value = f"max(IF(offset <= ceil({position}), value, NULL))"
    return F.expr(
        f"{lower_value} + max({position} % 1) * ({upper_value} - {lower_value})"
    )


def histogram(
    samples: DataFrame,
    by: Sequence[str],
    split_by: Sequence[str] = (),
    bins: int | Column | None = None,
) -> DataFrame:
    """Return the ``count`` and edges of each non-empty ``bin``, and the total number of ``bins``.

    Each ``by`` group gets equal-width bins from its minimum to its maximum, shared by its
    ``split_by`` subgroups. The last bin includes its upper edge. ``bins`` sets the number of bins
    and may depend on the ``by`` columns. Where it is null, the larger of the Sturges and
    Freedman-Diaconis bin counts is used.
    """
    bin_width = "least(span / (log2(n) + 1), 2 * nullif(p75 - p25, 0) / cbrt(n))"
    raw_bins = f"span / {bin_width} - {_TOLERANCE}"
    auto_bins = f"IF({raw_bins} < pow(2, 63), ceil({raw_bins}), raise_error('Too many bins to number'))"
    bin_count = f"bigint(IF(span > 0, coalesce(chosen, {auto_bins}), 1)) AS bins"
    bin_specs = (
        _order_statistics(samples, by)
        .withColumns({"span": F.expr("max_value - min_value"), "chosen": F.lit(bins)})
        .selectExpr(*by, "min_value", "span", bin_count)
    )
    bin_index = (
        f"IF(span > 0, floor(bins * (value - min_value) / span + {_TOLERANCE}), 0)"
    )
    return (
        join_null_safe(samples.where("value IS NOT NULL"), bin_specs, by)
        .selectExpr("*", f"least({bin_index}, bins - 1) AS bin")
        .selectExpr("*", "min_value + bin * span / bins AS bin_low")
        .selectExpr("*", "bin_low + span / bins AS bin_high")
        .groupBy(*by, *split_by, "bin", "bins", "bin_low", "bin_high")
        .agg(sum_or_zero("weight").alias("count"))
    )
