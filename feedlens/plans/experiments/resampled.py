"""Resampling jobs for A/A validation of user assignment and for power analysis.

Only users with views are sampled, with equal probability regardless of activity level.
"""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.arguments import require_fraction
from feedlens.checkpoints import materialize, resolve_output_dir
from feedlens.functions.measures import ctr
from feedlens.functions.statistics import SIGNIFICANCE_LEVEL, is_significant
from feedlens.operators.comparisons import arm_unit_counts
from feedlens.operators.descriptive import histogram, to_samples
from feedlens.operators.frames import complete, literal_rows
from feedlens.operators.resampling import (
    sample_with_replacement,
    p_value_histogram,
    run_resampled_tests,
)
from feedlens.operators.significance import SAMPLE_SIZE_COLUMNS, side_moments
from feedlens.operators.units import (
    PAIR_KEYS,
    ArmPair,
    experiment_units,
    linearized_likes,
    with_control_totals,
    filter_has_views,
)
from feedlens.plans.defaults import (
    AA_END,
    AA_PAIR,
    AA_SAMPLE_SIZE,
    AA_START,
    AA_TESTS,
    AB_END,
    AB_PAIRS,
    AB_START,
    SEED,
    TEST_ARMS,
)
from feedlens.plans.experiments.inputs import read_arms, read_pair_cells
from feedlens.session import run_concurrently
from feedlens.sinks.datasets import replace_dataset, overwrite_datasets


def arm_resample(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AA_START,
    end: date = AA_END,
    sample_size: int = AA_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``sample_size`` users with replacement from every arm."""
    units = filter_has_views(
        experiment_units(read_arms(spark, data_dir, start, end))
    ).drop("posts")
    sampled_units = sample_with_replacement(
        materialize(units).withColumn("weight", F.lit(1)),
        ["exp_group"],
        ["user_id"],
        sizes=[sample_size],
        replicates=1,
        seed=seed,
    )
    return sampled_units.select("exp_group", "draw", "user_id", "likes", "views", "ctr")


def aa_pvalues(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AA_START,
    end: date = AA_END,
    pair: ArmPair = AA_PAIR,
    tests: int = AA_TESTS,
    sample_size: int = AA_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return the resampled A/A Welch test results. Per-arm columns are suffixed with the arm number."""
    samples = _to_ctr_samples(read_pair_cells(spark, data_dir, start, end, [pair]))
    control_arm, treatment_arm = pair
    return _compute_p_values(samples, tests, sample_size, seed).selectExpr(
        "replicate",
        f"mean_control AS `mean_{control_arm}`",
        f"mean_treatment AS `mean_{treatment_arm}`",
        f"var_control AS `var_{control_arm}`",
        f"var_treatment AS `var_{treatment_arm}`",
        "t",
        "p_value",
    )


def aa_split_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = AA_START,
    end: date = AA_END,
    pair: ArmPair = AA_PAIR,
    tests: int = AA_TESTS,
    sample_size: int = AA_SAMPLE_SIZE,
    alpha: float = SIGNIFICANCE_LEVEL,
    seed: int = SEED,
) -> DataFrame:
    """Measure the false positive rate of resampled CTR tests between two untreated arms.

    An unbiased split gives a rejection rate near ``alpha``, provided that the arms are much larger
    than the samples. Writes the CTR histogram, the p-values, their histogram and the result
    under ``aa_check``.
    """
    require_fraction(alpha=alpha)
    aa_check_dir = f"{resolve_output_dir(spark, output_dir)}/aa_check"
    samples = _to_ctr_samples(read_pair_cells(spark, data_dir, start, end, [pair]))

    def write_ctr_histogram() -> None:
        replace_dataset(
            histogram(samples, PAIR_KEYS, ["exp_group"]),
            f"{aa_check_dir}/ctr_histogram",
        )

    def write_test_results() -> DataFrame:
        p_values = replace_dataset(
            _compute_p_values(samples, tests, sample_size, seed).select(
                *PAIR_KEYS, "replicate", "t", "p_value"
            ),
            f"{aa_check_dir}/p_values",
        )
        outputs = {
            "p_value_histogram": p_value_histogram(p_values, PAIR_KEYS),
            "result": _compute_rejection_rate(samples, p_values, pair, alpha),
        }
        return overwrite_datasets(outputs, aa_check_dir)["result"]

    result, _ = run_concurrently(spark, write_test_results, write_ctr_histogram)
    return result


def _compute_rejection_rate(
    samples: DataFrame, p_values: DataFrame, pair: ArmPair, alpha: float
) -> DataFrame:
    control_arm, treatment_arm = pair
    # Only sample sizes and means are reported, and neither depends on the centring value.
    arm_stats = (
        samples.withColumn("centre", F.lit(0))
        .groupBy(*PAIR_KEYS)
        .agg(*side_moments("weight"))
    )
    rejection_counts = p_values.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("tests"),
        F.count_if(F.col("p_value") <= alpha).alias("rejected"),
    )
    return complete(
        arm_stats.join(rejection_counts, list(PAIR_KEYS), "left"),
        literal_rows(samples.sparkSession, PAIR_KEYS, [pair]),
        zeros=[*SAMPLE_SIZE_COLUMNS, "tests", "rejected"],
    ).selectExpr(
        f"n_control AS `users_{control_arm}`",
        f"n_treatment AS `users_{treatment_arm}`",
        f"mean_control AS `mean_ctr_{control_arm}`",
        f"mean_treatment AS `mean_ctr_{treatment_arm}`",
        "tests",
        "rejected",
        "try_divide(100 * rejected, tests) AS rejection_pct",
    )


def aa_pvalue_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AA_START,
    end: date = AA_END,
    arms: Sequence[int] = TEST_ARMS,
    tests: int = AA_TESTS,
    sample_size: int = AA_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Build an A/A p-value histogram for every pair of ``arms``; it is uniform for an unbiased split."""
    pairs = list(combinations(sorted(arms), 2))
    samples = _to_ctr_samples(read_pair_cells(spark, data_dir, start, end, pairs))
    pair_unit_counts = samples.groupBy(*PAIR_KEYS).agg(*arm_unit_counts())
    return (
        p_value_histogram(
            _compute_p_values(samples, tests, sample_size, seed), PAIR_KEYS
        )
        .join(F.broadcast(pair_unit_counts), list(PAIR_KEYS))
        .selectExpr(
            "control_group AS group_a",
            "treatment_group AS group_b",
            "bin",
            "control_units AS users_a",
            "treatment_units AS users_b",
            "tests",
        )
    )


def _to_ctr_samples(cells: DataFrame) -> DataFrame:
    return filter_has_views(cells).withColumn("value", ctr())


def _compute_p_values(
    samples: DataFrame, tests: int, sample_size: int, seed: int
) -> DataFrame:
    results = run_resampled_tests(
        samples, PAIR_KEYS, sizes=[sample_size], replicates=tests, seed=seed
    )
    return results.withColumnRenamed("p_two_sided", "p_value")


def resampled_test_power(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AB_START,
    end: date = AB_END,
    pairs: Sequence[ArmPair] = AB_PAIRS,
    sample_sizes: Sequence[int] = (125, 500, 2000),
    tests: int = 2000,
    alpha: float = SIGNIFICANCE_LEVEL,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the statistical power of tests on raw CTR and linearized likes at each sample size."""
    cells = filter_has_views(read_pair_cells(spark, data_dir, start, end, pairs))
    cell_metrics = with_control_totals(cells, PAIR_KEYS, len(pairs)).select(
        "*", ctr(), linearized_likes()
    )
    samples = materialize(
        to_samples(cell_metrics, [*PAIR_KEYS, "treated"], ["ctr", "linearized_likes"])
    )
    return (
        run_resampled_tests(
            samples,
            [*PAIR_KEYS, "metric"],
            sizes=sample_sizes,
            replicates=tests,
            seed=seed,
        )
        .groupBy(*PAIR_KEYS, "sample_size", "metric")
        .agg(F.avg(is_significant("p_two_sided", alpha).cast("int")).alias("power"))
    )
