"""A/B test jobs that compare CTR between arms over a date range."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize, resolve_output_dir
from feedlens.functions.measures import ctr
from feedlens.functions.statistics import SIGNIFICANCE_LEVEL, is_significant, verdict
from feedlens.operators.comparisons import raw_and_linearized_tests, segment_tests
from feedlens.operators.descriptive import histogram, to_samples
from feedlens.operators.frames import complete, cross_join_values, literal_rows
from feedlens.operators.readout import Readout, is_diagnostic
from feedlens.operators.significance import SAMPLE_SIZE_COLUMNS, welch_test
from feedlens.operators.units import (
    PAIR_KEYS,
    ArmPair,
    linearized_likes,
    expand_to_pairs,
    smoothed_ctr,
    with_arm_totals,
    with_control_totals,
)
from feedlens.plans.defaults import (
    AB_END,
    AB_PAIR,
    AB_PAIRS,
    AB_START,
    REPLICATES,
    SEED,
)
from feedlens.plans.experiments.inputs import (
    read_arms,
    read_pair_cells,
    read_pair_units,
)
from feedlens.session import run_concurrently
from feedlens.sinks.datasets import replace_dataset, overwrite_datasets

SCORECARD_ROWS = (
    ("ctr", "welch"),
    ("ctr", "mann_whitney"),
    ("smoothed_ctr", "welch"),
    ("bucket_ctr", "welch"),
    ("bucket_ctr", "mann_whitney"),
)

_PREVIEW_ROWS = 5


def ab_test_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = AB_START,
    end: date = AB_END,
    pair: ArmPair = AB_PAIR,
    alpha: float = SIGNIFICANCE_LEVEL,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Analyse one A/B test and return a scorecard for raw, smoothed and bucketed CTR.

    Writes the scorecard and supporting datasets under ``ab_test``: a count and preview of the
    units, summaries and histograms of every metric, and the Poisson bootstrap results.
    """
    output_path = f"{resolve_output_dir(spark, output_dir)}/ab_test"
    units = materialize(
        expand_to_pairs(read_pair_units(spark, data_dir, start, end, [pair]), [pair])
    )
    readout = Readout.of(
        units, PAIR_KEYS, max_comparisons=1, replicates=replicates, seed=seed
    )

    def write_test_results() -> DataFrame:
        test_results = materialize(readout.tests().drop(*PAIR_KEYS))
        expected_keys = literal_rows(spark, ["metric", "test"], SCORECARD_ROWS)
        outputs = {
            "scorecard": complete(
                test_results, expected_keys, SAMPLE_SIZE_COLUMNS
            ).select("*", verdict(alpha)),
            "bootstrap_tests": test_results.select("*", is_diagnostic()).where(
                "is_diagnostic"
            ),
        }
        return overwrite_datasets(outputs, output_path)["scorecard"]

    def write_supporting_tables() -> None:
        preview = units.orderBy("exp_group", "user_id").limit(_PREVIEW_ROWS)
        overwrite_datasets(
            {"unit_preview": preview, **readout.supporting_tables()}, output_path
        )

    scorecard, _ = run_concurrently(spark, write_test_results, write_supporting_tables)
    return scorecard


def linearized_likes_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: date = AB_START,
    end: date = AB_END,
    pairs: Sequence[ArmPair] = AB_PAIRS,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Compare the sensitivity of linearized likes and raw CTR for each pair of arms.

    Writes the comparison and histograms of both metrics under ``linearized_likes``.
    """
    cells = read_pair_cells(spark, data_dir, start, end, pairs)
    test_results = raw_and_linearized_tests(cells, PAIR_KEYS, len(pairs))
    comparison = complete(
        test_results, literal_rows(spark, PAIR_KEYS, pairs), SAMPLE_SIZE_COLUMNS
    ).select(
        *PAIR_KEYS,
        *SAMPLE_SIZE_COLUMNS,
        "control_ctr",
        "t_linearized",
        "p_linearized",
        "t_ctr",
        "p_ctr",
        is_significant("p_linearized", alpha).alias("reject_linearized"),
        is_significant("p_ctr", alpha).alias("reject_ctr"),
        (F.abs("t_linearized") > F.abs("t_ctr")).alias("linearized_stronger"),
    )
    output_path = f"{resolve_output_dir(spark, output_dir)}/linearized_likes"

    def write_histograms() -> None:
        cell_metrics = with_control_totals(cells, PAIR_KEYS, len(pairs)).select(
            "*", ctr(), linearized_likes()
        )
        samples = materialize(
            to_samples(
                cell_metrics, [*PAIR_KEYS, "exp_group"], ["ctr", "linearized_likes"]
            )
        )
        histograms = histogram(samples, [*PAIR_KEYS, "metric"], ["exp_group"])
        replace_dataset(histograms, f"{output_path}/histograms")

    saved_comparison, _ = run_concurrently(
        spark,
        lambda: replace_dataset(comparison, f"{output_path}/comparison"),
        write_histograms,
    )
    return saved_comparison


def smoothing_strength_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AB_START,
    end: date = AB_END,
    pair: ArmPair = AB_PAIR,
    strengths: Sequence[int] = (1, 5, 25, 100),
    significance: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run Welch's t-test on smoothed CTR for each smoothing strength ``alpha``."""
    cells = read_pair_cells(spark, data_dir, start, end, [pair])
    cells = with_arm_totals(cells, ["treated"], max_arms=2)
    samples = cross_join_values(cells, "alpha", strengths).withColumn(
        "value", smoothed_ctr("alpha")
    )
    test_results = complete(
        welch_test(samples, ["alpha"]), literal_rows(spark, "alpha", strengths)
    )
    return test_results.select(
        "alpha",
        "mean_control",
        "mean_treatment",
        "t",
        "p_greater",
        "p_less",
        verdict(significance),
    )


def segment_effect_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = AB_START,
    end: date = AB_END,
    pair: ArmPair = AB_PAIR,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Test the CTR effect per gender, age and OS segment, without multiple-testing correction."""
    _, treatment = pair
    events = read_arms(spark, data_dir, start, end, pair)
    test_results = segment_tests(
        events.withColumn("treated", F.col("exp_group") == treatment)
    )
    return test_results.select(
        "dimension",
        "segment",
        *SAMPLE_SIZE_COLUMNS,
        "mean_control",
        "mean_treatment",
        "t",
        F.col("p_two_sided").alias("p_value"),
        is_significant("p_two_sided", alpha).alias("reject"),
    )
