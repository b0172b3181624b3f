"""Check significance tests, summaries and histograms against hand-computed values and NumPy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.operators.descriptive import describe, histogram
from feedlens.operators.significance import (
    run_significance_tests,
    mann_whitney_test,
    welch_test,
)
from feedlens.plans.experiments import ab_tests, arms
from tests.builders import unit_events

# Cover ties, both signs, and values close enough to fall in the same log-scale bucket.
VALUES = st.sampled_from(
    [-1e6, -2.5, -0.0001, 0.0, 0.1, 0.1001, 0.1002, 3.0, 1e9, 1e9 + 1]
)
WEIGHTED_SAMPLES = st.lists(
    st.tuples(VALUES, st.integers(1, 4)), min_size=1, max_size=12
)
COMPARISONS = st.lists(
    st.tuples(WEIGHTED_SAMPLES, WEIGHTED_SAMPLES), min_size=20, max_size=20
)

few_examples = settings(max_examples=3, deadline=None, derandomize=True, database=None)


def make_samples_df(spark, *comparisons):
    """Build a DataFrame from ``(control, treatment)`` lists of values or (value, weight) pairs."""
    rows = [
        (comparison_id, treated, *(item if isinstance(item, tuple) else (item, 1)))
        for comparison_id, sides in enumerate(comparisons)
        for treated, side in zip((False, True), sides)
        for item in side
    ]
    return spark.createDataFrame(
        rows, "id int, treated boolean, value double, weight long"
    )


def repeated(side) -> np.ndarray:
    return np.repeat(*zip(*side))


TEXTBOOK_SAMPLES = ([1.0, 2.0, 3.0, 4.0, 5.0, None], [2.0, 4.0, 6.0, 8.0, 10.0])


def test_welch_matches_known_values(spark):
    [result] = welch_test(
        make_samples_df(spark, TEXTBOOK_SAMPLES).drop("weight"), ["id"]
    ).collect()
    assert (result.n_control, result.var_control, result.mean_treatment) == (5, 2.5, 6)
    expected = (1.897367, 5.882353, 0.107531, 0.053766)
    assert (result.t, result.df, result.p_two_sided, result.p_greater) == pytest.approx(
        expected, abs=1e-6
    )


def test_mann_whitney_matches_known_values(spark):
    [result] = mann_whitney_test(
        make_samples_df(spark, TEXTBOOK_SAMPLES), ["id"]
    ).collect()
    assert (result.n_control, result.u) == (5, 20)
    assert (result.p_greater, result.p_two_sided) == pytest.approx(
        (0.070619, 0.141238), abs=1e-6
    )


def test_significance_is_null_for_insufficient_data_or_zero_variance(spark):
    one_value = ([1.0], [1.0, 2.0])
    no_values = ([None], [1.0, 2.0])
    all_equal = [0.1] * 7, [(0.1, 3)]
    results = run_significance_tests(
        make_samples_df(spark, one_value, no_values, all_equal), ["id"]
    ).collect()
    assert [row[-3:] for row in results] == [(None, None, None)] * 6


@pytest.mark.parametrize("weight", [1, 2])
def test_variance_is_numerically_stable_for_near_constant_values(spark, weight):
    control, treatment = (
        [(0.2 + n * step, weight) for n in range(50)] for step in (1e-9, 2e-9)
    )
    samples = make_samples_df(spark, (control, treatment))
    variance = repeated(control).var(ddof=1)
    [result] = welch_test(samples, ["id"]).collect()
    [summary] = describe(samples.where("NOT treated"), ["id"]).collect()
    assert [result.var_control, summary.std_dev**2] == pytest.approx(
        [variance] * 2, rel=1e-6, abs=0
    )


def test_rank_sums_of_billions_of_users_do_not_overflow(spark):
    weight = 4_000_000_000
    samples = make_samples_df(
        spark, ([(1.0, weight), (2.0, weight)], [(1.0, weight), (3.0, weight)])
    )
    [result] = mann_whitney_test(samples, ["id"]).collect()
    assert (result.u, result.p_greater) == (2.5 * weight**2, 0)


@few_examples
@given(COMPARISONS)
def test_u_statistic_matches_pairwise_count_and_swapping_arms_swaps_tails(
    spark, comparisons
):
    swapped = [sides[::-1] for sides in comparisons]
    results = sorted(
        mann_whitney_test(
            make_samples_df(spark, *comparisons, *swapped), ["id"]
        ).collect()
    )
    for sides, result, swapped_result in zip(
        comparisons, results, results[len(comparisons) :]
    ):
        control, treatment = map(repeated, sides)
        assert result.u == (np.sign(treatment[:, None] - control) + 1).sum() / 2
        assert result.u + swapped_result.u == len(control) * len(treatment)
        assert (result.p_greater, result.p_less) == (
            swapped_result.p_less,
            swapped_result.p_greater,
        )


@few_examples
@given(COMPARISONS)
def test_quartiles_match_numpy(spark, comparisons):
    summaries = sorted(describe(make_samples_df(spark, *comparisons), ["id"]).collect())
    for (control, treatment), row in zip(comparisons, summaries, strict=True):
        values = repeated(control + treatment)
        assert row.n == len(values)
        actual = row.min_value, row.p25, row.p50, row.p75, row.max_value
        assert actual == pytest.approx(
            np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), rel=1e-12
        )


@pytest.mark.parametrize("bins", [None, 30])
def test_histogram_matches_numpy_with_pooled_bin_edges(spark, bins):
    rng = np.random.default_rng(3)
    sides = rng.normal(0, 1, 300), rng.normal(1, 2, 200)
    edges = np.histogram_bin_edges(np.concatenate(sides), bins or "fd")
    samples = make_samples_df(spark, [side.tolist() for side in sides])
    rows = histogram(samples, ["id"], ["treated"], bins).collect()

    assert sum(row["count"] for row in rows) == 500
    for row in rows:
        assert (row.bin_low, row.bin_high) == pytest.approx(
            edges[row.bin : row.bin + 2]
        )
        assert row["count"] == np.histogram(sides[row.treated], edges)[0][row.bin]


def test_number_of_bins_can_exceed_32_bits(spark):
    samples_with_outlier = [(0.0, 500_000_000), (1.0, 499_999_999)], [1e7]
    rows = (
        histogram(make_samples_df(spark, samples_with_outlier), ["id"])
        .orderBy("bin")
        .collect()
    )
    assert {row.bins for row in rows} == {5_000_000_000}
    assert [row.bin for row in rows] == [0, 500, 4_999_999_999]


def test_equal_values_share_one_bin(spark):
    assert histogram(make_samples_df(spark, ([2.0], [2.0])), ["id"]).collect() == [
        (0, 0, 1, 2, 2, 2)
    ]


def test_null_key_forms_a_group_and_null_treated_is_excluded_from_both_arms(spark):
    samples = make_samples_df(spark, TEXTBOOK_SAMPLES).selectExpr(
        "int(NULL) AS id", "IF(value = 10, NULL, treated) AS treated", "value", "weight"
    )
    assert describe(samples, ["id"]).first()[:2] == (None, 10)
    assert sum(row["count"] for row in histogram(samples, ["id"]).collect()) == 10
    assert [row[2:4] for row in run_significance_tests(samples, ["id"]).collect()] == [
        (5, 4)
    ] * 2


def make_experiment_events(*units) -> list[dict]:
    """Build events for ``(arm, likes, views)`` units, assigning user IDs from 0."""
    return [
        e for user, unit in enumerate(units) for e in unit_events("03-03", user, *unit)
    ]


def test_smoothed_ctr_and_linearized_likes_match_known_values(spark, deliver):
    data_dir = deliver(feed=make_experiment_events((1, 1, 2), (1, 3, 18), (2, 5, 10)))
    smoothed = arms.smoothed_user_ctr(spark, data_dir).orderBy("user_id").collect()
    assert [row.smoothed_ctr for row in smoothed] == [2 / 7, 4 / 23, 0.5]
    linearized = (
        arms.linearized_user_likes(spark, data_dir).orderBy("user_id").collect()
    )
    assert [row.linearized_likes for row in linearized] == [0.6, -0.6, 3]


def test_t_statistic_is_null_for_constant_arms_despite_rounding_error(spark, deliver):
    units = [(arm, likes, 49 * likes) for arm in (1, 2) for likes in (1, 2, 3, 7)]
    data_dir = deliver(feed=make_experiment_events(*units))
    assert {
        row.t for row in ab_tests.smoothing_strength_tests(spark, data_dir).collect()
    } == {None}
    comparison = ab_tests.linearized_likes_test(spark, data_dir, pairs=[(1, 2)]).first()
    assert (comparison.t_linearized, comparison.t_ctr, comparison.reject_ctr) == (
        None,
        None,
        False,
    )
