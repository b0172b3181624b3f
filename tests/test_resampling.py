"""Test resampling and the bootstrap against per-user reference simulations."""

from collections import Counter
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest

from feedlens.operators import frames
from feedlens.operators.resampling import sample_with_replacement
from feedlens.plans.experiments import bootstrapped, resampled
from tests import brute_force
from tests.brute_force import read_aa_units, read_ab_units, ks_statistic
from tests.builders import unit_events


def compute_ctr(units: np.ndarray) -> np.ndarray:
    return units["likes"] / units["views"]


def simulate_aa_tests(data_dir: str, arm_a: int, arm_b: int) -> dict:
    values = (compute_ctr(read_aa_units(data_dir, arm)) for arm in (arm_a, arm_b))
    return brute_force.resampled_welch(*values, size=500, tests=20_000)


@pytest.mark.parametrize("size", [3, 4000])
def test_sample_is_identical_for_broadcast_and_shuffle_joins(spark, monkeypatch, size):
    population = spark.range(300).selectExpr(
        "id % 2 AS arm", "id", "id % 7 + 1 AS weight"
    )

    def collect_sample() -> list:
        options = {"sizes": [size], "replicates": 2, "seed": 1}
        return sorted(
            sample_with_replacement(population, ["arm"], ["id"], **options).collect()
        )

    broadcast_rows = collect_sample()
    monkeypatch.setattr(frames, "BROADCAST_ROW_LIMIT", 0)
    assert collect_sample() == broadcast_rows
    assert len(broadcast_rows) == 2 * 2 * size
    assert all(row.id % 2 == row.arm for row in broadcast_rows)


def test_rows_are_sampled_in_proportion_to_weight(spark):
    weights = {0: 3_000_000_001, 1: 1_500_000_000, 2: 500_000_000, 3: 1}
    rows = [(0, *row) for row in weights.items()]
    population = spark.createDataFrame(rows, ["arm", "id", "weight"])
    sample = sample_with_replacement(
        population, ["arm"], ["id"], sizes=[20_000], replicates=1, seed=1
    )
    shares = {id_: n / 20_000 for id_, n in sample.groupBy("id").count().collect()}
    assert shares == pytest.approx({0: 0.6, 1: 0.3, 2: 0.1}, abs=0.012)
    assert sum(shares.values()) == pytest.approx(1)


def test_arm_resample_draws_500_users_uniformly_from_each_arm(spark, data_dir):
    rows = resampled.arm_resample(spark, data_dir).collect()
    assert Counter(row.exp_group for row in rows) == dict.fromkeys(range(5), 500)
    for arm in range(5):
        sample, units = [row for row in rows if row.exp_group == arm], read_aa_units(
            data_dir, arm
        )
        assert sorted(row.draw for row in sample) == list(range(500))
        assert {(row.user_id, row.likes, row.views) for row in sample} <= set(
            units.tolist()
        )
        assert ks_statistic([row.user_id for row in sample], units["user_id"]) < 0.1
        assert ks_statistic([row.ctr for row in sample], compute_ctr(units)) < 0.1


def test_aa_test_distributions_match_simulation(spark, data_dir):
    actual = resampled.aa_pvalues(spark, data_dir).toPandas()
    expected = simulate_aa_tests(data_dir, 2, 3)

    assert sorted(actual.replicate) == list(range(10_000))
    columns = [*expected["means"], *expected["variances"], expected["t"], expected["p"]]
    for name, simulated in zip(actual.columns[1:], columns, strict=True):
        assert ks_statistic(actual[name], simulated) < 0.03, name

    variance_sum = actual.var_2 + actual.var_3
    np.testing.assert_allclose(
        actual.t, (actual.mean_3 - actual.mean_2) / np.sqrt(variance_sum / 500)
    )
    dof = 499 * variance_sum**2 / (actual.var_2**2 + actual.var_3**2)
    np.testing.assert_allclose(
        actual.p_value, brute_force.two_sided_p(actual.t, dof), atol=1e-9
    )


def test_identical_arms_reject_at_the_significance_level(spark, deliver, out):
    feed = [
        event
        for arm in (2, 3)
        for user in range(40)
        for event in unit_events("02-25", user, arm, likes=user % 7, views=user % 11)
    ]
    [result] = resampled.aa_split_check(spark, deliver(feed=feed), out).collect()

    assert (result.users_2, result.users_3, result.tests) == (36, 36, 10_000)
    mean = np.mean([(user % 7) / (user % 11) for user in range(40) if user % 11])
    assert (result.mean_ctr_2, result.mean_ctr_3) == pytest.approx((mean, mean))
    assert result.rejection_pct == pytest.approx(5, abs=0.9)
    p_values = spark.read.parquet(f"{out}/aa_check/p_values").toPandas().p_value
    assert (p_values <= 0.05).sum() == result.rejected
    histogram = (
        spark.read.parquet(f"{out}/aa_check/p_value_histogram").orderBy("bin").collect()
    )
    assert [row.tests for row in histogram] == np.histogram(p_values, 50, (0, 1))[
        0
    ].tolist()
    ctr_bins = spark.read.parquet(f"{out}/aa_check/ctr_histogram").collect()
    assert sum(row["count"] for row in ctr_bins) == 72


def test_empty_arm_yields_no_tests_and_constant_arms_never_reject(spark, deliver):
    options = {"tests": 20, "sample_size": 10}
    data_dir = deliver(feed=unit_events("02-25", user=1, arm=2, likes=1, views=3))
    assert resampled.aa_split_check(spark, data_dir, **options).collect() == [
        (1, 0, 1 / 3, None, 0, 0, None)
    ]
    deliver(feed=unit_events("02-25", user=2, arm=3, likes=1, views=7))
    nonempty_bins = resampled.aa_pvalue_histograms(spark, data_dir, **options).where(
        "tests > 0"
    )
    assert nonempty_bins.collect() == [(2, 3, 49, 1, 1, 20)]


def test_p_value_histograms_match_simulation_for_every_arm_pair(spark, sample_dir):
    rows = sorted(resampled.aa_pvalue_histograms(spark, sample_dir).collect())
    assert len(rows) == 6 * 50
    for pair in combinations(range(4), 2):
        bins = [row for row in rows if (row.group_a, row.group_b) == pair]
        expected = (
            np.histogram(simulate_aa_tests(sample_dir, *pair)["p"], 50, (0, 1))[0] / 2
        )
        assert sum(row.tests for row in bins) == 10_000
        assert np.abs(np.cumsum([row.tests for row in bins] - expected)).max() < 300
        assert [bins[0].users_a, bins[0].users_b] == [
            len(read_aa_units(sample_dir, a)) for a in pair
        ]


def test_power_matches_simulation(spark, sample_dir):
    rows = resampled.resampled_test_power(spark, sample_dir).collect()
    assert len(rows) == 2 * 3 * 2
    for row in rows:
        arms = [
            brute_force.filter_has_views(read_ab_units(sample_dir, arm))
            for arm in row[:2]
        ]
        control_ctr = arms[0]["likes"].sum() / arms[0]["views"].sum()
        values = [
            (
                compute_ctr(arm)
                if row.metric == "ctr"
                else arm["likes"] - control_ctr * arm["views"]
            )
            for arm in arms
        ]
        p_values = brute_force.resampled_welch(*values, row.sample_size, tests=4000)[
            "p"
        ]
        assert row.power == pytest.approx((p_values < 0.05).mean(), abs=0.05)


def test_per_cell_poisson_bootstrap_matches_per_user_simulation(spark, data_dir):
    replicates = bootstrapped.poisson_bootstrap(spark, data_dir).toPandas()
    assert set(replicates.exp_group) == {1, 2}
    for arm, actual in replicates.groupby("exp_group"):
        units = read_ab_units(data_dir, arm)
        assert sorted(actual.replicate) == list(range(2000))
        for metric in ("likes", "views"):
            sums = actual[f"weighted_{metric}"]
            expected_std = np.linalg.norm(units[metric])
            assert sums.mean() == pytest.approx(
                units[metric].sum(), abs=0.12 * expected_std
            )
            assert sums.std() == pytest.approx(expected_std, rel=0.1)
        assert (
            ks_statistic(actual.ctr, brute_force.bootstrapped_ctr(units, seed=1)) < 0.06
        )


def test_bootstrap_confidence_interval_matches_simulation(spark, data_dir):
    rows = bootstrapped.bootstrap_difference(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [(0, 3), (1, 2)]
    for row in rows:
        control, treatment = (read_ab_units(data_dir, arm) for arm in row[:2])
        pooled_ctrs = [
            arm["likes"].sum() / arm["views"].sum() for arm in (control, treatment)
        ]
        assert row.observed_diff == pytest.approx(pooled_ctrs[1] - pooled_ctrs[0])
        diffs = brute_force.bootstrapped_ctr(
            treatment, 1
        ) - brute_force.bootstrapped_ctr(control, 2)
        assert 0.01 < (diffs < row.ci_low).mean() < 0.045
        assert 0.45 < (diffs < row.median_diff).mean() < 0.55
        assert 0.955 < (diffs < row.ci_high).mean() < 0.99
        assert row.share_positive == pytest.approx((diffs > 0).mean(), abs=0.05)


def test_paired_replicate_quantiles_match_confidence_interval(spark, odd_dir):
    [interval] = bootstrapped.bootstrap_difference(
        spark, odd_dir, pairs=[(1, 2)]
    ).collect()
    paired = bootstrapped.bootstrap_paired_replicates(
        spark, odd_dir, pairs=[(1, 2)]
    ).toPandas()
    assert sorted(paired.replicate) == list(range(2000))
    np.testing.assert_allclose(
        paired.difference, paired.treatment_ctr - paired.control_ctr
    )
    bounds = paired.difference.quantile([0.025, 0.975]).tolist()
    assert [interval.ci_low, interval.ci_high] == pytest.approx(bounds)


def test_replicate_test_statistics_match_simulation(spark, sample_dir):
    mann_whitney, welch = sorted(
        bootstrapped.bootstrap_replicate_tests(spark, sample_dir).collect()
    )
    control, treatment = (
        brute_force.bootstrapped_ctr(read_ab_units(sample_dir, a), a) for a in (1, 2)
    )

    assert mann_whitney[1:7] == welch[1:7]
    assert welch.mean_control == pytest.approx(control.mean(), abs=0.12 * control.std())
    assert welch.sd_treatment == pytest.approx(treatment.std(), rel=0.1)
    std_error = np.hypot(welch.sd_control, welch.sd_treatment) / np.sqrt(2000)
    assert welch.statistic == pytest.approx(
        (welch.mean_treatment - welch.mean_control) / std_error
    )
    assert mann_whitney.statistic / 2000**2 == pytest.approx(
        (treatment > control).mean(), abs=0.05
    )


def test_replicate_p_values_are_consistent_with_test_statistics(spark, deliver):
    feed = [
        e
        for n in range(40)
        for e in unit_events("03-03", n, 1 + n % 2, n // 2 % 5, views=6)
    ]
    results = bootstrapped.bootstrap_replicate_tests(
        spark, deliver(feed=feed), replicates=60
    )
    mann_whitney, welch = sorted(results.collect())

    a, b = welch.sd_control**2, welch.sd_treatment**2
    [p_value] = brute_force.two_sided_p(
        welch.statistic, 59 * (a + b) ** 2 / (a * a + b * b)
    )
    upper_tail = p_value / 2 if welch.statistic > 0 else 1 - p_value / 2
    assert (welch.p_greater, welch.p_less) == pytest.approx(
        (upper_tail, 1 - upper_tail)
    )
    null_dist = NormalDist(60 * 60 / 2, np.sqrt(60 * 60 * 121 / 12))
    tails = 1 - null_dist.cdf(mann_whitney.statistic - 0.5), null_dist.cdf(
        mann_whitney.statistic + 0.5
    )
    assert (mann_whitney.p_greater, mann_whitney.p_less) == pytest.approx(
        tails, abs=1e-3
    )
    assert 0.001 < upper_tail < 0.999
