"""Tests for the supporting tables that A/B analyses publish alongside their results."""

from datetime import date

import numpy as np

from feedlens.operators.readout import METRICS
from feedlens.plans.experiments import sql
from feedlens.plans.experiments.ab_tests import ab_test_scorecard, linearized_likes_test
from feedlens.plans.experiments.planned import (
    experiment_readouts,
    experiment_user_metrics,
)
from tests.brute_force import hash_bucket
from tests.builders import add_rows, list_data_files, unit_events
from tests.compare import assert_matches_sql

WEEK = date(2023, 3, 2), date(2023, 3, 8)


def make_ctr_drop_events() -> list[dict]:
    """Generate events for two arms of 300 users, where the second arm has half the CTR."""
    rng = np.random.default_rng(1)
    return [
        event
        for arm, rate in [(1, 0.3), (2, 0.15)]
        for user, views in enumerate(rng.integers(1, 30, 300))
        for event in unit_events(
            "03-03", 1000 * arm + user, arm, rng.binomial(views, rate), views
        )
    ]


def test_scorecard_detects_ctr_drop_with_all_methods_and_publishes_supporting_tables(
    spark, deliver, out
):
    def read_output(name: str):
        return spark.read.parquet(f"{out}/ab_test/{name}").toPandas()

    feed = make_ctr_drop_events()
    bucket_count = len(
        {(event["exp_group"], hash_bucket(event["user_id"], 50)) for event in feed}
    )
    scorecard_df = ab_test_scorecard(spark, deliver(feed=feed), out)

    assert [row.verdict for row in scorecard_df.collect()] == ["lower"] * 5
    assert read_output("unit_counts").units.tolist() == [300, 300]
    assert read_output("unit_preview").user_id.tolist() == list(range(1000, 1005))
    sample_sizes = read_output("summaries").groupby("metric").n.sum().to_dict()
    assert sample_sizes == dict.fromkeys(METRICS, 600) | {
        "bucket_ctr": bucket_count,
        "bootstrap_ctr": 4000,
    }
    histogram_totals = (
        read_output("histograms").groupby("metric")["count"].sum().to_dict()
    )
    assert histogram_totals == sample_sizes | {"bootstrap_difference": 2000}
    assert set(read_output("histograms").query("metric == 'bucket_ctr'").bins) == {30}
    assert (read_output("bootstrap_replicates").difference < 0).sum() == 2000
    [interval] = read_output("bootstrap_interval").itertuples()
    assert interval.ci_low < -0.15 < interval.ci_high < 0
    diagnostics = read_output("bootstrap_tests")
    assert sorted(diagnostics[diagnostics.is_diagnostic].test) == [
        "mann_whitney",
        "welch",
    ]


def test_linearized_likes_detect_heavy_user_effect_missed_by_mean_ctr(
    spark, deliver, out
):
    light_user_counts = {1: (1, 5), 2: (2, 5)}
    heavy_user_counts = {1: (20, 50), 2: (10, 50)}
    feed = [
        event
        for arm in (1, 2)
        for user in range(40)
        for event in unit_events(
            "03-03",
            user,
            arm,
            *(light_user_counts if user % 2 else heavy_user_counts)[arm],
        )
    ]
    [result] = linearized_likes_test(
        spark, deliver(feed=feed), out, pairs=[(1, 2)]
    ).collect()

    assert (
        result.reject_linearized
        and result.linearized_stronger
        and not result.reject_ctr
    )
    histograms = spark.read.parquet(f"{out}/linearized_likes/histograms").toPandas()
    assert (
        histograms.groupby(["metric", "exp_group"])["count"].sum().tolist() == [40] * 4
    )


def test_readouts_match_reference_sql_of_individual_tests(spark, odd_dir):
    readouts_df = experiment_readouts(spark, odd_dir, replicates=50)
    bucket_tests_df = readouts_df.where("metric = 'bucket_ctr'").drop(
        "metric", "is_diagnostic"
    )
    assert_matches_sql(bucket_tests_df, sql.BUCKET_TESTS_SQL, odd_dir)

    user_tests_df = readouts_df.where("metric IN ('views', 'likes', 'posts', 'ctr')")
    for test, statistic, statement in [
        ("welch", "t", sql.WELCH_TESTS_SQL),
        ("mann_whitney", "if(p_less IS NULL, NULL, u)", sql.RANK_TESTS_SQL),
    ]:
        actual_df = user_tests_df.where(f"test = '{test}'").select(
            "experiment", "metric", "statistic"
        )
        expected_sql = (
            f"SELECT experiment, metric, {statistic} AS statistic FROM ({statement})"
        )
        assert_matches_sql(actual_df, expected_sql, odd_dir)


def test_refresh_overwrites_planned_experiments_and_preserves_finished_ones(
    spark, tmp_path, out
):
    feed = make_ctr_drop_events()
    summaries_path = f"{out}/readouts/summaries"
    initial_dir = add_rows(
        tmp_path / "a", feed=feed, plans=[("old", *WEEK, 1, 2), ("new", *WEEK, 1, 2)]
    )
    experiment_readouts(spark, initial_dir, out, replicates=50)
    old_experiment_files = list_data_files(f"{summaries_path}/experiment=old")

    empty_arms_dir = add_rows(tmp_path / "b", feed=feed, plans=[("new", *WEEK, 8, 9)])
    experiment_readouts(spark, empty_arms_dir, out, replicates=50)

    assert list_data_files(f"{summaries_path}/experiment=old") == old_experiment_files
    summary_counts_df = spark.read.parquet(summaries_path).groupBy("experiment").count()
    assert summary_counts_df.collect() == [("old", 2 * len(METRICS))]


def test_stale_units_are_removed_when_corrected_plan_has_no_units(spark, tmp_path, out):
    feed = unit_events("03-03", user=1, arm=1, likes=1, views=2)
    for name, arms, expected_count in [("before", (1, 2), 1), ("after", (8, 9), 0)]:
        data_dir = add_rows(tmp_path / name, feed=feed, plans=[("plan", *WEEK, *arms)])
        assert experiment_user_metrics(spark, data_dir, out).count() == expected_count
        assert spark.read.parquet(f"{out}/experiment_units").count() == expected_count
