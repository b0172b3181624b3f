"""Scalability tests for query plans, join strategies and checkpoint locations."""

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from feedlens.catalog import JOBS
from feedlens.checkpoints import checkpoint_dir, resolve_output_dir
from feedlens.operators import frames
from feedlens.operators.ranking import log_scale_bucket
from feedlens.plans.experiments.sql import CUMULATIVE_TESTS_SQL
from feedlens.plans.reports.sql import FEED_REPORT_ARCHIVE_SQL
from feedlens.sources.schemas import FEED
from feedlens.sources.tables import read_feed
from tests.builders import at, feed_event, message, job_run
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import simulate_executor_loss


@pytest.fixture
def plan_of(spark, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_physical_plan


def test_year_of_alert_checks_does_not_shuffle_raw_events(spark, deliver, plan_of):
    run_times = [at("03-01") + timedelta(minutes=15 * i) for i in range(365 * 96)]
    runs = [
        job_run(run_id, "alert_check", run_time)
        for run_id, run_time in enumerate(run_times)
    ]
    data_dir = deliver(
        feed=[feed_event("03-02")], messages=[message("03-02")], runs=runs
    )
    plan = plan_of(JOBS["late_data_alerts"](spark, data_dir))
    assert re.findall(r"(\w+Join) \[(\w+)", plan) == [("BroadcastHashJoin", "hour_end")]


def test_shuffles_by_arm_are_salted(spark, odd_dir, monkeypatch, plan_of):
    monkeypatch.setattr(frames, "BROADCAST_ROW_LIMIT", 0)
    plan = plan_of(JOBS["split_balance_check"](spark, odd_dir))
    assert set(re.findall(r"hashpartitioning\(exp_group#\d+, (\w+)", plan)) == {"salt"}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(JOBS["hash_bucket_ctr"](spark, odd_dir))
    [pushed_filters] = re.findall(r"PushedFilters: \[(.*)\], ReadSchema", plan)
    assert "GreaterThanOrEqual(time,2023-03-02T00:00)" in pushed_filters
    assert "LessThan(time,2023-03-09T00:00)" in pushed_filters
    assert "In(exp_group, [1,2])" in pushed_filters
    assert (
        "struct<user_id:bigint,action:string,time:timestamp_ntz,exp_group:int>" in plan
    )


def test_date_partitioned_table_uses_partition_pruning(spark, odd_dir, out, plan_of):
    events = read_feed(spark, odd_dir).selectExpr("*", "to_date(time) AS event_date")
    events.write.partitionBy("event_date").parquet(FEED.path(out))
    partitioned, unpartitioned = (
        JOBS["hash_bucket_ctr"](spark, path) for path in (out, odd_dir)
    )
    assert re.search(
        r"PartitionFilters: .*>= 2023-03-02.*<= 2023-03-08", plan_of(partitioned)
    )
    assert sorted(partitioned.collect()) == sorted(unpartitioned.collect())


@pytest.mark.parametrize(
    "name", ["smoothed_user_ctr", "linearized_user_likes", "custom_user_metric"]
)
def test_joining_users_to_totals_scans_events_once(spark, odd_dir, plan_of, name):
    result = JOBS[name](spark, odd_dir)
    result.collect()
    reused_exchanges = plan_of(result).count("ReusedExchange")
    assert (plan_of(result).count("FileScan"), reused_exchanges) == (1, 1)


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("cumulative_daily_tests", CUMULATIVE_TESTS_SQL),
        ("feed_report_reruns", FEED_REPORT_ARCHIVE_SQL),
    ],
    ids=["plans", "runs"],
)
def test_tables_too_large_to_broadcast_give_the_same_result(
    spark, odd_dir, monkeypatch, name, sql
):
    monkeypatch.setattr(frames, "BROADCAST_ROW_LIMIT", 0)
    assert_matches_sql(JOBS[name](spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize(
    "name", ["arm_resample", "bootstrap_difference", "cumulative_daily_tests"]
)
def test_result_is_unchanged_after_executor_loss(spark, odd_dir, name):
    result = JOBS[name](spark, odd_dir)
    expected = result.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result.collect(), expected)


def test_log_scale_buckets_avoid_skew_for_rates_and_counts(spark):
    for expr in ("id / 100000", "id"):
        bucket_counts = spark.range(100_000).groupBy(log_scale_bucket(expr)).count()
        assert bucket_counts.selectExpr("max(count)").first()[0] < 250


def test_default_output_dir_is_a_unique_path_under_checkpoint_dir(spark):
    assert resolve_output_dir(spark, None).startswith(
        spark.sparkContext.getCheckpointDir()
    )
    assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)


@pytest.mark.parametrize("configured", ["hdfs://shared/checkpoints", None])
def test_cluster_requires_configured_checkpoint_dir(configured):
    paths = [None]
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: paths[-1], setCheckpointDir=paths.append
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured}
    )
    if configured:
        assert checkpoint_dir(session) == configured
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            checkpoint_dir(session)
