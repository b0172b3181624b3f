"""Test that streaming matches batch output across batch boundaries, restarts and failures."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException

from feedlens.plans.monitoring.alerts import anomaly_backtest
from feedlens.sinks.dated_table import DatedTable
from feedlens.sinks.handover import Handover
from feedlens.sources.schemas import EXPERIMENT_PLANS, FEED
from feedlens.sources.tables import read_feed
from feedlens.streaming import alerts, boards, sql, tables, windows
from feedlens.streaming.runner import (
    OvertakenRowsError,
    get_checkpoint_path,
    run_streams,
)
from tests.brute_force import assert_points_scored
from tests.builders import (
    add_rows,
    at,
    list_data_files,
    feed_event,
    message,
    unit_events,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import InjectedFault, fail_after
from tests.odd_tables import make_edge_case_tables


def in_load_order() -> list[dict]:
    """Split the edge-case events into three batches by load time, with cutoffs in busy windows."""
    rows = make_edge_case_tables()
    cutoffs = [at("03-03 13:07"), at("03-17 07:20")]
    return [
        {
            name: [
                row
                for row in rows[name]
                if sum(row["loaded_at"] >= c for c in cutoffs) == i
            ]
            for name in ("feed", "messages")
        }
        for i in range(3)
    ]


def in_any_order() -> list[dict]:
    """Split the edge-case events into three random batches that each span the full time range."""
    rows = make_edge_case_tables()
    for events in rows.values():
        random.Random(3).shuffle(events)
    return [{name: rows[name][i::3] for name in ("feed", "messages")} for i in range(3)]


def run_job_per_delivery(spark, job, batches, deliver, out, fault=None):
    """Run a job after each input batch. If ``fault`` is set, fail the second run once and retry."""
    data_dir = deliver(plans=make_edge_case_tables()["plans"])
    for batch_index, batch in enumerate(batches):
        deliver(**batch)
        if fault and batch_index == 1:
            with pytest.MonkeyPatch.context() as patch:
                fail_after(patch, *fault)
                with pytest.raises(
                    (StreamingQueryException, InjectedFault)
                ) as exc_info:
                    job(spark, data_dir, out)
                assert f"InjectedFault: {fault[1]}" in exc_info.exconly()
        result = job(spark, data_dir, out)
    return result


TABLE_WRITE = DatedTable, "replace_dates"
BOARD_WRITE = boards, "replace_dataset"
RESULT_WRITE = boards, "replace_partitions"

CASES = {
    tables.stream_event_archive: (sql.ARCHIVE_COUNTS_SQL, in_any_order, None),
    tables.stream_app_user_days: (sql.LIVE_USER_DAYS_SQL, in_any_order, TABLE_WRITE),
    tables.stream_metrics_15m: (sql.LIVE_QUARTER_HOURS_SQL, in_any_order, TABLE_WRITE),
    boards.stream_top_posts: (sql.LIVE_TOP_POSTS_SQL, in_any_order, BOARD_WRITE),
    boards.stream_experiment_monitor: (
        sql.LIVE_EXPERIMENTS_SQL,
        in_any_order,
        RESULT_WRITE,
    ),
    windows.stream_closed_windows: (sql.CLOSED_QUARTER_HOURS_SQL, in_load_order, None),
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_processes_exactly_once_across_restarts_and_failures(
    spark, odd_dir, deliver, out, job
):
    reference_sql, make_batches, fault = CASES[job]
    result = run_job_per_delivery(spark, job, make_batches(), deliver, out, fault)
    assert_matches_sql(result, reference_sql, odd_dir)


def test_streaming_alerts_retain_history_and_fire_once(spark, odd_dir, deliver, out):
    fault = alerts, "publish_alerts"
    result = run_job_per_delivery(
        spark, alerts.stream_alerts, in_load_order(), deliver, out, fault
    )

    assert_points_scored(result, sql.CLOSED_POINTS_SQL, odd_dir)
    assert_same_rows(result.collect(), alerts.stream_alerts(spark, odd_dir).collect())
    fired_alerts = result.where("is_alert").select("metric", "ts").collect()
    assert_same_rows(
        spark.read.parquet(f"{out}/alerts").select("metric", "ts").collect(),
        fired_alerts,
    )
    charts = (
        spark.read.parquet(f"{out}/alert_charts").groupBy("metric", "alert_ts").count()
    )
    assert_same_rows(charts.drop("count").collect(), fired_alerts)
    assert {
        row["count"] for row in charts.where("alert_ts >= '2023-03-01'").collect()
    } == {20}


def make_steady_traffic(window_indices: range) -> dict[str, list]:
    """Build on-time feed and message events, varying the feed volume per 15-minute window."""
    times = [
        (at("03-01 22:01") + timedelta(minutes=15 * n), n * n % 7 + 1)
        for n in window_indices
    ]
    return {
        "feed": [
            feed_event(time, user)
            for time, num_users in times
            for user in range(num_users)
        ],
        "messages": [message(time) for time, _ in times],
    }


def test_lagging_source_does_not_silently_drop_alerts(spark, tmp_path, deliver, out):
    wait_for_both_options = {"output_dir": str(tmp_path / "patient"), "closing": "both"}
    data_dir = deliver(feed=make_steady_traffic(range(12))["feed"])
    deliver(messages=make_steady_traffic(range(6))["messages"])
    alerts.stream_alerts(spark, data_dir, out)
    alerts.stream_alerts(spark, data_dir, **wait_for_both_options)

    deliver(messages=make_steady_traffic(range(6, 12))["messages"])
    with pytest.raises(StreamingQueryException, match="4 rows came after"):
        alerts.stream_alerts(spark, data_dir, out)
    assert alerts.stream_alerts(spark, data_dir, out, overtaken="skip").count() == 6 * 6
    assert (
        alerts.stream_alerts(spark, data_dir, **wait_for_both_options).count() == 10 * 6
    )


def test_uneven_backlog_in_bounded_batches_matches_backtest(
    spark, deliver, out, monkeypatch
):
    monkeypatch.setattr("feedlens.sources.tables.MAX_BYTES_PER_BATCH", 1)
    for name, cutoffs in {"feed": (0, 3, 9, 16), "messages": (0, 12, 16)}.items():
        for window_indices in map(range, cutoffs, cutoffs[1:]):
            data_dir = deliver(**{name: make_steady_traffic(window_indices)[name]})
            sleep(0.02)
    detector_options = {"history": 5, "trees": 40, "seed": 1}
    actual = alerts.stream_alerts(spark, data_dir, out, **detector_options)
    expected = anomaly_backtest(spark, data_dir, **detector_options).where(
        "ts < '2023-03-02 01:30'"
    )
    assert_same_rows(actual.collect(), expected.collect())
    assert Handover(spark, get_checkpoint_path(out, "alerts_open")).newest_step() == 2


def test_long_running_alert_stream_scores_each_batch_immediately(
    spark, deliver, out, monkeypatch
):
    def run_with_extra_batch(session, writers, folder, every) -> None:
        if every:
            deliver(**make_steady_traffic(range(4, 7)))
        run_streams(session, writers, folder, None)

    monkeypatch.setattr(alerts, "run_streams", run_with_extra_batch)
    scored_df = alerts.stream_alerts(
        spark, deliver(**make_steady_traffic(range(4))), out, every="1 minute"
    )
    assert scored_df.count() == 5 * 6


def test_closed_windows_process_backlog_in_multiple_batches(
    spark, odd_dir, deliver, out, monkeypatch
):
    monkeypatch.setattr("feedlens.sources.tables.MAX_BYTES_PER_BATCH", 1)
    for batch in in_load_order():
        data_dir = deliver(**batch)
        sleep(0.02)
    result = windows.stream_closed_windows(spark, data_dir, out)
    assert_matches_sql(result, sql.CLOSED_QUARTER_HOURS_SQL, odd_dir)
    assert Path(
        get_checkpoint_path(out, "closed_quarter_hours"), "commits", "3"
    ).exists()


def test_raises_when_watermark_drops_rows(spark, deliver, out):
    windows.stream_closed_windows(spark, deliver(feed=[feed_event("03-01 12:00")]), out)
    with pytest.raises(OvertakenRowsError):
        windows.stream_closed_windows(
            spark, deliver(feed=[feed_event("03-01 10:00")]), out
        )


def test_added_or_edited_experiment_plans_are_backfilled(spark, tmp_path, deliver, out):
    def set_plans(name: str, *plans) -> None:
        link = tmp_path / EXPERIMENT_PLANS.path("data")
        link.unlink(missing_ok=True)
        link.symlink_to(EXPERIMENT_PLANS.path(add_rows(tmp_path / name, plans=plans)))

    def make_events(day: str) -> list[dict]:
        return [
            e
            for user in range(9)
            for e in unit_events(day, user, user % 3, user // 2, 5)
        ]

    day_1, day_2 = date(2023, 3, 1), date(2023, 3, 2)
    data_dir = deliver(feed=make_events("03-01") + make_events("03-02"))
    finished = ("finished", day_1, day_1, 0, 1)
    running = ("running", day_1, date.max, 1, 2)
    set_plans("before", finished, running, ("edited", day_1, day_1, 0, 1))
    boards.stream_experiment_monitor(spark, data_dir, out)
    initial_files = list_data_files(f"{out}/live_experiments/experiment=finished")

    changed_plans = [("edited", day_1, day_2, 0, 2), ("added", day_2, day_2, 2, 1)]
    set_plans("after", finished, running, *changed_plans)
    for batch in ({}, {"feed": make_events("03-03")}):
        result = boards.stream_experiment_monitor(spark, deliver(**batch), out)
        assert_matches_sql(result, sql.LIVE_EXPERIMENTS_SQL, data_dir)
    assert (
        list_data_files(f"{out}/live_experiments/experiment=finished")
        == initial_files
        != set()
    )


def test_window_closes_on_ingestion_time_and_is_immutable(spark, deliver, out):
    def ingest_and_get_closed_windows(*events) -> list:
        rows = windows.stream_closed_windows(spark, deliver(feed=events), out).collect()
        return [(row.ts, row.events, row.feed_users) for row in rows]

    clock_skewed_event = feed_event("03-01 15:00", loaded_at="03-01 10:10")
    assert (
        ingest_and_get_closed_windows(feed_event("03-01 10:01"), clock_skewed_event)
        == []
    )

    on_time_event = feed_event("03-01 10:02", loaded_at="03-01 10:29:59.999999")
    late_event = feed_event("03-01 10:03", user=2, loaded_at="03-01 10:30")
    assert ingest_and_get_closed_windows(on_time_event, late_event) == []
    assert ingest_and_get_closed_windows(feed_event("03-01 10:30")) == [
        (at("03-01 10:00"), 2, 1)
    ]
    assert ingest_and_get_closed_windows(late_event) == [(at("03-01 10:00"), 2, 1)]

    state_reader = spark.read.format("statestore").option("operatorId", 1)
    state_keys = (
        state_reader.load(get_checkpoint_path(out, "closed_quarter_hours"))
        .select("key.ts")
        .collect()
    )
    assert sorted(state_keys) == [(at("03-01 10:30"),), (at("03-01 15:00"),)]


def test_post_entering_top_k_includes_likes_from_earlier_batches(spark, deliver, out):
    def ingest_and_get_top_post(likes_by_post: dict[int, int]) -> tuple:
        feed = [
            feed_event("03-01", action="like", post=post)
            for post, count in likes_by_post.items()
            for _ in range(count)
        ]
        [row] = boards.stream_top_posts(spark, deliver(feed=feed), out, k=1).collect()
        return row.post_id, row.likes

    assert ingest_and_get_top_post({1: 3, 2: 2}) == (1, 3)
    assert ingest_and_get_top_post({3: 1}) == (1, 3)
    assert ingest_and_get_top_post({2: 2}) == (2, 4)


def test_backlog_is_processed_in_multiple_batches(
    spark, odd_dir, deliver, out, monkeypatch
):
    monkeypatch.setattr("feedlens.sources.tables.MAX_BYTES_PER_BATCH", 1)
    *_, data_dir = (deliver(**batch) for batch in in_any_order())
    result = tables.stream_app_user_days(spark, data_dir, out)
    assert_matches_sql(result, sql.LIVE_USER_DAYS_SQL, odd_dir)
    assert Handover(spark, f"{out}/live_user_days_staging/rows").newest_step() == 2


def test_batch_overwrites_only_affected_date_partitions(spark, deliver, out):
    data_dir = deliver(feed=[feed_event("03-01"), feed_event("03-02")], messages=[])
    tables.stream_app_user_days(spark, data_dir, out)
    initial_files = list_data_files(f"{out}/live_user_days/event_date=2023-03-02")

    result = tables.stream_app_user_days(
        spark, deliver(messages=[message("03-01", 1, to=1)]), out
    )

    assert [row[2:] for row in sorted(result.collect())] == [
        (1, 0, 1, 1, True),
        (1, 0, 0, 0, False),
    ]
    assert (
        list_data_files(f"{out}/live_user_days/event_date=2023-03-02") == initial_files
    )


def test_archive_is_readable_as_data_dir_and_matches_source(spark, odd_dir, out):
    tables.stream_event_archive(spark, odd_dir, out)
    archived = read_feed(spark, f"{out}/archive")
    assert_same_rows(archived.collect(), read_feed(spark, odd_dir).collect())


def test_stream_starts_on_empty_directory_and_processes_new_files(
    spark, tmp_path, deliver, out
):
    (tmp_path / FEED.path("data")).mkdir(parents=True)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            boards.stream_top_posts, spark, deliver(), out, every="1 second"
        )
        while not (spark.streams.active or future.done()):
            sleep(0.1)
        [query] = spark.streams.active
        try:
            deliver(feed=[feed_event("03-01", action="like")])
            query.processAllAvailable()
        finally:
            query.stop()
    assert [(row.post_id, row.likes) for row in future.result().collect()] == [(100, 1)]


def test_local_mode_defaults_to_one_state_partition_per_core(spark, odd_dir, out):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    boards.stream_top_posts(session, odd_dir, out)

    [state] = (
        spark.read.format("state-metadata")
        .load(get_checkpoint_path(out, "top_posts"))
        .collect()
    )
    assert state.numPartitions == spark.sparkContext.defaultParallelism
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None


def test_cluster_uses_rocksdb_state_store(spark, odd_dir, tmp_path, out, monkeypatch):
    monkeypatch.setattr(
        "feedlens.streaming.runner.is_single_machine", lambda spark: False
    )
    result = windows.stream_closed_windows(spark, odd_dir, out)
    assert_matches_sql(result, sql.CLOSED_QUARTER_HOURS_SQL, odd_dir)
    assert any(tmp_path.rglob("*.changelog"))


def test_cluster_looks_up_each_state_row_once(spark, deliver, out, monkeypatch):
    def record_lookups(session, query, record) -> None:
        for progress in query.recentProgress:
            metrics = [operator.customMetrics for operator in progress.stateOperators]
            lookups[progress.batchId] = sum(
                metric["rocksdbGetCount"] for metric in metrics
            )

    lookups, users = {}, [None, *range(100)]
    monkeypatch.setattr(
        "feedlens.streaming.runner.is_single_machine", lambda spark: False
    )
    monkeypatch.setattr(
        "feedlens.streaming.runner._raise_on_dropped_rows", record_lookups
    )
    feed = [
        feed_event("03-01 10:00", user, action)
        for user in users
        for action in ("view", None)
    ]
    data_dir = deliver(feed=[*feed, *feed, feed_event("03-01 11:00")])
    closed_windows = windows.stream_closed_windows(spark, data_dir, out)
    assert closed_windows.collect() == [(at("03-01 10:00"), 404, 100, 202, 0, 0.0)]
    assert len(users) <= sum(lookups.values()) < 2 * len(users)
