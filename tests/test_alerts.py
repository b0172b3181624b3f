"""Test alert publishing and check anomaly scores against exact expected isolation forest scores."""

from datetime import date, timedelta

import pytest

from feedlens.operators.isolation_forest import with_scores
from feedlens.plans.monitoring import alerts, metrics, replay, sql
from feedlens.plans.morning import morning_run
from feedlens.streaming.alerts import stream_alerts
from tests.brute_force import assert_points_scored, exact_isolation_forest_score
from tests.builders import at, feed_event, message, job_run
from tests.compare import assert_same_rows

POINTS_SQL_BY_JOB = {
    alerts.anomaly_alert_run: sql.CHECKED_POINTS_SQL,
    replay.alert_run_replay: sql.REPLAYED_POINTS_SQL,
    alerts.anomaly_backtest: sql.BACKTESTED_POINTS_SQL,
    alerts.segment_anomaly_scores: sql.OS_POINTS_SQL,
    alerts.post_anomaly_scores: sql.POST_POINTS_SQL,
}


def make_steady_morning_traffic() -> dict[str, list]:
    """Build baseline traffic until 10:45 for one user: a message and 2-4 views every 15 minutes."""
    view_counts = [2, *[3] * 17, 4]
    times = [
        at("03-17 06:00") + timedelta(minutes=15 * step)
        for step in range(len(view_counts))
    ]
    return {
        "feed": [
            feed_event(time)
            for time, count in zip(times, view_counts)
            for _ in range(count)
        ],
        "messages": [message(time) for time in [*times, at("03-17 10:45")]],
    }


@pytest.mark.parametrize("job", POINTS_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_each_point_is_scored_against_its_own_history(spark, data_dir, job):
    assert_points_scored(job(spark, data_dir), POINTS_SQL_BY_JOB[job], data_dir)


def test_large_forest_converges_to_exact_score(spark):
    full_history = [n**1.5 for n in range(19)]
    histories = [[1.0, 2.0], [0.0, 0.0, 5.0], [3.0, 1.0, 4.0, 1.0, 5.0], full_history]
    cases = [
        (history, value) for history in histories for value in (-9.0, 1.0, 3.3, 500.0)
    ]
    points_df = spark.createDataFrame(
        [("metric", index, *case) for index, case in enumerate(cases)],
        "metric string, ts int, history array<double>, value double",
    )
    scores = [
        row.score for row in with_scores(points_df, seed=1, trees=20_000).collect()
    ]
    assert scores == pytest.approx(
        [exact_isolation_forest_score(*case) for case in cases], abs=0.003
    )


def test_alert_run_and_backtest_scores_match(spark, sample_dir):
    columns = ["metric", *alerts.SCORE_COLUMNS]
    alert_run_rows = (
        alerts.anomaly_alert_run(spark, sample_dir).select(columns).collect()
    )
    backtest_df = alerts.anomaly_backtest(spark, sample_dir).where(
        "ts = '2023-03-17 10:45:00'"
    )
    assert_same_rows(alert_run_rows, backtest_df.collect())


def test_spike_alert_is_published_once_with_message_and_chart(spark, deliver, out):
    deliver(**make_steady_morning_traffic())
    open_window_events = [feed_event("03-17 11:05", user=2)]
    data_dir = deliver(feed=[feed_event("03-17 10:50")] * 6 + open_window_events)

    # The 11:15 run sees no new messenger events, so it re-evaluates the same 15-minute window.
    for as_of in ("03-17 11:07", "03-17 11:07", "03-17 11:15"):
        scored_rows = alerts.anomaly_alert_run(
            spark, data_dir, out, as_of=at(as_of)
        ).collect()
        assert [row.metric for row in scored_rows if row.message] == ["views"]

    [alert] = spark.read.parquet(f"{out}/alerts").collect()
    assert alert.message == (
        "Metric views\nCurrent value: 6.00\nChange from the previous value: 50.00%\nTime: 10:45"
    )
    chart = spark.read.parquet(f"{out}/alert_charts").orderBy("points_back").collect()
    assert [point.value for point in chart] == [6, 4, *[3] * 17, 2]


def test_replay_retracts_alert_caused_by_late_data(spark, deliver, out):
    def read_alerted_metrics() -> list[str]:
        [replayed_run] = spark.read.parquet(f"{out}/replayed_alerts").collect()
        return [alert.metric for alert in replayed_run.alerts]

    deliver(
        **make_steady_morning_traffic(), runs=[job_run(1, "alert_check", "03-17 11:00")]
    )
    late_events = [feed_event("03-17 10:50", loaded_at="03-17 12:00")] * 2
    replay.alert_run_replay(
        spark, deliver(feed=[feed_event("03-17 10:50"), *late_events]), out
    )
    data_dir = deliver(runs=[job_run(2, "alert_check", "03-17 11:00", "03-17 12:00")])
    replay.alert_run_replay(spark, data_dir, out, since=date(2023, 3, 18))
    assert read_alerted_metrics() == ["views"]

    replay.alert_run_replay(spark, data_dir, out)
    assert read_alerted_metrics() == []


@pytest.mark.parametrize(
    ("in_time", "late", "outcomes"),
    [(1, 2, ["false_alarm"]), (3, 6, ["missed"]), (8, 1, ["confirmed"]), (3, 0, [])],
)
def test_late_data_audit_classifies_alert_outcomes(
    spark, deliver, in_time, late, outcomes
):
    deliver(
        **make_steady_morning_traffic(), runs=[job_run(1, "alert_check", "03-17 11:00")]
    )
    late_events = [feed_event("03-17 10:50", loaded_at="03-17 12:00")] * late
    data_dir = deliver(feed=[feed_event("03-17 10:50")] * in_time + late_events)
    rows = replay.late_data_alerts(spark, data_dir).collect()
    actual = [
        (row.metric, row.seen_value, row.final_value, row.outcome) for row in rows
    ]
    assert actual == [
        ("views", in_time, in_time + late, outcome) for outcome in outcomes
    ]


def test_late_data_audit_matches_replay_and_current_alert_run(spark, odd_dir):
    audit_rows = replay.late_data_alerts(spark, odd_dir).collect()
    replayed_alerts = (
        replay.alert_run_replay(spark, odd_dir).where("is_alert").collect()
    )
    assert_same_rows(
        [
            (r.scheduled_at, r.metric, r.seen_score)
            for r in audit_rows
            if r.outcome != "missed"
        ],
        [(r.scheduled_at, r.metric, r.score) for r in replayed_alerts],
    )
    as_of_rows = [row for row in audit_rows if row.scheduled_at == at("03-17 11:00")]
    current_alerts = (
        alerts.anomaly_alert_run(spark, odd_dir).where("is_alert").collect()
    )
    assert_same_rows(
        [(r.metric, r.final_score) for r in as_of_rows if r.outcome != "false_alarm"],
        [(r.metric, r.score) for r in current_alerts],
    )


def test_inactive_service_alerts_only_when_services_is_any(spark, deliver):
    data_dir = deliver(**make_steady_morning_traffic())
    default_row = (
        alerts.anomaly_alert_run(spark, data_dir).where("metric = 'views'").first()
    )
    assert default_row.ts == at("03-17 10:30")
    [alert] = (
        alerts.anomaly_alert_run(spark, data_dir, services="any")
        .where("is_alert")
        .collect()
    )
    assert (alert.metric, alert.ts, alert.value) == ("views", at("03-17 10:45"), 0)


def test_thresholds_are_99th_percentile_of_training_scores(spark, data_dir, out):
    rows = alerts.calibrated_alerts(spark, data_dir, out).collect()
    thresholds = dict(
        spark.read.parquet(f"{out}/alert_thresholds").drop("edition").collect()
    )

    assert len(thresholds) == 6
    for metric, threshold in thresholds.items():
        training_scores = [
            r.score for r in rows if r.metric == metric and r.is_training and r.score
        ]
        assert (
            threshold
            == sorted(training_scores, reverse=True)[len(training_scores) // 100]
        )
    for row in rows:
        assert row.is_training == (row.ts < at("03-09"))
        assert row.threshold == thresholds[row.metric]
        assert row.is_alert == (row.score is not None and row.score > row.threshold)


def test_batch_streaming_and_morning_runs_use_stored_thresholds(spark, deliver, out):
    deliver(**make_steady_morning_traffic())
    window_closing_event = feed_event("03-17 11:15")
    data_dir = deliver(feed=[*[feed_event("03-17 10:50")] * 6, window_closing_event])
    spark.createDataFrame(
        [("views", 0.99)], "metric string, threshold double"
    ).write.parquet(out)

    for job in (alerts.anomaly_alert_run, stream_alerts):
        spike = job(spark, data_dir, thresholds_dir=out).where("value = 6").first()
        assert spike.score > 0.5 and not spike.is_alert
    output_summaries = morning_run(spark, data_dir, thresholds_dir=out).collect()
    assert "0 of 6 metrics fired" in [summary.headline for summary in output_summaries]


def test_alert_context_returns_only_requested_metrics(spark, odd_dir):
    charts = alerts.alert_context(spark, odd_dir, metrics=["ctr"]).collect()
    assert [row.metric for row in charts] == ["ctr"] * 20
    with pytest.raises(ValueError, match="Not monitored: CTR"):
        alerts.alert_context(spark, odd_dir, metrics=["CTR"])


def test_detects_leading_interior_and_trailing_activity_gaps(spark, deliver):
    data_dir = deliver(
        feed=[feed_event("03-01 10:00"), feed_event("03-01 11:14")],
        messages=[message("03-01 10:30"), message("03-01 10:31")],
    )
    assert sorted(metrics.silent_service_spans(spark, data_dir).collect()) == [
        ("feed", at("03-01 10:15"), at("03-01 11:00"), 3, 2),
        ("messenger", at("03-01 10:00"), at("03-01 10:30"), 2, 1),
        ("messenger", at("03-01 10:45"), at("03-01 11:15"), 2, 1),
    ]
