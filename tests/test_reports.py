"""Tests for published report outputs and the user definitions behind them."""

import csv
import math
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from feedlens.operators.formulas import pandas_formula, python_formula
from feedlens.plans.dashboards.feed import dashboard_feed, dashboard_today
from feedlens.plans.dashboards.services import dashboard_services
from feedlens.plans.experiments.planned import experiment_user_metrics
from feedlens.plans.reports import activity, daily, rankings
from tests.builders import (
    at,
    list_data_files,
    feed_event,
    message,
    job_run,
    unit_events,
)
from tests.compare import assert_same_rows


def read_csv(directory: str) -> list[dict]:
    [csv_path] = Path(directory).rglob("*.csv")
    return list(csv.DictReader(csv_path.read_text().splitlines()))


def test_feed_report_overwrites_only_its_date_partition(spark, deliver, out):
    data_dir = deliver(feed=unit_events("03-15 10:00", user=1, arm=1, likes=1, views=8))
    daily.feed_daily_report(spark, data_dir, out, as_of=date(2023, 3, 16))
    empty_day = (
        daily.feed_daily_report(spark, data_dir, out)
        .where("summary IS NOT NULL")
        .first()
    )
    assert (
        empty_day.summary
        == "News feed on 2023-03-16\nDAU: 0\nViews: 0\nLikes: 0\nCTR: n/a"
    )

    daily.feed_daily_report(
        spark, deliver(feed=[feed_event("03-16 23:59:59.999999")]), out
    )

    summaries = spark.read.parquet(f"{out}/feed_report/summary").collect()
    assert {row.report_date.day: row.summary for row in summaries} == {
        16: "News feed on 2023-03-15\nDAU: 1\nViews: 8\nLikes: 1\nCTR: 0.12",
        17: "News feed on 2023-03-16\nDAU: 1\nViews: 1\nLikes: 0\nCTR: 0.00",
    }
    assert spark.read.parquet(f"{out}/feed_report/chart_series").count() == 4 + 2 * 4


def test_app_report_publishes_summary_chart_series_and_rankings(spark, sample_dir, out):
    for _ in range(2):
        report_df = daily.app_daily_report(spark, sample_dir, out)

    [summary] = spark.read.parquet(f"{out}/app_report/summary").collect()
    assert summary.summary == report_df.where("day = '2023-03-16'").first().summary
    assert spark.read.parquet(f"{out}/app_report/chart_series").count() == 8 * 8
    for name, export_job in [
        ("top_users", rankings.top_users_export),
        ("top_posts", rankings.top_posts_export),
    ]:
        ranking_df = export_job(spark, sample_dir, out)
        csv_rows = read_csv(f"{out}/app_report/{name}/report_date=2023-03-17")
        assert list(csv_rows[0]) == ranking_df.columns
        assert [int(csv_row["rank"]) for csv_row in csv_rows] == list(range(1, 31))
        csv_values = [
            [float(text) for text in csv_row.values()] for csv_row in csv_rows
        ]
        assert csv_values == [pytest.approx(list(row)) for row in ranking_df.collect()]


def test_export_overwrites_file_and_breaks_ties_by_id(spark, deliver, out):
    rankings.top_posts_export(spark, deliver(feed=[feed_event("03-16", post=9)]), out)
    new_events = [
        feed_event("03-16", post=5),
        feed_event("03-16", None, "like", post=20),
    ]
    rankings.top_posts_export(spark, deliver(feed=new_events), out, k=2)
    assert [list(csv_row.values()) for csv_row in read_csv(f"{out}/top_posts")] == [
        ["1", "20", "0", "0", "1", ""],
        ["2", "5", "1", "1", "0", "0.0"],
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (rankings.top_posts_backfill, "top_posts_history"),
        (rankings.top_users_backfill, "top_users_history"),
        (experiment_user_metrics, "experiment_units"),
        (dashboard_feed, "dashboards/feed"),
        (dashboard_services, "dashboards/services"),
        (dashboard_today, "dashboards/today"),
    ],
)
def test_rerun_is_idempotent(spark, sample_dir, out, job, table):
    first_run_rows = job(spark, sample_dir, out).collect()
    columns = job(spark, sample_dir, out).columns
    assert_same_rows(
        spark.read.parquet(f"{out}/{table}").select(columns).collect(), first_run_rows
    )


def test_rerun_includes_late_events_and_overwrites_only_its_report(spark, deliver, out):
    feed = [
        feed_event("03-01 10:00"),
        feed_event("03-01 10:00", 2, loaded_at="03-03 11:00"),
    ]
    runs = [
        job_run(1, "feed_report", "03-02 11:00"),
        job_run(2, "feed_report", "03-03 11:00"),
        job_run(3, "feed_report", "03-04 11:00", outcome="failed"),
    ]

    def build_archive(data_dir: str) -> list:
        reports = daily.feed_report_reruns(spark, data_dir, out).collect()
        return sorted((row.report_date.day, row.run_id, row.dau) for row in reports)

    assert build_archive(deliver(feed=feed, runs=runs)) == [(2, 1, 1), (3, 2, 2)]
    rerun = job_run(4, "feed_report", "03-02 11:00", "03-05 09:00")
    assert build_archive(deliver(runs=[rerun])) == [(2, 4, 2), (3, 2, 2)]
    assert len(list_data_files(f"{out}/feed_report_archive")) == 2


def test_sent_and_received_messages_are_not_joined_across_days(spark, deliver):
    messages = [
        message(day, sender, receiver)
        for day in ("03-01", "03-02")
        for sender, receiver in [(1, 2), (2, 1)]
    ]
    rows = activity.user_day_messages(spark, deliver(messages=messages)).collect()
    assert [row[2:] for row in rows] == [(1, 1, 1, 1)] * 4


def test_users_of_both_services_require_feed_activity_and_sent_message(spark, deliver):
    data_dir = deliver(
        feed=[feed_event("03-01 09:00", user, os="Android") for user in (1, 3)],
        messages=[
            message("03-01 10:00", 3, 1, os=None),
            message("03-01 11:00", 2, 3, age=60),
        ],
    )
    assert activity.app_user_days(spark, data_dir).collect() == [
        (date(2023, 3, 1), 3, 0, 30, None, 1, 0, 0.0, 1, 1, 1, 1)
    ]
    [kpis] = activity.app_kpis_any_service(spark, data_dir).collect()
    assert (kpis.dau, kpis.dau_both, kpis.contacts) == (3, 1, 2)


def test_mean_ctr_weights_days_equally_and_pooled_ctr_weights_by_views(spark, deliver):
    counts_by_day = {"03-10": (1, 1), "03-11": (1, 9), "03-12": (3, 0)}
    data_dir = deliver(
        feed=[
            event
            for day, counts in counts_by_day.items()
            for event in unit_events(day, 1, 1, *counts)
        ],
        messages=[message(day) for day in counts_by_day],
    )
    [totals] = activity.user_period_totals(spark, data_dir).collect()
    assert (totals.days, totals.mean_ctr, totals.pooled_ctr) == (
        3,
        pytest.approx(5 / 9),
        0.5,
    )


@pytest.mark.parametrize(
    "formula",
    [
        "ceil(likes - day_ctr * views)",
        lambda likes, views, day_ctr: likes - day_ctr * views,
        python_formula(
            lambda likes, views, day_ctr: math.ceil(likes - day_ctr * views)
        ),
        pandas_formula(lambda likes, views, day_ctr: np.ceil(likes - day_ctr * views)),
    ],
    ids=["sql", "columns", "python", "pandas"],
)
def test_custom_metric_supports_all_formula_types(spark, deliver, formula):
    feed = [
        *unit_events("03-01", user=1, arm=1, likes=2, views=2),
        *unit_events("03-01", user=2, arm=1, likes=0, views=2),
        *unit_events("03-02", user=3, arm=1, likes=1, views=0),
    ]
    rows = activity.custom_user_metric(
        spark, deliver(feed=feed), formula=formula
    ).collect()
    assert {row.user_id: row.metric for row in rows} == {1: 1.0, 2: -1.0, 3: None}


def test_period_summary_counts_distinct_users_and_preserves_other_dates(
    spark, deliver, out
):
    days = ("03-14", "03-16")
    feed = [
        event
        for day in days
        for event in unit_events(day, user=1, arm=1, likes=1, views=3)
    ]
    data_dir = deliver(
        feed=[*feed, feed_event("03-16", user=2)], messages=map(message, days)
    )
    for as_of in (date(2023, 3, 15), date(2023, 3, 17), date(2023, 3, 17)):
        daily.app_period_summary(spark, data_dir, out, as_of=as_of)
    stored_df = spark.read.parquet(f"{out}/app_report/period_summary").orderBy(
        "report_date"
    )
    earlier_lines, later_lines = (
        row.summary.splitlines() for row in stored_df.collect()
    )
    assert earlier_lines[0] == "Feed and messenger from 2023-03-07 to 2023-03-14"
    assert later_lines[1:] == [
        "Users: 1",
        "Mean DAU: 0.25",
        "Views: 6",
        "Likes: 2",
        "CTR: 33.33%",
        "Messages: 2",
    ]


def test_visits_split_at_exact_inactivity_gap_and_not_at_midnight(spark, deliver):
    feed = [
        feed_event(time)
        for time in ("03-01 23:55", "03-02 00:01:59.999999", "03-02 00:09")
    ]
    messages = [message("03-01 23:55"), message("03-02 00:08:59.999999")]
    visits_df = activity.app_visits(
        spark, deliver(feed=feed, messages=messages), gap_minutes=7
    )
    assert sorted(visits_df.collect()) == [
        (1, at("03-01 23:55"), at("03-02 00:01:59.999999"), 2, 2, 0, 1, "both", "feed"),
        (
            1,
            at("03-02 00:08:59.999999"),
            at("03-02 00:09"),
            1,
            1,
            0,
            1,
            "messenger",
            "feed",
        ),
    ]
