"""Tests for the morning run's retries, resumption and idempotent publishing."""

import pytest

from feedlens.plans import morning
from feedlens.sources.schemas import FEED, SchemaError
from tests.builders import list_data_files
from tests.faults import InjectedFault, fail_after


def test_retry_reruns_only_failed_output(spark, sample_dir, out, monkeypatch):
    fail_after(monkeypatch, morning, "anomaly_alert_run")
    run_records = morning.morning_run(
        spark, sample_dir, out, retry_delay_seconds=0
    ).collect()

    assert {row.output: (row.attempt, row.row_count) for row in run_records} == {
        "feed_report": (1, 7),
        "app_report": (1, 8),
        "top_users": (1, 30),
        "top_posts": (1, 30),
        "alert_check": (2, 6),
    }
    alert_count = spark.read.parquet(f"{out}/alerts").count()
    assert f"{alert_count} of 6 metrics fired" in [row.headline for row in run_records]


def test_run_fails_after_two_retries_and_next_run_resumes(
    spark, odd_dir, out, monkeypatch
):
    fail_after(monkeypatch, morning, "feed_daily_report", calls=range(1, 4))
    with pytest.raises(InjectedFault):
        morning.morning_run(spark, odd_dir, out, retry_delay_seconds=0)
    app_report_files = list_data_files(f"{out}/app_report")

    assert morning.morning_run(spark, odd_dir, out, retries=0).count() == 5
    assert list_data_files(f"{out}/app_report") == app_report_files != set()

    files_before_rerun = list_data_files(out)
    morning.morning_run(spark, odd_dir, out)
    assert list_data_files(out) == files_before_rerun


def test_schema_error_is_not_retried(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(morning, "sleep", pytest.fail)
    spark.range(1).write.parquet(FEED.path(str(tmp_path)))
    with pytest.raises(SchemaError):
        morning.morning_run(spark, str(tmp_path), out)
