"""Every job with an exact result against its SQL, on typical, odd and empty tables."""

from functools import partial

import pytest

from feedlens.plans import raw_reports
from feedlens.plans.dashboards import feed, services
from feedlens.plans.dashboards import sql as dashboard_sql
from feedlens.plans.experiments import ab_tests, arms, planned
from feedlens.plans.experiments import sql as experiment_sql
from feedlens.plans.ingestion import exports, upkeep
from feedlens.plans.ingestion import sql as ingestion_sql
from feedlens.plans.monitoring import alerts, metrics
from feedlens.plans.monitoring import sql as monitoring_sql
from feedlens.plans.reports import activity, daily, rankings
from feedlens.plans.reports import sql as report_sql
from feedlens.session import run_concurrently
from feedlens.streaming import boards, tables, windows
from feedlens.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql
from tests.plans import only_scalable_plans

REFERENCE_SQL_BY_JOB = {
    exports.feed_export_load: ingestion_sql.PARSED_FEED_EXPORT_SQL,
    exports.message_export_load: ingestion_sql.PARSED_MESSAGE_EXPORT_SQL,
    upkeep.event_quality_audit: ingestion_sql.EVENT_QUALITY_SQL,
    upkeep.user_day_upsert: ingestion_sql.MERGED_USER_DAYS_SQL,
    upkeep.late_bucket_repair: ingestion_sql.REPAIRED_QUARTER_HOURS_SQL,
    daily.feed_daily_report: report_sql.FEED_REPORT_SQL,
    daily.app_daily_report: report_sql.APP_REPORT_SQL,
    daily.app_period_summary: report_sql.PERIOD_SUMMARY_SQL,
    raw_reports.raw_exports_to_reports: ingestion_sql.REPORTS_OF_EXPORTS_SQL,
    daily.report_chart_series: report_sql.CHART_SERIES_SQL,
    daily.feed_kpi_changes: report_sql.KPI_CHANGES_SQL,
    daily.feed_report_reruns: report_sql.FEED_REPORT_ARCHIVE_SQL,
    rankings.top_users_export: report_sql.TOP_USERS_SQL,
    rankings.top_posts_export: report_sql.TOP_POSTS_SQL,
    rankings.top_users_backfill: report_sql.DAILY_TOP_USERS_SQL,
    rankings.top_posts_backfill: report_sql.DAILY_TOP_POSTS_SQL,
    activity.post_daily_stats: report_sql.POST_DAYS_SQL,
    activity.user_day_feed: report_sql.USER_DAY_FEED_SQL,
    activity.user_day_sent: report_sql.USER_DAY_SENT_SQL,
    activity.app_visits: report_sql.VISITS_SQL,
    activity.user_day_messages: report_sql.USER_DAY_MESSAGES_SQL,
    activity.app_user_days: report_sql.APP_USER_DAYS_SQL,
    activity.user_period_totals: report_sql.USER_TOTALS_SQL,
    activity.app_kpis_any_service: report_sql.ANY_SERVICE_KPIS_SQL,
    activity.custom_user_metric: report_sql.SMOOTHED_USER_DAYS_SQL,
    metrics.feed_metrics_15m: monitoring_sql.FEED_QUARTER_HOURS_SQL,
    metrics.user_messages_15m: monitoring_sql.USER_QUARTER_HOURS_SQL,
    metrics.message_metrics_15m: monitoring_sql.MESSAGE_QUARTER_HOURS_SQL,
    metrics.app_metrics_15m: monitoring_sql.APP_QUARTER_HOURS_SQL,
    metrics.monitored_series: monitoring_sql.MONITORED_SERIES_SQL,
    metrics.silent_service_spans: monitoring_sql.SILENT_SPANS_SQL,
    alerts.alert_context: monitoring_sql.ALERT_CHARTS_SQL,
    arms.arm_ctr: experiment_sql.ARM_CTR_SQL,
    arms.arm_daily_ctr: experiment_sql.ARM_DAILY_CTR_SQL,
    arms.arm_crossover_users: experiment_sql.CROSSOVER_USERS_SQL,
    arms.arm_metric_summary: experiment_sql.ARM_SUMMARIES_SQL,
    arms.arm_metric_histograms: experiment_sql.ARM_HISTOGRAMS_SQL,
    arms.smoothed_user_ctr: experiment_sql.SMOOTHED_CTR_SQL,
    arms.linearized_user_likes: experiment_sql.LINEARIZED_LIKES_SQL,
    arms.hash_bucket_ctr: experiment_sql.BUCKET_CTR_SQL,
    arms.post_arm_comparison: experiment_sql.POSTS_BY_ARM_SQL,
    ab_tests.ab_test_scorecard: experiment_sql.SCORECARD_SQL,
    ab_tests.linearized_likes_test: experiment_sql.LINEARIZED_SENSITIVITY_SQL,
    ab_tests.smoothing_strength_tests: experiment_sql.SMOOTHING_STRENGTHS_SQL,
    ab_tests.segment_effect_tests: experiment_sql.SEGMENT_TESTS_SQL,
    planned.experiment_user_metrics: experiment_sql.EXPERIMENT_UNITS_SQL,
    planned.welch_metric_tests: experiment_sql.WELCH_TESTS_SQL,
    planned.mann_whitney_metric_tests: experiment_sql.RANK_TESTS_SQL,
    planned.bucket_ctr_tests: experiment_sql.BUCKET_TESTS_SQL,
    planned.cumulative_daily_tests: experiment_sql.CUMULATIVE_TESTS_SQL,
    planned.split_balance_check: experiment_sql.SPLIT_BALANCE_SQL,
    feed.dashboard_feed: dashboard_sql.FEED_BY_PERIOD_SQL,
    feed.dashboard_today: dashboard_sql.FEED_TODAY_SQL,
    feed.dashboard_active_users: dashboard_sql.ACTIVE_USERS_SQL,
    feed.dashboard_audience: dashboard_sql.AUDIENCE_SEGMENTS_SQL,
    services.dashboard_services: dashboard_sql.SERVICE_SEGMENTS_SQL,
    services.dashboard_retention: dashboard_sql.RETENTION_SQL,
    services.dashboard_service_moves: dashboard_sql.SERVICE_MOVES_SQL,
    tables.stream_event_archive: streaming_sql.ARCHIVE_COUNTS_SQL,
    tables.stream_app_user_days: streaming_sql.LIVE_USER_DAYS_SQL,
    tables.stream_metrics_15m: streaming_sql.LIVE_QUARTER_HOURS_SQL,
    windows.stream_closed_windows: streaming_sql.CLOSED_QUARTER_HOURS_SQL,
    boards.stream_top_posts: streaming_sql.LIVE_TOP_POSTS_SQL,
    boards.stream_experiment_monitor: streaming_sql.LIVE_EXPERIMENTS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_its_sql(spark, sample_dir, odd_dir, empty_dir, job):
    def check(data_dir: str) -> None:
        assert_matches_sql(job(spark, data_dir), REFERENCE_SQL_BY_JOB[job], data_dir)

    with only_scalable_plans(spark):
        run_concurrently(
            spark, *(partial(check, path) for path in (sample_dir, odd_dir, empty_dir))
        )
