"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedlens.plans import morning, raw_reports
from feedlens.plans.dashboards import feed, services
from feedlens.plans.experiments import (
    ab_tests,
    arms,
    bootstrapped,
    models,
    planned,
    resampled,
)
from feedlens.plans.ingestion import exports, upkeep
from feedlens.plans.monitoring import alerts, metrics, replay
from feedlens.plans.reports import activity, daily, rankings
from feedlens.streaming import alerts as live_alerts
from feedlens.streaming import boards, tables, windows

Job = Callable[..., DataFrame]

_ALL_JOBS = (
    exports.feed_export_load,
    exports.message_export_load,
    upkeep.event_quality_audit,
    upkeep.user_day_upsert,
    upkeep.late_bucket_repair,
    morning.morning_run,
    raw_reports.raw_exports_to_reports,
    daily.feed_daily_report,
    daily.app_daily_report,
    daily.app_period_summary,
    daily.report_chart_series,
    daily.feed_kpi_changes,
    daily.feed_report_reruns,
    rankings.top_users_export,
    rankings.top_posts_export,
    rankings.top_users_backfill,
    rankings.top_posts_backfill,
    activity.post_daily_stats,
    activity.approx_post_coverage,
    activity.user_day_feed,
    activity.user_day_sent,
    activity.user_day_messages,
    activity.approx_correspondents,
    activity.app_user_days,
    activity.app_visits,
    activity.user_period_totals,
    activity.app_kpis_any_service,
    activity.custom_user_metric,
    metrics.feed_metrics_15m,
    metrics.user_messages_15m,
    metrics.message_metrics_15m,
    metrics.app_metrics_15m,
    metrics.monitored_series,
    metrics.silent_service_spans,
    alerts.anomaly_alert_run,
    alerts.alert_context,
    alerts.anomaly_backtest,
    alerts.calibrated_alerts,
    alerts.segment_anomaly_scores,
    alerts.post_anomaly_scores,
    replay.alert_run_replay,
    replay.late_data_alerts,
    arms.arm_ctr,
    arms.arm_daily_ctr,
    arms.arm_crossover_users,
    arms.arm_metric_summary,
    arms.arm_metric_histograms,
    arms.smoothed_user_ctr,
    arms.linearized_user_likes,
    arms.hash_bucket_ctr,
    arms.post_arm_comparison,
    ab_tests.ab_test_scorecard,
    ab_tests.linearized_likes_test,
    ab_tests.smoothing_strength_tests,
    ab_tests.segment_effect_tests,
    planned.experiment_user_metrics,
    planned.approx_arm_quartiles,
    planned.welch_metric_tests,
    planned.mann_whitney_metric_tests,
    planned.bucket_ctr_tests,
    planned.cumulative_daily_tests,
    planned.split_balance_check,
    planned.experiment_readouts,
    resampled.arm_resample,
    resampled.aa_pvalues,
    resampled.aa_split_check,
    resampled.aa_pvalue_histograms,
    resampled.resampled_test_power,
    bootstrapped.poisson_bootstrap,
    bootstrapped.bootstrap_paired_replicates,
    bootstrapped.bootstrap_difference,
    bootstrapped.bootstrap_replicate_tests,
    models.smoothing_prior_fit,
    models.ctr_mixture_fit,
    feed.dashboard_feed,
    feed.dashboard_today,
    feed.dashboard_active_users,
    feed.dashboard_audience,
    services.dashboard_services,
    services.dashboard_retention,
    services.dashboard_service_moves,
    services.approx_rolling_audience,
    tables.stream_event_archive,
    tables.stream_app_user_days,
    tables.stream_metrics_15m,
    windows.stream_closed_windows,
    live_alerts.stream_alerts,
    boards.stream_top_posts,
    boards.stream_experiment_monitor,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _ALL_JOBS}
