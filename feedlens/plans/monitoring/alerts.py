"""Anomaly detection on the monitored series: scheduled alert checks and detector backtests."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize, resolve_output_dir
from feedlens.functions.clock import (
    truncate_to_hour,
    timestamp_literal,
    truncate_to_quarter_hour,
)
from feedlens.functions.text import alert_message
from feedlens.operators.activity import feed_metrics, filter_post_events
from feedlens.operators.frames import to_long
from feedlens.operators.isolation_forest import (
    DEFAULT_THRESHOLD,
    SCORE_COLUMNS,
    TREES,
    exceeds_threshold,
    fit_thresholds,
    with_scores,
)
from feedlens.operators.series import (
    CHART_POINTS,
    FEED_METRICS,
    HISTORY_POINTS,
    MONITORED_METRICS,
    ServiceMode,
    explode_chart_points,
    with_history,
    with_history_since,
)
from feedlens.periods import Period
from feedlens.plans.defaults import AS_OF, CALIBRATION_END, SEED
from feedlens.plans.monitoring.metrics import read_monitored_points
from feedlens.sinks.alerts import append_alerts
from feedlens.sinks.datasets import replace_dataset
from feedlens.sources.tables import read_feed


def anomaly_alert_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    services: ServiceMode = "both",
    history: int = HISTORY_POINTS,
    trees: int = TREES,
    threshold: float = DEFAULT_THRESHOLD,
    thresholds_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Score the latest complete 15-minute bucket of each monitored metric and publish any alerts.

    An alert fires when the score exceeds ``threshold``, or the metric's calibrated threshold if
    ``thresholds_dir`` points to the ``alert_thresholds`` output of `calibrated_alerts`. Returns the
    results for all six metrics.
    """
    points = read_monitored_points(
        spark, data_dir, Period.closed_quarters(as_of), services
    )
    latest_points = with_history(points, history=history).where("is_latest")
    scored = with_scores(latest_points, seed, trees=trees)
    results = materialize(apply_thresholds(scored, thresholds_dir, threshold))
    publish_alerts(results, resolve_output_dir(spark, output_dir))
    return results.select(
        "metric",
        "ts",
        "value",
        "previous",
        "change_pct",
        "n_history",
        "score",
        "is_alert",
        alert_message().alias("message"),
    )


def apply_thresholds(
    scored: DataFrame,
    thresholds_dir: str | None,
    default_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Set ``is_alert`` using each metric's stored threshold, or ``default_threshold`` if absent."""
    threshold = F.lit(default_threshold)
    if thresholds_dir is not None:
        scored = scored.join(
            scored.sparkSession.read.parquet(thresholds_dir), "metric", "left"
        )
        threshold = F.coalesce("threshold", threshold)
    return scored.withColumn("is_alert", exceeds_threshold(threshold))


def publish_alerts(judged: DataFrame, folder: str) -> None:
    """Idempotently publish the message and chart data for each point flagged ``is_alert``."""
    anomalies = judged.where("is_alert")
    message = alert_message().alias("message")
    alerts = anomalies.select(
        "metric", "ts", "value", "previous", "change_pct", "score", message
    )
    append_alerts(
        alerts,
        explode_chart_points(anomalies, "metric", F.col("ts").alias("alert_ts")),
        folder,
    )


def alert_context(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    metrics: Sequence[str] = MONITORED_METRICS,
    points: int = CHART_POINTS,
) -> DataFrame:
    """Return the latest ``points`` data points of each of ``metrics``, for use in alert charts."""
    if unknown_metrics := sorted(set(metrics) - set(MONITORED_METRICS)):
        raise ValueError(f"Not monitored: {', '.join(unknown_metrics)}")
    monitored_points = read_monitored_points(
        spark, data_dir, Period.closed_quarters(as_of)
    )
    series = with_history(monitored_points, charted=points)
    return explode_chart_points(
        series.where(F.col("is_latest") & F.col("metric").isin(*metrics)), "metric"
    )


def anomaly_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    services: ServiceMode = "both",
    history: int = HISTORY_POINTS,
    trees: int = TREES,
    seed: int = SEED,
) -> DataFrame:
    """Score every historical point of the monitored series to see what would have been flagged."""
    points = read_monitored_points(spark, data_dir, services=services)
    scores = with_scores(with_history(points, history=history), seed, trees=trees)
    return scores.select("metric", *SCORE_COLUMNS)


def calibrated_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training_end: datetime = CALIBRATION_END,
    alert_rate: float = 0.01,
    history: int = HISTORY_POINTS,
    trees: int = TREES,
    seed: int = SEED,
) -> DataFrame:
    """Calibrate a threshold per metric that flags about ``alert_rate`` of its points.

    The isolation forest's default threshold flags about half of all normal points. Thresholds are
    fitted on the points before ``training_end``, saved to ``alert_thresholds`` for later checks,
    and applied to the full history.
    """
    scores = materialize(
        anomaly_backtest(
            spark, data_dir, history=history, trees=trees, seed=seed
        ).withColumn("is_training", F.col("ts") < timestamp_literal(training_end))
    )
    metric_thresholds = replace_dataset(
        fit_thresholds(scores.where("is_training"), alert_rate),
        f"{resolve_output_dir(spark, output_dir)}/alert_thresholds",
    )
    return scores.join(F.broadcast(metric_thresholds), "metric", "left").select(
        "metric",
        "ts",
        "value",
        "n_history",
        "is_training",
        "score",
        "threshold",
        exceeds_threshold(F.col("threshold")).alias("is_alert"),
    )


def segment_anomaly_scores(
    spark: SparkSession, data_dir: str, *, segment: str = "os", seed: int = SEED
) -> DataFrame:
    """Score feed metrics per ``segment`` (OS by default) to detect platform-specific issues."""
    feed = read_feed(spark, data_dir).where(F.col(segment).isNotNull())
    metrics = feed_metrics(
        feed, segment, truncate_to_quarter_hour(), users="feed_users"
    )
    series_keys = [segment, "metric"]
    points = with_history(to_long(metrics, [segment, "ts"], FEED_METRICS), series_keys)
    return with_scores(points, seed, series_keys).select(*series_keys, *SCORE_COLUMNS)


def post_anomaly_scores(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, seed: int = SEED
) -> DataFrame:
    """Score today's hourly views of each post against its own history to detect spikes."""

    def read_post_views(period: Period) -> DataFrame:
        return filter_post_events(read_feed(spark, data_dir, period)).where(
            "action = 'view'"
        )

    hourly_views = (
        read_post_views(Period(datetime.min, as_of))
        .groupBy("post_id", truncate_to_hour())
        .agg(F.count("*").alias("value"))
        .join(
            read_post_views(Period.today(as_of)).select("post_id").distinct(),
            "post_id",
            "left_semi",
        )
    )
    today_points = with_history_since(
        hourly_views, ["post_id"], Period.today(as_of).start
    )
    return with_scores(today_points, seed, ["post_id"]).select(
        "post_id", "ts", "value", "previous", "n_history", "score", "is_alert"
    )
