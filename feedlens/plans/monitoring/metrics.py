"""15-minute metrics over the full event history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.clock import truncate_to_quarter_hour, format_time_of_day
from feedlens.functions.measures import sum_columns
from feedlens.operators.activity import (
    activity_per_user,
    app_activity,
    feed_metrics,
    messages_per_user,
    service_metrics,
)
from feedlens.operators.series import (
    ServiceMode,
    aggregate_app_quarter_hours,
    to_monitored_points,
    find_activity_gaps,
    with_history,
)
from feedlens.periods import Period
from feedlens.sources.tables import read_feed, read_messages


def feed_metrics_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed users, views, likes and CTR for each 15-minute bucket with events."""
    feed = read_feed(spark, data_dir)
    return _as_timeline(
        feed_metrics(feed, truncate_to_quarter_hour(), users="feed_users")
    )


def user_messages_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages sent and received per user and 15-minute bucket."""
    return messages_per_user(read_messages(spark, data_dir), truncate_to_quarter_hour())


def message_metrics_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messenger users, message totals and per-user maximums for each 15-minute bucket."""
    metrics = (
        user_messages_15m(spark, data_dir)
        .groupBy("ts")
        .agg(
            F.count("*").alias("message_users"),
            F.count_if(F.col("messages_sent") > 0).alias("senders"),
            F.count_if(F.col("messages_received") > 0).alias("recipients"),
            *sum_columns("messages_sent", "messages_received"),
            F.max("messages_sent").alias("max_sent"),
            F.max("messages_received").alias("max_received"),
        )
    )
    return _as_timeline(metrics)


def _as_timeline(metrics: DataFrame) -> DataFrame:
    time_labels = format_time_of_day("ts").alias("hm"), F.to_date("ts").alias("day")
    return metrics.select("ts", *time_labels, *metrics.drop("ts").columns).orderBy("ts")


def app_metrics_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both services' metrics per 15-minute bucket, with zeros for an inactive service."""
    activity = app_activity(read_feed(spark, data_dir), read_messages(spark, data_dir))
    return service_metrics(
        activity_per_user(activity, truncate_to_quarter_hour()), "ts"
    ).orderBy("ts")


def read_monitored_points(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    services: ServiceMode = "both",
) -> DataFrame:
    """Return the six monitored series in long format: ``metric``, ``ts`` and ``value``."""
    feed = read_feed(spark, data_dir, period)
    messages = read_messages(spark, data_dir, period)
    return to_monitored_points(
        aggregate_app_quarter_hours(feed, messages), services=services
    )


def monitored_series(
    spark: SparkSession, data_dir: str, *, services: ServiceMode = "both"
) -> DataFrame:
    """Return each monitored point with its previous value and the history used to score it."""
    return with_history(
        read_monitored_points(spark, data_dir, services=services)
    ).select(
        "metric",
        "ts",
        "position",
        "value",
        "previous",
        "change_pct",
        "history",
        "is_latest",
    )


def silent_service_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in which a service logged no events. The monitored series omit these intervals."""
    feed = read_feed(spark, data_dir)
    messages = read_messages(spark, data_dir)
    return find_activity_gaps(aggregate_app_quarter_hours(feed, messages))
