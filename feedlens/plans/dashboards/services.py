"""Dashboard jobs for combined feed and messenger usage. Received messages are not counted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.checkpoints import resolve_output_dir
from feedlens.functions.clock import event_date
from feedlens.functions.measures import sum_columns
from feedlens.operators.activity import (
    feed_per_user,
    messages_sent_per_user,
    outer_join_user_days,
)
from feedlens.operators.audience import (
    cohort_retention,
    service_events,
    service_segment,
    weekly_segment_transitions,
)
from feedlens.operators.sketches import build_daily_user_sketches, estimate_active_users
from feedlens.periods import Period
from feedlens.sinks.datasets import replace_dataset
from feedlens.sinks.dated_table import DatedTable
from feedlens.sources.tables import read_feed, read_messages


def dashboard_services(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily users and activity by service segment: feed only, messenger only or both."""
    user_days = outer_join_user_days(
        feed_per_user(read_feed(spark, data_dir), event_date()),
        messages_sent_per_user(read_messages(spark, data_dir), event_date()),
    )
    count_cols = ["views", "likes", "messages_sent"]
    share = F.col("users") / F.sum("users").over(Window.partitionBy("day"))
    dataset = (
        user_days.groupBy(F.col("event_date").alias("day"), service_segment())
        .agg(F.count("*").alias("users"), *sum_columns(*count_cols))
        .select("day", "segment", "users", share.alias("share"), *count_cols)
    )
    return replace_dataset(
        dataset, f"{resolve_output_dir(spark, output_dir)}/dashboards/services"
    )


def dashboard_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention per service, with cohorts defined by first active date."""
    return cohort_retention(_read_service_events(spark, data_dir))


def dashboard_service_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly user transitions between feed only, messenger only, both and inactive."""
    return weekly_segment_transitions(_read_service_events(spark, data_dir))


def approx_rolling_audience(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date = date.min,
) -> DataFrame:
    """Estimate DAU, WAU and MAU for each service and for the whole app.

    Persists one sketch per service and day, and computes all rolling windows from those sketches.
    An incremental refresh therefore only needs to read events ``since`` the earliest date that may
    have changed.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/dashboards/user_sketches"
    sketch_table = DatedTable(spark, path, "day", small=True)
    sketches = build_daily_user_sketches(
        _read_service_events(spark, data_dir, Period.since(since))
    )
    sketch_table.replace_dates(sketches)
    return estimate_active_users(sketch_table.read(sketches.schema))


def _read_service_events(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    feed = read_feed(spark, data_dir, period)
    messages = read_messages(spark, data_dir, period)
    return service_events(feed, messages)
