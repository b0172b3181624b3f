"""Dashboard jobs for the news feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize, resolve_output_dir
from feedlens.functions.clock import format_time_of_day
from feedlens.functions.measures import ctr, likes, sum_columns, views
from feedlens.operators.activity import (
    explode_segments,
    get_latest_profile,
    filter_signed_in,
)
from feedlens.operators.audience import active_users, calendar_totals, intraday_totals
from feedlens.periods import Period
from feedlens.plans.defaults import AS_OF
from feedlens.sinks.datasets import replace_dataset
from feedlens.sources.tables import read_feed


def dashboard_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the feed's users, posts, actions, views and likes by day, week, month and in total."""
    dataset = calendar_totals(read_feed(spark, data_dir))
    return replace_dataset(
        dataset, f"{resolve_output_dir(spark, output_dir)}/dashboards/feed"
    )


def dashboard_today(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Aggregate today's feed events into 15-minute windows, with running totals since midnight."""
    window_totals = intraday_totals(read_feed(spark, data_dir, Period.today(as_of)))
    time_label = format_time_of_day("ts").alias("hm")
    dataset = window_totals.select("ts", time_label, *window_totals.drop("ts").columns)
    return replace_dataset(
        dataset, f"{resolve_output_dir(spark, output_dir)}/dashboards/today"
    )


def dashboard_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU, MAU and new user counts for the feed."""
    return active_users(read_feed(spark, data_dir))


def dashboard_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users and engagement by gender, age and OS, using each user's latest profile."""
    users = get_latest_profile(
        filter_signed_in(read_feed(spark, data_dir)), ["user_id"], views(), likes()
    )
    segments = materialize(
        explode_segments(users)
        .groupBy("dimension", "segment")
        .agg(F.count("*").alias("users"), *sum_columns("views", "likes"))
    )
    dimension_totals = segments.groupBy("dimension").agg(
        F.sum("users").alias("all_users")
    )
    share = (F.col("users") / F.col("all_users")).alias("share")
    return segments.join(F.broadcast(dimension_totals), "dimension").select(
        "dimension", "segment", "users", share, "views", "likes", ctr()
    )
