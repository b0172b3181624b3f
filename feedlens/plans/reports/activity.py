"""Activity aggregates by post, user and day, used as base tables for the reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.clock import event_date
from feedlens.functions.measures import ctr, likes, views
from feedlens.operators.activity import (
    USER_DAY,
    combined_user_days,
    daily_app_kpis,
    daily_messaging_metrics,
    feed_per_user,
    explode_participants,
    get_latest_profile,
    message_counts,
    filter_post_events,
    post_metrics,
    user_totals,
    inner_join_user_days,
    outer_join_user_days,
    uses_both_services,
)
from feedlens.operators.formulas import Formula, apply_formula
from feedlens.operators.sketches import estimate_distinct_count
from feedlens.operators.visits import sessionize_events
from feedlens.periods import Period
from feedlens.plans.defaults import APP_REPORT_DAYS, REPORT_DATE
from feedlens.sources.schemas import PROFILE_COLUMNS
from feedlens.sources.tables import read_feed, read_messages


def post_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach, views, likes and CTR per post and day."""
    return post_metrics(read_feed(spark, data_dir), event_date().alias("day"))


def approx_post_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users each post reached over its lifetime."""
    return (
        filter_post_events(read_feed(spark, data_dir))
        .groupBy("post_id")
        .agg(
            F.to_date(F.min("time")).alias("first_day"),
            F.to_date(F.max("time")).alias("last_day"),
            views(),
            likes(),
            estimate_distinct_count("user_id").alias("coverage"),
        )
    )


def user_day_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed views and likes per day, user and profile; each OS used gets its own row."""
    per_profile = feed_per_user(
        read_feed(spark, data_dir), event_date(), *PROFILE_COLUMNS
    )
    return per_profile.select(*USER_DAY, *PROFILE_COLUMNS, "views", "likes")


def user_day_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and recipients per day, sender and profile; each OS used gets its own row."""
    return (
        read_messages(spark, data_dir)
        .groupBy(event_date(), "user_id", *PROFILE_COLUMNS)
        .agg(
            F.count("*").alias("messages_sent"),
            F.count_distinct("receiver_id").alias("users_sent"),
        )
    )


def user_day_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages sent and received, and distinct recipients and senders, per user and day."""
    return daily_messaging_metrics(read_messages(spark, data_dir))


def approx_correspondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct recipients and senders per user and day in a single shuffle."""
    is_sender = F.col("is_sender")
    partner_id = F.col("partner_id")
    return (
        explode_participants(read_messages(spark, data_dir))
        .groupBy(event_date(), "user_id")
        .agg(
            *message_counts(),
            estimate_distinct_count(F.when(is_sender, partner_id)).alias("users_sent"),
            estimate_distinct_count(F.when(~is_sender, partner_id)).alias(
                "users_received"
            ),
        )
    )


def app_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join feed and messenger metrics into one row per user-day with activity in both services.

    Profile columns come from the latest event the user generated that day in either service.
    """
    feed = read_feed(spark, data_dir)
    messages = read_messages(spark, data_dir)
    user_events = feed.withColumn("in_feed", F.lit(True)).unionByName(
        messages, allowMissingColumns=True
    )
    user_days = get_latest_profile(
        user_events.select("*", event_date()),
        USER_DAY,
        views(),
        likes(),
        F.count("in_feed").alias("feed_events"),
    )
    return inner_join_user_days(
        user_days.where("feed_events > 0"), daily_messaging_metrics(messages)
    ).select(
        *USER_DAY,
        *PROFILE_COLUMNS,
        "views",
        "likes",
        ctr(),
        "messages_sent",
        "messages_received",
        "users_sent",
        "users_received",
    )


def app_visits(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each user's events across both services, with session entry and exit points."""
    return sessionize_events(
        read_feed(spark, data_dir), read_messages(spark, data_dir), gap_minutes
    )


def user_period_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    days: int = APP_REPORT_DAYS
) -> DataFrame:
    """Compute report-period totals, mean CTR and pooled CTR for each user of both services."""
    period = Period.days_before(as_of, days)
    feed = read_feed(spark, data_dir, period)
    messages = read_messages(spark, data_dir, period)
    return user_totals(combined_user_days(feed, messages)).withColumn(
        "pooled_ctr", ctr()
    )


def app_kpis_any_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs for users of either service, including recipient-only users."""
    user_days = outer_join_user_days(
        feed_per_user(read_feed(spark, data_dir), event_date()),
        daily_messaging_metrics(read_messages(spark, data_dir)),
    )
    return (
        daily_app_kpis(
            user_days.drop("users_received"),
            F.count_if(uses_both_services()).alias("dau_both"),
        )
        # Summing distinct recipients over senders counts the day's distinct sender-recipient pairs.
        .withColumnRenamed("users_sent", "contacts")
    )


def custom_user_metric(
    spark: SparkSession,
    data_dir: str,
    *,
    formula: Formula = "(likes + 5 * day_ctr) / (views + 5)"
) -> DataFrame:
    """Evaluate a custom formula over ``likes``, ``views`` and ``day_ctr`` for each user-day."""
    user_days = feed_per_user(read_feed(spark, data_dir), event_date())
    return apply_formula(user_days.select(*USER_DAY, "likes", "views"), formula)
