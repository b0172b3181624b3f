"""User activity metrics per period for the feed, the messenger and both services combined."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.clock import event_date
from feedlens.functions.measures import (
    ctr,
    likes,
    pooled_ctr,
    sum_or_zero,
    sum_columns,
    views,
)
from feedlens.operators.frames import cross_join_values
from feedlens.sources.schemas import PROFILE_COLUMNS
from feedlens.task_size import materialize_in_small_tasks

USER_DAY = ("event_date", "user_id")

ACTIVITY_COUNTS = (
    "views",
    "likes",
    "messages_sent",
    "messages_received",
    "feed_events",
)

# Counts that the combined report sums across users or days. The last two are distinct only
# within a user-day, so their sums count the same contact once per day.
APP_COUNTS = ("views", "likes", "messages_sent", "users_sent", "users_received")


def feed_metrics(feed: DataFrame, *by: Column | str, users: str) -> DataFrame:
    """Compute views, likes, CTR and exact distinct users per group; ``users`` names that column.

    The counts are materialized eagerly in small tasks, because each task holds all of its
    (group, user) pairs in memory.
    """
    counts = feed.groupBy(*by).agg(
        F.count_distinct("user_id").alias(users), views(), likes()
    )
    return materialize_in_small_tasks(counts, feed).withColumn("ctr", ctr())


def daily_feed_kpis(feed: DataFrame) -> DataFrame:
    """Return ``day, dau, views, likes, ctr`` for each day with events."""
    return feed_metrics(feed, event_date().alias("day"), users="dau")


def post_metrics(feed: DataFrame, *by: Column | str) -> DataFrame:
    """Compute reach (``coverage``), views, likes and CTR per group and post."""
    return feed_metrics(filter_post_events(feed), *by, "post_id", users="coverage")


def filter_post_events(feed: DataFrame) -> DataFrame:
    """Return feed events with a non-null ``post_id``."""
    return feed.where("post_id IS NOT NULL")


def filter_signed_in(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``user_id``."""
    return events.where("user_id IS NOT NULL")


def feed_per_user(feed: DataFrame, *by: Column | str) -> DataFrame:
    """Count ``views``, ``likes`` and total ``feed_events`` per group and signed-in user."""
    return (
        filter_signed_in(feed)
        .groupBy(*by, "user_id")
        .agg(views(), likes(), F.count("*").alias("feed_events"))
    )


def messages_sent_per_user(messages: DataFrame, *by: Column | str) -> DataFrame:
    """Count ``messages_sent`` per group and sender."""
    return messages.groupBy(*by, "user_id").agg(F.count("*").alias("messages_sent"))


def explode_participants(messages: DataFrame) -> DataFrame:
    """Explode each row into a sender row and, unless that account was deleted, a receiver row.

    ``user_id`` is the participant, ``partner_id`` the other party, and ``is_sender`` the role.
    Aggregating the result gives a full outer join of sent and received in a single pass.
    """
    sender = F.col("sender_id")
    receiver = F.col("receiver_id")
    participants = cross_join_values(
        messages.withColumnRenamed("user_id", "sender_id"),
        ["user_id", "partner_id", "is_sender"],
        [(sender, receiver, True), (receiver, sender, False)],
    )
    return filter_signed_in(participants).drop("sender_id", "receiver_id")


def message_counts() -> list[Column]:
    """Return ``messages_sent`` and ``messages_received`` aggregates for `explode_participants`."""
    return [
        F.expr("count_if(is_sender) AS messages_sent"),
        F.expr("count_if(NOT is_sender) AS messages_received"),
    ]


def messages_per_user(messages: DataFrame, *by: Column | str) -> DataFrame:
    """Count ``messages_sent`` and ``messages_received`` per group and participant."""
    return explode_participants(messages).groupBy(*by, "user_id").agg(*message_counts())


def app_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union feed events (null ``is_sender``) with the message rows from `explode_participants`."""
    participants = explode_participants(messages).select("time", "user_id", "is_sender")
    return feed.select("time", "user_id", "action").unionByName(
        participants, allowMissingColumns=True
    )


def activity_per_user(activity: DataFrame, *by: Column | str) -> DataFrame:
    """Aggregate `app_activity` output into `ACTIVITY_COUNTS` per group and user.

    Signed-out events are grouped under a null ``user_id``.
    """
    feed_events = F.expr("count_if(is_sender IS NULL) AS feed_events")
    return activity.groupBy(*by, "user_id").agg(
        views(), likes(), *message_counts(), feed_events
    )


def service_metrics(user_activity: DataFrame, *by: str) -> DataFrame:
    """Aggregate `activity_per_user` output into each service's user count and totals per group."""
    return user_activity.groupBy(*by).agg(
        F.expr("count_if(feed_events > 0 AND user_id IS NOT NULL) AS feed_users"),
        *sum_columns("views", "likes"),
        pooled_ctr(),
        F.expr("count_if(messages_sent + messages_received > 0) AS message_users"),
        *sum_columns("messages_sent", "messages_received"),
    )


def daily_messaging_metrics(messages: DataFrame) -> DataFrame:
    """Count messages and exact distinct contacts per user-day, for both sent and received."""
    pair_counts = messages.groupBy(event_date(), "user_id", "receiver_id").count()
    return (
        explode_participants(pair_counts)
        .groupBy(*USER_DAY)
        .agg(
            sum_or_zero("count", where="is_sender").alias("messages_sent"),
            F.expr("count_if(is_sender AND partner_id IS NOT NULL) AS users_sent"),
            sum_or_zero("count", where="NOT is_sender").alias("messages_received"),
            F.expr("count_if(NOT is_sender) AS users_received"),
        )
    )


def inner_join_user_days(feed_days: DataFrame, message_days: DataFrame) -> DataFrame:
    """Join user-days with both a feed event and a sent message. Only receiving does not qualify."""
    return feed_days.join(message_days.where("messages_sent > 0"), list(USER_DAY))


def outer_join_user_days(feed_days: DataFrame, message_days: DataFrame) -> DataFrame:
    """Full outer join on user-day, filling the unused service's counts with zeros."""
    return feed_days.join(message_days, list(USER_DAY), "full").fillna(0)


def combined_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return feed and messaging metrics for each day on which a user used both services."""
    return inner_join_user_days(
        feed_per_user(feed, event_date()), daily_messaging_metrics(messages)
    )


def uses_both_services() -> Column:
    """Return whether a combined activity row has both a feed event and a sent message."""
    return F.expr("feed_events > 0 AND messages_sent > 0 AS uses_both")


def daily_app_kpis(
    user_days: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute DAU, total counts, CTR, per-user averages and ``extra_aggs`` per ``day``."""
    count_columns = [name for name in APP_COUNTS if name in user_days.columns]
    return (
        user_days.groupBy(*by, F.col("event_date").alias("day"))
        .agg(F.count("user_id").alias("dau"), *extra_aggs, *sum_columns(*count_columns))
        .withColumn("ctr", ctr())
        .selectExpr(
            "*",
            "try_divide(views, dau) AS views_per_user",
            "try_divide(likes, dau) AS likes_per_user",
            "try_divide(messages_sent, dau) AS messages_per_user",
        )
    )


def user_totals(user_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``days``, total counts and ``mean_ctr`` (unweighted mean of daily CTR) per user."""
    count_columns = [name for name in APP_COUNTS if name in user_days.columns]
    return user_days.groupBy(*by, "user_id").agg(
        F.count("*").alias("days"),
        *sum_columns(*count_columns),
        F.avg(ctr()).alias("mean_ctr"),
    )


def get_latest_profile(
    events: DataFrame, by: Sequence[str], *count_aggs: Column
) -> DataFrame:
    """Return the gender, age and os of each group's latest event, plus additive ``count_aggs``.

    Timestamp ties resolve to the profile that sorts last. Events are first reduced to the latest
    time per distinct profile, because that allows a hash aggregate, whereas comparing profiles
    requires a sort aggregate.
    """
    profiles = events.groupBy(*by, *PROFILE_COLUMNS).agg(
        F.max("time").alias("time"), *count_aggs
    )
    count_columns = profiles.drop(*by, *PROFILE_COLUMNS, "time").columns
    return (
        profiles.groupBy(*by)
        .agg(
            F.max(F.struct("time", *PROFILE_COLUMNS)).alias("latest"),
            *sum_columns(*count_columns),
        )
        .select(
            *by,
            *(F.col("latest")[name].alias(name) for name in PROFILE_COLUMNS),
            *count_columns,
        )
    )


def explode_segments(df: DataFrame) -> DataFrame:
    """Unpivot the profile columns into ``dimension`` (name) and ``segment`` (string value)."""
    segments = [
        (name, F.expr(f"coalesce(string({name}), 'unknown')"))
        for name in PROFILE_COLUMNS
    ]
    return cross_join_values(df, ["dimension", "segment"], segments).drop(
        *PROFILE_COLUMNS
    )
