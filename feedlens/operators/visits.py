"""Sessionization of each user's feed and messenger events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.arguments import require_positive
from feedlens.functions.clock import minutes
from feedlens.functions.measures import likes, sum_columns, views
from feedlens.operators.activity import filter_signed_in

_COUNT_COLUMNS = ("feed_events", "views", "likes", "messages_sent")
_SERVICES = ("feed", "messenger")
_BOUNDARY_AGGREGATES = {"first": F.min, "last": F.max}


def sessionize_events(
    feed: DataFrame, messages: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return one row per user session (visit), which ends after ``gap_minutes`` of inactivity.

    Events in a tumbling window of that length always share a session, so they are pre-aggregated
    before the shuffle. This limits the sort to one row per window, even for very active users.
    """
    require_positive(gap_minutes=gap_minutes)
    events = feed.selectExpr("user_id", "time", "time AS feed", "action").unionByName(
        messages.selectExpr("user_id", "time", "time AS messenger"),
        allowMissingColumns=True,
    )
    boundary_specs = [
        (f"{end}_{name}", agg_fn, name)
        for end, agg_fn in _BOUNDARY_AGGREGATES.items()
        for name in _SERVICES
    ]
    first_time = F.least("first_feed", "first_messenger")
    last_time = F.greatest("last_feed", "last_messenger")
    user_window = Window.partitionBy("user_id").orderBy("interval")
    is_new_session = first_time >= F.lag(last_time).over(user_window) + minutes(
        gap_minutes
    )
    return (
        filter_signed_in(events)
        .groupBy(
            "user_id",
            F.window("time", f"{gap_minutes} minutes").start.alias("interval"),
        )
        .agg(
            F.count("feed").alias("feed_events"),
            views(),
            likes(),
            F.count("messenger").alias("messages_sent"),
            *(agg_fn(service).alias(name) for name, agg_fn, service in boundary_specs),
        )
        .withColumn("visit", F.count_if(is_new_session).over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            *sum_columns(*_COUNT_COLUMNS),
            *(agg_fn(name).alias(name) for name, agg_fn, _ in boundary_specs),
        )
        .withColumns({"first_time": first_time, "last_time": last_time})
        .select(
            "user_id",
            "first_time",
            "last_time",
            *_COUNT_COLUMNS,
            *map(_service_at_boundary, _BOUNDARY_AGGREGATES),
        )
    )


def _service_at_boundary(end: str) -> Column:
    in_feed, in_messenger = (
        F.col(f"{end}_{name}") == F.col(f"{end}_time") for name in _SERVICES
    )
    service = (
        F.when(in_feed & in_messenger, "both")
        .when(in_feed, "feed")
        .otherwise("messenger")
    )
    return service.alias(f"{end}_service")
