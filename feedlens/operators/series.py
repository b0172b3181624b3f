"""Metric time series in long format: one row per series and point, with ``ts`` and ``value``.

A series has at most one point per quarter hour regardless of event volume, so its window partition
is bounded by the time range. Gaps are not filled: window frames are row-based, not time-based.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.clock import (
    minutes,
    timestamp_literal,
    truncate_to_quarter_hour,
    seconds_between,
    format_time_of_day,
)
from feedlens.functions.measures import change_pct, ctr, likes, sum_columns, views
from feedlens.operators.frames import cross_join_values, to_long

FEED_METRICS = ("feed_users", "views", "likes", "ctr")
MONITORED_METRICS = (*FEED_METRICS, "messages_sent", "messages_received")

# A point is scored against this many preceding points, and charted together with them.
HISTORY_POINTS = 19
CHART_POINTS = 20

# Which quarter hours are monitored: those with events in both services, or in any. With "any" an
# inactive service shows as zeros and can raise an alert; with "both" the quarter hour is skipped.
ServiceMode = Literal["both", "any"]


def union_app_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both services' events, batch or streaming, and add their quarter hour as ``ts``.

    ``user_id`` is set on feed events only, since only the feed's users are monitored.
    """
    feed_events = feed.selectExpr(
        "time", "loaded_at", "false AS is_message", "user_id", "action"
    )
    message_events = messages.selectExpr(
        "time", "loaded_at", "true AS is_message", "receiver_id"
    )
    events = feed_events.unionByName(message_events, allowMissingColumns=True)
    return events.select("*", truncate_to_quarter_hour())


def app_count_aggregates() -> list[Column]:
    """Return the additive aggregates over `union_app_events` that the monitored metrics need."""
    return [
        F.expr("count_if(NOT is_message) AS feed_events"),
        views(),
        likes(),
        F.expr("count_if(is_message) AS messages_sent"),
        F.expr("count(receiver_id) AS messages_received"),
    ]


def aggregate_app_quarter_hours(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute ``feed_users`` and the `app_count_aggregates` per quarter hour with any events."""
    return (
        union_app_events(feed, messages)
        .groupBy("ts")
        .agg(F.count_distinct("user_id").alias("feed_users"), *app_count_aggregates())
    )


def filter_both_services_active(quarter_hours: DataFrame) -> DataFrame:
    """Keep the quarter hours in which both services have events."""
    return quarter_hours.where("feed_events > 0 AND messages_sent > 0")


def to_monitored_points(
    quarter_hours: DataFrame, keys: Sequence[str] = (), services: ServiceMode = "both"
) -> DataFrame:
    """Unpivot rows with the `aggregate_app_quarter_hours` schema into the six monitored series."""
    monitored = {
        "both": filter_both_services_active(quarter_hours),
        "any": quarter_hours,
    }[services]
    return to_long(monitored.withColumn("ctr", ctr()), [*keys, "ts"], MONITORED_METRICS)


def with_history(
    points: DataFrame,
    series_keys: Sequence[str] = ("metric",),
    history: int = HISTORY_POINTS,
    charted: int = CHART_POINTS,
) -> DataFrame:
    """Add position, lag and history columns to each point. Spark prunes any that are unused.

    ``position`` is 0-based and ``is_latest`` marks the newest point. ``previous`` and ``change_pct``
    refer to the preceding point. ``history`` holds the non-null values of the preceding ``history``
    points, oldest first, and ``recent`` holds the last ``charted`` points including this one.
    """
    series_window = Window.partitionBy(*series_keys).orderBy("ts")
    history_window = series_window.rowsBetween(-history, -1)
    chart_window = series_window.rowsBetween(1 - charted, 0)
    return points.withColumns(
        {
            "position": (F.row_number().over(series_window) - 1).cast("long"),
            "is_latest": F.lead("ts").over(series_window).isNull(),
            "previous": F.lag("value").over(series_window),
            "history": F.collect_list(F.col("value").cast("double")).over(
                history_window
            ),
            "recent": F.collect_list(F.struct("ts", "value")).over(chart_window),
        }
    ).withColumn("change_pct", change_pct("value", "previous"))


def with_history_since(
    points: DataFrame, series_keys: Sequence[str], start: datetime
) -> DataFrame:
    """Return `with_history` for the points at or after ``start``.

    Points older than the required lookback are dropped first, to avoid building their histories.
    """
    is_in_range = F.col("ts") >= timestamp_literal(start)
    newest_first = Window.partitionBy(*series_keys).orderBy(F.desc("ts"))
    cumulative_window = newest_first.rowsBetween(Window.unboundedPreceding, 0)
    is_needed = F.count_if(~is_in_range).over(cumulative_window) <= HISTORY_POINTS
    pruned_points = (
        points.withColumn("needed", is_needed).where("needed").drop("needed")
    )
    return with_history(pruned_points, series_keys).where(is_in_range)


def explode_chart_points(points: DataFrame, *keys: Column | str) -> DataFrame:
    """Explode each point's ``recent`` array into rows, with ``points_back`` 0 for the newest."""
    newest_first = F.expr("posexplode(reverse(recent)) AS (points_back, point)")
    return (
        points.select(*keys, newest_first)
        .select(
            "*", "point.ts", format_time_of_day("point.ts").alias("hm"), "point.value"
        )
        .drop("point")
    )


def find_activity_gaps(quarter_hours: DataFrame) -> DataFrame:
    """Find each service's runs of consecutive quarter hours without events.

    Applies gaps-and-islands grouping to the output of `aggregate_app_quarter_hours`. Each active
    quarter hour starts a group that lasts until the next active one. The rest of the group is a
    gap, so rows for empty quarter hours never have to be generated.
    """
    feed_rows = F.col("feed_events")
    message_rows = F.col("messages_sent")
    service_activity = cross_join_values(
        quarter_hours,
        ["service", "is_active", "other_rows"],
        [
            ("feed", feed_rows > 0, message_rows),
            ("messenger", message_rows > 0, feed_rows),
        ],
    )
    service_window = Window.partitionBy("service").orderBy("ts")
    is_active = F.col("is_active")
    ts_end = F.col("ts") + minutes(15)
    gap_seconds = seconds_between(F.col("start_ts"), F.col("end_ts"))
    return (
        service_activity.withColumns(
            {
                "stretch": F.count_if(is_active).over(service_window),
                "next_ts": F.coalesce(F.lead("ts").over(service_window), ts_end),
            }
        )
        .groupBy("service", "stretch")
        .agg(
            F.min(F.when(is_active, ts_end).otherwise(F.col("ts"))).alias("start_ts"),
            F.max("next_ts").alias("end_ts"),
            *sum_columns("other_rows", where="NOT is_active"),
        )
        .withColumn("quarters", (gap_seconds / (15 * 60)).cast("long"))
        .where(F.col("quarters") > 0)
        .select("service", "start_ts", "end_ts", "quarters", "other_rows")
    )
