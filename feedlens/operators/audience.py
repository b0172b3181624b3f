"""Exact distinct user counts over calendar periods, rolling windows and cohorts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize
from feedlens.functions.clock import event_date, truncate_to_quarter_hour, week_start
from feedlens.functions.measures import ctr, likes, sum_or_zero, sum_columns, views
from feedlens.operators.activity import filter_signed_in, uses_both_services
from feedlens.operators.frames import complete, cross_join_values

# Window length in days for each active-user metric.
ACTIVE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}

_ENTITY_ID_COLUMNS = {"users": "user_id", "posts": "post_id"}


def count_by_previous_period(
    events: DataFrame, period: str, ids: Mapping[str, str], *count_aggs: Column
) -> DataFrame:
    """Count distinct IDs by ``period`` and the ``previous`` period in which they appeared.

    An occurrence is an ID's first in a range of periods exactly when it has no previous period in
    that range. Exact distinct counts for any range can therefore be summed from this table, whose
    size depends only on the number of periods. ``ids`` maps output names to ID columns;
    ``count_aggs`` are additive aggregates over all events, computed in the same pass.
    """
    id_columns = list(ids.values())
    entity_periods = events.groupingSets(
        [[period, name] for name in id_columns], period, *id_columns
    ).agg((F.grouping(id_columns[0]) == 0).alias("carries_counts"), *count_aggs)
    count_columns = entity_periods.drop(period, *id_columns, "carries_counts").columns
    previous_period = F.lag(period).over(
        Window.partitionBy(*id_columns).orderBy(period)
    )
    return (
        entity_periods.withColumn("previous", previous_period)
        .groupBy(period, "previous")
        .agg(
            *(F.count(column).alias(name) for name, column in ids.items()),
            *sum_columns(*count_columns, where="carries_counts"),
        )
    )


def calendar_totals(feed: DataFrame) -> DataFrame:
    """Compute users, posts, actions, views, likes and CTR per day, week and month, and overall."""
    period_counts = count_by_previous_period(
        feed.withColumn("day", event_date()),
        "day",
        _ENTITY_ID_COLUMNS,
        F.count("*").alias("actions"),
        views(),
        likes(),
    )
    day = F.col("day")
    grains = [
        ("day", day),
        ("week", week_start(day)),
        ("month", F.trunc(day, "month")),
        ("total", F.lit(None).cast("date")),
    ]
    return (
        cross_join_values(period_counts, ["grain", "start"], grains)
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min(day)).alias("period_start"),
            *sum_columns(
                "users", "posts", where="previous IS NULL OR previous < start"
            ),
            *sum_columns("actions", "views", "likes"),
        )
        .drop("start")
        .withColumn("ctr", ctr())
    )


def intraday_totals(feed: DataFrame) -> DataFrame:
    """Compute feed metrics per quarter hour, with running totals since midnight (``_so_far``)."""
    period_counts = count_by_previous_period(
        feed.select("*", truncate_to_quarter_hour()),
        "ts",
        _ENTITY_ID_COLUMNS,
        views(),
        likes(),
    )
    day_window = Window.partitionBy(F.to_date("ts")).orderBy("ts")
    return (
        period_counts.groupBy("ts")
        .agg(
            *sum_columns("users", "posts", "views", "likes"),
            sum_or_zero(
                "users", where="previous IS NULL OR previous < to_date(ts)"
            ).alias("arrivals"),
        )
        .withColumns(
            {
                "ctr": ctr(),
                "users_so_far": F.sum("arrivals").over(day_window),
                "views_so_far": F.sum("views").over(day_window),
                "likes_so_far": F.sum("likes").over(day_window),
            }
        )
        .withColumn("ctr_so_far", ctr("likes_so_far", "views_so_far"))
        .drop("arrivals")
    )


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one row per calendar ``day`` from the first through the last ``day`` in ``df``."""
    date_range = df.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    return date_range.select(F.explode("days").alias("day"))


def explode_rolling_windows(df: DataFrame) -> DataFrame:
    """Replicate each row for every ``day`` whose longest rolling window includes it.

    ``age`` is the number of days since the row's original date.
    """
    day_offsets = F.explode(
        F.sequence(F.lit(0), F.lit(max(ACTIVE_WINDOWS.values()) - 1))
    )
    return df.withColumn("age", day_offsets).withColumn("day", F.date_add("day", "age"))


def active_users(events: DataFrame) -> DataFrame:
    """Compute exact ``dau``, ``wau``, ``mau`` and ``new_users`` per day, even without events."""
    dated_events = filter_signed_in(events).withColumn("day", event_date())
    period_counts = materialize(
        count_by_previous_period(dated_events, "day", {"users": "user_id"})
    )

    def count_active_users(days: int) -> Column:
        first_in_window = f"previous IS NULL OR datediff(day, previous) >= {days}"
        return sum_or_zero("users", where=f"age < {days} AND ({first_in_window})")

    daily_counts = (
        explode_rolling_windows(period_counts)
        .groupBy("day")
        .agg(
            *(
                count_active_users(days).alias(name)
                for name, days in ACTIVE_WINDOWS.items()
            ),
            sum_or_zero("users", where="age = 0 AND previous IS NULL").alias(
                "new_users"
            ),
        )
    )
    return complete(
        daily_counts, build_date_spine(period_counts), [*ACTIVE_WINDOWS, "new_users"]
    )


def service_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return ``service, day, user_id`` for every feed event and sent message."""

    def tag_service(events: DataFrame, service: str) -> DataFrame:
        return events.select(
            F.lit(service).alias("service"), event_date().alias("day"), "user_id"
        )

    return tag_service(feed, "feed").unionByName(tag_service(messages, "messenger"))


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute retention by first-activity cohort and ``days_since`` from `service_events` output.

    Each user's active days are shuffled as bitmaps, with 64 days per row.
    """
    activity_bitmaps = (
        filter_signed_in(events)
        .groupBy(
            "service", "user_id", F.expr("day - pmod(unix_date(day), 64) AS page_start")
        )
        .agg(
            F.expr("bit_or(1L << pmod(unix_date(day), 64)) AS bits"),
            F.min("day").alias("first"),
        )
    )
    cohort_date = F.min("first").over(Window.partitionBy("service", "user_id"))
    cohort_window = Window.partitionBy("service", "cohort_date").orderBy("days_since")
    return (
        activity_bitmaps.withColumn("cohort_date", cohort_date)
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .where("bit_get(bits, bit) = 1")
        .withColumn("day", F.date_add("page_start", "bit"))
        .groupBy(
            "service",
            "cohort_date",
            F.datediff("day", "cohort_date").alias("days_since"),
        )
        .agg(F.count("*").alias("users"))
        .withColumn("cohort_size", F.first("users").over(cohort_window))
        .withColumn("retention", F.col("users") / F.col("cohort_size"))
    )


def service_segment() -> Column:
    """Classify a combined activity row by services used: both, feed_only or messenger_only."""
    return (
        F.when(uses_both_services(), "both")
        .when(F.col("feed_events") > 0, "feed_only")
        .otherwise("messenger_only")
        .alias("segment")
    )


def weekly_segment_transitions(events: DataFrame) -> DataFrame:
    """Count users per week-over-week segment transition from `service_events` output.

    Only active user-weeks are stored. Each produces its incoming transition and, if the user has
    no activity the next week, an outgoing transition to ``inactive``.
    """
    is_feed = F.col("service") == "feed"
    # Keep signed-out events: the null user is not counted, but still affects the date range.
    user_weeks = (
        events.groupBy("user_id", week_start(F.col("day")).alias("week"))
        .agg(
            F.count_if(is_feed).alias("feed_events"),
            F.count_if(~is_feed).alias("messages_sent"),
        )
        .select("user_id", "week", service_segment())
    )
    user_window = Window.partitionBy("user_id").orderBy("week")
    week = F.col("week")
    segment = F.col("segment")
    next_week = F.date_add("week", 7)
    was_active = F.lag(next_week).over(user_window) == week
    segment_history = user_weeks.withColumns(
        {
            "before": F.when(was_active, F.lag(segment).over(user_window)).otherwise(
                "inactive"
            ),
            "stays": F.lead(week).over(user_window).eqNullSafe(next_week),
        }
    )
    keys = ["week_start", "from_segment", "to_segment"]
    is_active = F.col("to_segment") != "inactive"
    transitions = materialize(
        cross_join_values(
            segment_history,
            keys,
            [(week, F.col("before"), segment), (next_week, segment, "inactive")],
        )
        .where(is_active | ~F.col("stays"))
        .groupBy(keys)
        .agg(F.count("user_id").alias("users"))
    )
    first_week, last_week = (
        transitions.where(is_active)
        .agg(F.min("week_start"), F.max("week_start"))
        .first()
    )
    in_range = (F.col("week_start") > F.lit(first_week)) & (
        F.col("week_start") <= F.lit(last_week)
    )
    return transitions.where(in_range & (F.col("users") > 0))
