"""Data quality checks for event tables, and the impact of late events on published metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.clock import event_date, truncate_to_quarter_hour
from feedlens.functions.measures import likes, sum_or_zero, sum_columns, views
from feedlens.sources.schemas import PROFILE_COLUMNS

ALLOWED_LATENESS = "15 minutes"
_WINDOW_CLOSE_INTERVAL = f"(INTERVAL 15 minutes + INTERVAL {ALLOWED_LATENESS})"

# The quarter-hour window `ts` closes at its end plus the allowed lateness; rows loaded before then
# are on time. A whole-second check short-circuits the costlier timestamp addition for on-time rows.
WINDOW_CLOSE_TIME = f"ts + {_WINDOW_CLOSE_INTERVAL}"
IS_ON_TIME = f"""(unix_timestamp(loaded_at) - unix_timestamp(ts) < bigint({_WINDOW_CLOSE_INTERVAL}::INTERVAL SECOND)
    OR loaded_at < {WINDOW_CLOSE_TIME})"""


def audit_feed(feed: DataFrame) -> DataFrame:
    """Count the feed rows that fail each data quality check, per day."""
    unknown_action = "action IS NULL OR action NOT IN ('view', 'like')"
    return _audit_events(
        feed, "feed", "post_id", _any_null("exp_group"), unknown_action
    )


def audit_messages(messages: DataFrame) -> DataFrame:
    """Count the message rows that fail each check per day, with the same schema as `audit_feed`."""
    return _audit_events(
        messages,
        "messenger",
        "receiver_id",
        missing_arm="false",
        unknown_action="false",
    )


def _audit_events(
    events: DataFrame,
    source: str,
    target_column: str,
    missing_arm: str,
    unknown_action: str,
) -> DataFrame:
    payload_columns = events.drop("loaded_at").columns
    deduplicated = events.groupBy(payload_columns).agg(
        F.expr("count(*) AS events"),
        F.expr(f"count_if(loaded_at > time + INTERVAL {ALLOWED_LATENESS}) AS late"),
        F.expr("count_if(loaded_at < time) AS early"),
    )
    checks = {
        "missing_user": _any_null("user_id"),
        "missing_target": _any_null(target_column),
        "missing_profile": _any_null(*PROFILE_COLUMNS),
        "missing_arm": missing_arm,
        "unknown_action": unknown_action,
        "complete": f"NOT ({_any_null(*payload_columns)})",
    }
    return deduplicated.groupBy(
        F.lit(source).alias("source"), event_date().alias("day")
    ).agg(
        *sum_columns("events"),
        *(
            sum_or_zero("events", where=check).alias(name)
            for name, check in checks.items()
        ),
        sum_or_zero("events - 1").alias("repeats"),
        *sum_columns("late", "early"),
    )


def _any_null(*names: str) -> str:
    return " OR ".join(f"{name} IS NULL" for name in names)


def compute_late_data_impact(feed: DataFrame) -> DataFrame:
    """Count ``late_rows`` per quarter hour and compute feed metrics with and without them.

    Columns prefixed with ``first_`` exclude late rows.
    """
    per_user = (
        feed.select("*", truncate_to_quarter_hour())
        .selectExpr("*", f"{IS_ON_TIME} AS in_time")
        .groupBy("ts", "user_id")
        .agg(
            F.expr("count_if(NOT in_time) AS late_rows"),
            F.expr("any(in_time) AS seen_in_time"),
            views("in_time").alias("first_views"),
            likes("in_time").alias("first_likes"),
            views(),
            likes(),
        )
    )
    return per_user.groupBy("ts").agg(
        *sum_columns("late_rows"),
        F.expr("count_if(seen_in_time AND user_id IS NOT NULL) AS first_users"),
        *sum_columns("first_views", "first_likes"),
        F.expr("count(user_id) AS users"),
        *sum_columns("views", "likes"),
    )
