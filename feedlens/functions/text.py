"""Message templates for reports and alerts. Each template reads its input columns by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.clock import format_time_of_day


def format_two_decimals(number: Column, unit: str = "") -> Column:
    """Format a number to two decimals, rounding half to even, or return ``n/a`` if it is null."""
    formatted = F.call_function("format_number", number, F.lit("0.00"))
    return F.coalesce(F.concat(formatted, F.lit(unit)), F.lit("n/a"))


def feed_summary() -> Column:
    """Format the daily feed summary, with CTR as a fraction."""
    return F.format_string(
        "News feed on %s\nDAU: %d\nViews: %d\nLikes: %d\nCTR: %s",
        F.col("day").cast("string"),
        "dau",
        "views",
        "likes",
        format_two_decimals(F.col("ctr")),
    )


def app_summary() -> Column:
    """Format the daily feed and messenger summary, with CTR as a percentage."""
    return F.format_string(
        "Feed and messenger on %s\nDAU: %d\nViews: %d\nLikes: %d\nCTR: %s\nMessages: %d",
        F.col("day").cast("string"),
        "dau",
        "views",
        "likes",
        format_two_decimals(100 * F.col("ctr"), "%"),
        "messages_sent",
    )


def period_summary() -> Column:
    """Format the feed and messenger summary for a date range, with CTR as a percentage."""
    return F.format_string(
        "Feed and messenger from %s to %s\nUsers: %d\nMean DAU: %s\n"
        "Views: %d\nLikes: %d\nCTR: %s\nMessages: %d",
        F.col("first_day").cast("string"),
        F.col("last_day").cast("string"),
        "users",
        format_two_decimals(F.col("mean_dau")),
        "views",
        "likes",
        format_two_decimals(100 * F.col("ctr"), "%"),
        "messages_sent",
    )


def alert_message() -> Column:
    """Format the alert message, or return an empty string if the row is not an alert."""
    message = F.format_string(
        "Metric %s\nCurrent value: %s\nChange from the previous value: %s\nTime: %s",
        "metric",
        format_two_decimals(F.col("value")),
        format_two_decimals(F.col("change_pct"), "%"),
        format_time_of_day("ts"),
    )
    return F.when(F.col("is_alert"), message).otherwise("")
