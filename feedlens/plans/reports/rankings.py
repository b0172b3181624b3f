"""Top user and top post rankings: daily CSV exports and historical backfills."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlens.checkpoints import materialize, resolve_output_dir
from feedlens.functions.clock import event_date
from feedlens.operators.activity import (
    combined_user_days,
    feed_per_user,
    post_metrics,
    messages_sent_per_user,
    user_totals,
    inner_join_user_days,
)
from feedlens.operators.leaders import (
    daily_top_posts,
    top_users_by_mean_ctr,
    top_posts_by_likes,
    rolling_top_users,
)
from feedlens.periods import Period
from feedlens.plans.defaults import APP_REPORT_DAYS, REPORT_DATE, TOP_K
from feedlens.sinks.datasets import replace_partitions, replace_ranking_csv
from feedlens.sources.tables import read_feed, read_messages


def top_users(user_days: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` users by mean daily CTR from the output of `combined_user_days`."""
    return top_users_by_mean_ctr(user_totals(user_days).drop("days"), k)


def yesterdays_top_posts(
    spark: SparkSession, data_dir: str, as_of: date, k: int
) -> DataFrame:
    """Return the top ``k`` posts by likes for the day before ``as_of``."""
    return top_posts_by_likes(
        post_metrics(read_feed(spark, data_dir, Period.days_before(as_of, 1))), k
    )


def top_users_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORT_DATE,
    days: int = APP_REPORT_DAYS,
    k: int = TOP_K,
) -> DataFrame:
    """Export the top users by mean daily CTR, among those active in both services, as CSV."""
    period = Period.days_before(as_of, days)
    feed = read_feed(spark, data_dir, period)
    messages = read_messages(spark, data_dir, period)
    ranking = top_users(combined_user_days(feed, messages), k)
    return replace_ranking_csv(
        ranking, f"{resolve_output_dir(spark, output_dir)}/top_users"
    )


def top_posts_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORT_DATE,
    k: int = TOP_K,
) -> DataFrame:
    """Export yesterday's most liked posts, with coverage, views and CTR, as a CSV file."""
    ranking = yesterdays_top_posts(spark, data_dir, as_of, k)
    return replace_ranking_csv(
        ranking, f"{resolve_output_dir(spark, output_dir)}/top_posts"
    )


def top_posts_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, k: int = TOP_K
) -> DataFrame:
    """Backfill the daily top posts by likes over the full history, partitioned by day."""
    rankings = materialize(daily_top_posts(read_feed(spark, data_dir), k))
    path = f"{resolve_output_dir(spark, output_dir)}/top_posts_history"
    replace_partitions(rankings, path, "day", small=True)
    return rankings


def top_users_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: int = APP_REPORT_DAYS,
    k: int = TOP_K,
) -> DataFrame:
    """Backfill the top user rankings over the full history, partitioned by report date."""
    user_days = inner_join_user_days(
        feed_per_user(read_feed(spark, data_dir), event_date()),
        messages_sent_per_user(read_messages(spark, data_dir), event_date()),
    ).select("event_date", "user_id", "views", "likes")
    rankings = materialize(rolling_top_users(user_days, days, k))
    path = f"{resolve_output_dir(spark, output_dir)}/top_users_history"
    replace_partitions(rankings, path, "report_date", small=True)
    return rankings
