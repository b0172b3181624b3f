"""Top-k rankings of posts by likes and users by mean CTR."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.arguments import require_positive
from feedlens.checkpoints import materialize
from feedlens.functions.clock import event_date
from feedlens.functions.measures import ctr, likes, views
from feedlens.operators.activity import filter_post_events, user_totals
from feedlens.operators.frames import broadcast_if_small
from feedlens.operators.ranking import top_k


def top_posts_by_likes(posts: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` posts with the most ``likes``, breaking ties by lowest id."""
    return top_k(posts, [F.desc("likes"), F.asc("post_id")], k, by)


def top_users_by_mean_ctr(
    users: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` users with the highest ``mean_ctr``, breaking ties by lowest id.

    Means are compared to nine decimals, so floating-point summation order cannot break a tie.
    """
    return top_k(
        users, [F.round("mean_ctr", 9).desc_nulls_last(), F.asc("user_id")], k, by
    )


def daily_top_posts(feed: DataFrame, k: int) -> DataFrame:
    """Return each day's ``k`` most liked posts, with their distinct user count as ``coverage``.

    Ranking needs only additive counts. Counting distinct users shuffles every post and user pair,
    so it is done afterwards for the top posts only.
    """
    events = filter_post_events(feed).withColumn("day", event_date())
    posts = events.groupBy("day", "post_id").agg(views(), likes())
    top_posts = materialize(top_posts_by_likes(posts, k, by=["day"]))
    return (
        events.join(
            broadcast_if_small(top_posts, top_posts.count()), ["day", "post_id"]
        )
        .groupBy(top_posts.columns)
        .agg(F.count_distinct("user_id").alias("coverage"))
        .select("day", "rank", "post_id", "coverage", "views", "likes", ctr())
    )


def rolling_top_users(user_days: DataFrame, days: int, k: int) -> DataFrame:
    """Return the top ``k`` users over the ``days`` days before each ``report_date``.

    Report dates are the days that follow a day with activity.
    """
    require_positive(days=days)
    user_days = materialize(user_days)
    report_dates = user_days.selectExpr(
        "date_add(event_date, 1) AS report_date"
    ).distinct()
    report_date_range = F.sequence(
        F.date_add("event_date", 1), F.date_add("event_date", days)
    )
    windows = (
        # Repartition by user first so that rows are exploded after the shuffle, not before it.
        user_days.repartition("user_id")
        .withColumn("report_date", F.explode(report_date_range))
        .join(F.broadcast(report_dates), "report_date", "left_semi")
    )
    return top_users_by_mean_ctr(
        user_totals(windows, ["report_date"]), k, by=["report_date"]
    )
