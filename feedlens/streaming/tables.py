"""Tables updated incrementally from both event streams, including arbitrarily late events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.checkpoints import cached, resolve_output_dir
from feedlens.functions.clock import event_date, truncate_to_quarter_hour
from feedlens.functions.measures import pooled_ctr, sum_columns
from feedlens.operators.activity import (
    ACTIVITY_COUNTS,
    USER_DAY,
    activity_per_user,
    app_activity,
    filter_signed_in,
    uses_both_services,
)
from feedlens.operators.frames import cross_join_values
from feedlens.sinks.rollup import Rollup
from feedlens.sources.schemas import FEED, MESSAGES
from feedlens.sources.tables import read_stream
from feedlens.streaming.runner import run_streams
from feedlens.task_size import materialize_in_small_tasks, small_tasks

_SOURCES = {"feed": FEED, "messenger": MESSAGES}

_USER_DAYS_SCHEMA = """event_date date, user_id bigint, views bigint, likes bigint, messages_sent bigint,
    messages_received bigint, feed_events bigint, uses_both boolean"""
_QUARTER_HOURS_SCHEMA = """event_date date, ts timestamp_ntz, feed_users bigint, views bigint,
    likes bigint, ctr double, message_users bigint, messages_sent bigint,
    messages_received bigint"""


def stream_event_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Write both event streams, each row exactly once, to tables partitioned by event date.

    Any batch job can use the ``archive`` directory as its data directory. Returns daily counts
    read back from the archive.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    archive_dir = f"{base_dir}/archive"
    writers = {}
    for source, table in _SOURCES.items():
        events = read_stream(spark, data_dir, table).select("*", event_date())
        writer = events.writeStream.format("parquet").partitionBy("event_date")
        writers[f"archive_{source}"] = writer.option("path", table.path(archive_dir))
    # Keep tasks small because each one sorts all its input rows by date before writing.
    with small_tasks(spark):
        run_streams(spark, writers, base_dir, every)
    return _count_archived_events(spark, archive_dir)


def _count_archived_events(spark: SparkSession, archive_dir: str) -> DataFrame:
    feed, messages = (
        spark.read.schema(table.schema)
        .parquet(table.path(archive_dir))
        .select(
            F.lit(source).alias("source"), event_date(), "user_id", "time", "loaded_at"
        )
        for source, table in _SOURCES.items()
    )
    events = feed.unionByName(messages)
    daily_counts = events.groupBy("source", "event_date").agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return materialize_in_small_tasks(daily_counts, events)


def stream_app_user_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``live_user_days``: each user's daily feed and messenger activity."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*USER_DAY)
            .agg(*sum_columns(*ACTIVITY_COUNTS))
            .select("*", uses_both_services())
        )

    base_dir = resolve_output_dir(spark, output_dir)
    schema = StructType.fromDDL(_USER_DAYS_SCHEMA)
    rollup = Rollup(spark, f"{base_dir}/live_user_days", schema, USER_DAY, sum_counts)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            activity_per_user(filter_signed_in(batch_df), event_date())
        ) as increments:
            rollup.merge_batch(batch_id, increments)

    writer = _read_activity_stream(spark, data_dir).writeStream.foreachBatch(
        process_batch
    )
    run_streams(spark, {"live_user_days": writer}, base_dir, every)
    return rollup.read().drop("feed_events")


def stream_metrics_15m(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``live_quarter_hours``: metrics for both services, with exact user counts."""
    keys = ("event_date", "ts")
    count_columns = ("views", "likes", "messages_sent", "messages_received")
    user_filters = {
        "feed_users": F.expr("feed_events > 0"),
        "message_users": F.expr("messages_sent + messages_received > 0"),
    }

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *sum_columns(*count_columns, *user_filters), pooled_ctr()
        )

    base_dir = resolve_output_dir(spark, output_dir)
    schema = StructType.fromDDL(_QUARTER_HOURS_SCHEMA)
    rollup = Rollup(
        spark,
        f"{base_dir}/live_quarter_hours",
        schema,
        keys,
        sum_counts,
        list(user_filters),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity_df = activity_per_user(
            batch_df, truncate_to_quarter_hour()
        ).withColumn("event_date", F.to_date("ts"))
        with cached(activity_df) as per_user:
            members = cross_join_values(
                filter_signed_in(per_user),
                ["counter", "is_member"],
                user_filters.items(),
            )
            rollup.merge_batch(
                batch_id,
                per_user.groupBy(*keys).agg(*sum_columns(*count_columns)),
                members.where("is_member").withColumnRenamed("user_id", "member"),
            )

    writer = _read_activity_stream(spark, data_dir).writeStream.foreachBatch(
        process_batch
    )
    run_streams(spark, {"live_quarter_hours": writer}, base_dir, every)
    return rollup.read().drop("event_date")


def _read_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_activity(
        *(read_stream(spark, data_dir, table) for table in (FEED, MESSAGES))
    )
