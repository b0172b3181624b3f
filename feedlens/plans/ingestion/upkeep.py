"""Data quality audits for the event tables, and upserts of late-arriving data into derived tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.checkpoints import materialize, resolve_output_dir
from feedlens.functions.clock import event_date
from feedlens.functions.measures import ctr, likes, sum_columns, views
from feedlens.operators.activity import USER_DAY, filter_post_events, filter_signed_in
from feedlens.operators.quality import (
    audit_feed,
    audit_messages,
    compute_late_data_impact,
)
from feedlens.periods import Period
from feedlens.sinks.datasets import create_partitioned_writer, replace_partitions
from feedlens.sinks.dated_table import DatedTable
from feedlens.sinks.rollup import Rollup
from feedlens.sources.schemas import FEED
from feedlens.sources.tables import read_feed, read_messages, read_table
from feedlens.task_size import WHOLE_ROW_TASK_BYTES, materialize_in_small_tasks

_USER_DAYS_SCHEMA = """event_date date, user_id bigint, views bigint, likes bigint, posts bigint,
    ctr double, loads bigint, last_loaded_at timestamp_ntz,
    last_load_views bigint, last_load_likes bigint"""


def event_quality_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date = date.min,
) -> DataFrame:
    """Count missing values, unknown actions, duplicates and late rows per event table and day.

    Audits days from ``since`` on, overwrites their ``event_quality`` partitions and returns them.
    """
    feed = read_feed(spark, data_dir, Period.since(since))
    messages = read_messages(spark, data_dir, Period.since(since))
    # To detect duplicates, each task holds all its distinct rows on both sides of the shuffle.
    audit = materialize_in_small_tasks(
        audit_feed(feed).unionByName(audit_messages(messages)),
        events=feed.unionByName(messages, allowMissingColumns=True),
        limits=WHOLE_ROW_TASK_BYTES,
    )
    path = f"{resolve_output_dir(spark, output_dir)}/event_quality"
    replace_partitions(audit, path, "day", small=True)
    return audit


def user_day_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dates_per_step: int = 14,
) -> DataFrame:
    """Incrementally merge new loads of feed events, including late arrivals, into ``user_days``.

    A load is all rows with the same ``loaded_at`` date. Loads are applied oldest first. A backlog
    is split into at least two batches of at most ``dates_per_step`` loads. Progress is checkpointed
    after each, so an interruption loses at most one batch. The next run reprocesses the last
    applied load, since that day may have been incomplete. Returns the stored table.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/user_days"
    schema = StructType.fromDDL(_USER_DAYS_SCHEMA)
    rollup = Rollup(
        spark, path, schema, USER_DAY, _merge_user_days, ["posts"], small_keys=True
    )
    load_period = Period.since(date.fromisoformat(rollup.resume() or str(date.min)))
    events = read_table(
        spark, data_dir, FEED, where={"loaded_at": load_period.holds("loaded_at")}
    )
    per_post = (
        filter_signed_in(events)
        .groupBy(
            F.to_date("loaded_at").alias("load"), event_date(), "user_id", "post_id"
        )
        .agg(views(), likes(), F.max("loaded_at").alias("last_loaded_at"))
    )
    # Stage by load date so the source is scanned once and each batch reads only its own partitions.
    staging = DatedTable(spark, f"{path}_staging/loads", "load")
    create_partitioned_writer(per_post, ["load"], small=False).option(
        "partitionOverwriteMode", "static"
    ).parquet(staging.path, mode="overwrite")
    pending_dates = staging.dates()
    batch_size = max(1, min(dates_per_step, (len(pending_dates) + 1) // 2))
    for start in range(0, len(pending_dates), batch_size):
        batch_dates = pending_dates[start : start + batch_size]
        batch = staging.read(per_post.schema, batch_dates)
        increments = batch.groupBy(*USER_DAY, "load").agg(
            *sum_columns("views", "likes"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        posts = filter_post_events(batch).selectExpr(
            *USER_DAY, "'posts' AS counter", "post_id AS member"
        )
        rollup.merge(str(batch_dates[-1]), materialize(increments), posts)
    return rollup.read().drop("last_load_views", "last_load_likes")


def _merge_user_days(rows: DataFrame) -> DataFrame:
    """Merge each user-day's stored row (null ``load``) with its per-load increments.

    Stored rows track their last load's counts so it can be reprocessed without double counting.
    """
    stored_filter = "FILTER (WHERE load IS NULL)"
    is_reprocessed = f"to_date(max(last_loaded_at) {stored_filter}) <=> min(load)"
    count_columns = ("views", "likes")
    agg_exprs = [
        *(
            f"sum({c}) - IF({is_reprocessed}, max(last_load_{c}) {stored_filter}, 0) AS {c}"
            for c in count_columns
        ),
        *(f"max_by({c}, load) AS last_load_{c}" for c in count_columns),
        f"coalesce(max(loads), 0) + count(load) - int({is_reprocessed}) AS loads",
        "max(last_loaded_at) AS last_loaded_at",
    ]
    merged = rows.groupBy(*USER_DAY).agg(*map(F.expr, agg_exprs), *sum_columns("posts"))
    return merged.withColumn("ctr", ctr())


def late_bucket_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date = date.min,
) -> DataFrame:
    """Correct the stored 15-minute feed metrics for late events and return the affected buckets.

    Buckets missing from ``feed_quarter_hours`` are first inserted as originally published, without
    late rows. Buckets whose metrics differ when computed from all events are then upserted; the
    rest are unchanged. Only days on or after ``since`` are processed.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/feed_quarter_hours"
    table = DatedTable(spark, path, "day", small=True)
    metrics = materialize(
        compute_late_data_impact(read_feed(spark, data_dir, Period.since(since)))
    )

    def to_table_schema(rows: DataFrame, prefix: str) -> DataFrame:
        count_columns = [
            F.col(prefix + name).alias(name) for name in ("users", "views", "likes")
        ]
        return rows.select(
            F.to_date("ts").alias("day"), "ts", *count_columns
        ).withColumn("ctr", ctr())

    table.append_new(to_table_schema(metrics, prefix="first_"), ["ts"])
    table.upsert(to_table_schema(metrics, prefix=""), ["ts"])
    return metrics.where("late_rows > 0").withColumn("ctr", ctr())
