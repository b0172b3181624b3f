"""15-minute window aggregates of the feed, each emitted once when its window closes.

Files must arrive in ``loaded_at`` order. Rows loaded more than the allowed lateness after their
window ends are dropped; `late_bucket_repair` handles those.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.checkpoints import resolve_output_dir
from feedlens.functions.clock import minutes, truncate_to_quarter_hour, to_utc_instant
from feedlens.functions.measures import ctr, likes, sum_columns, views
from feedlens.operators.quality import ALLOWED_LATENESS, IS_ON_TIME
from feedlens.sources.schemas import FEED
from feedlens.sources.tables import read_stream
from feedlens.streaming.runner import run_streams


def closed_quarter_hours(events: DataFrame, count_exprs: Sequence[Column]) -> DataFrame:
    """Return a stream of ``ts``, exact ``feed_users`` and additive ``count_exprs`` per window.

    A 15-minute window closes, and its state is evicted, when a row arrives whose event time and
    load time are both past its allowed lateness. A device with a fast clock cannot close it early.
    """
    watermarked = (
        events.where(IS_ON_TIME)
        .withColumn("clock", to_utc_instant(F.least("time", "loaded_at")))
        .withWatermark("clock", ALLOWED_LATENESS)
    )
    # The watermark tracks ingestion progress, but must close each row's own window. Spark tags the
    # event-time column in its metadata, so that metadata is moved to the window end column.
    watermark_metadata = watermarked.schema["clock"].metadata
    window_end = to_utc_instant(F.col("ts"), plus=minutes(15)).alias(
        "end", metadata=watermark_metadata
    )
    per_user = (
        watermarked.select(*events.columns, window_end)
        .groupBy("end", "ts", "user_id")
        .agg(*count_exprs)
    )
    count_names = per_user.columns[-len(count_exprs) :]
    return (
        per_user.groupBy("end", "ts")
        .agg(F.count("user_id").alias("feed_users"), *sum_columns(*count_names))
        .drop("end")
    )


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Append each 15-minute window's feed metrics to ``closed_quarter_hours`` once it closes.

    The run fails if an out-of-order file contains rows for a window that has already closed.
    """
    output_root = resolve_output_dir(spark, output_dir)
    path = f"{output_root}/closed_quarter_hours"
    events = read_stream(spark, data_dir, FEED).select("*", truncate_to_quarter_hour())
    window_metrics = closed_quarter_hours(
        events, [F.count("*").alias("events"), views(), likes()]
    ).select("ts", "events", "feed_users", "views", "likes", ctr())
    writer = window_metrics.writeStream.format("parquet").option("path", path)
    run_streams(spark, {"closed_quarter_hours": writer}, output_root, every)
    return spark.read.schema(window_metrics.schema).parquet(path)
