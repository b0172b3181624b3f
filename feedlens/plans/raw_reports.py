"""End-to-end job that ingests the raw exports and publishes the daily reports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.checkpoints import resolve_output_dir
from feedlens.plans.defaults import REPORT_DATE
from feedlens.plans.ingestion.exports import (
    feed_export_load,
    get_loaded_events_dir,
    message_export_load,
)
from feedlens.plans.reports.daily import app_daily_report, feed_daily_report
from feedlens.session import run_concurrently
from feedlens.sources.schemas import FEED, MESSAGES
from feedlens.sources.tables import require_columns


def raw_exports_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORT_DATE
) -> DataFrame:
    """Load both services' exports and publish both daily reports from the stored tables.

    Nothing is published if a required column is missing or has the wrong type in any stored file.
    Returns the daily metrics of the ``feed`` and ``app`` reports.
    """
    folder = resolve_output_dir(spark, output_dir)
    events_dir = get_loaded_events_dir(folder)

    def load_feed() -> None:
        feed_export_load(spark, data_dir, folder)
        require_columns(
            spark, events_dir, FEED, ["user_id", "post_id", "action", "time"]
        )

    def load_messages() -> None:
        message_export_load(spark, data_dir, folder)
        require_columns(spark, events_dir, MESSAGES, ["user_id", "receiver_id", "time"])

    run_concurrently(spark, load_feed, load_messages)
    report_jobs = [
        partial(job, spark, events_dir, folder, as_of=as_of)
        for job in (feed_daily_report, app_daily_report)
    ]
    feed_report, app_report = run_concurrently(spark, *report_jobs)
    return (
        feed_report.withColumn("report", F.lit("feed"))
        .unionByName(
            app_report.withColumn("report", F.lit("app")), allowMissingColumns=True
        )
        .select("report", "day", "dau", "views", "likes", "ctr", "messages_sent")
    )
