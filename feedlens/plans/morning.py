"""A single resumable job that publishes all scheduled morning outputs."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from time import sleep

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import files
from feedlens.checkpoints import resolve_output_dir
from feedlens.functions.clock import timestamp_literal
from feedlens.operators.isolation_forest import TREES
from feedlens.operators.series import HISTORY_POINTS
from feedlens.plans.defaults import AS_OF, SEED
from feedlens.plans.monitoring.alerts import anomaly_alert_run
from feedlens.plans.reports.daily import build_app_report_actions, feed_daily_report
from feedlens.session import run_concurrently
from feedlens.sources.tables import is_schema_failure

log = logging.getLogger(__name__)


def morning_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    history: int = HISTORY_POINTS,
    trees: int = TREES,
    thresholds_dir: str | None = None,
    seed: int = SEED,
    retries: int = 2,
    retry_delay_seconds: float = 30,
) -> DataFrame:
    """Publish both reports, both rankings and the alert check for one as-of time.

    Each output writes a completion record (receipt) on success, and a failed output does not block
    the others. Retries and restarts skip outputs that already have a receipt. Input schema errors
    are not retried. Returns one receipt per output, with the attempt that published it, its row
    count and a headline.
    """
    folder = resolve_output_dir(spark, output_dir)
    detector_options = {
        "history": history,
        "trees": trees,
        "thresholds_dir": thresholds_dir,
        "seed": seed,
    }
    run_alert_check = partial(anomaly_alert_run, as_of=as_of, **detector_options)

    def run_attempt(attempt: int) -> DataFrame:
        outputs = {
            "feed_report": partial(
                feed_daily_report, spark, data_dir, folder, as_of=as_of.date()
            ),
            **build_app_report_actions(spark, data_dir, folder, as_of.date()),
            "alert_check": partial(run_alert_check, spark, data_dir, folder),
        }
        return _publish_missing_outputs(spark, outputs, folder, as_of, attempt)

    for attempt in range(1, retries + 1):
        try:
            return run_attempt(attempt)
        except Exception as error:
            if is_schema_failure(error):
                raise
            log.exception(
                "Attempt %d failed; retrying in %s s", attempt, retry_delay_seconds
            )
            sleep(retry_delay_seconds)
    return run_attempt(retries + 1)


def _publish_missing_outputs(
    spark: SparkSession,
    outputs: Mapping[str, Callable[[], DataFrame]],
    folder: str,
    as_of: datetime,
    attempt: int,
) -> DataFrame:
    receipt_paths = {
        name: f"{folder}/morning_receipts/{as_of:%Y%m%dT%H%M%S}/{name}"
        for name in outputs
    }

    def publish_if_missing(name: str, publish: Callable[[], DataFrame]) -> None:
        marker_path = f"{receipt_paths[name]}/_FINISHED"
        if files.exists(spark, marker_path):
            return
        receipt = publish().agg(
            timestamp_literal(as_of).alias("as_of"),
            F.lit(name).alias("output"),
            F.lit(attempt).alias("attempt"),
            F.count("*").alias("row_count"),
            _summarize_output(name).alias("headline"),
        )
        receipt.write.parquet(receipt_paths[name], mode="overwrite")
        files.touch(spark, marker_path)

    run_concurrently(
        spark,
        *(
            partial(publish_if_missing, name, publish)
            for name, publish in outputs.items()
        ),
    )
    return spark.read.parquet(*receipt_paths.values())


def _summarize_output(output_name: str) -> Column:
    """Return an aggregate expression that summarizes an output's rows as a headline."""
    match output_name:
        case "top_users":
            return F.concat(F.lit("Top user: "), F.min_by("user_id", "rank"))
        case "top_posts":
            return F.concat(F.lit("Top post: "), F.min_by("post_id", "rank"))
        case "alert_check":
            return F.format_string(
                "%d of %d metrics fired", F.count_if("is_alert"), F.count("*")
            )
        case _:
            return F.max("summary")
