"""Point-in-time replay of past alert checks, using the events available to each run."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize, resolve_output_dir
from feedlens.functions.clock import minutes, timestamp_literal
from feedlens.operators.isolation_forest import SCORE_COLUMNS, TREES, with_scores
from feedlens.operators.ranking import top_k
from feedlens.operators.replay import (
    JobRuns,
    compute_point_in_time_metrics,
    get_latest_successful_runs,
)
from feedlens.operators.series import (
    HISTORY_POINTS,
    app_count_aggregates,
    union_app_events,
    to_monitored_points,
    filter_both_services_active,
    with_history,
)
from feedlens.periods import Period
from feedlens.plans.defaults import SEED
from feedlens.sinks.dated_table import DatedTable
from feedlens.sources.schemas import REPORT_RUNS
from feedlens.sources.tables import read_feed, read_messages, read_table


def alert_run_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date = date.min,
    history: int = HISTORY_POINTS,
    trees: int = TREES,
    seed: int = SEED,
) -> DataFrame:
    """Replay each scheduled check on point-in-time data to audit alerts caused by late events.

    Upserts one row per check into ``replayed_alerts`` with an array of its alerts, so a replay
    overwrites earlier alerts even if none fire. Checks before ``since`` are left unchanged.
    """
    check_runs = _read_alert_check_runs(spark, data_dir, since)
    scored = _replay_alert_checks(spark, data_dir, check_runs, history, trees, seed)
    scored = materialize(
        scored.select("scheduled_at", "metric", "run_id", *SCORE_COLUMNS)
    )

    alert = F.when(F.col("is_alert"), F.struct("metric", "ts", "value", "score"))
    alerts_per_check = (
        check_runs.table.join(scored, ["scheduled_at", "run_id"], "left")
        .groupBy(
            F.to_date("scheduled_at").alias("scheduled_date"), "scheduled_at", "run_id"
        )
        .agg(F.sort_array(F.collect_list(alert)).alias("alerts"))
    )
    path = f"{resolve_output_dir(spark, output_dir)}/replayed_alerts"
    DatedTable(spark, path, "scheduled_date", small=True).upsert(
        alerts_per_check, ["scheduled_at"]
    )
    return scored


def late_data_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date.min,
    history: int = HISTORY_POINTS,
    trees: int = TREES,
    seed: int = SEED,
) -> DataFrame:
    """Find alerts caused or masked by late data by rescoring each check on all loaded events.

    Returns one row per check and metric that fired on the point-in-time data, the complete data,
    or both. ``outcome`` is ``false_alarm``, ``missed`` or ``confirmed``, respectively.
    """
    check_runs = _read_alert_check_runs(spark, data_dir, since)
    max_timestamp = timestamp_literal(datetime.max)
    paired_runs_df = check_runs.table.unionByName(
        check_runs.table.withColumn("started_at", max_timestamp)
    )
    paired_runs = JobRuns(paired_runs_df, 2 * check_runs.count, check_runs.period)
    scored = _replay_alert_checks(spark, data_dir, paired_runs, history, trees, seed)
    comparison_columns = [
        F.expr(f"max({name}) FILTER (WHERE {condition}) AS {prefix}_{name}")
        for prefix, condition in (
            ("seen", "NOT in_hindsight"),
            ("final", "in_hindsight"),
        )
        for name in ("ts", "value", "score", "is_alert")
    ]
    outcome = (
        F.when(F.expr("seen_is_alert AND final_is_alert"), "confirmed")
        .when(F.col("seen_is_alert"), "false_alarm")
        .otherwise("missed")
    )
    return (
        scored.withColumn("in_hindsight", F.col("started_at") == max_timestamp)
        .groupBy("scheduled_at", "metric")
        .agg(*comparison_columns)
        .where("seen_is_alert OR final_is_alert")
        .withColumn("outcome", outcome)
        .drop("seen_is_alert", "final_is_alert")
    )


def _read_alert_check_runs(spark: SparkSession, data_dir: str, since: date) -> JobRuns:
    run_log = read_table(spark, data_dir, REPORT_RUNS).where(
        Period.since(since).holds("scheduled_at")
    )
    return get_latest_successful_runs(
        run_log, "alert_check", slot=F.col("scheduled_at"), days_back=1
    )


def _replay_alert_checks(
    spark: SparkSession,
    data_dir: str,
    check_runs: JobRuns,
    history: int,
    trees: int,
    seed: int,
) -> DataFrame:
    """Score the latest point of each metric that was available to each run in ``check_runs``."""
    start_of_yesterday = F.date_sub(F.to_date("scheduled_at"), 1).cast("timestamp_ntz")
    complete_buckets = F.sequence(
        start_of_yesterday, F.col("scheduled_at") - minutes(15), minutes(15)
    )
    events = union_app_events(
        read_feed(spark, data_dir, check_runs.period),
        read_messages(spark, data_dir, check_runs.period),
    )
    run_buckets = check_runs.table.withColumn("ts", F.explode(complete_buckets))
    metrics = compute_point_in_time_metrics(
        events,
        check_runs,
        run_buckets,
        "ts",
        *app_count_aggregates(),
        users="feed_users",
    )
    run_keys = check_runs.table.columns
    latest_buckets = top_k(
        filter_both_services_active(metrics), [F.desc("ts")], history + 1, by=run_keys
    )
    points = with_history(
        to_monitored_points(latest_buckets, run_keys), [*run_keys, "metric"], history
    )
    return with_scores(points.where("is_latest"), seed, trees=trees)
