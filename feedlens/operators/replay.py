"""Point-in-time metrics for past runs, using only the events loaded when each run started."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize
from feedlens.functions.measures import sum_columns
from feedlens.operators.frames import broadcast_if_small
from feedlens.periods import Period


@dataclass(frozen=True)
class JobRuns:
    """Runs from the scheduler log, with their count and the event-time range they can read."""

    table: DataFrame
    count: int
    period: Period


def get_latest_successful_runs(
    run_log: DataFrame, job: str, slot: Column, days_back: int
) -> JobRuns:
    """Return the most recently started successful run for each ``slot`` of ``job``.

    ``days_back`` is the job's lookback, in whole days before a run's scheduled date.
    """
    runs = materialize(
        run_log.where((F.col("job") == job) & (F.col("outcome") == "success"))
        .groupBy(slot.alias("slot"))
        .agg(F.max(F.struct("started_at", "run_id", "scheduled_at")).alias("run"))
        .select("run.*")
    )
    run_stats = runs.selectExpr("count(*)", "min(scheduled_at)", "max(scheduled_at)")
    count, first_scheduled, last_scheduled = run_stats.first()
    if count == 0:
        return JobRuns(runs, 0, Period(datetime.max, datetime.max))
    return JobRuns(
        runs,
        count,
        Period(Period.days_before(first_scheduled, days_back).start, last_scheduled),
    )


def compute_point_in_time_metrics(
    events: DataFrame,
    runs: JobRuns,
    snapshots: DataFrame,
    period_column: str,
    *counts: Column,
    users: str,
) -> DataFrame:
    """Add the distinct user count, named ``users``, and the ``counts`` as of each snapshot.

    A snapshot is a row with ``period_column`` and ``started_at``, representing one run's read of
    one period. It covers the period's events loaded by that time; empty snapshots are dropped.

    To avoid duplicating events per run, each event is attributed to the first run that could read
    it, and each user to the first run that could read any of their events. The metrics are running
    totals of these increments.
    """
    events_with_seen_at = _with_seen_at(events, runs)
    partials = events_with_seen_at.groupingSets(
        [[period_column, "user_id"], [period_column, "seen_at"]],
        period_column,
        "user_id",
        "seen_at",
    ).agg(
        F.min("seen_at").alias("started_at"),
        (F.grouping("user_id") == 1).alias("carries_counts"),
        *counts,
    )
    count_columns = partials.columns[-len(counts) :]
    increments = partials.groupBy(period_column, "started_at").agg(
        F.count("user_id").alias(users),
        *sum_columns(*count_columns, where="carries_counts"),
    )
    cumulative_window = Window.partitionBy(period_column).orderBy("started_at")
    return (
        snapshots.withColumn("is_reading", F.lit(True))
        .unionByName(increments, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in [users, *count_columns]
            }
        )
        .where(F.col("is_reading") & F.col(users).isNotNull())
        .drop("is_reading")
    )


def _with_seen_at(events: DataFrame, runs: JobRuns) -> DataFrame:
    """Add ``seen_at``, such that an event is visible to a run exactly when ``started_at >= seen_at``.

    It is the next run start in the hour of loading or, if there is none, the last instant of that
    hour. The lookup table therefore has one value per run, however many periods each run reads.
    """
    starts_by_hour = runs.table.groupBy(
        F.window("started_at", "1 hour").end.alias("hour_end")
    ).agg(F.sort_array(F.collect_set("started_at")).alias("starts"))
    next_start = "get(filter(starts, start -> start >= loaded_at), 0)"
    return (
        events.withColumn("hour_end", F.window("loaded_at", "1 hour").end)
        .join(broadcast_if_small(starts_by_hour, runs.count), "hour_end", "left")
        .withColumn(
            "seen_at",
            F.expr(f"coalesce({next_start}, hour_end - INTERVAL 1 MICROSECOND)"),
        )
        .select(*events.columns, "seen_at")
    )
