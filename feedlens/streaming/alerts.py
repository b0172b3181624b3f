"""Streaming anomaly alerts on 15-minute windows of the feed and messenger services.

Each table's files must arrive in ``loaded_at`` order, but one table may lag behind the other.
Spark applies a single watermark policy to both streams, while this job needs two: during catch-up
a window closes only once both tables have passed it, and afterwards either table is enough.
Open windows are therefore persisted between micro-batches in a state table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.checkpoints import materialize, resolve_output_dir
from feedlens.functions.clock import timestamp_literal
from feedlens.functions.measures import sum_columns
from feedlens.operators.isolation_forest import SCORE_COLUMNS, TREES, with_scores
from feedlens.operators.quality import WINDOW_CLOSE_TIME, IS_ON_TIME
from feedlens.operators.series import (
    CHART_POINTS,
    HISTORY_POINTS,
    ServiceMode,
    app_count_aggregates,
    union_app_events,
    to_monitored_points,
    with_history,
)
from feedlens.plans.defaults import SEED
from feedlens.plans.monitoring.alerts import apply_thresholds, publish_alerts
from feedlens.session import run_concurrently
from feedlens.sinks.dated_table import DatedTable
from feedlens.sinks.handover import Handover
from feedlens.sources.schemas import FEED, MESSAGES
from feedlens.sources.tables import read_stream
from feedlens.streaming.runner import (
    OvertakenRowsError,
    get_checkpoint_path,
    run_streams,
)

# Which sources' watermarks must reach a window's close time before it closes.
WindowClosePolicy = Literal["either", "both"]

_SCORES_SCHEMA = "metric string, ts timestamp_ntz, value double, n_history int, score double, is_alert boolean"
_SERVICE_CLOCK_FILTERS = {"feed_clock": "NOT is_message", "message_clock": "is_message"}


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    services: ServiceMode = "both",
    closing: WindowClosePolicy = "either",
    overtaken: Literal["stop", "skip"] = "stop",
    history: int = HISTORY_POINTS,
    trees: int = TREES,
    thresholds_dir: str | None = None,
    seed: int = SEED,
    every: str | None = None,
) -> DataFrame:
    """Score the six monitored metrics as each 15-minute window closes, and publish any alerts.

    All scores are stored in ``alert_scores``, which is returned. Thresholds, alerts and charts
    work as in `anomaly_alert_run`.

    By default either table can close a window, so an idle service does not delay alerts. If the
    other table then delivers on-time rows for that window, the job fails to avoid data loss, unless
    ``overtaken="skip"`` is set. Use ``closing="both"`` when a table is known to lag.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    scores_table = DatedTable(spark, f"{base_dir}/alert_scores", "day", small=True)
    events = union_app_events(
        *(read_stream(spark, data_dir, table) for table in (FEED, MESSAGES))
    )

    def score_and_publish(closed_windows: DataFrame) -> None:
        new_points = materialize(to_monitored_points(closed_windows, services=services))
        (start,) = new_points.agg(F.min("ts")).first()
        if start is None:
            return
        points = with_history(
            new_points.union(_read_points_before(scores_table, start, history)),
            history=history,
        )
        scored_df = with_scores(
            points.where(F.col("ts") >= timestamp_literal(start)), seed, trees=trees
        )
        evaluated_df = materialize(apply_thresholds(scored_df, thresholds_dir))
        output_df = evaluated_df.select(
            "metric", *SCORE_COLUMNS, F.to_date("ts").alias("day")
        )
        run_concurrently(
            spark,
            partial(scores_table.append_new, output_df, ["metric", "ts"]),
            partial(publish_alerts, evaluated_df, base_dir),
        )

    state_store = Handover(spark, get_checkpoint_path(base_dir, "alerts_open"))
    open_windows = _OpenWindowState(
        state_store,
        _aggregate_per_user(events, 0).schema,
        score_and_publish,
        overtaken == "skip",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_windows.take(batch_df, batch_id)
        open_windows.close(batch_id, closing)

    run_streams(
        spark,
        {"alerts": events.writeStream.foreachBatch(open_windows.take)},
        base_dir,
        None,
    )
    open_windows.close(state_store.newest_step(), closing)
    if every is not None:
        live_writer = events.writeStream.foreachBatch(process_batch)
        run_streams(spark, {"alerts": live_writer}, base_dir, every)
    return scores_table.read(StructType.fromDDL(_SCORES_SCHEMA))


@dataclass(frozen=True)
class _OpenWindowState:
    """Per-user counts for windows not yet scored. State store markers record the watermark."""

    handover: Handover
    schema: StructType
    judge: Callable[[DataFrame], None]
    skips_overtaken: bool

    def take(self, events: DataFrame, batch_id: int) -> None:
        """Close the windows that both sources have passed, then add the batch to the state."""
        watermark = self.close(batch_id - 1, "both")
        state_df = self.handover.added_to(
            _aggregate_per_user(events, batch_id), batch_id
        )
        should_retain = (F.col("batch") == batch_id) | ~_is_closed(watermark)
        stored_df = self.handover.leave(state_df.where(should_retain), batch_id)
        if batch_id and not self.skips_overtaken:
            (late_count,) = (
                stored_df.where(_is_closed(watermark)).selectExpr("sum(events)").first()
            )
            if late_count:
                raise OvertakenRowsError(
                    f"{late_count} rows came after their quarter hours were judged"
                )
        self._note(batch_id, watermark)

    def close(self, batch_id: int, closing: WindowClosePolicy) -> datetime:
        """Score the windows that are closed as of ``batch_id`` and return the watermark."""
        if batch_id < 0:
            return datetime.min
        prev_watermark = datetime.fromisoformat(self.handover.notes(batch_id)[-1])
        state_df = self.handover.read(self.schema, batch_id).where(
            ~_is_closed(prev_watermark)
        )
        source_watermarks = [
            ts or prev_watermark
            for ts in state_df.agg(*map(F.max, _SERVICE_CLOCK_FILTERS)).first()
        ]
        watermark = {"either": max, "both": min}[closing](source_watermarks).replace(
            microsecond=0
        )
        if watermark <= prev_watermark:
            return prev_watermark
        count_columns = state_df.drop(
            "ts", "user_id", "batch", *_SERVICE_CLOCK_FILTERS
        ).columns
        user_count = F.count_distinct("user_id").alias("feed_users")
        self.judge(
            state_df.where(_is_closed(watermark))
            .groupBy("ts")
            .agg(user_count, *sum_columns(*count_columns))
        )
        self._note(batch_id, watermark)
        return watermark

    def _note(self, batch_id: int, watermark: datetime) -> None:
        self.handover.note(batch_id, watermark.isoformat().replace(":", ""))


def _aggregate_per_user(events: DataFrame, batch_id: int) -> DataFrame:
    watermark_exprs = [
        F.expr(f"max(least(time, loaded_at)) FILTER (WHERE {predicate}) AS {name}")
        for name, predicate in _SERVICE_CLOCK_FILTERS.items()
    ]
    return (
        events.where(IS_ON_TIME)
        .groupBy("ts", "user_id")
        .agg(F.count("*").alias("events"), *app_count_aggregates(), *watermark_exprs)
        .withColumn("batch", F.lit(batch_id).cast("long"))
    )


def _is_closed(watermark: datetime) -> Column:
    return F.expr(WINDOW_CLOSE_TIME) <= timestamp_literal(watermark)


def _read_points_before(
    scores_table: DatedTable, start: datetime, history: int
) -> DataFrame:
    """Read enough earlier points for scoring and charts. Each date partition has at least one."""
    days = [day for day in scores_table.dates() if day <= start.date()][
        -1 - max(history, CHART_POINTS) :
    ]
    recent_scores = scores_table.read(StructType.fromDDL(_SCORES_SCHEMA), days)
    return recent_scores.where(F.col("ts") < timestamp_literal(start)).select(
        "ts", "metric", "value"
    )
