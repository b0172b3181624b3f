"""Daily feed and app reports. Each run overwrites only the partition for its report date."""

from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize, materialize_on_demand, resolve_output_dir
from feedlens.functions.clock import event_date, timestamp_literal
from feedlens.functions.measures import (
    change_pct,
    ctr,
    likes,
    pooled_ctr,
    sum_columns,
    views,
)
from feedlens.functions.text import app_summary, feed_summary, period_summary
from feedlens.operators.activity import (
    USER_DAY,
    combined_user_days,
    daily_app_kpis,
    daily_feed_kpis,
    feed_per_user,
    messages_sent_per_user,
    inner_join_user_days,
)
from feedlens.operators.frames import cross_join_values, literal_rows, to_long
from feedlens.operators.replay import (
    compute_point_in_time_metrics,
    get_latest_successful_runs,
)
from feedlens.periods import Period
from feedlens.plans.defaults import (
    APP_REPORT_DAYS,
    FEED_REPORT_DAYS,
    REPORT_DATE,
    TOP_K,
)
from feedlens.plans.reports.rankings import top_users, yesterdays_top_posts
from feedlens.session import run_concurrently
from feedlens.sinks.datasets import (
    DatasetPartition,
    replace_dataset,
    overwrite_datasets,
    replace_ranking_csv,
)
from feedlens.sinks.dated_table import DatedTable
from feedlens.sources.schemas import REPORT_RUNS
from feedlens.sources.tables import read_feed, read_messages, read_table

# Maps each series in a report's four-panel chart to its (panel, KPI column).
Chart = Mapping[str, tuple[str, str]]

FEED_CHART = {name: (name, name) for name in ("dau", "ctr", "views", "likes")}
APP_CHART = {
    "dau": ("dau", "dau"),
    "ctr": ("ctr", "ctr"),
    "views": ("totals", "views"),
    "likes": ("totals", "likes"),
    "messages": ("totals", "messages_sent"),
    "views_per_user": ("per_user", "views_per_user"),
    "likes_per_user": ("per_user", "likes_per_user"),
    "messages_per_user": ("per_user", "messages_per_user"),
}


def feed_daily_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORT_DATE,
    days: int = FEED_REPORT_DAYS,
) -> DataFrame:
    """Report yesterday's feed DAU, views, likes and CTR, with the trend over the lookback window.

    Writes the summary and chart series under ``feed_report``. Yesterday is included even if it
    has no events, because a day with no activity is itself worth reporting.
    """
    feed = read_feed(spark, data_dir, Period.days_before(as_of, days))
    placeholder_event = literal_rows(
        spark, "time", [timestamp_literal(Period.days_before(as_of, 1).start)]
    )
    kpis = daily_feed_kpis(
        feed.unionByName(placeholder_event, allowMissingColumns=True)
    )
    report_dir = f"{resolve_output_dir(spark, output_dir)}/feed_report"
    return _publish_report(kpis, feed_summary(), FEED_CHART, report_dir, as_of)


def app_daily_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORT_DATE,
    days: int = APP_REPORT_DAYS,
    k: int = TOP_K,
) -> DataFrame:
    """Report daily KPIs for users active in both the feed and the messenger.

    Writes yesterday's summary, the chart series, and CSV files of the top users and posts under
    ``app_report``.
    """
    actions = build_app_report_actions(
        spark, data_dir, resolve_output_dir(spark, output_dir), as_of, days, k
    )
    report, *_ = run_concurrently(spark, *actions.values())
    return report


def build_app_report_actions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date,
    days: int = APP_REPORT_DAYS,
    k: int = TOP_K,
) -> dict[str, Callable[[], DataFrame]]:
    """Map each app report output name to a callable that writes and returns that output."""
    report_dir = f"{output_dir}/app_report"
    period = Period.days_before(as_of, days)
    feed = read_feed(spark, data_dir, period)
    messages = read_messages(spark, data_dir, period)
    # Materialize all inputs before any write, so that invalid input cannot cause partial output.
    get_inputs = materialize_on_demand(
        spark,
        lambda: combined_user_days(feed, messages),
        lambda: yesterdays_top_posts(spark, data_dir, as_of, k),
    )

    def write_report() -> DataFrame:
        user_days, _ = get_inputs()
        return _publish_report(
            daily_app_kpis(user_days), app_summary(), APP_CHART, report_dir, as_of
        )

    def write_top_users() -> DataFrame:
        user_days, _ = get_inputs()
        return replace_ranking_csv(
            top_users(user_days, k),
            f"{report_dir}/top_users",
            _report_date_partition(as_of),
        )

    def write_top_posts() -> DataFrame:
        _, ranking = get_inputs()
        return replace_ranking_csv(
            ranking, f"{report_dir}/top_posts", _report_date_partition(as_of)
        )

    return {
        "app_report": write_report,
        "top_users": write_top_users,
        "top_posts": write_top_posts,
    }


def app_period_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = REPORT_DATE,
    days: int = APP_REPORT_DAYS,
) -> DataFrame:
    """Summarize app KPIs over the full reporting period, counting each user once.

    Writes the summary to ``app_report/period_summary``, even if the period has no activity.
    """
    period = Period.days_before(as_of, days)
    user_days = inner_join_user_days(
        feed_per_user(read_feed(spark, data_dir, period), event_date()),
        messages_sent_per_user(read_messages(spark, data_dir, period), event_date()),
    )
    kpis = user_days.agg(
        F.lit(as_of).alias("report_date"),
        F.lit(period.start.date()).alias("first_day"),
        F.lit(_day_before(as_of)).alias("last_day"),
        F.count_distinct("user_id").alias("users"),
        F.count("*").alias("user_days"),
        (F.count("*") / days).alias("mean_dau"),
        *sum_columns("views", "likes", "messages_sent"),
        pooled_ctr(),
    )
    summary = materialize(kpis.withColumn("summary", period_summary()))
    path = f"{resolve_output_dir(spark, output_dir)}/app_report/period_summary"
    replace_dataset(
        summary.select("first_day", "last_day", "summary"),
        path,
        _report_date_partition(as_of),
    )
    return summary


def _publish_report(
    kpis: DataFrame, text: Column, chart: Chart, report_dir: str, as_of: date
) -> DataFrame:
    is_yesterday = F.col("day") == _day_before(as_of)
    report_date = F.lit(as_of).alias("report_date")
    report = materialize(
        kpis.select(report_date, "*", F.when(is_yesterday, text).alias("summary"))
    )
    datasets = {
        "summary": report.where(is_yesterday).select("day", "summary"),
        "chart_series": _build_chart_series(report, chart),
    }
    overwrite_datasets(datasets, report_dir, _report_date_partition(as_of))
    return report.orderBy("day")


def _report_date_partition(as_of: date) -> DatasetPartition:
    return DatasetPartition("report_date", str(as_of))


def _day_before(as_of: date) -> date:
    return as_of - timedelta(days=1)


def _build_chart_series(kpis: DataFrame, chart: Chart, *keys: str) -> DataFrame:
    series = [
        (panel, metric, F.col(kpi).cast("double"))
        for metric, (panel, kpi) in chart.items()
    ]
    points = cross_join_values(kpis, ["panel", "metric", "value"], series)
    return points.select(*keys, "panel", "metric", "day", "value")


def report_chart_series(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the trend chart data for both daily reports in long format."""
    feed_period, app_period = (
        Period.days_before(as_of, days) for days in (FEED_REPORT_DAYS, APP_REPORT_DAYS)
    )
    period = min(feed_period, app_period, key=lambda p: p.start)
    sent_counts = messages_sent_per_user(
        read_messages(spark, data_dir, period), event_date()
    )
    # Both reports share one scan, so signed-out events are kept under a null user_id, which is
    # excluded from user counts.
    user_days = (
        read_feed(spark, data_dir, period)
        .groupBy(event_date(), "user_id")
        .agg(views(), likes())
        .join(sent_counts, list(USER_DAY), "left")
    )
    report_filters = [
        ("feed", feed_period.touches("event_date")),
        ("app", app_period.touches("event_date") & F.col("messages_sent").isNotNull()),
    ]
    report_user_days = cross_join_values(
        user_days, ["report", "counts"], report_filters
    ).where("counts")
    kpis = materialize(daily_app_kpis(report_user_days, by=["report"]))
    feed_points, app_points = (
        _build_chart_series(kpis.where(F.col("report") == report), chart, "report")
        for report, chart in (("feed", FEED_CHART), ("app", APP_CHART))
    )
    return feed_points.unionByName(app_points)


def feed_kpi_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day and week-over-week percent change of each daily feed KPI."""
    kpis = daily_feed_kpis(read_feed(spark, data_dir))
    metric_window = Window.partitionBy("metric").orderBy(F.unix_date("day"))

    def lag_by_days(days: int) -> Column:
        return F.max("value").over(metric_window.rangeBetween(-days, -days))

    return (
        to_long(kpis, ["day"], list(FEED_CHART))
        .withColumns({"day_before": lag_by_days(1), "week_before": lag_by_days(7)})
        .withColumn("day_change_pct", change_pct("value", "day_before"))
        .withColumn("week_change_pct", change_pct("value", "week_before"))
    )


def feed_report_reruns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: int = FEED_REPORT_DAYS,
) -> DataFrame:
    """Rebuild the feed report archive as of each report date's latest successful run.

    Each run includes only events loaded before it started, so metrics for the same day can differ
    between reports. Failed and unfinished runs are skipped. Returns ``feed_report_archive`` read
    back from storage.
    """
    runs = get_latest_successful_runs(
        read_table(spark, data_dir, REPORT_RUNS),
        "feed_report",
        F.to_date("scheduled_at"),
        days,
    )
    lookback_dates = F.sequence(
        F.date_sub("report_date", days), F.date_sub("report_date", 1)
    )
    run_days = runs.table.withColumn(
        "report_date", F.to_date("scheduled_at")
    ).withColumn("day", F.explode(lookback_dates))
    feed = read_feed(spark, data_dir, runs.period).withColumn("day", event_date())
    metrics = compute_point_in_time_metrics(
        feed, runs, run_days, "day", views(), likes(), users="dau"
    )
    reports = metrics.select(
        "report_date", "day", "run_id", "dau", "views", "likes", ctr()
    )

    path = f"{resolve_output_dir(spark, output_dir)}/feed_report_archive"
    archive = DatedTable(spark, path, "report_date", small=True)
    archive.replace_dates(reports)
    return archive.read(reports.schema)
