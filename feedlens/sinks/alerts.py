"""Alert sink shared by the batch checks and the streaming job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.sinks.dated_table import DatedTable


def append_alerts(alerts: DataFrame, charts: DataFrame, output_dir: str) -> None:
    """Append alerts, keyed by (``metric``, ``ts``), and charts, by (``metric``, ``alert_ts``).

    Existing alerts are skipped, whether they come from a retry or from a later check that found
    no newer data point. Charts are written first, so readers never see an alert without its chart.
    """
    for name, df, ts_column in (
        ("alert_charts", charts, "alert_ts"),
        ("alerts", alerts, "ts"),
    ):
        table = DatedTable(
            alerts.sparkSession, f"{output_dir}/{name}", "alert_date", small=True
        )
        table.append_new(
            df.withColumn("alert_date", F.to_date(ts_column)), ["metric", ts_column]
        )
