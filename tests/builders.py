"""Builders for small test input tables. All events are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedlens.sources import schemas

TABLES = {
    "feed": schemas.FEED,
    "messages": schemas.MESSAGES,
    "lines": schemas.FEED_EXPORT_LINES,
    "batches": schemas.MESSAGE_EXPORT_BATCHES,
    "plans": schemas.EXPERIMENT_PLANS,
    "runs": schemas.REPORT_RUNS,
}


def at(time: str | datetime) -> datetime:
    """Parse a string like ``03-16 10:15`` as a time in 2023. Datetimes are returned unchanged."""
    return (
        time if isinstance(time, datetime) else datetime.fromisoformat(f"2023-{time}")
    )


def feed_event(
    time, user=1, action="view", post=100, arm=1, loaded_at=None, **profile
) -> dict:
    feed_fields = {"post_id": post, "action": action, "exp_group": arm}
    return _base_event(time, user, loaded_at, profile) | feed_fields


def message(time, user=1, to=2, loaded_at=None, **profile) -> dict:
    return _base_event(time, user, loaded_at, profile) | {"receiver_id": to}


def _base_event(time, user, loaded_at, profile) -> dict:
    timestamps = {"time": at(time), "loaded_at": at(loaded_at or time)}
    return {"user_id": user, "gender": 0, "age": 30, "os": "iOS"} | timestamps | profile


def unit_events(time, user, arm, likes, views) -> list[dict]:
    """Build the given number of like and view events for one user in one experiment arm."""
    actions = ["like"] * likes + ["view"] * views
    return [feed_event(time, user, action, arm=arm) for action in actions]


def job_run(run_id, job, scheduled_at, started_at=None, outcome="success") -> dict:
    timestamps = {
        "scheduled_at": at(scheduled_at),
        "started_at": at(started_at or scheduled_at),
    }
    return {"run_id": run_id, "job": job, "attempt": 1, "outcome": outcome} | timestamps


def add_rows(data_dir: Path, **rows_by_table: Iterable[dict | tuple]) -> str:
    """Append one Parquet file to each named table in ``data_dir``, simulating a new batch."""
    for name, rows in rows_by_table.items():
        table = TABLES[name]
        records = [
            row if isinstance(row, dict) else dict(zip(table.schema.names, row))
            for row in rows
        ]
        table_dir = Path(table.path(str(data_dir)))
        table_dir.mkdir(parents=True, exist_ok=True)
        file_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(table.schema)), file_path
        )
    return str(data_dir)


def list_data_files(directory: str | Path) -> set[Path]:
    """List Parquet part files recursively. Their names change whenever Spark rewrites them."""
    return set(Path(directory).rglob("part-*.parquet"))
