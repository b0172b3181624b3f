"""Jobs that load raw exports into typed tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import files
from feedlens.checkpoints import materialize, resolve_output_dir
from feedlens.functions.clock import event_date
from feedlens.operators.frames import broadcast_if_small
from feedlens.session import run_concurrently
from feedlens.sinks.datasets import append_new_rows, read_dataset
from feedlens.sinks.dated_table import DatedTable
from feedlens.sources.exports import HEADER, OK, parse_feed_lines, parse_message_batches
from feedlens.sources.schemas import (
    FEED,
    FEED_EXPORT_LINES,
    MESSAGE_EXPORT_BATCHES,
    MESSAGES,
    Table,
)
from feedlens.sources.tables import read_table


def get_loaded_events_dir(output_dir: str) -> str:
    """Return the loaders' target directory, usable as input by any job that needs no ``loaded_at``."""
    return f"{output_dir}/events"


def feed_export_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw feed export lines into a typed table, quarantining invalid lines with a reason.

    Valid rows go to the feed table under `get_loaded_events_dir`, partitioned by event date, and
    invalid lines to ``quarantine/feed_actions``. Previously loaded lines add no rows. Returns every
    line's status and values.
    """
    lines = read_table(spark, data_dir, FEED_EXPORT_LINES)
    output_root = resolve_output_dir(spark, output_dir)
    parsed = _load(
        lines,
        "file_name",
        parse_feed_lines,
        ["line_id", "file_name"],
        output_root,
        FEED,
    )
    return parsed.drop("file_name", "raw_line")


def message_export_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw message exports with varying headers into one typed table.

    Valid rows go to the message table under `get_loaded_events_dir`; invalid lines and null bodies
    go to ``quarantine/message_actions``. A redelivered batch adds no rows. Returns every
    line's status and values.
    """
    batches = read_table(spark, data_dir, MESSAGE_EXPORT_BATCHES)
    line_keys = ["batch_id", "line_no"]
    output_root = resolve_output_dir(spark, output_dir)
    parsed = _load(
        batches, "batch_id", parse_message_batches, line_keys, output_root, MESSAGES
    )
    return parsed.where(F.col("line_no") > 0).drop("raw_line")


def _load(
    raw: DataFrame,
    batch_key: str,
    parse: Callable[[DataFrame], DataFrame],
    line_keys: Sequence[str],
    output_root: str,
    table: Table,
) -> DataFrame:
    """Incrementally load new or changed batches, keyed by ``batch_key``, and return all parsed lines.

    Each loaded batch is recorded in a manifest with its row count and a checksum of its ids.
    Unchanged batches are parsed again only if the returned DataFrame is evaluated.
    """
    spark = raw.sparkSession
    manifest_path = f"{output_root}/receipts/{table.name}"
    manifest_entries = raw.groupBy(batch_key).agg(
        F.count("*").alias("rows"),
        F.bit_xor(F.xxhash64(line_keys[0])).alias("checksum"),
    )
    pending_rows, loaded_rows = raw, raw.limit(0)
    if files.exists(spark, manifest_path):
        manifest_entries = materialize(
            manifest_entries.subtract(
                read_dataset(spark, manifest_path, manifest_entries.schema)
            )
        )
        changed_batches = broadcast_if_small(manifest_entries, manifest_entries.count())
        pending_rows, loaded_rows = (
            raw.join(changed_batches, batch_key, how)
            for how in ("left_semi", "left_anti")
        )
    parsed = materialize(parse(pending_rows))
    _store(parsed, output_root, table, line_keys)
    manifest_entries.write.parquet(manifest_path, mode="append")
    return parsed.unionByName(parse(loaded_rows))


def _store(
    parsed: DataFrame, output_root: str, table: Table, line_keys: Sequence[str]
) -> None:
    spark = parsed.sparkSession
    status = F.col("status")
    valid_rows = (
        parsed.where(status == OK).drop("status", "raw_line").select("*", event_date())
    )
    invalid_rows = parsed.where(~status.isin(OK, HEADER)).selectExpr(
        *line_keys, "raw_line", "status AS reason"
    )
    events_table = DatedTable(
        spark, table.path(get_loaded_events_dir(output_root)), "event_date"
    )
    run_concurrently(
        spark,
        lambda: events_table.append_new(valid_rows, line_keys),
        lambda: append_new_rows(
            invalid_rows, f"{output_root}/quarantine/{table.name}", line_keys
        ),
    )
