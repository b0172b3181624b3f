"""Helpers for running streaming queries and configuring their checkpoints and state stores."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedlens import files
from feedlens.session import is_single_machine

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 1


class OvertakenRowsError(RuntimeError):
    """Raised when rows loaded on time reach a stream after their 15-minute window has closed."""


def get_checkpoint_path(output_dir: str, name: str) -> str:
    """Return the checkpoint location for the stream ``name`` under ``output_dir``."""
    return f"{output_dir}/_checkpoints/{name}"


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    output_dir: str,
    every: str | None,
) -> None:
    """Run named streams until they catch up or, given a trigger interval, until they are stopped.

    If any stream fails or a watermark drops rows, all streams are stopped and the error is raised.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    queries = {}
    try:
        with _use_state_store_defaults(spark):
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", get_checkpoint_path(output_dir, name)
                )
                queries[name] = checkpointed_writer.trigger(**trigger).start()
        running = list(queries.values())
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
            for name, query in queries.items():
                _raise_on_dropped_rows(spark, query, f"{output_dir}/_overtaken/{name}")
    finally:
        for query in queries.values():
            query.stop()


def _raise_on_dropped_rows(
    spark: SparkSession, query: StreamingQuery, marker_dir: str
) -> None:
    """Raise if a watermark dropped rows. Jobs already filter late rows, so drops mean data loss."""
    for progress in query.recentProgress:
        if any(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            files.touch(spark, f"{marker_dir}/batch-{progress.batchId}")
            raise OvertakenRowsError(
                f"Batch {progress.batchId} had rows for closed quarter hours; see {marker_dir}"
            )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply tuned state store defaults to the streams started in this context.

    On a cluster, use RocksDB so that state need not fit in the executor heap. On a single machine,
    use one shuffle partition per core: every partition is committed in every batch, so the default
    of 200 makes even an empty batch take many seconds. Explicit session settings take precedence.
    """
    if is_single_machine(spark):
        defaults = {
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
        }
    else:
        defaults = _ROCKSDB_STATE_SETTINGS
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
