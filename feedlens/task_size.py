"""Task size limits for stages that buffer their whole input, such as sorts and hash aggregations.

Spark sizes tasks by compressed bytes, and events expand about 15x when decompressed. With the
default settings, one such task needs gigabytes of memory. These settings do not affect results.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from feedlens.checkpoints import materialize

MAX_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}
# For stages that keep every column of nearly every event in a hash table.
WHOLE_ROW_TASK_BYTES = MAX_TASK_BYTES | {"spark.sql.files.maxPartitionBytes": 8 << 20}
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_lock = Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def small_tasks(
    spark: SparkSession, limits: Mapping[str, int] = MAX_TASK_BYTES
) -> Iterator[None]:
    """Temporarily cap the session's partition sizes at ``limits``, keeping any lower values.

    Contexts may overlap across threads. The last one to exit restores the original settings.
    """
    with _lock:
        previous_settings = _apply_limits(spark, limits)
        _saved_settings.setdefault(spark, previous_settings)
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _restore_settings(spark, _saved_settings.pop(spark))


def materialize_in_small_tasks(
    aggregated_df: DataFrame,
    events: DataFrame,
    limits: Mapping[str, int] = MAX_TASK_BYTES,
) -> DataFrame:
    """Materialize an aggregation of ``events``, scaling task count rather than size with the input.

    Shuffles start with at least as many partitions as the scan, and AQE coalesces the small ones.
    """
    spark = events.sparkSession
    with small_tasks(spark, limits):
        scan_partitions = events.select("*").rdd.getNumPartitions()
        with _lock:
            shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
            if scan_partitions > int(
                spark.conf.get(_PARTITIONS_SETTING, shuffle_partitions)
            ):
                spark.conf.set(_PARTITIONS_SETTING, scan_partitions)
        return materialize(aggregated_df)


def _apply_limits(
    spark: SparkSession, limits: Mapping[str, int]
) -> dict[str, str | None]:
    """Apply ``limits`` and return the session's previous settings."""
    previous_settings = {
        name: spark.conf.get(name, None)
        for name in (*MAX_TASK_BYTES, _PARTITIONS_SETTING)
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name, limit in limits.items():
        if (
            previous_settings[name] is None
            or parse_bytes(previous_settings[name]) > limit
        ):
            spark.conf.set(name, limit)
    return previous_settings


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
