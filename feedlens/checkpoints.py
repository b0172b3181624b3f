"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import is_single_machine, run_concurrently

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        sc.setCheckpointDir(configured_dir or _create_local_temp_dir(spark))
    return sc.getCheckpointDir()


def _create_local_temp_dir(spark: SparkSession) -> str:
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix="feedlens-")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new path under the checkpoint directory for ad hoc runs."""
    return output_dir or f"{checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that it is computed once and survives executor loss."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_on_demand(
    spark: SparkSession, *builders: Callable[[], DataFrame]
) -> Callable[[], list[DataFrame]]:
    """Return a thread-safe, memoized function that materializes the DataFrames on first call."""
    actions = [lambda build=build: materialize(build()) for build in builders]
    lock = Lock()
    compute = cache(lambda: run_concurrently(spark, *actions))

    def get_or_compute() -> list[DataFrame]:
        with lock:
            return compute()

    return get_or_compute


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Unlike `materialize`, this leaves no files behind."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
