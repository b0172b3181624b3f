"""SparkSession setup and job execution helpers."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Results do not depend on these settings, so jobs can also run in an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "feedlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so its functions are serialized with their tasks.

    Executors then need NumPy, pandas and PyArrow, but do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
