"""Fault injection helpers for testing job recovery."""

from itertools import count

import pytest
from pyspark.sql import SparkSession


class InjectedFault(Exception):
    """A simulated node failure or killed job."""


def fail_after(
    monkeypatch: pytest.MonkeyPatch, target, name: str, calls: range = range(1, 2)
):
    """Patch ``target.name`` to run and then raise on the given 1-based call numbers."""
    original = getattr(target, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) in calls:
            raise InjectedFault(name)
        return result

    monkeypatch.setattr(target, name, failing_wrapper)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when executors are lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
