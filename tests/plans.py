"""Helpers for inspecting every query plan a job executes, including writes and micro-batches."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import SparkSession

_MAX_RECENT_RECORDS = 400


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the Spark stages executed in the block."""
    last_stage_id = next((stage.stageId() for stage in _get_recent_stages(spark)), -1)
    stages = []
    yield stages
    new_stages = takewhile(
        lambda stage: stage.stageId() > last_stage_id, _get_recent_stages(spark)
    )
    stages.extend(stage for stage in new_stages if stage.numCompleteTasks())


@contextmanager
def only_scalable_plans(spark: SparkSession) -> Iterator[None]:
    """Assert that the block runs no Cartesian product, nested loop join or row-wise Python UDF."""
    first_execution_id = (
        max(
            (execution.executionId() for execution in _get_recent_executions(spark, 1)),
            default=-1,
        )
        + 1
    )
    yield
    plans = []
    for execution in _get_recent_executions(spark, _MAX_RECENT_RECORDS):
        if execution.executionId() < first_execution_id:
            break
        plans.append(execution.physicalPlanDescription())
    assert any("Scan parquet" in plan for plan in plans)
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


def _get_recent_executions(spark: SparkSession, count: int) -> Iterator:
    """Return the last ``count`` SQL executions from Spark's status store, newest first."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    records = store.executionsList(max(0, store.executionsCount() - count), count)
    return (records.apply(index) for index in reversed(range(records.size())))


def _get_recent_stages(spark: SparkSession) -> Iterator:
    """Return recent stages from Spark's status store, newest first."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    no_quantiles = sc._gateway.new_array(spark._jvm.double, 0)
    records = (
        sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, None)
    )
    return (records.apply(index) for index in range(records.size()))
