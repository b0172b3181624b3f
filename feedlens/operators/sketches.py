"""Approximate distinct counts using HyperLogLog sketches.

A sketch starts in a sparse, nearly exact representation and never exceeds 16 KB regardless of
cardinality. This suits skewed data (millions of small groups and a few huge ones) better than
``approx_count_distinct``, which allocates a full-size buffer for every group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.audience import (
    ACTIVE_WINDOWS,
    build_date_spine,
    explode_rolling_windows,
)
from feedlens.operators.frames import complete, cross_join_values

SERVICES = ("feed", "messenger", "app")

# 2**14 registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14


def estimate_distinct_count(id_col: Column | str) -> Column:
    """Return an aggregate estimating the distinct non-null ID count; 0 only if there are none."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(id_col, _LOG2_REGISTERS))


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a daily user ``sketch`` for each service and the whole app from `service_events`."""
    service_sketches = events.groupBy(F.col("service").alias("source"), "day").agg(
        F.hll_sketch_agg("user_id", _LOG2_REGISTERS).alias("sketch")
    )
    return (
        cross_join_values(service_sketches, "service", [F.col("source"), "app"])
        .groupBy("service", "day")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate ``dau``, ``wau`` and ``mau`` per service and calendar day from daily sketches."""

    def estimate_window_users(days: int) -> Column:
        window_sketch = F.when(F.col("age") < days, F.col("sketch"))
        return F.hll_sketch_estimate(
            F.hll_union_agg(window_sketch, allowDifferentLgConfigK=True)
        )

    estimates = (
        explode_rolling_windows(sketches)
        .groupBy("service", "day")
        .agg(
            *(
                estimate_window_users(days).alias(name)
                for name, days in ACTIVE_WINDOWS.items()
            )
        )
    )
    expected_keys = cross_join_values(
        build_date_spine(sketches), "service", SERVICES
    ).select("service", "day")
    return complete(estimates, expected_keys, list(ACTIVE_WINDOWS))
