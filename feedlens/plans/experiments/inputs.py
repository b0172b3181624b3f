"""Input readers shared by the experiment jobs."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize
from feedlens.operators.units import (
    ArmPair,
    ExperimentPlans,
    experiment_units,
    expand_to_pairs,
    to_weighted_cells,
)
from feedlens.periods import Period
from feedlens.sources.schemas import EXPERIMENT_PLANS, FEED
from feedlens.sources.tables import read_feed, read_table


def read_arms(
    spark: SparkSession,
    data_dir: str,
    start: date,
    end: date,
    arms: Iterable[int] | None = None,
) -> DataFrame:
    """Read feed events from ``start`` through ``end`` for the given arms (all arms by default)."""
    arm_col = F.col("exp_group")
    arm_filter = (
        arm_col.isNotNull() if arms is None else arm_col.isin(sorted(set(arms)))
    )
    return read_table(
        spark, data_dir, FEED, Period.dates(start, end), {"exp_group": arm_filter}
    )


def read_pair_units(
    spark: SparkSession, data_dir: str, start: date, end: date, pairs: Sequence[ArmPair]
) -> DataFrame:
    """Read the experiment units for every arm in ``pairs``."""
    arms = [arm for pair in pairs for arm in pair]
    return experiment_units(read_arms(spark, data_dir, start, end, arms))


def read_pair_cells(
    spark: SparkSession, data_dir: str, start: date, end: date, pairs: Sequence[ArmPair]
) -> DataFrame:
    """Return materialized weighted cells for the control and treatment arms of each pair."""
    return materialize(
        expand_to_pairs(
            to_weighted_cells(read_pair_units(spark, data_dir, start, end, pairs)),
            pairs,
        )
    )


def read_plans(spark: SparkSession, data_dir: str) -> ExperimentPlans:
    """Read the experiment plans."""
    return ExperimentPlans.of(read_table(spark, data_dir, EXPERIMENT_PLANS))


def read_plans_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[ExperimentPlans, DataFrame]:
    """Read the experiment plans and the feed events for the period they cover."""
    plans = read_plans(spark, data_dir)
    return plans, read_feed(spark, data_dir, plans.period)
