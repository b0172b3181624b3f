"""Experiment units and the CTR metrics derived from them.

A *unit* is one user in one arm. Most statistics depend only on a unit's likes and views, so units
are aggregated into *cells*: one row per distinct (likes, views) pair, with the unit count as its
``weight``. This is lossless for those statistics, and cells grow far more slowly than users do.

When arms are compared, ``treated`` is true for treatment rows and false for control rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize
from feedlens.functions.clock import event_date
from feedlens.functions.hashing import hash_bucket
from feedlens.functions.measures import ctr, likes, sum_or_zero, sum_columns, views
from feedlens.operators.activity import filter_signed_in
from feedlens.operators.frames import (
    broadcast_if_small,
    cross_join_values,
    broadcast_or_salted_join,
)
from feedlens.periods import Period

# A (control, treatment) pair of arm IDs, and the corresponding key columns.
ArmPair = tuple[int, int]
PAIR_KEYS = ("control_group", "treatment_group")

# Key columns identifying one side (control or treatment) of a planned experiment.
SIDE_KEYS = ("experiment", "treated")

UNIT_METRICS = ("views", "likes", "posts", "ctr")

# Smoothing pseudo-count (views added per user at the arm's CTR), and user hash buckets per arm.
SMOOTHING_STRENGTH = 5
HASH_BUCKETS = 50


@dataclass(frozen=True)
class ExperimentPlans:
    """A table of planned experiments, with its row count and overall date range.

    Each experiment gets a surrogate key, ``plan``, valid only for this run. Grouping events by this
    key and joining the names back afterwards makes the largest shuffle about a third cheaper.
    """

    table: DataFrame
    count: int
    period: Period

    @classmethod
    def of(cls, plans: DataFrame) -> Self:
        table = materialize(plans.withColumn("plan", F.monotonically_increasing_id()))
        count, min_date, max_date = table.agg(
            F.count("*"), F.min("start_date"), F.max("end_date")
        ).first()
        return cls(
            table, count, Period.dates(min_date or date.max, max_date or date.max)
        )

    @property
    def experiments(self) -> DataFrame:
        return self.table.select("experiment")

    def events(self, feed: DataFrame) -> DataFrame:
        """Add ``event_date`` to feed events and join them to each matching plan and side."""
        return self.fitting(
            feed.select("user_id", "post_id", "action", "exp_group", event_date())
        )

    def fitting(self, df: DataFrame) -> DataFrame:
        """Join rows to each plan and side matching their ``exp_group`` and ``event_date``."""
        sides = cross_join_values(self.table, "treated", [False, True])
        arms = sides.withColumn("exp_group", _arm_of_side())
        joined = broadcast_or_salted_join(df, arms, ["exp_group"], 2 * self.count)
        return joined.where("event_date BETWEEN start_date AND end_date")

    def named(self, df: DataFrame) -> DataFrame:
        """Replace the ``plan`` surrogate key with the ``experiment`` name."""
        name_lookup = broadcast_if_small(
            self.table.select("plan", "experiment"), self.count
        )
        return df.join(name_lookup, "plan").select(
            "experiment", *df.drop("plan").columns
        )

    def units(self, feed: DataFrame) -> DataFrame:
        """Aggregate events into units per ``experiment``, with ``treated`` and ``exp_group``."""
        units = experiment_units(self.events(feed), ["plan", "treated"])
        units_with_plan = units.join(broadcast_if_small(self.table, self.count), "plan")
        return units_with_plan.withColumn("exp_group", _arm_of_side())

    def units_by_arm(self, feed: DataFrame) -> DataFrame:
        """Return `units`, deduplicated where an experiment compares an arm with itself."""
        deduplicated = self.units(feed).where(
            "NOT treated OR treatment_group <> control_group"
        )
        return deduplicated.select(
            "experiment", "exp_group", "user_id", "likes", "views", "posts", "ctr"
        )


def expand_to_pairs(df: DataFrame, pairs: Sequence[ArmPair]) -> DataFrame:
    """Emit each row once for every side of ``pairs`` that matches its ``exp_group``."""
    sides = [(*pair, treated) for pair in pairs for treated in (False, True)]
    return cross_join_values(df, [*PAIR_KEYS, "treated"], sides).where(
        F.col("exp_group") == _arm_of_side()
    )


def _arm_of_side() -> Column:
    return F.expr("IF(treated, treatment_group, control_group)")


def experiment_units(feed: DataFrame, by: Sequence[str] = ("exp_group",)) -> DataFrame:
    """Compute ``likes``, ``views``, distinct ``posts`` and ``ctr`` per group and signed-in user."""
    return (
        filter_signed_in(feed)
        .groupBy(*by, "user_id")
        .agg(likes(), views(), F.count_distinct("post_id").alias("posts"))
        .withColumn("ctr", ctr())
    )


def to_weighted_cells(
    units: DataFrame, by: Sequence[str] = ("exp_group",)
) -> DataFrame:
    """Aggregate units with equal ``likes`` and ``views`` into a row with a frequency ``weight``."""
    return units.groupBy(*by, "likes", "views").agg(F.count("*").alias("weight"))


def filter_has_views(df: DataFrame) -> DataFrame:
    """Keep units or cells with at least one view, so that CTR is defined."""
    return df.where("views > 0")


def to_trials(cells: DataFrame) -> DataFrame:
    """Convert cells with views to ``hits`` and ``misses``, capping hits at the view count."""
    return filter_has_views(cells).selectExpr(
        "exp_group",
        "least(likes, views) AS hits",
        "greatest(views - likes, 0) AS misses",
        "weight",
    )


def with_arm_totals(df: DataFrame, by: Sequence[str], max_arms: int) -> DataFrame:
    """Add ``arm_likes`` and ``arm_views`` totals to units or cells, with arms keyed by ``by``."""
    return _with_group_totals(df, by, max_arms, prefix="arm", where="true")


def with_control_totals(
    df: DataFrame, by: Sequence[str], max_comparisons: int
) -> DataFrame:
    """Add each comparison's ``control_likes`` and ``control_views`` to the rows of both arms."""
    return _with_group_totals(
        df, by, max_comparisons, prefix="control", where="NOT treated"
    )


def _with_group_totals(
    df: DataFrame, by: Sequence[str], max_groups: int, prefix: str, where: str
) -> DataFrame:
    weight_expr = "weight" if "weight" in df.columns else "1"
    total_aggs = [
        sum_or_zero(f"double({weight_expr} * {name})", where).alias(f"{prefix}_{name}")
        for name in ("likes", "views")
    ]
    return df.join(
        broadcast_if_small(df.groupBy(*by).agg(*total_aggs), max_groups), list(by)
    )


def smoothed_ctr(strength: float | str = SMOOTHING_STRENGTH) -> Column:
    """Return ``(likes + strength * g) / (views + strength)``, where ``g`` is the arm's pooled CTR.

    Requires `with_arm_totals`. Uses a single division of whole numbers so that mathematically equal
    values compare equal and significance tests do not mistake floating-point error for variance.
    """
    numerator = f"likes * arm_views + {strength} * arm_likes"
    return F.expr(
        f"try_divide({numerator}, (views + {strength}) * arm_views) AS smoothed_ctr"
    )


def linearized_likes() -> Column:
    """Return ``likes - c * views``, where ``c`` is the control's pooled CTR.

    Requires `with_control_totals`. Uses a single division for the same reason as `smoothed_ctr`.
    """
    numerator = "likes * control_views - views * control_likes"
    return F.expr(f"try_divide({numerator}, control_views) AS linearized_likes")


def aggregate_hash_buckets(
    units: DataFrame, by: Sequence[str], num_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Compute user, like and view counts and pooled ``bucket_ctr`` per group and user hash bucket."""
    return (
        units.groupBy(*by, hash_bucket(F.col("user_id"), num_buckets).alias("bucket"))
        .agg(F.count("*").alias("users"), *sum_columns("likes", "views"))
        .withColumn("bucket_ctr", ctr())
    )
