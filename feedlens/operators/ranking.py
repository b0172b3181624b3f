"""Top-k lists and running totals that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.frames import join_null_safe


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    ``order_by`` must break all ties. Spark keeps ``k`` rows per group in each task before shuffling.
    """
    other_columns = [name for name in df.columns if name not in by]
    if by:
        candidates, window = df, Window.partitionBy(*by)
    else:
        # limit() leaves its rows in a single partition.
        candidates = df.orderBy(*order_by).limit(k)
        window = Window.partitionBy(F.spark_partition_id())
    rank = F.row_number().over(window.orderBy(*order_by))
    return candidates.select(*by, rank.alias("rank"), *other_columns).where(
        F.col("rank") <= k
    )


def log_scale_bucket(value: str, resolution: int = 1024) -> Column:
    """Return a bucket index that is non-decreasing in ``value``, without scanning the data.

    Bucket width is ``1 / resolution`` near zero and that fraction of the value further out, which
    suits both rates and long-tailed counts. All 64-bit counts fit in ``44 * resolution`` buckets.
    """
    return F.expr(f"floor(signum({value}) * log1p(abs({value})) * {resolution})")


def exclusive_running_sum(
    column: str, by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return a window expression that sums ``column`` over the preceding rows of the group."""
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def with_cumulative_offsets(
    df: DataFrame, by: Sequence[str], bucket: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add ``offset``, the exclusive running sum of ``weight``, and ``total_weight`` per group.

    Rows are ordered by ``bucket`` and then by ``order_by``. Buckets are sorted independently across
    the cluster; only a group's per-bucket subtotals are shuffled to a single partition.
    """
    bucketed = df.withColumn("block", bucket)
    subtotals = (
        bucketed.groupBy(*by, "block")
        .agg(F.expr("sum(weight) AS block_weight"))
        .withColumn(
            "block_offset", exclusive_running_sum("block_weight", by, ["block"])
        )
        .withColumn("total_weight", F.sum("block_weight").over(Window.partitionBy(*by)))
    )
    offset = F.col("block_offset") + exclusive_running_sum(
        "weight", [*by, "block"], order_by
    )
    return (
        join_null_safe(bucketed, subtotals, [*by, "block"])
        .withColumn("offset", offset)
        .drop("block", "block_weight", "block_offset")
    )
