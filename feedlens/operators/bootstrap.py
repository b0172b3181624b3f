"""Poisson bootstrap for pooled CTR (Chamandy, Muralidharan, Najmi and Naidu, 2012)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from feedlens.arguments import require_positive
from feedlens.functions.hashing import random_key
from feedlens.functions.measures import ctr, pooled_ctr, sum_columns
from feedlens.session import register_module_by_value

register_module_by_value(__name__)


def bootstrap_ctr(
    cells: DataFrame, by: Sequence[str], replicates: int, seed: int
) -> DataFrame:
    """Compute ``weighted_likes``, ``weighted_views`` and ``ctr`` per group and ``replicate``.

    Each unit gets an independent Poisson(1) weight in every replicate. A cell represents ``m``
    units with identical counts, whose weights sum to one Poisson(m) draw, so the cost scales with
    cells rather than users. Cells are repartitioned across all cores. Each is seeded by its own key
    and the sums are integers, so the result does not depend on the input partitioning.
    """
    require_positive(replicates=replicates)

    def resample_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group_key, rows in batch.groupby(list(by), dropna=False):
                sums = _weighted_sums(rows, replicates)
                yield pd.DataFrame(
                    [(*group_key, *sums)], columns=[*by, "likes", "views"]
                )

    replicate_fields = [
        StructField(name, ArrayType(LongType())) for name in ("likes", "views")
    ]
    schema = StructType([*cells.select(*by).schema, *replicate_fields])
    cell_keys = [*by, "likes", "views"]
    num_partitions = cells.sparkSession.sparkContext.defaultParallelism
    return (
        cells.repartition(num_partitions, *cell_keys)
        .groupBy(cell_keys)
        .agg(*sum_columns("weight"))
        .withColumn("key", random_key(seed, *cell_keys))
        .mapInPandas(resample_batches, schema)
        .selectExpr(*by, "posexplode(arrays_zip(likes, views)) AS (index, sums)")
        .groupBy(*by, F.expr("bigint(index) AS replicate"))
        .agg(
            F.expr("sum(sums.likes) AS weighted_likes"),
            F.expr("sum(sums.views) AS weighted_views"),
        )
        .withColumn("ctr", ctr("weighted_likes", "weighted_views"))
    )


def _weighted_sums(
    cells: pd.DataFrame, replicates: int
) -> tuple[np.ndarray, np.ndarray]:
    likes, views = np.zeros((2, replicates), dtype=np.int64)
    for cell in cells.itertuples():
        weights = np.random.default_rng(cell.key % 2**64).poisson(
            cell.weight, replicates
        )
        likes += weights * cell.likes
        views += weights * cell.views
    return likes, views


def replicate_differences(replicates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each arm's CTR and their ``difference`` (treatment minus control) per replicate."""
    counts = replicates.withColumnsRenamed(
        {"weighted_likes": "likes", "weighted_views": "views"}
    )
    return _compute_ctr_differences(counts, [*by, "replicate"], weight="1")


def difference_interval(
    cells: DataFrame, differences: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the observed pooled CTR difference, its bootstrap median and 95% confidence interval.

    Comparisons where either arm has no views are excluded.
    """
    # Each group has only one value per replicate, so exact percentiles are safe here.
    bootstrap_stats = differences.groupBy(*by).agg(
        F.expr("median(difference) AS median_diff"),
        F.expr("percentile(difference, 0.025) AS ci_low"),
        F.expr("percentile(difference, 0.975) AS ci_high"),
        F.expr("avg(int(difference > 0)) AS share_positive"),
    )
    return (
        _compute_ctr_differences(cells, by, "weight")
        .where("difference IS NOT NULL")
        .selectExpr(*by, "difference AS observed_diff")
        .join(bootstrap_stats, list(by))
    )


def _compute_ctr_differences(
    counts: DataFrame, by: Sequence[str], weight: str
) -> DataFrame:
    return (
        counts.groupBy(*by)
        .agg(
            pooled_ctr("NOT treated", weight).alias("control_ctr"),
            pooled_ctr("treated", weight).alias("treatment_ctr"),
        )
        .selectExpr("*", "treatment_ctr - control_ctr AS difference")
    )
