"""Isolation-forest scores of points against their own history (Liu, Ting and Zhou, 2008).

Each point has its own forest, but the trees are never built explicitly. In one dimension a node
is a range of the sorted history, and only the scored value's path matters: split the range at a
random value, keep the side containing the scored value, and repeat. Spark builds and partitions
the histories; path traversal is vectorized per batch in NumPy, which is several times faster
than Spark's interpreted array functions.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.arguments import require_positive, require_fraction
from feedlens.functions.hashing import random_key
from feedlens.session import register_module_by_value

register_module_by_value(__name__)

# Trees per forest, and the algorithm's standard outlier score threshold.
TREES = 10
DEFAULT_THRESHOLD = 0.5

SCORE_COLUMNS = ("ts", "value", "n_history", "score", "is_alert")

_EULER_GAMMA = 0.5772


def with_scores(
    points: DataFrame,
    seed: int,
    series_keys: Sequence[str] = ("metric",),
    trees: int = TREES,
) -> DataFrame:
    """Add ``n_history``, ``score`` and ``is_alert`` to points with a ``value`` and ``history``.

    Scores range from 0 to 1; higher is more anomalous. They are null for a null value or fewer than
    two history points, and 0.5 if the history is constant. Random splits depend only on the seed,
    the series keys and ``ts``, so live checks, backtests and replays agree given the same data.
    """
    require_positive(trees=trees)

    @F.arrow_udf("double")
    def score(history: pa.Array, value: pa.Array, key: pa.Array) -> pa.Array:
        return _score_batch(history, value, key, trees)

    key = random_key(seed, *series_keys, "ts")
    return (
        points.withColumn("n_history", F.size("history"))
        .withColumn(
            "score", score(F.sort_array("history"), F.expr("double(value)"), key)
        )
        .withColumn("is_alert", exceeds_threshold(F.lit(DEFAULT_THRESHOLD)))
    )


def exceeds_threshold(threshold: Column) -> Column:
    """Return whether ``score`` is above ``threshold``, or false if either is null."""
    return F.coalesce(F.col("score") > threshold, F.lit(False))


def fit_thresholds(scores: DataFrame, alert_rate: float) -> DataFrame:
    """Find each metric's lowest score that at most a fraction ``alert_rate`` of its scores exceed."""
    require_fraction(alert_rate=alert_rate)
    metric_window = Window.partitionBy("metric")
    higher_count = F.rank().over(metric_window.orderBy(F.desc("score"))) - 1
    return (
        scores.where(F.col("score").isNotNull())
        .withColumn("share_higher", higher_count / F.count("*").over(metric_window))
        .where(F.col("share_higher") <= alert_rate)
        .groupBy("metric")
        .agg(F.min("score").alias("threshold"))
    )


def _score_batch(
    history: pa.ListArray, value: pa.Array, key: pa.Array, trees: int
) -> pa.Array:
    sizes = history.value_lengths().to_numpy()
    values = value.to_numpy(zero_copy_only=False)
    keys = key.to_numpy()
    padded = np.full((len(sizes), sizes.max(initial=0)), np.inf)
    padded[np.arange(padded.shape[1]) < sizes[:, None]] = history.flatten().to_numpy()

    is_valid = (sizes >= 2) & ~np.isnan(values)
    path_lengths = _path_lengths(
        padded[is_valid], sizes[is_valid], values[is_valid], keys[is_valid], trees
    )
    scores = np.zeros(len(sizes))
    scores[is_valid] = 2 ** -(
        path_lengths.mean(axis=1) / _average_path_length(sizes[is_valid])
    )
    # Round so that floating-point error cannot push a score of exactly 0.5 above the threshold.
    return pa.array(scores.round(12), mask=~is_valid)


def _path_lengths(
    history: np.ndarray,
    sizes: np.ndarray,
    values: np.ndarray,
    keys: np.ndarray,
    trees: int,
) -> np.ndarray:
    """Compute each value's path length in each of its trees, given sorted, padded histories."""
    first = np.zeros((len(sizes), trees), dtype=np.intp)
    last = first + sizes[:, None] - 1
    depth = np.zeros_like(first)
    depth_limit = np.ceil(np.log2(sizes)).astype(int)[:, None]
    for level in range(depth_limit.max(initial=0)):
        low = np.take_along_axis(history, first, axis=1)
        high = np.take_along_axis(history, last, axis=1)
        can_split = (level < depth_limit) & (low < high)
        split_fraction = _sample_split_fractions(keys, level, trees)
        split_value = np.minimum(
            low + split_fraction * (high - low), np.nextafter(high, low)
        )
        split_index = (history[:, None, :] <= split_value[:, :, None]).sum(axis=2)
        goes_right = values[:, None] > split_value
        first = np.where(can_split & goes_right, split_index, first)
        last = np.where(can_split & ~goes_right, split_index - 1, last)
        depth += can_split
    return depth + _average_path_length(last - first + 1)


def _average_path_length(sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of splits needed to isolate one of ``sizes`` values."""
    harmonic = np.log(np.maximum(sizes - 1, 1)) + _EULER_GAMMA
    return np.where(sizes <= 2, sizes - 1, 2 * harmonic - 2 * (sizes - 1) / sizes)


def _sample_split_fractions(keys: np.ndarray, level: int, trees: int) -> np.ndarray:
    """Sample each tree's split point at this level, as a fraction of its range.

    Sampling is stratified: each split is uniform, but each tree gets a different equal-width
    stratum. This preserves the expected path length and reduces score variance in small forests.
    """
    steps = 2 * (level * trees + np.arange(trees))
    strata = _uniform(keys[:, None], steps).argsort(axis=1)
    return (strata + _uniform(keys[:, None], steps + 1)) / trees


def _uniform(keys: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return values in [0, 1) at the given steps of the SplitMix64 sequence seeded by each key."""
    bits = keys.astype(np.uint64) + steps.astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ (bits >> 31)) >> 11) * 2.0**-53
