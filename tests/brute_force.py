"""Brute-force, single-machine reference implementations for randomised and fitted results."""

import math
import random
from functools import cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows, fetch_sql_records


def units(data_dir: str, arm: int, start_date: str, end_date: str) -> np.ndarray:
    """Return a structured array of ``user_id``, ``likes`` and ``views`` per user in an arm."""
    records = fetch_sql_records(
        f"""SELECT user_id, count(*) FILTER (action = 'like') AS likes,
                   count(*) FILTER (action = 'view') AS views
            FROM feed_actions
            WHERE exp_group = {arm} AND user_id IS NOT NULL
              AND time::DATE BETWEEN '2023-{start_date}' AND '2023-{end_date}'
            GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    fields = [("user_id", "i8"), ("likes", "i8"), ("views", "i8")]
    return np.array([tuple(record.values()) for record in records], dtype=fields)


def read_aa_units(data_dir: str, arm: int) -> np.ndarray:
    return filter_has_views(units(data_dir, arm, "02-23", "03-01"))


def read_ab_units(data_dir: str, arm: int) -> np.ndarray:
    return units(data_dir, arm, "03-02", "03-08")


def filter_has_views(arm_units: np.ndarray) -> np.ndarray:
    return arm_units[arm_units["views"] > 0]


def hash_bucket(user_id: int, num_buckets: int) -> int:
    return (
        xxhash.xxh64_intdigest(user_id.to_bytes(8, "little", signed=True)) % num_buckets
    )


def two_sided_p(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Compute two-sided p-values by Gauss-Legendre integration of the Student's t density."""
    nodes, weights = np.polynomial.legendre.leggauss(200)
    t, dof = np.abs(np.atleast_1d(t)), np.atleast_1d(dof)
    gamma_ratio = np.exp([math.lgamma((d + 1) / 2) - math.lgamma(d / 2) for d in dof])
    scale = gamma_ratio / np.sqrt(dof * np.pi)
    density = np.exp(
        -(dof[:, None] + 1) / 2 * np.log1p((t[:, None] * nodes) ** 2 / dof[:, None])
    )
    return np.clip(1 - scale * t * (density @ weights), 0, 1)


def resampled_welch(
    control: np.ndarray, treatment: np.ndarray, size: int, tests: int
) -> dict:
    """Return means, variances, ``t`` and ``p`` of Welch tests on samples drawn with replacement."""
    rng = np.random.default_rng(5)
    samples = np.array(
        [rng.choice(values, (tests, size)) for values in (control, treatment)]
    )
    means = samples.mean(axis=2)
    variances = samples.var(axis=2, ddof=1)
    t = (means[1] - means[0]) / np.sqrt(variances.sum(axis=0) / size)
    dof = (size - 1) * variances.sum(axis=0) ** 2 / (variances**2).sum(axis=0)
    return {"means": means, "variances": variances, "t": t, "p": two_sided_p(t, dof)}


def bootstrapped_ctr(
    arm_units: np.ndarray, seed: int, replicates: int = 40_000
) -> np.ndarray:
    """Bootstrap the pooled CTR with one Poisson(1) weight per user and replicate."""
    weights = np.random.default_rng(seed).poisson(1, (replicates, len(arm_units)))
    views = weights @ arm_units["views"]
    return weights @ arm_units["likes"] / np.where(views > 0, views, np.nan)


def ks_statistic(sample_a, sample_b) -> float:
    """Return the two-sample Kolmogorov-Smirnov statistic: the largest gap between the ECDFs."""
    sample_a, sample_b = (
        np.sort(np.array(values, dtype=float)) for values in (sample_a, sample_b)
    )
    points = np.concatenate([sample_a, sample_b])
    ecdfs = [
        np.searchsorted(values, points, "right") / len(values)
        for values in (sample_a, sample_b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def exact_isolation_forest_score(history: list[float], value: float) -> float:
    """Compute the anomaly score from the exact expected path length over all possible splits."""
    points = sorted(history)
    depth_limit = math.ceil(math.log2(len(history)))

    def average_path_length(k: int) -> float:
        return k - 1 if k <= 2 else 2 * (math.log(k - 1) + 0.5772) - 2 * (k - 1) / k

    @cache
    def expected_path_length(low: int, high: int, depth: int) -> float:
        width = points[high] - points[low]
        if depth == depth_limit or width == 0:
            return depth + average_path_length(high - low + 1)
        expected = 0.0
        for i in range(low, high):
            clamped_value = min(max(value, points[i]), points[i + 1])
            if prob_right := (clamped_value - points[i]) / width:
                expected += prob_right * expected_path_length(i + 1, high, depth + 1)
            if prob_left := (points[i + 1] - clamped_value) / width:
                expected += prob_left * expected_path_length(low, i, depth + 1)
        return expected

    return 2 ** -(
        expected_path_length(0, len(points) - 1, 0) / average_path_length(len(points))
    )


def assert_points_scored(result: DataFrame, points_sql: str, data_dir: str) -> None:
    """Assert that exactly the points in the query were scored, each against its ``history``."""
    points = fetch_sql_records(points_sql, data_dir)
    rows = result.collect()
    assert points
    shared_columns = [name for name in points[0] if name != "history"]
    assert_same_rows(
        [(*(row[name] for name in shared_columns), row.n_history) for row in rows],
        [
            (*(point[name] for name in shared_columns), len(point["history"]))
            for point in points
        ],
    )

    keys = [
        name
        for name in shared_columns
        if name not in ("value", "previous", "change_pct")
    ]
    histories = {
        tuple(point[key] for key in keys): point["history"] for point in points
    }
    nonconstant_cases = []
    for row in rows:
        history = histories[tuple(row[key] for key in keys)]
        assert row.is_alert == (row.score is not None and row.score > 0.5)
        if row.value is None or len(history) < 2:
            assert row.score is None
        elif min(history) == max(history):
            assert row.score == 0.5
        else:
            nonconstant_cases.append((row.score, history, row.value))

    sampled = random.Random(1).sample(
        sorted(nonconstant_cases), min(len(nonconstant_cases), 500)
    )
    errors = [
        abs(score - exact_isolation_forest_score(*point)) for score, *point in sampled
    ]
    assert max(errors) <= 0.2
    assert len(errors) < 100 or np.mean(errors) <= 0.04
