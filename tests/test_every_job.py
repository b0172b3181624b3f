"""Tests for determinism, plan scalability and argument validation across jobs."""

import inspect
import random
from functools import partial

import pytest

from feedlens.catalog import JOBS
from feedlens.session import run_concurrently
from tests.builders import add_rows
from tests.compare import assert_same_rows
from tests.odd_tables import make_edge_case_tables
from tests.plans import only_scalable_plans
from tests.test_exact_results import REFERENCE_SQL_BY_JOB


def has_parameter(job, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def limit_resamples(job):
    return partial(
        job,
        **{name: 40 for name in ("tests", "replicates") if has_parameter(job, name)},
    )


SEEDED_JOBS = [
    name
    for name, job in JOBS.items()
    if has_parameter(job, "seed") and job not in REFERENCE_SQL_BY_JOB
]
UNSEEDED_INEXACT_JOBS = [
    name
    for name, job in JOBS.items()
    if job not in REFERENCE_SQL_BY_JOB and name not in SEEDED_JOBS
]


@pytest.fixture(scope="module")
def reordered_dir(tmp_path_factory) -> str:
    """Write the edge-case tables in random row order, split into five files each."""
    directory = tmp_path_factory.mktemp("reordered")
    for name, rows in make_edge_case_tables().items():
        random.Random(8).shuffle(rows)
        for file_index in range(5):
            add_rows(directory, **{name: rows[file_index::5]})
    return str(directory)


@pytest.mark.parametrize("name", SEEDED_JOBS)
def test_seeded_job_is_deterministic_across_input_layouts(
    spark, odd_dir, reordered_dir, name
):
    job = limit_resamples(JOBS[name])
    runs = [
        lambda path=path: job(spark, path).collect()
        for path in (odd_dir, reordered_dir)
    ]
    with only_scalable_plans(spark):
        original_rows, reordered_rows = run_concurrently(spark, *runs)
    assert original_rows
    assert_same_rows(original_rows, reordered_rows)


@pytest.mark.parametrize("name", UNSEEDED_INEXACT_JOBS)
def test_unseeded_inexact_job_uses_only_scalable_plans(spark, odd_dir, name):
    with only_scalable_plans(spark):
        JOBS[name](spark, odd_dir).collect()


@pytest.mark.parametrize(
    "name", ["anomaly_backtest", "arm_resample", "poisson_bootstrap"]
)
def test_different_seeds_produce_different_results(spark, odd_dir, name):
    first_rows, second_rows = (
        set(JOBS[name](spark, odd_dir, seed=seed).collect()) for seed in (1, 2)
    )
    assert len(first_rows - second_rows) > len(first_rows) / 3


@pytest.mark.parametrize(
    ("name", "argument", "value"),
    [
        ("feed_daily_report", "days", 0),
        ("top_users_backfill", "days", 0),
        ("arm_resample", "sample_size", 0),
        ("poisson_bootstrap", "replicates", -1),
        ("anomaly_backtest", "trees", 0),
        ("welch_metric_tests", "alpha", 5),
    ],
)
def test_invalid_argument_raises_value_error(spark, odd_dir, name, argument, value):
    with pytest.raises(ValueError, match=f"{argument} must be"):
        JOBS[name](spark, odd_dir, **{argument: value})
