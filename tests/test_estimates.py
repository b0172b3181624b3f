"""Sketch-based results stay within their error bounds of the exact ones."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators.sketches import estimate_distinct_count
from feedlens.plans.dashboards.services import approx_rolling_audience
from feedlens.plans.dashboards.sql import EXACT_ROLLING_AUDIENCE_SQL
from feedlens.plans.experiments.planned import approx_arm_quartiles
from feedlens.plans.experiments.sql import EXPERIMENT_UNITS_SQL
from feedlens.plans.reports.activity import approx_correspondents, approx_post_coverage
from feedlens.plans.reports.sql import EXACT_POST_COVERAGE_SQL, USER_DAY_MESSAGES_SQL
from tests.builders import add_rows, feed_event, message
from tests.compare import fetch_sql_records


@pytest.mark.parametrize(
    ("job", "exact_sql", "estimated"),
    [
        (
            approx_correspondents,
            USER_DAY_MESSAGES_SQL,
            ["users_sent", "users_received"],
        ),
        (approx_post_coverage, EXACT_POST_COVERAGE_SQL, ["coverage"]),
        (approx_rolling_audience, EXACT_ROLLING_AUDIENCE_SQL, ["dau", "wau", "mau"]),
    ],
    ids=["correspondents", "post_coverage", "rolling_audience"],
)
def test_approximate_job_matches_exact_sql_within_tolerance(
    spark, data_dir, job, exact_sql, estimated
):
    result_df = job(spark, data_dir)
    key_columns = result_df.drop(*estimated).columns
    actual, expected = (
        {tuple(row[name] for name in key_columns): row for row in rows}
        for rows in (result_df.collect(), fetch_sql_records(exact_sql, data_dir))
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        for name in estimated:
            assert row[name] == pytest.approx(expected[key][name], rel=0.05, abs=1)
            assert (row[name] == 0) == (expected[key][name] == 0)


def test_large_distinct_counts_are_within_three_percent(spark):
    grouped_ids = spark.range(2**21).groupBy(F.floor(F.log2(F.col("id") + 1)))
    for _, exact, estimate in grouped_ids.agg(
        F.count("*"), estimate_distinct_count("id")
    ).collect():
        assert estimate == pytest.approx(exact, rel=0.03)


def test_rolling_windows_use_stored_sketches_without_raw_history(spark, tmp_path, out):
    old_events = [feed_event("03-01", user) for user in (1, 2, 3)]
    approx_rolling_audience(
        spark, add_rows(tmp_path / "old", feed=old_events, messages=[]), out
    )

    new_dir = add_rows(
        tmp_path / "new", feed=[feed_event("03-09", 3)], messages=[message("03-09", 4)]
    )
    audience_df = approx_rolling_audience(spark, new_dir, out, since=date(2023, 3, 9))
    assert sorted(audience_df.where("day = '2023-03-09'").drop("day").collect()) == [
        ("app", 2, 2, 4),
        ("feed", 1, 1, 3),
        ("messenger", 1, 1, 1),
    ]


def test_approximate_quartiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    values_by_key = {}
    for unit in fetch_sql_records(EXPERIMENT_UNITS_SQL, data_dir):
        for metric in ("views", "likes", "ctr"):
            if unit[metric] is not None:
                key = unit["experiment"], unit["exp_group"], metric
                values_by_key.setdefault(key, []).append(unit[metric])

    rows = approx_arm_quartiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(values_by_key)
    for row in rows:
        values = np.array(values_by_key[row[:3]])
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, quartile in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert quartile in values
            assert (values < quartile).sum() <= (probability + 0.005) * row.n + 1
            assert (values <= quartile).sum() >= (probability - 0.005) * row.n - 1
