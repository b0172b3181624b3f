"""Test column expressions against hand-computed values and independent implementations."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedlens.functions.clock import (
    minutes,
    timestamp_literal,
    truncate_to_quarter_hour,
    seconds_between,
    format_time_of_day,
    to_utc_instant,
)
from feedlens.functions.distributions import (
    chi_square_tail,
    normal_tail,
    student_t_two_sided,
)
from feedlens.functions.hashing import hash_bucket
from feedlens.functions.measures import change_pct, ctr
from feedlens.functions.text import format_two_decimals
from feedlens.operators.quality import IS_ON_TIME
from feedlens.periods import Period
from tests import brute_force
from tests.builders import at


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema, *rows):
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in spark.createDataFrame(tuples, schema).select(column).collect()
        ]

    return evaluate_column


def test_report_periods_exclude_as_of_date():
    assert Period.days_before(date(2023, 3, 17), 7) == Period(at("03-10"), at("03-17"))
    assert Period.dates(date(2023, 3, 2), date(2023, 3, 8)) == Period(
        at("03-02"), at("03-09")
    )


def test_closed_quarters_excludes_incomplete_quarter_hour():
    assert Period.closed_quarters(at("03-17 11:14:59")) == Period(
        at("03-16"), at("03-17 11:00")
    )
    assert Period.closed_quarters(at("03-17 11:15")).end == at("03-17 11:15")


def test_timestamp_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        timestamp_literal(datetime(2023, 3, 17, tzinfo=UTC))


def test_quarter_hour_includes_start_and_excludes_end(evaluate):
    timestamps = (
        at("03-12 02:44:59.999999"),
        at("03-12 02:45"),
        datetime(1969, 12, 31, 23, 50),
    )
    expected = [at("03-12 02:30"), at("03-12 02:45"), datetime(1969, 12, 31, 23, 45)]
    assert (
        evaluate(truncate_to_quarter_hour(), "time timestamp_ntz", *timestamps)
        == expected
    )


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(evaluate):
    dst_gap_ts = at("03-12 02:30")
    assert evaluate(format_time_of_day("time"), "time timestamp_ntz", dst_gap_ts) == [
        "02:30"
    ]
    seconds = evaluate(
        F.unix_seconds(to_utc_instant(F.col("time"))), "time timestamp_ntz", dst_gap_ts
    )
    assert seconds == [dst_gap_ts.replace(tzinfo=UTC).timestamp()]


def test_to_utc_instant_avoids_calendar_arithmetic(spark):
    timestamps_df = spark.createDataFrame([(at("03-12 02:30"),)], "time timestamp_ntz")
    instants_df = timestamps_df.select(
        to_utc_instant(F.col("time"), plus=minutes(15)).alias("instant")
    )
    plan = (
        instants_df._jdf.queryExecution().optimizedPlan().expressions().head().toJSON()
    )
    assert "SubtractTimestamps" not in plan and "TimestampAdd" not in plan
    [(seconds,)] = instants_df.select(F.unix_seconds("instant")).collect()
    assert seconds == at("03-12 02:45").replace(tzinfo=UTC).timestamp()


def test_seconds_between_truncates_toward_zero_for_any_start(evaluate):
    intervals = [
        (start, start + timedelta(seconds=seconds))
        for start in (datetime(1970, 1, 1), at("03-12 01:59:59.7"))
        for seconds in (-1.5, 0.5, 1.5)
    ]
    column = seconds_between(F.col("a"), F.col("b"))
    actual = evaluate(
        column, "a timestamp_ntz, b timestamp_ntz", *intervals, (None, at("03-01"))
    )
    assert actual == [-1, 0, 1, -1, 0, 1, None]


@pytest.mark.parametrize(
    "ts", [at("03-12 01:45"), at("11-05 01:45"), datetime(1969, 12, 31, 23)]
)
def test_row_is_on_time_only_if_loaded_before_deadline(evaluate, ts):
    deadline = ts + timedelta(minutes=30)
    load_times = [
        ts - timedelta(days=1),
        deadline - timedelta.resolution,
        deadline,
        None,
    ]
    rows = [(ts, loaded_at) for loaded_at in load_times]
    actual = evaluate(
        F.expr(IS_ON_TIME), "ts timestamp_ntz, loaded_at timestamp_ntz", *rows
    )
    assert actual == [True, True, False, None]


def test_ctr_is_null_without_views_and_may_exceed_one(evaluate):
    assert evaluate(ctr(), "likes long, views long", (1, 0), (0, 0), (3, 2)) == [
        None,
        None,
        1.5,
    ]


def test_percent_change_is_absolute_and_zero_for_zero_baseline(evaluate):
    pairs = (150.0, 100.0), (50.0, 100.0), (5.0, 0.0), (None, 0.0), (5.0, None)
    assert evaluate(change_pct("a", "b"), "a double, b double", *pairs) == [
        50,
        50,
        0,
        None,
        None,
    ]


def test_format_two_decimals_matches_python_formatting(evaluate):
    numbers = 0.125, 0.375, 2.675, 12345.678
    formatted = evaluate(
        format_two_decimals(F.col("x"), "%"), "x double", *numbers, None
    )
    assert formatted == [*(f"{number:.2f}%" for number in numbers), "n/a"]


@pytest.mark.parametrize("buckets", [50, 7])
def test_hash_bucket_matches_standard_xxh64(evaluate, buckets):
    ids = [*range(-50, 200), 5_000_000_000, -(2**63), 2**63 - 1]
    actual = evaluate(hash_bucket(F.col("id"), buckets), "id long", *ids, None)
    assert actual == [*(brute_force.hash_bucket(value, buckets) for value in ids), None]


def test_student_t_matches_reference_up_to_a_million_degrees_of_freedom(evaluate):
    cases = [
        (t, dof)
        for t in (0.0, -0.3, 1.96, 4.5)
        for dof in (1.0, 5.88, 998.0, 1e5, 1.1e5, 1e6)
    ]
    actual = evaluate(student_t_two_sided("t", "df"), "t double, df double", *cases)
    assert actual == pytest.approx(brute_force.two_sided_p(*zip(*cases)), abs=2e-9)


def test_student_t_converges_to_normal_for_large_degrees_of_freedom(evaluate):
    actual = evaluate(student_t_two_sided("t", "5e9"), "t double", 0.001, 2.0, 10.0)
    assert actual == pytest.approx(
        [math.erfc(t / math.sqrt(2)) for t in (0.001, 2, 10)], rel=1e-6
    )


def test_normal_and_chi_square_tails(evaluate):
    assert evaluate(normal_tail("z"), "z double", 0.0, None) == [0.5, None]
    assert evaluate(normal_tail("z"), "z double", -1.959964) == pytest.approx([0.975])
    assert evaluate(chi_square_tail("x"), "x double", 3.841459) == pytest.approx([0.05])
