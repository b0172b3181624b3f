"""Test the output schemas of jobs without reference SQL. Schemas must hold even for empty input."""

import pytest

from feedlens.catalog import JOBS
from tests.test_exact_results import REFERENCE_SQL_BY_JOB

EXPECTED_SCHEMAS = {
    "morning_run": (
        "as_of timestamp_ntz, output string, attempt int, row_count bigint, headline string"
    ),
    "approx_post_coverage": (
        "post_id bigint, first_day date, last_day date, views bigint, likes bigint, "
        "coverage bigint"
    ),
    "approx_correspondents": (
        "event_date date, user_id bigint, messages_sent bigint, messages_received bigint, "
        "users_sent bigint, users_received bigint"
    ),
    "anomaly_alert_run": (
        "metric string, ts timestamp_ntz, value double, previous double, change_pct double, "
        "n_history int, score double, is_alert boolean, message string"
    ),
    "anomaly_backtest": (
        "metric string, ts timestamp_ntz, value double, n_history int, score double, "
        "is_alert boolean"
    ),
    "calibrated_alerts": (
        "metric string, ts timestamp_ntz, value double, n_history int, is_training boolean, "
        "score double, threshold double, is_alert boolean"
    ),
    "segment_anomaly_scores": (
        "os string, metric string, ts timestamp_ntz, value double, n_history int, score double, "
        "is_alert boolean"
    ),
    "post_anomaly_scores": (
        "post_id bigint, ts timestamp_ntz, value bigint, previous bigint, n_history int, "
        "score double, is_alert boolean"
    ),
    "alert_run_replay": (
        "scheduled_at timestamp_ntz, metric string, run_id bigint, ts timestamp_ntz, "
        "value double, n_history int, score double, is_alert boolean"
    ),
    "late_data_alerts": (
        "scheduled_at timestamp_ntz, metric string, seen_ts timestamp_ntz, seen_value double, "
        "seen_score double, final_ts timestamp_ntz, final_value double, final_score double, "
        "outcome string"
    ),
    "approx_arm_quartiles": (
        "experiment string, exp_group int, metric string, n bigint, min_value double, "
        "p25 double, p50 double, p75 double, max_value double"
    ),
    "experiment_readouts": (
        "experiment string, metric string, test string, n_control bigint, n_treatment bigint, "
        "statistic double, p_greater double, p_less double, verdict string, "
        "is_diagnostic boolean"
    ),
    "arm_resample": (
        "exp_group int, draw int, user_id bigint, likes bigint, views bigint, ctr double"
    ),
    "aa_pvalues": (
        "replicate bigint, mean_2 double, mean_3 double, var_2 double, var_3 double, t double, "
        "p_value double"
    ),
    "aa_split_check": (
        "users_2 bigint, users_3 bigint, mean_ctr_2 double, mean_ctr_3 double, tests bigint, "
        "rejected bigint, rejection_pct double"
    ),
    "aa_pvalue_histograms": (
        "group_a int, group_b int, bin int, users_a bigint, users_b bigint, tests bigint"
    ),
    "resampled_test_power": (
        "control_group int, treatment_group int, sample_size int, metric string, power double"
    ),
    "poisson_bootstrap": (
        "exp_group int, replicate bigint, weighted_likes bigint, weighted_views bigint, "
        "ctr double"
    ),
    "bootstrap_paired_replicates": (
        "control_group int, treatment_group int, replicate bigint, control_ctr double, "
        "treatment_ctr double, difference double"
    ),
    "bootstrap_difference": (
        "control_group int, treatment_group int, observed_diff double, median_diff double, "
        "ci_low double, ci_high double, share_positive double"
    ),
    "bootstrap_replicate_tests": (
        "test string, n_control bigint, n_treatment bigint, mean_control double, "
        "mean_treatment double, sd_control double, sd_treatment double, statistic double, "
        "p_greater double, p_less double"
    ),
    "smoothing_prior_fit": (
        "exp_group int, users bigint, prior_ctr double, alpha double, log_likelihood double"
    ),
    "ctr_mixture_fit": (
        "exp_group int, users bigint, low_share double, low_ctr double, high_ctr double, "
        "log_likelihood double"
    ),
    "approx_rolling_audience": "service string, day date, dau bigint, wau bigint, mau bigint",
    "stream_alerts": (
        "metric string, ts timestamp_ntz, value double, n_history int, score double, "
        "is_alert boolean"
    ),
}

EMPTY_INPUT_ROW_COUNTS = {"aa_split_check": 1, "morning_run": 5}


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if job not in REFERENCE_SQL_BY_JOB]
)
def test_empty_input_returns_expected_schema(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    assert (
        ", ".join(" ".join(column) for column in result_df.dtypes)
        == EXPECTED_SCHEMAS[name]
    )
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
