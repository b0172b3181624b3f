"""Tests that task count scales with input size while task size stays bounded."""

from pathlib import Path

import pytest

from feedlens.plans.ingestion.sql import EVENT_QUALITY_SQL
from feedlens.plans.ingestion.upkeep import event_quality_audit
from feedlens.plans.morning import morning_run
from feedlens.plans.reports import daily
from feedlens.plans.reports.activity import post_daily_stats
from feedlens.plans.reports.sql import POST_DAYS_SQL
from feedlens.streaming.sql import ARCHIVE_COUNTS_SQL
from feedlens.streaming.tables import stream_event_archive
from feedlens.task_size import WHOLE_ROW_TASK_BYTES, small_tasks
from tests.builders import list_data_files, feed_event, message
from tests.compare import assert_matches_sql
from tests.faults import InjectedFault, fail_after
from tests.plans import stages_run

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Spark's file open cost is 4 MB, so many tiny files are partitioned like a large table.
FILES, FILES_PER_TASK = 128, 4


@pytest.fixture
def many_files(deliver) -> str:
    for file_idx in range(FILES):
        deliver(
            feed=[
                feed_event("03-01", user, post=10 * file_idx + user)
                for user in range(10)
            ]
        )
    return deliver(messages=[])


@pytest.fixture
def session(spark):
    """Return a session with machine-independent scan splits and no shuffle partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    session.conf.set(ADVISORY_PARTITION_SIZE_KEY, "1b")
    return session


def test_post_daily_stats_task_count_scales_with_input_in_every_stage(
    session, many_files
):
    sc = session.sparkContext
    original_conf = session.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", "post stats")
    try:
        assert_matches_sql(
            post_daily_stats(session, many_files), POST_DAYS_SQL, many_files
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("post stats"))
    stage_ids = max((job.stageIds for job in jobs), key=len)
    assert [tracker.getStageInfo(s).numTasks for s in stage_ids] == [
        FILES // FILES_PER_TASK
    ] * 3
    assert session.conf.getAll == original_conf


def test_archives_backlog_with_bounded_task_size(session, many_files, out):
    original_conf = session.conf.getAll
    counts_df = stream_event_archive(session, many_files, out)
    assert_matches_sql(counts_df, ARCHIVE_COUNTS_SQL, many_files)
    assert len(list_data_files(f"{out}/archive")) == FILES // FILES_PER_TASK
    assert session.conf.getAll == original_conf


def test_audit_detects_duplicates_across_tasks_of_bounded_size(
    session, many_files, deliver
):
    null_event = feed_event(
        "03-01", user=None, action=None, post=None, arm=None, os=None
    )
    for _ in range(4):
        deliver(
            feed=[null_event, null_event | {"os": ""}],
            messages=[message("03-01", to=None)],
        )
    original_conf = session.conf.getAll
    with stages_run(session) as stages:
        audit_df = event_quality_audit(session, many_files)
    assert_matches_sql(audit_df, EVENT_QUALITY_SQL, many_files)
    assert {row.source: row.repeats for row in audit_df.collect()} == {
        "feed": 6,
        "messenger": 3,
    }

    scan_stage = max(stages, key=lambda stage: stage.inputRecords())
    reduce_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
    assert (
        min(scan_stage.numTasks(), reduce_stage.numTasks())
        >= 2 * FILES // FILES_PER_TASK
    )
    assert session.conf.getAll == original_conf


def test_nested_small_tasks_contexts_apply_lowest_limit(session):
    original_conf = session.conf.getAll
    with small_tasks(session), small_tasks(session, WHOLE_ROW_TASK_BYTES), small_tasks(
        session
    ):
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == str(8 << 20)
    assert session.conf.getAll == original_conf


def test_small_tasks_restores_conf_on_last_exit_even_on_failure(session):
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    with pytest.raises(InjectedFault), small_tasks(session):
        with small_tasks(session):
            assert session.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "1b"
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == str(16 << 20)
        raise InjectedFault
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"


def test_top_posts_failure_does_not_block_unrelated_outputs(
    spark, odd_dir, out, monkeypatch
):
    fail_after(monkeypatch, daily, "yesterdays_top_posts", calls=range(1, 4))
    with pytest.raises(InjectedFault):
        morning_run(spark, odd_dir, out, retries=0)
    completion_markers = Path(out).glob("morning_receipts/*/*/_FINISHED")
    assert {marker.parent.name for marker in completion_markers} == {
        "feed_report",
        "alert_check",
    }
