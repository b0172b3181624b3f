"""Test schema validation and JDBC reads."""

import os
import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedlens.functions.clock import to_utc_instant
from feedlens.periods import Period
from feedlens.plans.reports.daily import app_daily_report, feed_daily_report
from feedlens.sources.schemas import FEED, MESSAGES, SchemaError
from feedlens.sources.tables import (
    is_schema_failure,
    read_feed,
    read_messages,
    read_stream,
    read_table,
)
from feedlens.streaming.boards import stream_top_posts
from tests.builders import at, feed_event, message
from tests.compare import assert_same_rows


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_missing_and_mistyped_columns_are_all_reported(spark, odd_dir, out, read):
    invalid_df = (
        read_feed(spark, odd_dir).drop("action").withColumn("user_id", F.lit("someone"))
    )
    invalid_df.write.parquet(FEED.path(out))
    with pytest.raises(
        SchemaError, match="user_id is string, not bigint; action is missing"
    ):
        read(spark, out, FEED)


def test_job_writes_no_output_if_any_input_schema_is_invalid(
    spark, odd_dir, deliver, out
):
    data_dir = deliver(feed=[])
    read_messages(spark, odd_dir).drop("time").write.parquet(MESSAGES.path(data_dir))
    with pytest.raises(SchemaError):
        app_daily_report(spark, data_dir, out)
    assert not os.path.exists(out)


def alter_second_file(data_dir: str, table, transform) -> None:
    path = f"{table.path(data_dir)}/part-001.parquet"
    pq.write_table(transform(pq.read_table(path)), path)


@pytest.mark.parametrize(
    "damage",
    [
        lambda table: table.drop_columns("action"),
        lambda table: table.drop_columns("time"),
        lambda table: table.drop_columns("post_id"),
        lambda table: table.set_column(0, "user_id", table["user_id"].cast("string")),
    ],
    ids=["action", "time", "post_id", "mistyped"],
)
def test_schema_mismatch_in_one_file_fails_job_before_writing(
    spark, deliver, out, damage
):
    for _ in range(2):
        data_dir = deliver(feed=[feed_event("03-16")], messages=[message("03-16")])
    alter_second_file(data_dir, FEED, damage)
    with pytest.raises(Exception, match="part-001") as exc_info:
        app_daily_report(spark, data_dir, out)
    assert is_schema_failure(exc_info.value)
    assert not os.path.exists(out)


def test_stream_validates_schema_of_new_files(spark, deliver, out):
    stream_top_posts(spark, deliver(feed=[feed_event("03-16")]), out)
    data_dir = deliver(feed=[feed_event("03-17")])
    alter_second_file(data_dir, FEED, lambda table: table.drop_columns("action"))
    with pytest.raises(StreamingQueryException, match="action is missing"):
        stream_top_posts(spark, data_dir, out)


def test_job_requires_only_the_columns_it_uses(spark, odd_dir, out):
    read_feed(spark, odd_dir).select("user_id", "action", "time").write.parquet(
        FEED.path(out)
    )
    assert (
        feed_daily_report(spark, out).collect()
        == feed_daily_report(spark, odd_dir).collect()
    )


def test_reads_files_with_mixed_receiver_id_spellings(spark, deliver):
    *_, data_dir = (deliver(messages=[message("03-16", to=to)]) for to in (2, 3, None))
    alter_second_file(
        data_dir,
        MESSAGES,
        lambda table: table.rename_columns({"receiver_id": "reciever_id"}),
    )
    assert {row.receiver_id for row in read_messages(spark, data_dir).collect()} == {
        2,
        3,
        None,
    }


def test_accepts_receiver_id_alias_and_extra_columns(spark, odd_dir, out):
    messages = read_messages(spark, odd_dir)
    renamed_df = messages.withColumnRenamed("receiver_id", "reciever_id")
    renamed_df.withColumn("extra", F.lit(1)).write.parquet(MESSAGES.path(out))
    actual = read_messages(spark, out)
    assert actual.dtypes == messages.dtypes
    assert_same_rows(actual.collect(), messages.collect())


def test_timezone_aware_timestamps_are_read_as_utc(spark, deliver, out):
    ntz_df = read_feed(
        spark, deliver(feed=[feed_event("03-12 02:30"), feed_event("03-13 02:30")])
    )
    ntz_df.withColumn("time", to_utc_instant(F.col("time"))).write.parquet(
        FEED.path(out)
    )
    [event] = read_feed(spark, out, Period.days_before(date(2023, 3, 13), 1)).collect()
    assert event.time == at("03-12 02:30")


@pytest.fixture(scope="module")
def connection(spark, odd_dir) -> dict[str, str]:
    """Load the edge-case events into Derby, embedded in Spark's JVM, and return JDBC options.

    As in many production tables, numeric types are narrow and there is no ingestion timestamp.
    """
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    for table in (FEED, MESSAGES):
        events = read_with_database_defaults(spark, odd_dir, table).drop("loaded_at")
        varchar_columns = [
            f"{name.upper()} VARCHAR(50)"
            for name, dtype in events.dtypes
            if dtype == "string"
        ]
        column_types = ", ".join(["TIME TIMESTAMP", "AGE SMALLINT", *varchar_columns])
        events = events.withColumn("time", F.col("time").cast("string"))
        writer = events.toDF(*(name.upper() for name in events.columns)).write
        writer.option("createTableColumnTypes", column_types).jdbc(
            f"{url};create=true", table.name
        )
    return {"url": url}


def read_with_database_defaults(spark, data_dir: str, table):
    # Spark cannot write nulls to a Derby VARCHAR column.
    return (
        read_table(spark, data_dir, table)
        .fillna("")
        .withColumn("loaded_at", F.col("time"))
    )
