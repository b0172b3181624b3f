"""Tests for parsing and loading raw exports. All lines, including malformed ones, are synthetic."""

import random
import re
from collections import Counter
from datetime import date, datetime

import pytest

from feedlens.plans.ingestion import exports
from feedlens.plans.ingestion.exports import feed_export_load, message_export_load
from feedlens.plans.raw_reports import raw_exports_to_reports
from feedlens.sources.exports import parse_feed_lines, parse_message_batches
from feedlens.sources.schemas import (
    FEED_EXPORT_LINES,
    MESSAGE_EXPORT_BATCHES,
    SchemaError,
)
from tests.builders import at, list_data_files

VALID_FIELDS = {
    "user_id": "5000000001",
    "post_id": "7",
    "action": "view",
    "time": "2023-03-01 10:00:00",
    "gender": "0",
    "age": "30",
    "os": "iOS",
    "exp_group": "1",
}


def make_feed_line(**overrides: str) -> str:
    return "\t".join((VALID_FIELDS | overrides).values())


# Synthetic field values that are intentionally malformed.
INVALID_INTEGERS = [
    "",
    " 1",
    "1 ",
    "+1",
    "1.0",
    "1e3",
    "0x1",
    "--1",
    "-",
    "１",
    "1\n",
    "\\n",
    "NULL",
]
INVALID_TIMESTAMPS = [
    "\\N",
    "",
    "0000-01-01 00:00:00",
    "1900-02-29 00:00:00",
    "2023-04-31 00:00:00",
    "2023-03-01 24:00:00",
    "2023-03-01 10:00:60",
    "2023-03-01T10:00:00",
    "2023-3-01 10:00:00",
    "2023-03-01 10:00:00.0",
    "2023-03-01 10:00:00Z",
    "2023-03-01",
]

LINES_BY_STATUS = {
    "header": ["\t".join(VALID_FIELDS), "\t".join(VALID_FIELDS) + "\r"],
    "bad_shape": [
        None,
        "",
        make_feed_line() + "\t",
        make_feed_line().replace("\t", ","),
        make_feed_line() + make_feed_line(),
    ],
    "bad_value": [
        *(make_feed_line(user_id=text) for text in INVALID_INTEGERS),
        *(make_feed_line(time=text) for text in INVALID_TIMESTAMPS),
        make_feed_line(user_id=str(2**63)),
        make_feed_line(age=str(2**31)),
        make_feed_line() + "\r\r",
        "\t".join(VALID_FIELDS).upper(),
    ],
    "ok": [
        make_feed_line() + "\r",
        make_feed_line(user_id=str(-(2**63)), age="-000000000000000000001"),
        make_feed_line(user_id="\\N", action="\\N", os=""),
        make_feed_line(time="2024-02-29 23:59:59"),
        make_feed_line(time="0001-01-01 00:00:00"),
    ],
}


@pytest.mark.parametrize("status", LINES_BY_STATUS)
def test_feed_parser_assigns_first_matching_status(spark, status):
    rows = [
        (line_id, "file", line) for line_id, line in enumerate(LINES_BY_STATUS[status])
    ]
    parsed_rows = parse_feed_lines(
        spark.createDataFrame(rows, FEED_EXPORT_LINES.schema)
    ).collect()
    assert [row.status for row in parsed_rows] == [status] * len(rows)
    assert all((row.post_id is not None) == (status == "ok") for row in parsed_rows)


def reference_parse_feed_line(line: str) -> tuple:
    """Parse a non-header feed line in plain Python and return its status and field values."""
    fields = line.removesuffix("\r").split("\t")
    if len(fields) != 8:
        return "bad_shape", *[None] * 8

    def parse_field(field: str, field_type):
        if field_type is datetime:
            timestamp = datetime.fromisoformat(field).replace(
                tzinfo=None, microsecond=0
            )
            if timestamp.isoformat(" ") == field:
                return timestamp
        elif field == "\\N":
            return None
        elif field_type is str:
            return field
        elif re.fullmatch("-?[0-9]+", field) and int(field) in field_type:
            return int(field)
        raise ValueError(field)

    int32 = range(-(2**31), 2**31)
    int64 = range(-(2**63), 2**63)
    try:
        return "ok", *map(
            parse_field, fields, [int64, int64, str, datetime, int32, int32, str, int32]
        )
    except ValueError:
        return "bad_value", *[None] * 8


def test_feed_parser_matches_reference_on_fuzzed_lines(spark):
    # Synthetic lines, each intentionally corrupted at one or two random positions.
    rng = random.Random(6)
    fuzz_tokens = [
        *"0123456789" * 3,
        *"-+ .:Te\t\r\n\0\x85\u2028٣😀",
        "",
        "\\N",
        "9" * 9,
    ]

    def corrupt(line: str) -> str:
        position = rng.randrange(len(line) + 1)
        return (
            line[:position]
            + rng.choice(fuzz_tokens)
            + line[position + rng.randrange(2) :]
        )

    lines = [
        corrupt(corrupt(make_feed_line()) if line_id % 2 else make_feed_line())
        for line_id in range(20_000)
    ]
    rows = [(line_id, "file", line) for line_id, line in enumerate(lines)]
    parsed_df = parse_feed_lines(spark.createDataFrame(rows, FEED_EXPORT_LINES.schema))
    for row in parsed_df.drop("file_name", "raw_line").collect():
        assert row[1:] == reference_parse_feed_line(lines[row.line_id]), repr(
            lines[row.line_id]
        )


def test_message_parser_maps_fields_by_header_and_preserves_line_numbers(spark):
    body = "os\ttime\tbuild\treciever_id\tuser_id\r\n\r\n iOS\t2023-03-01 10:00:00\t9\t\\N\t1\r\n"
    batches_df = spark.createDataFrame(
        [(1, body), (1, body)], MESSAGE_EXPORT_BATCHES.schema
    )
    assert parse_message_batches(batches_df).collect() == [
        (1, 3, "ok", 1, None, at("03-01 10:00"), None, None, " iOS", None)
    ]


def test_feed_load_partitions_events_quarantines_bad_lines_and_skips_loaded_files(
    spark, deliver, out
):
    events_path = f"{out}/events/feed_actions.parquet"
    quarantine_path = f"{out}/quarantine/feed_actions"
    next_day_line = make_feed_line(time="2023-03-02 00:00:00")
    initial_lines = [
        (1, "a", make_feed_line()),
        (2, "a", make_feed_line()),
        (3, "a", "cut\r"),
        (4, "a", next_day_line),
    ]
    feed_export_load(
        spark, deliver(lines=[(0, "a", "\t".join(VALID_FIELDS)), *initial_lines]), out
    )
    initial_files = list_data_files(events_path)

    feed_export_load(
        spark, deliver(lines=[(5, "b", make_feed_line()), (6, "b", None)]), out
    )

    assert initial_files < list_data_files(events_path)
    counts_by_date = Counter(
        row.event_date for row in spark.read.parquet(events_path).collect()
    )
    assert counts_by_date == {date(2023, 3, 1): 3, date(2023, 3, 2): 1}
    assert sorted(spark.read.parquet(quarantine_path).collect()) == [
        (3, "a", "cut\r", "bad_shape"),
        (6, "b", None, "bad_shape"),
    ]


def test_feed_load_stores_only_new_or_appended_files(spark, deliver, out, monkeypatch):
    feed_export_load(
        spark,
        deliver(lines=[(1, "a", make_feed_line()), (2, "b", make_feed_line())]),
        out,
    )
    stored_rows = []
    monkeypatch.setattr(
        exports, "_store", lambda parsed_df, *_: stored_rows.extend(parsed_df.collect())
    )
    result_df = feed_export_load(
        spark, deliver(lines=[(3, "b", make_feed_line()), (4, "c", "cut")]), out
    )
    assert sorted(row.line_id for row in stored_rows) == [2, 3, 4]
    assert sorted(row.line_id for row in result_df.collect()) == [1, 2, 3, 4]


def test_message_load_is_idempotent_for_redelivered_batches(spark, deliver, out):
    body = "user_id\treceiver_id\ttime\n1\t2\t2023-03-01 10:00:00\nx\t2\t2023-03-01 10:00:00"
    batches = [(1, body), (2, None), (3, "user_id\ttime\n1\t2023-03-01 10:00:00")]
    for delivery in (batches, [*batches, (4, body)]):
        message_export_load(spark, deliver(batches=delivery), out)

    events_df = spark.read.parquet(f"{out}/events/message_actions.parquet")
    assert sorted(events_df.select("batch_id", "line_no").collect()) == [(1, 2), (4, 2)]
    quarantine_df = spark.read.parquet(f"{out}/quarantine/message_actions").drop(
        "raw_line"
    )
    assert sorted(quarantine_df.collect()) == [
        (1, 3, "bad_value"),
        (2, 0, "null_body"),
        (3, 2, "bad_header"),
        (4, 3, "bad_value"),
    ]


def test_reports_use_loaded_exports_and_fail_on_invalid_stored_schema(
    spark, deliver, out
):
    body = "user_id\treciever_id\ttime\n5000000001\t2\t2023-03-16 10:00:00"
    data_dir = deliver(
        lines=[(1, "a", make_feed_line(time="2023-03-16 09:00:00"))],
        batches=[(1, body)],
    )
    for _ in range(2):
        assert sorted(raw_exports_to_reports(spark, data_dir, out).collect()) == [
            ("app", date(2023, 3, 16), 1, 1, 0, 0.0, 1),
            ("feed", date(2023, 3, 16), 1, 1, 0, 0.0, None),
        ]
    published_files = list_data_files(f"{out}/feed_report") | list_data_files(
        f"{out}/app_report"
    )

    messages_path = f"{out}/events/message_actions.parquet"
    invalid_df = spark.read.parquet(messages_path).drop("receiver_id", "event_date")
    invalid_df.write.parquet(f"{messages_path}/event_date=2024-01-01")
    with pytest.raises(SchemaError, match="receiver_id is missing"):
        raw_exports_to_reports(spark, data_dir, out)
    assert set() < published_files < list_data_files(out)
