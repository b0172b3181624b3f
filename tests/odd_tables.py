"""Small test tables dominated by edge cases. All data is synthetic, including malformed rows."""

import random
from datetime import date, datetime, timedelta

from tests.builders import at, feed_event, message, job_run

_USERS = [-(2**63), -7, 0, 2**63 - 1, *range(5_000_000_000, 5_000_000_040)]
_HOT_USER, _HOT_POST = 1001, 7001
_ACTIONS = ["view"] * 12 + ["like"] * 5 + [None, "", "View", "like ", "share"]
_SYSTEMS = (
    ["iOS"] * 5
    + ["Android"] * 5
    + [None, "", "unknown", "ios", "ｉＯＳ", "😀", 'a,"b"']
)

# Traffic bursts separated by idle days and an idle week. They cover a month boundary, both
# experiment weeks, New York's spring DST gap, and the as-of time.
_BURST_START_TIMES = [
    *(
        "01-30 23:00",
        "01-31 22:30",
        "02-01 08:00",
        "02-19 23:00",
        "02-22 23:00",
        "02-26 10:00",
    ),
    *(
        "03-01 23:00",
        "03-03 12:00",
        "03-08 23:00",
        "03-10 09:00",
        "03-12 01:30",
        "03-15 23:00",
    ),
    *("03-16 14:00", "03-16 23:00", "03-17 06:00", "03-17 09:30"),
]

_LOAD_DELAYS = [timedelta(seconds=5)] * 12 + [
    timedelta(0),
    timedelta(minutes=-20),
    timedelta(minutes=15),
    timedelta(minutes=15, microseconds=1),
    timedelta(minutes=30),
    timedelta(hours=13),
    timedelta(days=3),
]

# Synthetic export data with intentionally malformed records.
_VALID_FEED_LINE = "1\t2\tview\t2023-03-12 02:30:00\t0\t30\tiOS\t1"
_FEED_LINES = [
    "user_id\tpost_id\taction\ttime\tgender\tage\tos\texp_group\r",
    _VALID_FEED_LINE,
    _VALID_FEED_LINE,
    _VALID_FEED_LINE + "\r",
    _VALID_FEED_LINE + "\r\r",
    _VALID_FEED_LINE + "\n",
    _VALID_FEED_LINE + "\t",
    "\\N\t\\N\t\\N\t0001-01-01 00:00:00\t\\N\t\\N\t\\N\t\\N",
    "-0\t007\t\t9999-12-31 23:59:59\t-1\t2147483647\t \t0",
    "1\t2\tview\t1582-10-10 00:00:00\t0\t30\tiOS\t1",
    "1\t2\tview\t2023-02-29 10:00:00\t0\t30\tiOS\t1",
    "1\t2\tview\t2023-03-01 10:00:00\t0\t2147483648\tiOS\t1",
    "",
    None,
]

_MESSAGE_BODIES = [
    "user_id\treciever_id\ttime\r\n1\t2\t2023-03-01 10:00:00\r\n\r\n1\t\\N\t2023-03-02 10:00:00\r",
    "os\tx\ttime\treceiver_id\tx\tuser_id\n\\N\ta\t2023-03-01 10:00:00\t2\tb\t1\n\n\t\t\t\t\t\ncut",
    "user_id\treciever_id\treceiver_id\ttime\n1\t2\t2\t2023-03-01 10:00:00",
    "User_id\treceiver_id\ttime\n1\t2\t2023-03-01 10:00:00",
    "user_id\treceiver_id\ttime\tage\n\\N\t2\t2023-03-01 10:00:00\t3\n1\t2\t2023-03-01 10:00:00\t",
    "\nno header",
    "user_id\treceiver_id\ttime",
    "",
    None,
]

_EXPERIMENT_PLANS = [
    ("usual", date(2023, 3, 2), date(2023, 3, 8), 1, 2),
    ("007", date(2023, 3, 2), date(2023, 3, 8), 2, 1),
    ("a/b = 50%", date(2023, 1, 1), date.max, 0, 3),
    ("", date(2023, 3, 12), date(2023, 3, 12), 0, 1),
    ("with itself", date(2023, 2, 23), date(2023, 3, 1), 2, 2),
    ("no treatment", date(2023, 3, 2), date(2023, 3, 16), 1, 7),
    ("no control", date(2023, 3, 2), date(2023, 3, 16), 7, 1),
    ("control without views", date(2023, 3, 2), date(2023, 3, 8), 5, 1),
    ("ends before it starts", date(2023, 3, 8), date(2023, 3, 2), 1, 2),
]


def make_edge_case_tables() -> dict[str, list]:
    """Return deterministic rows for all six tables."""
    rng = random.Random(11)
    batches = list(enumerate(_MESSAGE_BODIES))
    return {
        "feed": _add_duplicates(rng, [_random_feed_event(rng) for _ in range(2500)])
        + _make_edge_case_events(),
        "messages": _add_duplicates(rng, [_random_message(rng) for _ in range(700)])
        + [message("03-13 10:00", to=None), message("03-20 00:00")],
        "lines": [(n, f"file-{n % 2}.tsv", line) for n, line in enumerate(_FEED_LINES)],
        "batches": batches + batches[:2] + batches[-1:],
        "plans": _EXPERIMENT_PLANS,
        "runs": _make_run_records(),
    }


def _make_edge_case_events() -> list[dict]:
    arm_without_views = [
        feed_event("03-04 10:00", user, "like", arm=5) for user in (1, 2)
    ]
    anonymous_only_day_events = [
        feed_event(day, user=None) for day in ("01-20", "03-14")
    ]
    event_loaded_at_run_start = feed_event("03-01 23:30", loaded_at="03-02 11:00")
    same_timestamp_conflicts = [
        feed_event("03-10 09:00", user=3, arm=0, gender=1, age=20, os="ｉＯＳ"),
        feed_event("03-10 09:00", user=3, arm=0, gender=1, age=20, os="😀"),
        feed_event("03-10 09:00", user=3, arm=2, gender=None, age=99, os="😀😀"),
    ]
    return [
        *arm_without_views,
        *anonymous_only_day_events,
        event_loaded_at_run_start,
        *same_timestamp_conflicts,
    ]


def _random_timestamps(rng: random.Random) -> dict[str, datetime]:
    offset_seconds = rng.choice(
        [0, 899.999999, rng.uniform(0, 899), rng.randrange(900)]
    )
    event_time = at(rng.choice(_BURST_START_TIMES)) + timedelta(
        minutes=15 * rng.randrange(12), seconds=offset_seconds
    )
    return {"time": event_time, "loaded_at": event_time + rng.choice(_LOAD_DELAYS)}


def _random_profile(rng: random.Random) -> dict:
    return {
        "gender": rng.choice([0, 1, None]),
        "age": rng.choice([25, 25, 40, -1, None]),
        "os": rng.choice(_SYSTEMS),
    }


def _random_user_id(rng: random.Random) -> int:
    return _HOT_USER if rng.random() < 1 / 3 else rng.choice(_USERS)


def _random_feed_event(rng: random.Random) -> dict:
    user = _random_user_id(rng)
    return feed_event(
        user=user if rng.random() < 0.95 else None,
        action=rng.choice(_ACTIONS),
        post=rng.choice([_HOT_POST] * 20 + [None] * 3 + list(range(-2, 38))),
        arm=user % 4 if rng.random() < 0.95 else rng.choice([None, 0, 1, 2, 3, 4]),
        **_random_timestamps(rng),
        **_random_profile(rng),
    )


def _random_message(rng: random.Random) -> dict:
    sender = _random_user_id(rng)
    receiver = rng.choice([_random_user_id(rng)] * 6 + [sender, None, 999])
    return message(
        user=sender, to=receiver, **_random_timestamps(rng), **_random_profile(rng)
    )


def _add_duplicates(rng: random.Random, events: list[dict]) -> list[dict]:
    reloaded = [
        event | {"loaded_at": event["loaded_at"] + timedelta(hours=1)}
        for event in rng.sample(events, 30)
    ]
    return events + rng.sample(events, 30) + reloaded


def _make_run_records() -> list[dict]:
    return [
        job_run(1, "feed_report", "03-02 11:00"),
        job_run(2, "feed_report", "03-09 11:00", "03-09 11:00"),
        job_run(3, "feed_report", "03-09 15:00", "03-09 11:00"),
        job_run(4, "feed_report", "03-13 11:00", outcome="failed"),
        job_run(5, "feed_report", "03-16 11:00", outcome=None),
        job_run(6, "feed_report", "03-17 11:00", "03-20 11:00"),
        job_run(7, "feed_report", "03-17 11:00"),
        job_run(8, "Feed_report", "03-11 11:00"),
        job_run(9, "feed_report", "02-15 11:00"),
        job_run(10, "alert_check", "03-17 00:00"),
        job_run(11, "alert_check", "03-17 00:15", "03-17 00:15:05"),
        job_run(12, "alert_check", "03-17 10:07:30"),
        job_run(13, "alert_check", "03-17 10:30", "03-19 00:00"),
        job_run(14, "alert_check", "03-17 10:45", "03-19 00:00"),
        job_run(15, "alert_check", "03-17 10:45", "03-19 00:00"),
        job_run(16, "alert_check", "03-17 11:00", "03-16 15:00"),
        job_run(17, "alert_check", "03-12 02:45"),
        job_run(18, "alert_check", "03-07 12:00"),
        job_run(19, "alert_check", "03-17 11:15", outcome="failed"),
    ]
