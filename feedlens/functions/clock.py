"""Clock and calendar arithmetic on timestamps without a zone.

``date_trunc`` and ``date_format`` are avoided on purpose: they pass through the session's zone,
which shifts times that fall into a daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for a naive datetime."""
    if value.tzinfo is not None:
        raise ValueError(f"Expected a UTC time without a zone, got {value}")
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.expr(f"INTERVAL {count:d} MINUTES")


def event_date() -> Column:
    """Return the date of the event, aliased as ``event_date``."""
    return F.expr("to_date(time) AS event_date")


def truncate_to_quarter_hour() -> Column:
    """Truncate the event time to the start of its 15-minute window, aliased as ``ts``."""
    return F.expr("window(time, '15 minutes').start AS ts")


def truncate_to_hour() -> Column:
    """Truncate the event time to the start of the hour, aliased as ``ts``."""
    return F.expr("window(time, '1 hour').start AS ts")


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format the time of day as 24-hour ``HH:mm``."""
    return F.format_string("%02d:%02d", F.hour(timestamp), F.minute(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``.

    Timestamp subtraction needs per-row calendar arithmetic, so it is skipped when ``start`` is
    the epoch.
    """
    is_epoch = start == timestamp_literal(_EPOCH)
    return F.when(is_epoch, F.unix_timestamp(end)).otherwise((end - start).cast("long"))


def to_utc_instant(timestamp: Column, plus: Column | None = None) -> Column:
    """Interpret ``timestamp`` as UTC and convert it to the zone-aware type that watermarks require.

    The result has second precision. The ``plus`` interval is added as seconds, which is cheaper
    than adding it to a timestamp.
    """
    seconds = seconds_between(timestamp_literal(_EPOCH), timestamp)
    if plus is not None:
        seconds += plus.cast("interval second").cast("long")
    return F.timestamp_seconds(seconds)
