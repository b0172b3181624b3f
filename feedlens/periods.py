"""Event-time ranges. All timestamps are timezone-naive UTC."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.arguments import require_positive
from feedlens.functions.clock import timestamp_literal


@dataclass(frozen=True)
class Period:
    """A half-open time interval, ``[start, end)``."""

    start: datetime
    end: datetime

    @classmethod
    def dates(cls, start_date: date, end_date: date) -> Self:
        """Return the period for an inclusive date range, open-ended if it ends on ``date.max``."""
        end = (
            datetime.max
            if end_date == date.max
            else _start_of_day(end_date) + timedelta(days=1)
        )
        return cls(_start_of_day(start_date), end)

    @classmethod
    def since(cls, start_date: date) -> Self:
        """Return an open-ended period starting at midnight on ``start_date``."""
        return cls.dates(start_date, date.max)

    @classmethod
    def days_before(cls, as_of: date, days: int) -> Self:
        """Return a lookback period of ``days`` full days, up to but excluding ``as_of``."""
        require_positive(days=days)
        return cls(_start_of_day(as_of) - timedelta(days=days), _start_of_day(as_of))

    @classmethod
    def today(cls, as_of: datetime) -> Self:
        """Return the period from midnight up to but excluding ``as_of``."""
        return cls(_start_of_day(as_of), as_of)

    @classmethod
    def closed_quarters(cls, as_of: datetime) -> Self:
        """Return the period of complete 15-minute windows from the previous day to ``as_of``."""
        open_window_start = as_of.replace(
            minute=as_of.minute // 15 * 15, second=0, microsecond=0
        )
        return cls(_start_of_day(as_of) - timedelta(days=1), open_window_start)

    def includes(self, day: date) -> bool:
        """Return whether the start of ``day`` falls within the period."""
        return self.start <= _start_of_day(day) < self.end

    def holds(self, time_column: str = "time") -> Column:
        """Return a timestamp filter for the period, as a plain range for predicate pushdown."""
        return (F.col(time_column) >= timestamp_literal(self.start)) & (
            F.col(time_column) < timestamp_literal(self.end)
        )

    def touches(self, date_column: str) -> Column:
        """Return a filter for dates that overlap the period."""
        inclusive_end = self.end - timedelta.resolution
        return F.col(date_column).between(
            F.to_date(timestamp_literal(self.start)),
            F.to_date(timestamp_literal(inclusive_end)),
        )


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)
