"""Arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal. Plain `lit` would apply the local time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_lit(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return F.make_dt_interval(secs=F.lit(duration.total_seconds()))


def start_of_day(value: datetime) -> datetime:
    """Truncate a datetime to midnight."""
    return datetime.combine(value.date(), time.min)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    @classmethod
    def day_before(cls, as_of: datetime, days: int = 1) -> Period:
        """Return the single-day period `days` days before `as_of`."""
        target_date = as_of.date() - timedelta(days=days)
        return cls(target_date, target_date)

    @classmethod
    def month_before(cls, as_of: datetime) -> Period:
        """Return the calendar month before `as_of`."""
        month_end = as_of.date().replace(day=1) - timedelta(days=1)
        return cls(month_end.replace(day=1), month_end)

    def days(self) -> list[date]:
        """Return all dates in the period."""
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    def contains(self, column: str) -> Column:
        """Return whether the date column falls within the period."""
        return F.col(column).between(self.first, self.last)


def to_day(column: str) -> Column:
    """Cast the column to a date."""
    return F.col(column).cast("date")


def start_of_hour(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_day(column).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(column)
    )


def _to_whole_seconds(column: str) -> Column:
    # Using year 1 as the epoch keeps the interval positive, so the cast always rounds down.
    return (F.col(column) - timestamp_ntz_lit(datetime.min)).cast("long")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end`, after truncating both to whole seconds."""
    return _to_whole_seconds(end) - _to_whole_seconds(start)


def slot(column: str, window_size: timedelta) -> Column:
    """Return the index of the tumbling window that contains the timestamp."""
    return F.floor(_to_whole_seconds(column) / window_size.total_seconds())


def age_in_days(column: str, as_of: datetime) -> Column:
    """Return the number of full 24-hour days from the timestamp to `as_of`."""
    seconds = (timestamp_ntz_lit(as_of) - F.col(column)).cast("long")
    return F.floor(seconds / timedelta(days=1).total_seconds())
