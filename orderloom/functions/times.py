"""Helpers for timestamps, durations and date ranges, all in UTC."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_add,
    floor,
    get,
    lit,
    rtrim,
    sequence,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
)

WEEKDAYS = [
    "Monday   ",
    "Tuesday  ",
    "Wednesday",
    "Thursday ",
    "Friday   ",
    "Saturday ",
    "Sunday   ",
]

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are interpreted as UTC, never as system local time."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def midnight(day: date) -> datetime:
    """Return the start of the given date in UTC."""
    return datetime.combine(day, time(), UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to microseconds since the epoch."""
    duration = as_utc(value) - _EPOCH if isinstance(value, datetime) else value
    return duration // _MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return _EPOCH + micros * _MICROSECOND


def timestamp_literal(dt: datetime | None) -> Column:
    """Return a timestamp literal, or the current timestamp if ``dt`` is ``None``."""
    return current_timestamp() if dt is None else timestamp_micros(lit(to_micros(dt)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the hours elapsed from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 3.6e9


def interval_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned interval containing the timestamp. ``width`` must be whole seconds."""
    return floor(unix_seconds(timestamp) / width.total_seconds())


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def weekday_name(day: Column | str, pad: bool = True) -> Column:
    """Return the English weekday name, right-padded by default to nine characters (the length of "Wednesday")."""
    padded = get(lit(WEEKDAYS), weekday(day))
    return padded if pad else rtrim(padded)


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def reaching_back(self, days: int) -> "Period":
        """Return the period extended by a lookback of the given number of days."""
        return Period(self.first - timedelta(days=days), self.last)

    def covers(self, timestamp_col: str) -> Column:
        """Return whether a timestamp column falls within the period, in a form that supports predicate pushdown."""
        start = midnight(self.first)
        end = midnight(self.last + timedelta(days=1))
        return (col(timestamp_col) >= timestamp_literal(start)) & (
            col(timestamp_col) < timestamp_literal(end)
        )

    def dates(self) -> Column:
        """Return an array column of the dates in the period."""
        return sequence(lit(self.first), lit(self.last))

    def calendar(self, spark: SparkSession, col_name: str) -> DataFrame:
        """Build a date spine with one row per date in the column ``col_name``."""
        offsets_df = spark.range(len(self), numPartitions=1)
        return offsets_df.select(
            date_add(lit(self.first), col("id").cast("int")).alias(col_name)
        )
