"""Date and timestamp helpers.

All timestamps are `timestamp_ntz` values interpreted as UTC. Spark's `date_format`, `date_trunc` and
`timestampdiff` convert such values through the session time zone and shift those that fall into a
daylight-saving gap, so these helpers avoid them and give the same result in every time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions import ColumnOrName, as_column
from blotter.functions.numbers import floor_divide

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# These check the yyyy-MM-dd and HH:mm:ss formats. The cast then rejects invalid calendar dates.
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[0-2]\d:[0-5]\d:[0-5]\d"


def timestamp_literal(value: date | datetime | None) -> Column:
    """Build a timestamp literal, treating a date as midnight."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a leading yyyy-MM-dd date; return null if it is missing or invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def parse_time(text: ColumnOrName) -> Column:
    """Parse a leading yyyy-MM-dd HH:mm:ss timestamp; return null if it is missing or invalid."""
    return _parse_timestamp_prefix(as_column(text), f"{_DATE_PATTERN} {_TIME_PATTERN}")


def parse_iso_time(text: ColumnOrName) -> Column:
    """The time of a text written exactly like 2017-03-04T05:06:00Z, else null."""
    return _parse_timestamp_prefix(
        as_column(text), rf"{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"
    )


def _parse_timestamp_prefix(text: Column, pattern: str) -> Column:
    return F.when(
        text.rlike(pattern), F.substring(text, 1, 19).try_cast("timestamp_ntz")
    )


def format_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return F.substring_index(as_column(time).cast("string"), ".", 1)


def day_of(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    return as_column(day).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def elapsed(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta = MICROSECOND
) -> Column:
    """Return the number of whole `unit`s from `start` to `end`."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(unit))


def epoch_micros(time: ColumnOrName) -> Column:
    return elapsed(timestamp_literal(EPOCH), time)


def time_bucket(time: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `width` that contains `time`."""
    return floor_divide(epoch_micros(time), to_micros(width))


def month_index(time: ColumnOrName) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by one."""
    return F.year(time) * 12 + F.month(time) - 1


def month_label(index: ColumnOrName) -> Column:
    """Format a month index as yyyy-MM."""
    return F.format_string(
        "%04d-%02d", floor_divide(index, 12), F.pmod(index, F.lit(12)) + 1
    )


def in_year(time: ColumnOrName, year: int, include_end: bool = False) -> Column:
    """Check whether `time` falls in a calendar year. `include_end` also accepts the next year's first instant.

    The raw column is compared with literals to allow predicate pushdown.
    """
    time = as_column(time)
    end = timestamp_literal(date(year + 1, 1, 1))
    return (time >= timestamp_literal(date(year, 1, 1))) & (
        (time <= end) if include_end else (time < end)
    )


def in_lookback_window(
    time: ColumnOrName, days: int, as_of: date | None = None
) -> Column:
    """Check whether `time` is at or after midnight `days` days before `as_of` (default: today)."""
    as_of_date = day_of(timestamp_literal(as_of)) if as_of else F.current_date()
    return as_column(time) >= start_of_day(F.date_sub(as_of_date, days))
