"""Timestamp and calendar functions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's timestamp format, the date offset applied in reports, and the night-hour range.
DATE_TEXT_FORMAT = "MM/dd/yyyy hh:mm:ss a"
REPORT_SHIFT_DAYS = 3 * 365
NIGHT_FIRST_HOUR = 22
NIGHT_LAST_HOUR = 4

DATE_TEXT_LENGTH = len("01/31/2020 12:00:00 AM")
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def parse_timestamp(text: Column | str) -> Column:
    """Strictly parse an export timestamp. Missing zero padding, extra whitespace or invalid values yield null."""
    # An explicit UTC offset makes parsing independent of the session time zone and its DST gaps.
    parsed = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit(DATE_TEXT_FORMAT + "X")
    )
    return F.when(
        (F.octet_length(text) == DATE_TEXT_LENGTH)
        & (F.substring(text, 7, 4) != "0000"),
        parsed,
    )


def shift_by(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration. Adding an interval would be affected by DST in the session time zone."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def shift_days(timestamp: Column | str, days: int = REPORT_SHIFT_DAYS) -> Column:
    """Shift a timestamp by whole days, preserving the time of day."""
    return shift_by(timestamp, timedelta(days))


def period_number(timestamp: Column | str, period_seconds: float) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return ((micros - F.pmod(micros, MICROS_PER_SECOND)) / MICROS_PER_SECOND).cast(
        "long"
    )


def extract_date(timestamp: Column | str) -> Column:
    """Return the date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def start_of_day(timestamp: Column | str) -> Column:
    """Truncate a timestamp to midnight."""
    return F.timestamp_seconds(
        period_number(timestamp, SECONDS_PER_DAY) * SECONDS_PER_DAY
    )


def extract_year(timestamp: Column | str) -> Column:
    """Return the year of a timestamp."""
    return F.year(extract_date(timestamp))


def extract_month(timestamp: Column | str) -> Column:
    """Return the month of a timestamp, 1 to 12."""
    return F.month(extract_date(timestamp))


def extract_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday of a timestamp, 1 (Monday) to 7 (Sunday)."""
    return F.weekday(extract_date(timestamp)) + 1


def extract_hour(timestamp: Column | str) -> Column:
    """Return the hour of a timestamp, 0 to 23."""
    return F.pmod(period_number(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def resolve_year(as_of_year: int | None) -> int:
    """Return ``as_of_year``, defaulting to the current year."""
    return datetime.now(UTC).year if as_of_year is None else as_of_year


def in_trailing_years(
    year: Column, years_back: int, as_of_year: int | None = None
) -> Column:
    """Return whether ``year`` is the as-of year or one of the preceding ``years_back`` years."""
    last_year = resolve_year(as_of_year)
    return year.between(last_year - years_back, last_year)


def in_hour_window(
    hour: Column, first_hour: int = NIGHT_FIRST_HOUR, last_hour: int = NIGHT_LAST_HOUR
) -> Column:
    """Return whether ``hour`` is in an inclusive range that may wrap past midnight. Defaults to night hours."""
    return (
        hour.between(first_hour, last_hour)
        if first_hour <= last_hour
        else (hour >= first_hour) | (hour <= last_hour)
    )
