"""Parse, truncate and format dates and timestamps.

All operations use ``TIMESTAMP_NTZ`` or ``DATE``. Functions that depend on the session time
zone, such as ``date_trunc`` and ``date_format``, are avoided because they shift timestamps
that fall in a daylight-saving gap.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    month,
    regexp_replace,
    substring,
    timestamp_add,
    trunc,
    when,
    year,
)

from tickstrata.functions import ColumnOrName, as_column

DAY_FIRST_DATE_PATTERN = r"\A(\d{1,2})/(\d{1,2})/((?!0000)\d{4})\z"
LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:[+-]\d\d:\d\d)?\z"

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
FIRST_EPOCH_SECOND = -62_135_596_800
LAST_EPOCH_SECOND = 253_402_300_799


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal, converting timezone-aware datetimes to UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def is_on_or_after(time: ColumnOrName, start: date | datetime) -> Column:
    """Return whether ``time`` is on or after ``start``."""
    return as_column(time) >= timestamp_ntz_literal(start)


def parse_day_first(text: ColumnOrName) -> Column:
    """Parse day/month/year (zero padding optional) to a midnight timestamp, or null if invalid."""
    year_first_or_blank = regexp_replace(
        text, DAY_FIRST_DATE_PATTERN + "|(?s).+", "$3-$2-$1"
    )
    return year_first_or_blank.try_cast("date").cast("timestamp_ntz")


def parse_wall_clock(text: ColumnOrName) -> Column:
    """Parse a local timestamp, ignoring any UTC offset. Return null if invalid."""
    text = as_column(text)
    without_offset = substring(text, 1, len("yyyy-MM-dd HH:mm:ss"))
    return when(
        text.rlike(LOCAL_TIME_PATTERN), without_offset.try_cast("timestamp_ntz")
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to ``TIMESTAMP_NTZ`` in UTC, or null outside the years 1 to 9999."""
    seconds = as_column(seconds)
    timestamp = timestamp_add(
        "SECOND", seconds, timestamp_ntz_literal(date(1970, 1, 1))
    )
    return when(seconds.between(FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND), timestamp)


def to_calendar_date(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def truncate_date(unit: str, time: ColumnOrName) -> Column:
    """Truncate to the start date of the 'day', 'week' (Monday), 'month', 'quarter' or 'year'."""
    return (
        to_calendar_date(time) if unit == "day" else trunc(to_calendar_date(time), unit)
    )


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return truncate_date("month", time)


def month_index(time: ColumnOrName) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(time) * 12 + month(time)


def hour_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(time), to_calendar_date(time).cast("timestamp_ntz")
    )


def _reformat_timestamp(time: ColumnOrName, template: str) -> Column:
    """Format with a template where $1 to $6 are year, month, day, hour, minute and second."""
    pattern = r"\A(.+)-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d).*"
    return regexp_replace(
        as_column(time).cast("timestamp_ntz").cast("string"), pattern, template
    )


def format_day(time: ColumnOrName) -> Column:
    """Format as an ISO date, e.g. '2020-05-04'."""
    return _reformat_timestamp(time, "$1-$2-$3")


def format_day_first(time: ColumnOrName) -> Column:
    """Format as day/month/year to match the macro source, e.g. '04/05/2020'."""
    return _reformat_timestamp(time, "$3/$2/$1")


def format_utc_minute(time: ColumnOrName) -> Column:
    """Format to the minute, e.g. '2020-05-04 22:07 UTC'. The input must already be in UTC."""
    return _reformat_timestamp(time, "$1-$2-$3 $4:$5 UTC")


def format_utc_second(time: ColumnOrName) -> Column:
    """Format as ISO 8601, e.g. '2020-05-04T22:07:09Z'. The input must already be in UTC."""
    return _reformat_timestamp(time, "$1-$2-$3T$4:$5:$6Z")
