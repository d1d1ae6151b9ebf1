"""Date and time helpers for gateway timestamps, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat_ws, lit, pmod, substring, when

from calltrail.functions.common import ColumnOrName, as_column
from calltrail.schema import DATE_COLUMNS

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)

# Prefix length of "YYYY-MM-DD HH:MM:SS.ffffff" for each time unit.
_UNIT_WIDTHS = {"month": 7, "day": 10, "hour": 13, "minute": 16, "second": 19}


def parse_time(text: ColumnOrName) -> Column:
    """Parse YYYY-MM-DD HH:MM:SS with up to six fractional digits, returning null if invalid."""
    text = as_column(text)
    well_formed = text.rlike(rf"\A{DATE_PATTERN} {_TIME_PATTERN}\z")
    return when(well_formed, text.try_cast("timestamp_ntz"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def time_label(text: ColumnOrName, unit: str) -> Column:
    """Truncate a timestamp string to the month, day, hour, minute or second."""
    return substring(text, 1, _UNIT_WIDTHS[unit])


def call_date(start_time: ColumnOrName) -> Column:
    """Parse only the date prefix of a start time, returning null if it is not a valid date."""
    return parse_date(time_label(start_time, "day"))


def date_partition_values(day: Column) -> dict[str, Column]:
    """Return the year, month and day partition values for a date."""
    text = day.cast("string")
    return {
        "year": text.substr(1, 4),
        "month": text.substr(6, 2),
        "day": text.substr(9, 2),
    }


def partition_date() -> Column:
    """Return a row's date partition, formatted as year-month-day."""
    return concat_ws("-", *DATE_COLUMNS)


def timestamp_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal in UTC. Naive datetimes are assumed to be UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return call_function("div", as_column(end) - as_column(start), lit(_MICROSECOND))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / 1e3


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / 1e6


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // _MICROSECOND


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return micros_between(timestamp_literal(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_literal(_EPOCH) + lit(_MICROSECOND) * micros


def floor_time(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Round a timestamp down to the start of its tumbling window of the given width."""
    return as_column(timestamp) - lit(_MICROSECOND) * pmod(
        epoch_micros(timestamp), lit(timedelta_to_micros(width))
    )
