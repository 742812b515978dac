"""Helpers for UTC timestamps stored as ``timestamp_ntz``, independent of the session time zone."""

import calendar
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_format,
    expr,
    timestamp_add,
    to_date,
    translate,
    unix_micros,
    when,
)

from presslake.functions.columns import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)
_LAST_EPOCH_MILLISECOND = (datetime.max - _EPOCH) // timedelta(milliseconds=1)
_ZONE_SUFFIX_PATTERN = r":[\d.]+(Z|[+-]\d\d(:?\d\d)?)$"


def at(moment: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def add_months(moment: datetime, months: int) -> datetime:
    """Add ``months`` (may be negative), clamping the day to the end of the target month."""
    year, month = divmod(moment.year * 12 + moment.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return moment.replace(year=year, month=month + 1, day=min(moment.day, last_day))


def month_start(moment: datetime) -> datetime:
    """Truncate a datetime to midnight on the first day of its month."""
    return datetime(moment.year, moment.month, 1)


def month_label(timestamp: ColumnOrName, pattern: str = "yyyy-MM") -> Column:
    """Format the month of a timestamp as a string."""
    return date_format(to_date(timestamp), pattern)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601, including fractional seconds only if nonzero."""
    return translate(as_column(timestamp).cast("string"), " ", "T")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse ISO 8601 text to a UTC timestamp, or null if invalid. A missing offset implies UTC."""
    text = as_column(text)
    return when(
        text.rlike(_ZONE_SUFFIX_PATTERN), to_utc(text.try_cast("timestamp"))
    ).otherwise(text.try_cast("timestamp_ntz"))


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1970 to 9999."""
    millis = as_column(millis)
    valid_millis = when(millis.between(0, _LAST_EPOCH_MILLISECOND), millis)
    return timestamp_add("MILLISECOND", valid_millis, at(_EPOCH))


def now() -> Column:
    """Return the current UTC timestamp at query execution time."""
    return to_utc(current_timestamp())


def to_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), at(_EPOCH))
