"""UTC date and timestamp helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    replace,
    rpad,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)


def _to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_timestamp_ntz(timestamp).cast("date")


def format_utc_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with no offset and microseconds only if non-zero."""
    text = replace(_to_utc_timestamp_ntz(timestamp).cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")
