"""Clean and parse the registry's free-text fields.

Malformed input returns null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring,
    substring_index,
    trim,
    upper,
    when,
)

_DAY_FIRST_DATE = r"^\d\d/\d\d/(?!0000)\d{4}\z"
_ISO_INSTANT = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_PLAIN_DECIMAL = r"^\s*([+-]?)(?=\.?\d)(\d*)(?:\.\d*)?\s*\z"
_ANGLE_PART = r"\s*+\+?(?:\d++\.?\d*+|\.\d++)(?:[eE]\+?\d++)?\s*+"
_ANGLE = rf"^{_ANGLE_PART}:{_ANGLE_PART}:{_ANGLE_PART}(?::|\z)"


def clean_text(text: Column) -> Column:
    """Trim spaces and convert to uppercase, preserving accents, tabs and inner spaces."""
    return upper(trim(text))


def is_non_empty(text: Column | str) -> Column:
    """Return whether a string is neither null nor empty."""
    return coalesce(octet_length(text) > 0, lit(False))


def is_finite(number: Column | str) -> Column:
    """Return whether a number is neither NaN nor infinite; null for null input."""
    return F.abs(number) < float("inf")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict dd/MM/yyyy format."""
    year = substring(text, 7, 4)
    month = substring(text, 4, 2)
    day = substring(text, 1, 2)
    return when(
        text.rlike(_DAY_FIRST_DATE), concat_ws("-", year, month, day).try_cast("date")
    )


def parse_integer(text: Column) -> Column:
    """Parse a plain decimal, truncating toward zero: '12.7' is 12; '12,5' and '1e2' are null."""
    integer_part = regexp_replace(text, _PLAIN_DECIMAL, r"$1\0$2")
    return when(text.rlike(_PLAIN_DECIMAL), integer_part.try_cast("int"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with no offset and up to six fractional digits as UTC."""
    return when(text.rlike(_ISO_INSTANT), concat(text, lit("Z")).try_cast("timestamp"))


def parse_degrees(text: Column) -> Column:
    """Parse a degrees:minutes:seconds string such as '-09:30:00,250' into decimal degrees.

    Only a leading '-' makes the angle negative. Parts after the third are ignored, and ranges are
    not validated.
    """
    unsigned = replace(replace(text, lit("-")), lit(","), lit("."))
    degrees, minutes, seconds = (
        substring_index(substring_index(unsigned, ":", index), ":", -1).try_cast(
            "double"
        )
        for index in (1, 2, 3)
    )
    sign = when(text.startswith("-"), -1).otherwise(1)
    # A cast also accepts 'NaN' or '1d', so strings with unusual characters need the slower regex.
    is_numeric = ~text.rlike("[^-0-9:,]") | unsigned.rlike(_ANGLE)
    has_three_parts = substring_index(text, ":", 2) != text
    return when(
        has_three_parts & is_numeric, (degrees + minutes / 60 + seconds / 3600) * sign
    )
