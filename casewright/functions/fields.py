"""Parse a sheet's string fields into typed values. Invalid input yields null instead of raising an error."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lower,
    replace,
    unix_micros,
    when,
)

from casewright.functions.common import ColumnOrName, as_column

# yyyyMMdd, yyyy-MM-dd or yyyy-MM-dd HH:mm:ss, with no leading or trailing characters.
DATE_PATTERN = (
    r"\A(?!0000)(?:\d{8}|\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?)\z"
)

# A plain cast would also accept '45d', 'NaN' and 'Infinity'.
DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Age bands as (label, lower bound, upper bound). The lower bound is exclusive, so age 0 matches no band.
AGE_BANDS = (("0-17", 0, 17), ("18-64", 17, 64), ("65+", 64, 120))

# Display format for the start and end dates of a reporting period.
PERIOD_FORMAT = "MMMM dd, yyyy"
UNKNOWN_DATE = "Unknown"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_date(value: ColumnOrName) -> Column:
    """Parse a valid calendar date in one of the three supported formats; otherwise return null."""
    text = as_column(value).cast("string")
    digits = replace(text, lit("-"))
    iso_date = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(text.rlike(DATE_PATTERN), iso_date.try_cast("date"))


def parse_age(value: ColumnOrName) -> Column:
    """Parse a finite decimal number in ASCII digits as a double; otherwise return null."""
    text = as_column(value).cast("string")
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def age_band(
    age: ColumnOrName, bands: Sequence[tuple[str, float, float]] = AGE_BANDS
) -> Column:
    """Return the label of the band containing the age, or null if none matches."""
    age = as_column(age)
    return reduce(
        coalesce,
        [when((age > low) & (age <= high), label) for label, low, high in bands],
    )


def equals_ignore_case(value: ColumnOrName, expected: str) -> Column:
    """Check whether the lowercased value equals ``expected``. Whitespace is not trimmed, and null yields false."""
    return lower(value).eqNullSafe(expected)


def format_report_date(date_col: ColumnOrName) -> Column:
    """A date as reports print it, like ``January 05, 2024``."""
    return coalesce(date_format(date_col, PERIOD_FORMAT), lit(UNKNOWN_DATE))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    epoch_days = floor(unix_micros(timestamp).cast("decimal(20, 0)") / MICROS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def utc_midnight(year: int, month: int = 1, day: int = 1) -> Column:
    """Return the timestamp for midnight UTC on the given date."""
    return expr(f"make_timestamp({year:d}, {month:d}, {day:d}, 0, 0, 0, 'UTC')")
