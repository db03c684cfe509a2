"""Date parsing and formatting. Results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    make_date,
    octet_length,
    regexp_extract,
    replace,
    unix_seconds,
    when,
)

from staylens.functions.reuse import built_once

# Matches a leading year, month and day; anything after the day's digits is ignored.
LENIENT_DATE_PATTERN = (
    r"\A[ \t]*+([0-9]{1,4})-[ \t]*+([0-9]{1,4})-[ \t]*+([0-9]{1,4})(?![0-9])"
)
MIN_DATE = "0001-01-01"
MAX_DATE = "9999-12-31"

SECONDS_PER_DAY = 86_400


def _parse_iso_date(text: Column) -> Column:
    """Parse a valid date starting with ``yyyy-MM-d`` using a cast, avoiding a regex match."""
    return when(
        (text >= "1") & (text < ":") & (text.substr(8, 1) == "-"), text.try_cast("date")
    )


def _parse_lenient_date(text: Column) -> Column:
    year, month, day = (
        regexp_extract(text, LENIENT_DATE_PATTERN, i).cast("int") for i in (1, 2, 3)
    )
    year_start = make_date(year, lit(1), lit(1))
    return when(
        text.rlike(LENIENT_DATE_PATTERN),
        date_add(add_months(year_start, month - 1), day - 1),
    )


def _parse_date_prefix(text: Column) -> Column:
    parsed = coalesce(_parse_iso_date(text), _parse_lenient_date(text))
    return when(
        parsed.between(lit(MIN_DATE).cast("date"), lit(MAX_DATE).cast("date")), parsed
    )


@built_once
def lenient_date(name: str) -> Column:
    """Parse a string's leading date. Components may be unpadded and roll over when out of range.

    ``2016-1-5 12:00`` parses to 5 January 2016 and ``2016-13-45`` to 14 February 2017. Returns
    null for slash separators, signed components and dates outside the years 1 to 9999.
    """
    return _parse_date_prefix(col(name))


@built_once
def intended_date(name: str) -> Column:
    """Parse like :func:`lenient_date`, but also accept the slash separators some producers use."""
    return _parse_date_prefix(replace(name, lit("/"), lit("-")))


@built_once
def plain_date(name: str) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, returning null for anything else."""
    text = col(name)
    is_padded = (octet_length(text) == 10) & (text.substr(8, 1) == "-")
    is_iso_format = (
        is_padded & (text.substr(5, 1) == "-") & text.substr(10, 1).between("0", "9")
    )
    return when(is_iso_format & (text >= MIN_DATE), text.try_cast("date"))


@built_once
def days_between(start: str, end: str) -> Column:
    """Count calendar days between two leniently parsed dates; null if either is unparseable."""
    return datediff(lenient_date(end), lenient_date(start))


@built_once
def month_text(name: str) -> Column:
    """Format a date column as ``yyyy-MM``."""
    return col(name).cast("string").substr(1, 7)


@built_once
def utc_day(name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(floor(unix_seconds(name) / SECONDS_PER_DAY).cast("int"))


def format_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.f``, with only the fractional digits needed."""
    fraction = f"{timestamp.microsecond:06d}".rstrip("0") or "0"
    return f"{timestamp:%Y-%m-%d %H:%M:%S}.{fraction}"
