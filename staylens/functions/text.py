"""Column expressions for splitting message text into lines and fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    get,
    greatest,
    lit,
    make_valid_utf8,
    nullif,
    split,
    try_element_at,
    when,
)

from staylens.functions.reuse import built_once


@built_once
def utf8_text(name: str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(col(name).cast("string"))


@built_once
def closed_line(name: str, line_no: int) -> Column:
    """Return line ``line_no`` (1-based) if it is terminated by a line feed, otherwise null."""
    lines = split(name, "\n", line_no + 1)
    return when(array_size(lines) > line_no, get(lines, line_no - 1))


@built_once
def comma_fields(name: str, at_most: int = -1) -> Column:
    """Split a string on commas. With an ``at_most`` limit, the last field holds the remainder."""
    return split(name, ",", at_most)


@built_once
def field(name: str, position: int) -> Column:
    """Return the field at a 1-based position (from the end if negative); null if out of range."""
    return try_element_at(name, lit(position))


def join_fields(name: str, first: Column | int, last: Column | int) -> Column:
    """Concatenate fields ``first`` to ``last`` (1-based, inclusive) with commas."""
    length = greatest(lit(last) - first + 1, lit(0))
    return array_join(F.slice(name, first, length), ",")


@built_once
def empty_as_null(name: str) -> Column:
    """Convert empty strings to null."""
    return nullif(col(name), lit(""))


@built_once
def is_blank(name: str) -> Column:
    """Return whether a string contains no characters above U+0020 (space)."""
    return ~col(name).rlike(r"[^\x00-\x20]")
