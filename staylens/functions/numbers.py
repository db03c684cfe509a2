"""Number parsing and formatting.

The regexes below define the accepted formats, but matching is several times slower than casting.
Each parser therefore applies its regex only to the rare values where the two could disagree.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    lit,
    printf,
    regexp_replace,
    replace,
    sequence,
    substring_index,
    transform,
    when,
)

from staylens.functions.reuse import built_once

# Accepted formats. Padding is any sequence of characters up to U+0020.
PADDING_PATTERN = r"[\x00-\x20]*+"
STRICT_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
LENIENT_INTEGER_PATTERN = (
    rf"\A{PADDING_PATTERN}[+-]?[0-9]++(?:\.[0-9]*+)?{PADDING_PATTERN}\z"
)
DECIMAL_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[dDfF]?"
NUMBER_PATTERN = (
    rf"\A{PADDING_PATTERN}[+-]?(?:{DECIMAL_PATTERN}|NaN|Infinity){PADDING_PATTERN}\z"
)

MAX_DOUBLE_DIGITS = 17


def _starts_with_digit(text: Column) -> Column:
    return (text >= "0") & (text < ":")


@built_once
def strict_integer(name: str) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null on padding or overflow."""
    text = col(name)
    is_unpadded = _starts_with_digit(text) & _starts_with_digit(text.substr(-1, 1))
    return when(
        is_unpadded | text.rlike(STRICT_INTEGER_PATTERN), text.try_cast("bigint")
    )


@built_once
def lenient_integer(name: str, data_type: str = "bigint") -> Column:
    """Parse an integer, allowing padding and truncating any fraction: ``' +2.9'`` becomes 2."""
    text = col(name)
    # try_cast rejects fractional values and treats DEL as padding.
    can_skip_regex = (
        _starts_with_digit(text) & ~text.contains(".") & ~text.contains("\x7f")
    )
    integer_part = substring_index(text, ".", 1)
    return (
        when(can_skip_regex, text)
        .when(text.rlike(LENIENT_INTEGER_PATTERN), integer_part)
        .try_cast(data_type)
    )


@built_once
def number(name: str) -> Column:
    """Parse a decimal (optional exponent and type suffix), ``NaN`` or ``Infinity`` as a double."""
    text = col(name)
    # try_cast also accepts hexadecimal values and case-insensitive "nan" and "inf".
    can_skip_regex = reduce(
        operator.and_, (~text.contains(letter) for letter in "xXnN")
    )
    return when(can_skip_regex | text.rlike(NUMBER_PATTERN), text.try_cast("double"))


@built_once
def shortest_text(name: str) -> Column:
    """Format a double with the fewest digits that round-trip: ``25.0``, ``5.0E-4``, ``NaN``."""
    value = col(name)
    value_str = value.cast("string")
    # Before Java 19 the cast can emit extra digits in scientific notation, so find the shortest.
    candidates = transform(
        sequence(lit(0), lit(MAX_DOUBLE_DIGITS - 1)),
        lambda precision: printf(format_string("%%#.%dE", precision), value),
    )
    shortest = get(
        F.filter(candidates, lambda text: text.try_cast("double") == value), 0
    )
    with_fraction = replace(shortest, lit(".E"), lit(".0E"))
    normalized = regexp_replace(with_fraction, r"E\+?(-?)0*", "E$1")
    return when(value_str.contains("E"), normalized).otherwise(value_str)
