"""Split semicolon-delimited CSV lines. Unlike Spark's parser, this allows any number of fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from staylens.functions.reuse import built_once

SEPARATOR = ";"

# Matches a quoted field (with \" as an escaped quote) or an unquoted field, plus its separator.
_FIELD_PATTERN = r'("(?:[^"\\]++|\\"?)*+"|[^;]*+);'


@built_once
def raw_fields(name: str = "line_text", wanted: int | None = None) -> Column:
    """Split a line into raw fields. Anything after the first ``wanted`` may be left unsplit."""
    line = col(name)
    quote_aware_split = regexp_extract_all(
        concat(line, lit(SEPARATOR)), lit(_FIELD_PATTERN), 1
    )
    simple_split = split(line, SEPARATOR, wanted + 1 if wanted else -1)
    return when(line.contains('"'), quote_aware_split).otherwise(simple_split)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is missing or empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = replace(substring(field, 2, length(field) - 2), lit('\\"'), lit('"'))
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


@built_once
def values_by_position(
    names: tuple[str, ...], fields: str = "fields"
) -> tuple[Column, ...]:
    """Return the leading fields as unquoted columns, aliased to ``names`` by position."""
    return tuple(
        unquote_field(get(fields, index)).alias(name)
        for index, name in enumerate(names)
    )
