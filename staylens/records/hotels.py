"""Parse hotel messages: a header, then ``id,name,country,city,address,longitude,latitude,geohash``.

Producers do not escape commas, so an address containing them shifts the coordinates out of
position. Such records are *repaired*: the coordinates and geohash are read from the end of the
record, and the address is the concatenation of its first and last parts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    expr,
    isnull,
    lit,
    when,
)

from staylens.functions.numbers import number, strict_integer
from staylens.functions.reuse import built_once
from staylens.functions.text import (
    closed_line,
    comma_fields,
    field,
    join_fields,
    utf8_text,
)
from staylens.operators.fence import fence
from staylens.operators.latest import latest_by_key
from staylens.records.screening import Screened
from staylens.schemas import POSITION_COLUMNS

# The fields of a hotel record, in message order.
HOTEL_FIELDS = (
    "hotel_id",
    "name",
    "country",
    "city",
    "address",
    "longitude",
    "latitude",
    "geohash",
)
HOTEL_DETAILS = HOTEL_FIELDS[1:]
RECORD_LINE_NO = 2


def screen_hotels(messages: DataFrame) -> Screened:
    """Parse and validate hotel messages, requiring a terminated second line with id and coordinates.

    Accepted records have the message's partition and offset, the eight hotel fields and
    ``repaired``. The result's ``rows`` also include ``fields`` (the record split on every comma)
    and ``tail_longitude`` and ``tail_latitude`` (the two numbers before the last field).
    """
    parsed = (
        messages.withColumn("text", utf8_text("msg_value"))
        .withColumn("record", closed_line("text", RECORD_LINE_NO))
        .withColumn("fields", comma_fields("record"))
        .withColumns(_extract_numeric_fields())
        .withColumns(_parse_numeric_fields())
    )
    validated = (
        fence(parsed, "fields", *_parse_numeric_fields())
        .withColumn(
            "repaired", expr("placed_longitude IS NULL OR placed_latitude IS NULL")
        )
        .withColumns(_detail_columns())
        .withColumn("reason", _rejection_reason())
    )
    return Screened(
        validated,
        tuple(messages.columns),
        (*POSITION_COLUMNS, *HOTEL_FIELDS, "repaired"),
    )


def latest_hotels(records: DataFrame) -> DataFrame:
    """Return the latest record per hotel, without mixing fields from different versions."""
    return latest_by_key(
        records.selectExpr(*HOTEL_FIELDS, *POSITION_COLUMNS), ["hotel_id"]
    )


@built_once
def _extract_numeric_fields() -> dict[str, Column]:
    return {
        "hotel_id": field("fields", 1),
        "placed_longitude": field("fields", 6),
        "placed_latitude": field("fields", 7),
        "tail_longitude": field("fields", -3),
        "tail_latitude": field("fields", -2),
    }


@built_once
def _parse_numeric_fields() -> dict[str, Column]:
    return {
        name: strict_integer(name) if name == "hotel_id" else number(name)
        for name in _extract_numeric_fields()
    }


@built_once
def _detail_columns() -> dict[str, Column]:
    def when_repaired(repaired_value: Column, default_value: Column) -> Column:
        return when(col("repaired"), repaired_value).otherwise(default_value)

    street = field("fields", 5)
    return {
        "name": field("fields", 2),
        "country": field("fields", 3),
        "city": field("fields", 4),
        "address": when_repaired(concat(street, field("fields", -4)), street),
        "longitude": when_repaired(col("tail_longitude"), col("placed_longitude")),
        "latitude": when_repaired(col("tail_latitude"), col("placed_latitude")),
        "geohash": when_repaired(
            field("fields", -1), join_fields("fields", 8, array_size("fields"))
        ),
    }


@built_once
def _rejection_reason() -> Column:
    return (
        when(isnull("fields"), "no_second_line")
        .when(col("fields") == array(lit("")), "empty_record")
        .when(array_size("fields") < len(HOTEL_FIELDS), "too_few_fields")
        .when(isnull("hotel_id"), "bad_id")
        .when(isnull("longitude") | isnull("latitude"), "bad_coordinates")
    )
