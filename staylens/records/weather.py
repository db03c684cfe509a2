"""Parse weather messages, each a single line of ``hotel_id,day,mean temperature``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, when

from staylens.functions.dates import plain_date
from staylens.functions.numbers import number, strict_integer
from staylens.functions.reuse import built_once
from staylens.functions.text import comma_fields, field, utf8_text
from staylens.operators.fence import fence
from staylens.operators.latest import latest_by_key
from staylens.records.screening import Screened
from staylens.schemas import POSITION_COLUMNS

# Days are compared as raw strings, so 2016-1-5 and 2016-01-05 are distinct keys.
READING_KEY = ("hotel_id", "day_text")


def screen_weather(messages: DataFrame) -> Screened:
    """Parse and validate weather messages, requiring an integer hotel id and a numeric temperature.

    Accepted records are (msg_partition, msg_offset, hotel_id, day_text, avg_tmp).
    """
    parsed = (
        messages.withColumn("text", utf8_text("msg_value"))
        .withColumn("fields", comma_fields("text", at_most=3))
        .withColumns(
            {
                "id_text": field("fields", 1),
                "day_text": field("fields", 2),
                "reading_text": field("fields", 3),
            }
        )
        .withColumns(
            {"hotel_id": strict_integer("id_text"), "avg_tmp": number("reading_text")}
        )
    )
    validated = fence(parsed, *READING_KEY, "reading_text", "avg_tmp").withColumn(
        "reason", _rejection_reason()
    )
    return Screened(
        validated, tuple(messages.columns), (*POSITION_COLUMNS, *READING_KEY, "avg_tmp")
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per hotel and day.

    Apply temperature filters only after this step, so that a correction to a lower temperature
    supersedes the earlier reading.
    """
    # Keys are never null, but Spark infers this filter below some joins and not others. Applying it
    # explicitly lets all uses within a plan share one scan and one shuffle.
    non_null_readings = readings.filter("hotel_id IS NOT NULL AND day_text IS NOT NULL")
    return latest_by_key(
        non_null_readings.selectExpr(*READING_KEY, "avg_tmp", *POSITION_COLUMNS),
        READING_KEY,
    )


def filter_valid_dates(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid ``yyyy-MM-dd`` date, adding the parsed date as ``day``."""
    return fence(readings.withColumn("day", plain_date("day_text")), "day").filter(
        "day IS NOT NULL"
    )


@built_once
def _rejection_reason() -> Column:
    return (
        when(isnull("reading_text"), "too_few_fields")
        .when(isnull("hotel_id"), "bad_hotel_id")
        .when(isnull("avg_tmp"), "bad_temperature")
    )
