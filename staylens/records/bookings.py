"""Validate raw booking fields and classify stays by length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, when

from staylens.functions.dates import days_between
from staylens.functions.numbers import lenient_integer
from staylens.functions.reuse import built_once
from staylens.functions.stays import STANDARD_SCHEME, StayScheme
from staylens.functions.text import empty_as_null
from staylens.operators.fence import fence
from staylens.records.screening import Screened

TYPED_COLUMNS = (
    "folder_year",
    "typed_id AS id",
    "typed_hotel_id AS hotel_id",
    "checkin",
    "checkout",
    "cnt_child",
)

# Deduplication key: typed bookings that match on these columns are duplicates.
BOOKING_VERSION_COLUMNS = ("id", "hotel_id", "checkin", "checkout", "cnt_child")


def validate_bookings(raw_bookings: DataFrame) -> Screened:
    """Accept bookings whose hotel ID, booking ID and child count parse as integers.

    Accepted records have columns (folder_year, id, hotel_id, checkin, checkout, cnt_child). Dates
    remain strings and never cause a rejection. IDs are not unique keys, so duplicates are retained.
    """
    typed = raw_bookings.withColumns(
        {
            "typed_id": lenient_integer("id"),
            "typed_hotel_id": lenient_integer("hotel_id"),
            "checkin": empty_as_null("srch_ci"),
            "checkout": empty_as_null("srch_co"),
            "cnt_child": lenient_integer("srch_children_cnt", "int"),
        }
    )
    validated = fence(typed, "typed_id", "typed_hotel_id", "cnt_child").withColumn(
        "reason", _rejection_reason()
    )
    return Screened(validated, tuple(raw_bookings.columns), TYPED_COLUMNS)


def classify_stays(
    bookings: DataFrame, scheme: StayScheme = STANDARD_SCHEME
) -> DataFrame:
    """Add ``stay_days`` (null if either date is unparseable) and the class code ``stay_type``."""
    stays = bookings.withColumn("stay_days", days_between("checkin", "checkout"))
    return fence(stays, "stay_days").withColumn("stay_type", scheme.code())


@built_once
def _rejection_reason() -> Column:
    return (
        when(isnull("typed_hotel_id"), "bad_hotel_id")
        .when(isnull("typed_id"), "bad_id")
        .when(isnull("cnt_child"), "bad_children")
    )
