"""Exact duplicates, version history and text formatting of hotel records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, format_string, isnan

from staylens.functions.numbers import shortest_text
from staylens.inputs import Inputs
from staylens.operators.sequences import build_version_history
from staylens.records.hotels import HOTEL_DETAILS, HOTEL_FIELDS
from staylens.storage.workspace import new_scratch_path, write_table

# Single-line hotel format used in logs and dumps.
HOTEL_TEXT_FORMAT = (
    "HotelData{id=%s, name='%s', country='%s', city='%s', address='%s', "
    "longitude=%s, latitude=%s, geoHash='%s'}"
)


def find_exact_duplicates(records: DataFrame) -> DataFrame:
    """Return duplicated records with their count in ``copies``. NaN coordinates never match."""
    return (
        records.filter(~isnan("longitude") & ~isnan("latitude"))
        .groupBy(*HOTEL_FIELDS)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )


def hotel_exact_duplicates(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Find the hotel records that were sent more than once with all eight fields equal."""
    return find_exact_duplicates(
        Inputs.from_tables(spark, data_dir).screened_hotels.accepted
    )


def format_hotel_record() -> Column:
    """Format a hotel record as a single line. String fields are not escaped."""
    coordinates = ("longitude", "latitude")
    values = (
        shortest_text(name) if name in coordinates else name for name in HOTEL_FIELDS
    )
    return format_string(HOTEL_TEXT_FORMAT, *values)


def hotel_as_text(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Render every current hotel record as one line of text."""
    hotels = Inputs.from_tables(spark, data_dir).hotels
    return hotels.select("hotel_id", format_hotel_record().alias("hotel_text"))


def write_history(records: DataFrame, history_dir: str) -> DataFrame:
    """Write one row per hotel version. Reverting to earlier values creates a new version."""
    return write_table(
        build_version_history(records, "hotel_id", HOTEL_DETAILS), history_dir
    )


def hotel_change_history(
    spark: SparkSession, data_dir: str | Inputs, history_dir: str | None = None
) -> DataFrame:
    """Write a change history table from the hotel topic and return it."""
    records = Inputs.from_tables(spark, data_dir).screened_hotels.accepted
    return write_history(
        records, history_dir or new_scratch_path(spark, "hotel-history")
    )
