"""Outlier detection for readings that parse successfully but are implausible.

The summary does not check plausibility, so a sentinel value such as -999.9 or a reading in
Fahrenheit can silently include or exclude that day's bookings. Hotels in the same city have
similar weather, so their readings can be cross-checked.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, lower, trim, when

from staylens.functions.temperature import is_plausible, is_warm
from staylens.inputs import Inputs
from staylens.operators.lookup import look_up
from staylens.operators.median import exact_median
from staylens.plans.counting import aggregate_daily_totals
from staylens.records.weather import READING_KEY
from staylens.storage.workspace import materialize

CITY_DAY_KEY = ["country", "city", "day_text"]
MAX_DEVIATION = 10.0
# With fewer readings, the median cannot identify which one is the outlier.
MIN_CITY_READINGS = 3


def find_outlier_readings(
    weather: DataFrame, hotels: DataFrame, max_deviation: float = MAX_DEVIATION
) -> DataFrame:
    """Return current outlier readings with their ``fault`` and daily city median, ``city_tmp``.

    A reading is ``impossible`` if it is outside the physically plausible range, and
    ``far_from_city`` if it is more than ``max_deviation`` degrees from the median. If a city-day
    has only two readings and they exceed that deviation, both are marked ``disputed``. Country and
    city names are trimmed and lowercased before matching.
    """
    normalised_cols = (lower(trim(name)).alias(name) for name in ("country", "city"))
    cities = hotels.select("hotel_id", *normalised_cols).filter("city != ''")
    city_readings = look_up(
        weather.select(*READING_KEY, "avg_tmp"), cities, ["hotel_id"], "left"
    )
    city_readings = materialize(city_readings, "city-readings")
    medians = exact_median(
        city_readings.filter(is_plausible()), CITY_DAY_KEY, "avg_tmp"
    )
    medians = medians.select(
        *CITY_DAY_KEY, "value_cnt", col("median").alias("city_tmp")
    )
    # Round so that floating-point error does not push a difference such as 16.1 - 6.1 above 10.
    exceeds_deviation = expr("round(abs(avg_tmp - city_tmp), 9)") > max_deviation
    fault = (
        when(~is_plausible(), "impossible")
        .when(exceeds_deviation & (col("value_cnt") < MIN_CITY_READINGS), "disputed")
        .when(exceeds_deviation, "far_from_city")
    )
    return (
        look_up(city_readings, medians, CITY_DAY_KEY, "left")
        .select(*READING_KEY, "avg_tmp", "city_tmp", fault.alias("fault"))
        .filter("fault IS NOT NULL")
    )


def with_affected_bookings(outliers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add the hotel-day's ``booking_cnt`` and a ``reverses`` flag to each outlier.

    ``reverses`` is true if using the city median would change the warm/cold classification.
    """
    checkins = aggregate_daily_totals(bookings).withColumnRenamed("checkin", "day_text")
    classification_differs = when(
        isnotnull("city_tmp"), is_warm() != is_warm("city_tmp")
    )
    return outliers.join(checkins, list(READING_KEY), "left").select(
        *outliers.columns,
        coalesce("booking_cnt", lit(0)).alias("booking_cnt"),
        classification_differs.alias("reverses"),
    )


def weather_outliers(
    spark: SparkSession, data_dir: str | Inputs, max_deviation: float = MAX_DEVIATION
) -> DataFrame:
    """List impossible readings and those far from the city median, with affected booking counts."""
    inputs = Inputs.from_tables(spark, data_dir)
    outliers = find_outlier_readings(inputs.weather, inputs.hotels, max_deviation)
    return with_affected_bookings(outliers, inputs.bookings)
