"""Impute missing check-in temperatures by forward fill or nearest-neighbour lookup."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
)

from staylens.functions.dates import lenient_date
from staylens.functions.geo import point_in_space
from staylens.functions.stays import STANDARD_SCHEME
from staylens.functions.temperature import FREEZING_POINT, is_finite, is_warm
from staylens.inputs import DEFAULT_YEAR, Inputs
from staylens.operators.lookup import look_up, never_broadcast
from staylens.operators.nearest import find_nearest_within_radius
from staylens.plans.counting import (
    HOTEL_DAY_KEY,
    to_checkin_readings,
    aggregate_daily_counts,
    aggregate_daily_totals,
    sum_where,
    with_most_popular,
)
from staylens.plans.quality.losses import find_unmatched_bookings
from staylens.records.weather import filter_valid_dates
from staylens.storage.workspace import materialize

MAX_AGE_DAYS = 3
DONOR_RADIUS_KM = 5.0


def _with_recent_reading(
    checkins: DataFrame, weather: DataFrame, max_age_days: int
) -> DataFrame:
    """Add ``recent_tmp``, the hotel's latest finite reading as of check-in, and its ``age_days``.

    Each reading is forward-filled until the next one, for at most ``max_age_days``. This adds rows
    only within gaps and turns the as-of join into an equi-join on hotel and day.
    """
    next_reading_day = lead("day").over(Window.partitionBy("hotel_id").orderBy("day"))
    filled_readings = (
        filter_valid_dates(weather.filter(is_finite()))
        .withColumn(
            "oldest", least(datediff(next_reading_day, "day") - 1, lit(max_age_days))
        )
        .withColumn("age_days", expr("explode(sequence(0, oldest))"))
        .withColumn("day", date_add("day", "age_days"))
        .selectExpr("hotel_id", "day", "avg_tmp AS recent_tmp", "age_days")
    )
    parsed_checkins = checkins.withColumn("day", lenient_date("checkin"))
    return look_up(
        parsed_checkins, never_broadcast(filled_readings), ["hotel_id", "day"], "left"
    ).drop("day")


def forward_fill_readings(
    bookings: DataFrame, weather: DataFrame, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Left-join unmatched bookings to the hotel's latest finite reading within ``max_age_days``."""
    unmatched = find_unmatched_bookings(bookings, weather)
    return _with_recent_reading(unmatched, weather, max_age_days).select(
        "folder_year",
        "id",
        *HOTEL_DAY_KEY,
        col("recent_tmp").alias("avg_tmp"),
        "age_days",
        (col("recent_tmp") > FREEZING_POINT).alias("is_warm"),
    )


def checkin_weather_asof(
    spark: SparkSession, data_dir: str | Inputs, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Impute missing check-in temperatures from each hotel's latest reading as of check-in."""
    inputs = Inputs.from_tables(spark, data_dir)
    return forward_fill_readings(inputs.bookings, inputs.weather, max_age_days)


def count_with_forward_fill(
    bookings: DataFrame, weather: DataFrame, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Summarise bookings per hotel, forward-filling missing check-in temperatures.

    ``rescued_cnt`` counts the bookings included because of an imputed temperature. An existing
    reading is never overwritten, even if it is NaN.
    """
    daily_counts = aggregate_daily_counts(bookings).join(
        to_checkin_readings(weather), HOTEL_DAY_KEY, "left"
    )
    counts = (
        _with_recent_reading(daily_counts, weather, max_age_days)
        .withColumn("deciding_tmp", coalesce("avg_tmp", "recent_tmp"))
        .filter(is_warm("deciding_tmp"))
        .groupBy("hotel_id")
        .agg(
            *STANDARD_SCHEME.sums(),
            sum_where(isnull("avg_tmp"), "all_cnt").alias("rescued_cnt"),
        )
    )
    return with_most_popular(counts)


def summary_with_rescued_weather(
    spark: SparkSession,
    data_dir: str | Inputs,
    year: int = DEFAULT_YEAR,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Summarise a year, forward-filling short gaps in the weather data."""
    inputs = Inputs.from_tables(spark, data_dir, year)
    return count_with_forward_fill(inputs.bookings, inputs.weather, max_age_days)


def impute_from_nearest_hotel(
    bookings: DataFrame,
    weather: DataFrame,
    hotels: DataFrame,
    radius_km: float = DONOR_RADIUS_KM,
) -> DataFrame:
    """Match check-in days without a reading to the nearest same-day reading within the radius."""
    hotel_points = hotels.select("hotel_id", point_in_space().alias("point"))
    hotel_days = (
        aggregate_daily_totals(bookings.filter("checkin IS NOT NULL"))
        .join(to_checkin_readings(weather), HOTEL_DAY_KEY, "full")
        .transform(look_up, hotel_points, ["hotel_id"], "left")
        .withColumnRenamed("hotel_id", "id")
    )
    hotel_days = materialize(hotel_days, "hotel-days")
    missing = hotel_days.filter("avg_tmp IS NULL")
    donors = hotel_days.filter(is_finite() & isnotnull("point")).drop("booking_cnt")
    matches = find_nearest_within_radius(
        missing.filter("point IS NOT NULL"), donors, ["checkin"], radius_km
    )
    return missing.join(matches, ["id", "checkin"], "left").selectExpr(
        "id AS hotel_id",
        "checkin",
        "booking_cnt",
        "nearest.id AS donor_id",
        "distance_km",
        "nearest.avg_tmp",
    )


def checkin_weather_nearby(
    spark: SparkSession, data_dir: str | Inputs, radius_km: float = DONOR_RADIUS_KM
) -> DataFrame:
    """Impute missing check-in temperatures from the nearest hotel with a reading for that day."""
    inputs = Inputs.from_tables(spark, data_dir)
    return impute_from_nearest_hotel(
        inputs.bookings, inputs.weather, inputs.hotels, radius_km
    )
