"""Completeness reports that trace where bookings and hotels are dropped before the summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, isnull, when

from staylens.functions.temperature import FREEZING_POINT, is_warm
from staylens.inputs import Inputs
from staylens.operators.lookup import look_up
from staylens.plans.counting import (
    HOTEL_DAY_KEY,
    to_checkin_readings,
    aggregate_daily_totals,
    sum_where,
    filter_warm_days,
)


def find_unmatched_bookings(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return bookings with no weather reading for their hotel and check-in string.

    An anti join would prune the weather side to its join keys, which would prevent sharing the
    scan with the caller's other use of that table.
    """
    booking_keys = bookings.select("folder_year", "id", *HOTEL_DAY_KEY)
    joined = look_up(booking_keys, to_checkin_readings(weather), HOTEL_DAY_KEY, "left")
    return joined.filter("avg_tmp IS NULL").drop("avg_tmp")


def explain_unmatched(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return unmatched bookings with the ``reason`` no weather reading matched."""
    weather_coverage = weather.groupBy("hotel_id").agg(
        count("avg_tmp").alias("weather_day_cnt")
    )
    reason = (
        when(isnull("weather_day_cnt"), "no_hotel_weather")
        .when(isnull("checkin"), "no_checkin")
        .otherwise("no_such_day")
    )
    unmatched = look_up(
        find_unmatched_bookings(bookings, weather),
        weather_coverage,
        ["hotel_id"],
        "left",
    )
    return unmatched.select("folder_year", "id", *HOTEL_DAY_KEY, reason.alias("reason"))


def bookings_without_weather(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """List the valid bookings that the summary drops because no temperature matches."""
    inputs = Inputs.from_tables(spark, data_dir)
    return explain_unmatched(inputs.bookings, inputs.weather)


def find_missing_hotel_records(
    bookings: DataFrame, weather: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Return the hotels that have warm bookings but no hotel record, by year."""
    return (
        aggregate_daily_totals(bookings, ["folder_year"])
        .join(filter_warm_days(weather), HOTEL_DAY_KEY)
        .groupBy("folder_year", "hotel_id")
        .agg(F.sum("booking_cnt").alias("kept_cnt"))
        .join(hotels, "hotel_id", "left_anti")
        .select("folder_year", "hotel_id", "kept_cnt")
    )


def hotels_without_record(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """List the hotels that appear in a year's summary without a name."""
    inputs = Inputs.from_tables(spark, data_dir)
    return find_missing_hotel_records(inputs.bookings, inputs.weather, inputs.hotels)


def build_booking_funnel(
    raw_bookings: DataFrame, bookings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count each year's bookings by outcome: invalid, no weather, NaN temperature, cold or kept."""
    outcomes = {
        "no_weather_cnt": isnull("avg_tmp"),
        "nan_cnt": isnan("avg_tmp"),
        "cold_cnt": col("avg_tmp") <= FREEZING_POINT,
        "kept_cnt": is_warm(),
    }
    valid_counts = (
        aggregate_daily_totals(bookings, ["folder_year"])
        .join(to_checkin_readings(weather), HOTEL_DAY_KEY, "left")
        .groupBy("folder_year")
        .agg(
            F.sum("booking_cnt").alias("valid_cnt"),
            *(
                sum_where(condition, "booking_cnt").alias(name)
                for name, condition in outcomes.items()
            ),
        )
    )
    return (
        raw_bookings.groupBy("folder_year")
        .agg(count("*").alias("total_cnt"))
        .join(valid_counts, "folder_year", "left")
        .fillna(0, ["valid_cnt", *outcomes])
        .selectExpr(
            "folder_year",
            "total_cnt",
            "total_cnt - valid_cnt AS invalid_cnt",
            *outcomes,
            "kept_cnt / total_cnt AS kept_share",
        )
    )


def booking_funnel(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Break down each year's total booking count by outcome."""
    inputs = Inputs.from_tables(spark, data_dir)
    return build_booking_funnel(inputs.raw_bookings, inputs.bookings, inputs.weather)


def reconcile_sources(
    bookings: DataFrame, weather: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Report per-source coverage and the first failed check for each hotel found in any source."""
    activity = (
        aggregate_daily_totals(bookings)
        .join(to_checkin_readings(weather), HOTEL_DAY_KEY, "full")
        .groupBy("hotel_id")
        .agg(
            count("avg_tmp").alias("weather_day_cnt"),
            F.sum("booking_cnt").alias("booking_cnt"),
            sum_where(is_warm(), "booking_cnt").alias("kept_cnt"),
        )
    )
    status = (
        when(col("booking_cnt") == 0, "no_bookings")
        .when(col("weather_day_cnt") == 0, "no_weather")
        .when(col("kept_cnt") == 0, "none_kept")
        .when(~col("has_record"), "no_record")
        .otherwise("complete")
    )
    return (
        hotels.selectExpr("hotel_id", "true AS has_record")
        .join(activity, "hotel_id", "full")
        .fillna(
            {"has_record": False, "weather_day_cnt": 0, "booking_cnt": 0, "kept_cnt": 0}
        )
        .withColumn("status", status)
    )


def hotel_source_reconciliation(
    spark: SparkSession, data_dir: str | Inputs
) -> DataFrame:
    """Reconcile the three sources by hotel and report why a hotel is missing from the summaries."""
    inputs = Inputs.from_tables(spark, data_dir)
    return reconcile_sources(inputs.bookings, inputs.weather, inputs.hotels)
