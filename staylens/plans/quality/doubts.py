"""Suspect bookings that the summary still counts: duplicate ids and implausible stay lengths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, isnull

from staylens.functions.stays import MAX_STAY_DAYS
from staylens.functions.temperature import is_warm
from staylens.inputs import Inputs
from staylens.operators.lookup import look_up
from staylens.plans.counting import HOTEL_DAY_KEY, sum_where, filter_warm_days
from staylens.records.bookings import BOOKING_VERSION_COLUMNS, classify_stays


def find_duplicate_ids(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Count total rows, distinct versions and rows with a warm check-in for each duplicated id.

    Duplicates are rare, so they are detected from ids alone and only their rows are joined to weather.
    """
    duplicate_ids = bookings.groupBy("id").count().filter("count > 1").select("id")
    versions = (
        look_up(bookings, duplicate_ids, ["id"], "left_semi")
        .groupBy(*BOOKING_VERSION_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    return (
        look_up(versions, filter_warm_days(weather), HOTEL_DAY_KEY, "left")
        .groupBy("id")
        .agg(
            F.sum("copies").alias("row_cnt"),
            count("*").alias("version_cnt"),
            sum_where(is_warm(), "copies").alias("kept_cnt"),
        )
    )


def repeated_booking_ids(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Distinguish exact duplicates from amended bookings and report how often summaries count them."""
    inputs = Inputs.from_tables(spark, data_dir)
    return find_duplicate_ids(inputs.bookings, inputs.weather)


def count_suspect_stays(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Count warm bookings with an unknown, excessive, zero or negative length per affected hotel."""
    stay_days = col("stay_days")
    checks = {
        "no_checkout_cnt": isnull("checkout"),
        "unparseable_cnt": isnotnull("checkout") & stay_days.isNull(),
        "too_long_cnt": stay_days > MAX_STAY_DAYS,
        "zero_cnt": stay_days == 0,
        "negative_cnt": stay_days < 0,
    }
    return (
        classify_stays(bookings)
        .groupBy(*HOTEL_DAY_KEY)
        .agg(
            count("*").alias("all_cnt"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .join(filter_warm_days(weather), HOTEL_DAY_KEY)
        .groupBy("hotel_id")
        .agg(*(F.sum(name).alias(name) for name in ("all_cnt", *checks)))
        .filter(greatest(*checks) > 0)
    )


def doubtful_stay_causes(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Report each hotel's erroneous stays by cause, plus zero or negative stays classified as short."""
    inputs = Inputs.from_tables(spark, data_dir)
    return count_suspect_stays(inputs.bookings, inputs.weather)
