"""Detect coverage gaps and conflicting readings in the weather data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, max_by, min_by, struct

from staylens.functions.dates import plain_date
from staylens.functions.temperature import is_warm
from staylens.inputs import Inputs
from staylens.operators.fence import fence
from staylens.records.weather import READING_KEY
from staylens.schemas import POSITION_COLUMNS


def find_coverage_gaps(bookings: DataFrame, readings: DataFrame) -> DataFrame:
    """Find date gaps between a hotel's readings and count the unmatched bookings in each gap.

    Only dates in ``yyyy-MM-dd`` format are considered. Readings and check-ins are unioned into one
    daily series per hotel, so a cumulative check-in count can replace a range join.
    """
    events = readings.selectExpr(
        "hotel_id", "day_text", "true AS is_reading"
    ).unionByName(
        bookings.selectExpr("hotel_id", "checkin AS day_text", "false AS is_reading")
    )
    daily_coverage = (
        fence(events.withColumn("day", plain_date("day_text")), "day")
        .filter("day IS NOT NULL")
        .groupBy("hotel_id", "day")
        .agg(
            F.max("is_reading").alias("is_covered"),
            count_if(~col("is_reading")).alias("checkins"),
        )
    )
    hotel_window = Window.partitionBy("hotel_id").orderBy("day")
    return (
        daily_coverage.withColumn(
            "checkins_so_far", F.sum("checkins").over(hotel_window)
        )
        .filter("is_covered")
        .withColumn("before", lag(struct("day", "checkins_so_far")).over(hotel_window))
        .filter("datediff(day, before.day) > 1")
        .selectExpr(
            "hotel_id",
            "date_add(before.day, 1) AS gap_start",
            "date_sub(day, 1) AS gap_end",
            "datediff(day, before.day) - 1 AS gap_days",
            "checkins_so_far - checkins - before.checkins_so_far AS lost_cnt",
        )
    )


def weather_coverage_gaps(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Report weather gaps per hotel (outages, seasonal closures) with affected booking counts."""
    inputs = Inputs.from_tables(spark, data_dir)
    return find_coverage_gaps(inputs.bookings, inputs.screened_weather.accepted)


def find_revised_readings(readings: DataFrame) -> DataFrame:
    """Find hotel-days with conflicting readings.

    ``readings`` must contain accepted messages with their ``msg_time``. ``warm_flipped`` is true if
    the first and last readings have different warm/cold classifications. ``order_matters`` is true
    if ordering by producer timestamp instead of message position changes the final classification.
    """
    position = struct(*POSITION_COLUMNS)
    return (
        readings.groupBy(*READING_KEY)
        .agg(
            count("*").alias("message_cnt"),
            min_by("avg_tmp", position).alias("first_tmp"),
            max_by("avg_tmp", position).alias("last_tmp"),
            max_by("avg_tmp", struct("msg_time", *POSITION_COLUMNS)).alias(
                "newest_tmp"
            ),
            (F.min("avg_tmp") != F.max("avg_tmp")).alias("differ"),
        )
        .filter("differ")
        .drop("differ")
        .withColumn("warm_flipped", is_warm("first_tmp") != is_warm("last_tmp"))
        .withColumn("order_matters", is_warm("last_tmp") != is_warm("newest_tmp"))
    )


def weather_revisions(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """List hotel-days with revised readings and flag changes in warm/cold classification."""
    return find_revised_readings(
        Inputs.from_tables(spark, data_dir).screened_weather.accepted_with("msg_time")
    )
