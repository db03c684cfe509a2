"""Temperature statistics over entire stays and by location and month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
)

from staylens.functions.dates import lenient_date, month_text
from staylens.functions.geo import is_geohash
from staylens.functions.stays import MAX_STAY_DAYS, is_regular_stay
from staylens.functions.temperature import FREEZING_POINT, is_finite, is_warm
from staylens.functions.text import field
from staylens.inputs import Inputs
from staylens.operators.fence import fence
from staylens.operators.lookup import look_up, never_broadcast
from staylens.operators.median import exact_median
from staylens.plans.counting import kept_bookings
from staylens.records.weather import filter_valid_dates
from staylens.storage.workspace import materialize

BLOCK_DAYS = 32


def join_stay_weather(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute temperature statistics for each stay of 1 to 30 days with a warm check-in.

    Uses finite readings from check-in through check-out. Each stay joins to one calendar block for
    its hotel and slices out its date range, which avoids exploding bookings to one row per day and
    re-aggregating them.
    """
    stays = kept_bookings(bookings, weather).withColumn(
        "day_no", unix_date(lenient_date("checkin"))
    )
    stays = (
        fence(stays, "day_no")
        .filter(is_regular_stay())
        .withColumn("block", _block_id("day_no"))
    )
    stay_slice = F.slice("days", pmod("day_no", BLOCK_DAYS) + 1, col("stay_days") + 1)
    readings = coalesce(array_compact(stay_slice), array().cast("array<double>"))
    total = aggregate("readings", lit(0.0), lambda acc, reading: acc + reading)
    return (
        look_up(
            stays,
            never_broadcast(_build_calendar_blocks(weather)),
            ["hotel_id", "block"],
            "left",
        )
        .withColumn("readings", readings)
        .select(
            "id",
            "hotel_id",
            "checkin",
            "checkout",
            size("readings").cast("bigint").alias("reading_cnt"),
            size(F.filter("readings", lambda r: r <= FREEZING_POINT))
            .cast("bigint")
            .alias("cold_cnt"),
            array_min("readings").alias("min_tmp"),
            try_divide(total, size("readings")).alias("mean_tmp"),
            (field("readings", -1) - field("readings", 1)).alias("tmp_change"),
        )
    )


def _block_id(epoch_day_col: str, lookback_days: int = 0) -> Column:
    return floor((col(epoch_day_col) - lookback_days) / BLOCK_DAYS)


def _build_calendar_blocks(weather: DataFrame) -> DataFrame:
    """Build an array of daily readings per hotel and block, with nulls for missing days.

    Blocks overlap so that each array covers any regular stay that starts in its block.
    """
    readings_by_offset = map_from_entries(collect_list(struct("place", "avg_tmp")))
    day_offsets = sequence(lit(0), lit(BLOCK_DAYS + MAX_STAY_DAYS - 1))
    return (
        filter_valid_dates(weather.filter(is_finite()))
        .withColumn("day_no", unix_date("day"))
        .withColumn(
            "block",
            explode(sequence(_block_id("day_no", MAX_STAY_DAYS), _block_id("day_no"))),
        )
        .withColumn("place", (col("day_no") - col("block") * BLOCK_DAYS).cast("int"))
        .groupBy("hotel_id", "block")
        .agg(readings_by_offset.alias("by_day"))
        .transform(fence, "by_day")
        .withColumn(
            "days",
            transform(day_offsets, lambda offset: try_element_at("by_day", offset)),
        )
        .drop("by_day")
    )


def whole_stay_weather(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Report temperature statistics and freezing-day counts for each stay with a warm check-in."""
    inputs = Inputs.from_tables(spark, data_dir)
    return join_stay_weather(inputs.bookings, inputs.weather)


def summarise_monthly_climate(weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """Compute the min, max, exact median and warm share of readings per valid geohash and month."""
    group_cols = ["geohash", "year_month"]
    readings = (
        filter_valid_dates(weather.filter(is_finite()))
        .join(hotels.filter(is_geohash()).select("hotel_id", "geohash"), "hotel_id")
        .select("geohash", month_text("day").alias("year_month"), "hotel_id", "avg_tmp")
    )
    readings = materialize(readings, "cell-readings")
    stats = readings.groupBy(*group_cols).agg(
        count_distinct("hotel_id").alias("hotel_cnt"),
        count("*").alias("reading_cnt"),
        F.min("avg_tmp").alias("min_tmp"),
        F.max("avg_tmp").alias("max_tmp"),
        count_if(is_warm()).alias("warm_cnt"),
    )
    return stats.join(
        exact_median(readings, group_cols, "avg_tmp"), group_cols
    ).selectExpr(
        *group_cols,
        "hotel_cnt",
        "reading_cnt",
        "min_tmp",
        "median AS median_tmp",
        "max_tmp",
        "warm_cnt / reading_cnt AS warm_share",
    )


def geohash_monthly_climate(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Report monthly climate statistics for each geohash cell."""
    inputs = Inputs.from_tables(spark, data_dir)
    return summarise_monthly_climate(inputs.weather, inputs.hotels)
