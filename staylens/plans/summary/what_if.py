"""What-if summaries: custom thresholds or stay bands, deduplication and point-in-time weather."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, max_by, when

from staylens.functions.positions import position_rank
from staylens.functions.stays import STANDARD_SCHEME, StayClass, StayScheme
from staylens.functions.temperature import is_warm
from staylens.inputs import DEFAULT_YEAR, Inputs, end_of_year
from staylens.operators.lookup import never_broadcast
from staylens.plans.counting import (
    HOTEL_DAY_KEY,
    sum_counts,
    aggregate_daily_counts,
    count_warm_bookings,
    sum_where,
    filter_warm_days,
    with_most_popular,
)
from staylens.records.bookings import BOOKING_VERSION_COLUMNS, classify_stays

THRESHOLDS = (-5, 0, 5, 10, 15, 20)

# Unlike the published classes, these bands do not classify zero or negative durations as short.
TRAVEL_SCHEME = StayScheme(
    bands=(
        StayClass(1, "one_night", "one_night_cnt", 1, 1),
        StayClass(2, "short_break", "short_break_cnt", 2, 3),
        StayClass(3, "week", "week_cnt", 4, 7),
        StayClass(4, "fortnight", "fortnight_cnt", 8, 14),
        StayClass(5, "month", "month_cnt", 15, 30),
        StayClass(6, "residence", "residence_cnt", 31, 90),
    ),
    default=StayClass(0, "invalid", "invalid_cnt"),
    tie_order=(
        "one_night",
        "short_break",
        "week",
        "fortnight",
        "month",
        "residence",
        "invalid",
    ),
)


def sweep_thresholds(
    bookings: DataFrame, weather: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Summarise bookings per threshold and hotel, using one scan and join for all thresholds."""
    above_threshold = (
        aggregate_daily_counts(bookings)
        .join(filter_warm_days(weather, min(thresholds)), HOTEL_DAY_KEY)
        .withColumn("threshold", explode(lit(sorted(set(thresholds)))))
        .filter("avg_tmp > threshold")
    )
    return with_most_popular(sum_counts(above_threshold, ["threshold", "hotel_id"]))


def temperature_threshold_sweep(
    spark: SparkSession,
    data_dir: str | Inputs,
    year: int = DEFAULT_YEAR,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Show how each hotel's summary varies with the warm temperature threshold."""
    inputs = Inputs.from_tables(spark, data_dir, year)
    return sweep_thresholds(inputs.bookings, inputs.weather, thresholds)


def compute_band_shares(
    bookings: DataFrame, weather: DataFrame, scheme: StayScheme
) -> DataFrame:
    """Return the booking share per hotel and non-empty stay band, flagging the most popular."""
    summary = with_most_popular(
        count_warm_bookings(bookings, weather, scheme=scheme), scheme
    )
    return (
        summary.select("hotel_id", "all_cnt", "most_popular", scheme.class_rows())
        .filter("stay_cnt > 0")
        .selectExpr(
            "hotel_id",
            "stay_label AS band",
            "stay_cnt",
            "stay_cnt / all_cnt AS share",
            "stay_label = most_popular AS is_most_popular",
        )
    )


def summary_custom_bands(
    spark: SparkSession,
    data_dir: str | Inputs,
    year: int = DEFAULT_YEAR,
    scheme: StayScheme = TRAVEL_SCHEME,
) -> DataFrame:
    """Summarise a year using a custom scheme's bands, default band and tie-break order."""
    inputs = Inputs.from_tables(spark, data_dir, year)
    return compute_band_shares(inputs.bookings, inputs.weather, scheme)


def summarise_deduplicated(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Summarise deduplicated bookings per year and hotel, counting each in its earliest year.

    ``repeat_cnt`` is the number of duplicate rows dropped. Rows that share an ID but differ in
    other values are counted separately, because the input does not identify the latest version.
    """
    deduplicated = bookings.groupBy(*BOOKING_VERSION_COLUMNS).agg(
        F.min("folder_year").alias("folder_year"), (count("*") - 1).alias("repeat_cnt")
    )
    duplicate_cnt = F.sum("repeat_cnt").alias("repeat_cnt")
    daily_groups = classify_stays(deduplicated).groupBy("folder_year", *HOTEL_DAY_KEY)
    warm_days = daily_groups.agg(*STANDARD_SCHEME.counts(), duplicate_cnt).join(
        filter_warm_days(weather), HOTEL_DAY_KEY
    )
    counts = warm_days.groupBy("folder_year", "hotel_id").agg(
        *STANDARD_SCHEME.sums(), duplicate_cnt
    )
    return with_most_popular(counts)


def summary_without_repeats(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Summarise every year after deduplicating bookings."""
    inputs = Inputs.from_tables(spark, data_dir)
    return summarise_deduplicated(inputs.bookings, inputs.weather)


def find_restatements(
    bookings: DataFrame, readings: DataFrame, published_at: datetime
) -> DataFrame:
    """Find hotels whose retained bookings changed due to weather updates since ``published_at``.

    ``readings`` must contain all accepted messages with their ``msg_time``. A single aggregation
    yields each day's as-published and current readings, so bookings are scanned only once.
    """
    position = col("position")
    warm_flags = (
        readings.withColumn("position", position_rank())
        .groupBy("hotel_id", col("day_text").alias("checkin"))
        .agg(
            max_by("avg_tmp", when(col("msg_time") < published_at, position)).alias(
                "old"
            ),
            max_by("avg_tmp", position).alias("new"),
        )
        .select(
            *HOTEL_DAY_KEY,
            is_warm("old").alias("was_kept"),
            is_warm("new").alias("is_kept"),
        )
    )
    was_retained = col("was_kept")
    is_retained = col("is_kept")
    return (
        aggregate_daily_counts(bookings)
        .join(never_broadcast(warm_flags), HOTEL_DAY_KEY)
        .groupBy("hotel_id")
        .agg(
            *STANDARD_SCHEME.sums_where("was_kept", "old_"),
            *STANDARD_SCHEME.sums_where("is_kept", "new_"),
            sum_where(is_retained & ~was_retained, "all_cnt").alias("gained_cnt"),
            sum_where(was_retained & ~is_retained, "all_cnt").alias("lost_cnt"),
        )
        .filter("gained_cnt > 0 OR lost_cnt > 0")
        .select(
            "hotel_id",
            col("old_all_cnt").alias("old_cnt"),
            col("new_all_cnt").alias("new_cnt"),
            "gained_cnt",
            "lost_cnt",
            STANDARD_SCHEME.most_popular("old_").alias("old_popular"),
            STANDARD_SCHEME.most_popular("new_").alias("new_popular"),
        )
    )


def summary_restatement(
    spark: SparkSession,
    data_dir: str | Inputs,
    year: int = DEFAULT_YEAR,
    published_at: datetime | None = None,
) -> DataFrame:
    """Show how late-arriving and corrected readings changed a published summary.

    ``published_at`` defaults to the end of ``year``.
    """
    inputs = Inputs.from_tables(spark, data_dir, year)
    readings = inputs.screened_weather.accepted_with("msg_time")
    return find_restatements(
        inputs.bookings, readings, published_at or end_of_year(year)
    )
