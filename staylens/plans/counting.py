"""Core summary logic: join bookings to their check-in temperature and count them.

Bookings are pre-aggregated by hotel and check-in day *before* the weather join. Each task therefore
reduces a high-volume hotel to one row per day, and the join key is unique on both sides.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from staylens.functions.stays import STANDARD_SCHEME, StayScheme
from staylens.functions.temperature import FREEZING_POINT, is_warm
from staylens.operators.lookup import look_up, never_broadcast
from staylens.records.bookings import classify_stays

HOTEL_DAY_KEY = ["hotel_id", "checkin"]
CLEANED_COLUMNS = (
    "id",
    "hotel_id",
    "checkin",
    "checkout",
    "avg_tmp",
    "stay_type",
    "cnt_child",
)


def to_checkin_readings(weather: DataFrame) -> DataFrame:
    """Project the latest readings to (hotel_id, checkin, avg_tmp) to match the booking join key."""
    return never_broadcast(
        weather.selectExpr("hotel_id", "day_text AS checkin", "avg_tmp")
    )


def filter_warm_days(
    weather: DataFrame, warm_above: float = FREEZING_POINT
) -> DataFrame:
    """Return the hotel-days whose latest reading is strictly above the threshold."""
    return to_checkin_readings(weather).filter(is_warm(above=warm_above))


def kept_bookings(
    bookings: DataFrame,
    weather: DataFrame,
    scheme: StayScheme = STANDARD_SCHEME,
    warm_above: float = FREEZING_POINT,
) -> DataFrame:
    """Return bookings with a warm check-in, adding ``avg_tmp``, ``stay_days`` and ``stay_type``."""
    return classify_stays(
        look_up(bookings, filter_warm_days(weather, warm_above), HOTEL_DAY_KEY), scheme
    )


def aggregate_daily_counts(
    bookings: DataFrame,
    group_cols: Sequence[str] = (),
    scheme: StayScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Compute summary counts by ``group_cols``, hotel and check-in string, regardless of weather."""
    return (
        classify_stays(bookings, scheme)
        .groupBy(*group_cols, *HOTEL_DAY_KEY)
        .agg(*scheme.counts())
    )


def aggregate_daily_totals(
    bookings: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute only ``booking_cnt`` by ``group_cols``, hotel and check-in string, skipping date parsing."""
    return (
        bookings.groupBy(*group_cols, *HOTEL_DAY_KEY)
        .count()
        .withColumnRenamed("count", "booking_cnt")
    )


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows that match the condition; 0 if none match."""
    return F.sum(when(condition, col(col_name)).otherwise(0))


def sum_counts(
    counts: DataFrame, keys: Sequence[str], scheme: StayScheme = STANDARD_SCHEME
) -> DataFrame:
    """Sum the scheme's count columns by key."""
    return counts.groupBy(*keys).agg(*scheme.sums())


def sum_all_columns(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by key, regardless of which scheme produced them."""
    sums = (F.sum(name).alias(name) for name in counts.columns if name not in keys)
    return counts.groupBy(*keys).agg(*sums)


def sum_warm_day_counts(
    daily_counts: DataFrame,
    weather: DataFrame,
    group_cols: Sequence[str] = (),
    scheme: StayScheme = STANDARD_SCHEME,
    warm_above: float = FREEZING_POINT,
) -> DataFrame:
    """Sum the warm-day rows of :func:`aggregate_daily_counts` by ``group_cols`` and hotel."""
    warm_counts = daily_counts.join(
        filter_warm_days(weather, warm_above), HOTEL_DAY_KEY
    )
    return sum_counts(warm_counts, [*group_cols, "hotel_id"], scheme)


def count_warm_bookings(
    bookings: DataFrame,
    weather: DataFrame,
    group_cols: Sequence[str] = (),
    scheme: StayScheme = STANDARD_SCHEME,
    warm_above: float = FREEZING_POINT,
) -> DataFrame:
    """Compute summary counts of warm check-ins by ``group_cols`` and hotel."""
    return sum_warm_day_counts(
        aggregate_daily_counts(bookings, group_cols, scheme),
        weather,
        group_cols,
        scheme,
        warm_above,
    )


def with_most_popular(
    counts: DataFrame, scheme: StayScheme = STANDARD_SCHEME
) -> DataFrame:
    """Add ``most_popular`` right after the last count column."""
    columns = counts.columns
    insert_at = columns.index(scheme.count_columns[-1]) + 1
    enriched = counts.withColumn("most_popular", scheme.most_popular())
    return enriched.selectExpr(
        *columns[:insert_at], "most_popular", *columns[insert_at:]
    )


def with_hotel_names(df: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add ``hotel_name`` after ``hotel_id`` (null if unmatched). Expects few rows per hotel."""
    columns = df.columns
    insert_at = columns.index("hotel_id") + 1
    joined = df.join(
        hotels.selectExpr("hotel_id", "name AS hotel_name"), "hotel_id", "left"
    )
    return joined.selectExpr(*columns[:insert_at], "hotel_name", *columns[insert_at:])
