"""Length of stay by guest segment and check-in temperature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnan,
    lit,
    try_divide,
    when,
)

from staylens.functions.stays import STANDARD_SCHEME, has_children, is_regular_stay
from staylens.inputs import Inputs
from staylens.plans.counting import (
    HOTEL_DAY_KEY,
    to_checkin_readings,
    count_warm_bookings,
    sum_where,
    with_most_popular,
)
from staylens.records.bookings import classify_stays

BAND_UPPER_BOUNDS = tuple(range(-20, 45, 5))


def compare_family_preferences(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare warm check-in counts and top stay classes of families and other guests per hotel."""
    counts = count_warm_bookings(
        bookings.withColumn("is_family", has_children()), weather, ["is_family"]
    )
    return (
        counts.withColumn("is_other", ~col("is_family"))
        .groupBy("hotel_id")
        .agg(
            *STANDARD_SCHEME.sums_where("is_family", "family_"),
            *STANDARD_SCHEME.sums_where("is_other", "other_"),
        )
        .select(
            "hotel_id",
            col("family_all_cnt").alias("family_cnt"),
            col("other_all_cnt").alias("other_cnt"),
            expr("family_all_cnt / (family_all_cnt + other_all_cnt)").alias(
                "family_share"
            ),
            STANDARD_SCHEME.most_popular("family_").alias("family_popular"),
            STANDARD_SCHEME.most_popular("other_").alias("other_popular"),
        )
        .withColumn("differs", col("family_popular") != col("other_popular"))
    )


def family_stay_preference(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Compare each hotel's most popular stay class for guests with and without children."""
    inputs = Inputs.from_tables(spark, data_dir)
    return compare_family_preferences(inputs.bookings, inputs.weather)


def summarise_by_temperature(
    bookings: DataFrame,
    weather: DataFrame,
    upper_bounds: Sequence[int] = BAND_UPPER_BOUNDS,
) -> DataFrame:
    """Compute the stay summary and mean length of stay per check-in temperature band.

    Upper bounds are inclusive, and the highest band also includes all values above its bound.
    """
    *inner_bounds, last_bound = sorted(upper_bounds)
    temperature = col("avg_tmp")
    upper_bound = coalesce(
        *(when(temperature <= bound, bound) for bound in inner_bounds), lit(last_bound)
    )
    band_stats = (
        classify_stays(bookings)
        .groupBy(*HOTEL_DAY_KEY)
        .agg(
            *STANDARD_SCHEME.counts(),
            count_if(is_regular_stay()).alias("regular_cnt"),
            sum_where(is_regular_stay(), "stay_days").alias("regular_days"),
        )
        .join(to_checkin_readings(weather).filter(~isnan(temperature)), HOTEL_DAY_KEY)
        .groupBy(upper_bound.alias("band_top"))
        .agg(
            *STANDARD_SCHEME.sums(),
            try_divide(F.sum("regular_days"), F.sum("regular_cnt")).alias(
                "mean_stay_days"
            ),
        )
    )
    return with_most_popular(band_stats)


def stay_mix_by_temperature(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Show how stay classes and stay length vary with temperature, including cold days."""
    inputs = Inputs.from_tables(spark, data_dir)
    return summarise_by_temperature(inputs.bookings, inputs.weather)
