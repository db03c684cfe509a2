"""Stays by city and country. Counts are aggregated per hotel before joining hotel records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, row_number, when

from staylens.functions.stays import STANDARD_SCHEME
from staylens.inputs import Inputs
from staylens.plans.counting import count_warm_bookings, with_most_popular
from staylens.storage.workspace import materialize

DEFAULT_TOP_N = 3


def roll_up_by_region(hotel_counts: DataFrame, hotels: DataFrame) -> DataFrame:
    """Roll up hotel counts to city, country and grand total levels.

    Hotels missing from ``hotels`` have a null country and city.
    """
    level = (
        when(grouping("country") == 1, "total")
        .when(grouping("city") == 1, "country")
        .otherwise("city")
    )
    totals = (
        hotel_counts.join(
            hotels.select("hotel_id", "country", "city"), "hotel_id", "left"
        )
        .rollup("country", "city")
        .agg(
            level.alias("level"), count("*").alias("hotel_cnt"), *STANDARD_SCHEME.sums()
        )
        .select("level", "country", "city", "hotel_cnt", *STANDARD_SCHEME.count_columns)
    )
    return with_most_popular(totals)


def stay_summary_by_region(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Roll up the hotel summary across all years to cities, countries and a grand total."""
    inputs = Inputs.from_tables(spark, data_dir)
    return roll_up_by_region(
        count_warm_bookings(inputs.bookings, inputs.weather), inputs.hotels
    )


def rank_market_leaders(
    hotel_counts: DataFrame, hotels: DataFrame, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``places`` hotels per country and stay class, with their market share.

    Market totals come from a separate aggregation rather than the ranking window. This lets each
    task keep only its local top N rows before the shuffle, even if the data is skewed by country.
    """
    market_key = ["country", "stay_label"]
    enriched_counts = hotel_counts.join(
        hotels.select("hotel_id", "country", "name"), "hotel_id"
    )
    stay_counts = (
        materialize(enriched_counts, "hotel-counts")
        .select("country", "hotel_id", "name", STANDARD_SCHEME.class_rows())
        .filter("stay_cnt > 0")
    )
    rank_window = Window.partitionBy(*market_key).orderBy(desc("stay_cnt"), "hotel_id")
    return (
        stay_counts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(
            stay_counts.groupBy(*market_key).agg(F.sum("stay_cnt").alias("market_cnt")),
            market_key,
        )
        .selectExpr(
            *market_key,
            "place",
            "hotel_id",
            "name AS hotel_name",
            "stay_cnt",
            "stay_cnt / market_cnt AS share",
        )
    )


def top_hotels_per_country(
    spark: SparkSession, data_dir: str | Inputs, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank the top hotels per country and stay class across all years."""
    inputs = Inputs.from_tables(spark, data_dir)
    return rank_market_leaders(
        count_warm_bookings(inputs.bookings, inputs.weather), inputs.hotels, places
    )
