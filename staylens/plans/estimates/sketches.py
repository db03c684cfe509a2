"""Approximate distinct counts, quantiles and heavy hitters using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from staylens.inputs import Inputs
from staylens.operators.sketching import find_frequent_keys, merge_group_key
from staylens.plans.counting import kept_bookings
from staylens.storage.workspace import new_scratch_path, write_table

# 2**14 hashes per sketch (128 KiB): exact up to that cardinality, with about 0.8% error above it.
SKETCH_LOG_SIZE = 14
DISTINCT_MEASURES = ("ids", "hotels", "hotel_days")

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

HEAVY_HITTER_SHARE = 0.001
HEAVY_HITTER_ERROR_SHARE = 0.0001


def build_yearly_sketches(bookings: DataFrame) -> DataFrame:
    """Compute each year's exact row count and theta sketches of its ids, hotels and hotel-days.

    A theta sketch retains a set's smallest hashes, so duplicates and row order do not affect it.
    """
    hotel_day_hash = when(isnotnull("checkin"), xxhash64("hotel_id", "checkin"))
    values = (col("id"), col("hotel_id"), hotel_day_hash)
    partial_sketches = bookings.groupBy("folder_year", merge_group_key()).agg(
        count("*").alias("row_cnt"),
        *(
            theta_sketch_agg(value, SKETCH_LOG_SIZE).alias(name)
            for name, value in zip(DISTINCT_MEASURES, values)
        ),
    )
    return partial_sketches.groupBy("folder_year").agg(
        F.sum("row_cnt").alias("row_cnt"),
        *(_union_sketches(name).alias(name) for name in DISTINCT_MEASURES),
    )


def estimate_distinct(sketches: DataFrame, years: Sequence[int] = ()) -> DataFrame:
    """Estimate distinct counts from stored sketches per selected year, plus a combined ``all`` row."""
    selected = sketches.filter(col("folder_year").isin(*years)) if years else sketches
    estimates = [
        coalesce(F.sum("row_cnt"), lit(0)).alias("row_cnt"),
        *(
            theta_sketch_estimate(_union_sketches(n)).alias(f"approx_{n}")
            for n in DISTINCT_MEASURES
        ),
    ]
    yearly = selected.groupBy(col("folder_year").cast("string").alias("scope")).agg(
        *estimates
    )
    return yearly.unionByName(selected.agg(lit("all").alias("scope"), *estimates))


def _union_sketches(sketch_col: str) -> Column:
    return theta_union_agg(sketch_col, SKETCH_LOG_SIZE)


def approx_profile_counts(
    spark: SparkSession, data_dir: str | Inputs, sketch_dir: str | None = None
) -> DataFrame:
    """Write yearly sketches and use them to estimate distinct bookings, hotels and hotel-days."""
    sketches = build_yearly_sketches(Inputs.from_tables(spark, data_dir).bookings)
    return estimate_distinct(
        write_table(sketches, sketch_dir or new_scratch_path(spark, "sketches"))
    )


def estimate_stay_quantiles(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate per-hotel quantiles of stay length and check-in temperature for warm bookings."""
    return (
        kept_bookings(bookings, weather)
        .filter("stay_days IS NOT NULL")
        .groupBy("hotel_id")
        .agg(
            count("*").alias("stay_cnt"),
            percentile_approx("stay_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "days"
            ),
            percentile_approx("avg_tmp", 0.5, QUANTILE_ACCURACY).alias("tmp_p50"),
        )
        .selectExpr(
            "hotel_id",
            "stay_cnt",
            "days[0] AS days_p50",
            "days[1] AS days_p90",
            "days[2] AS days_p99",
            "tmp_p50",
        )
    )


def approx_stay_quantiles(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Estimate each hotel's stay quantiles to help tune the stay bands and temperature threshold."""
    inputs = Inputs.from_tables(spark, data_dir)
    return estimate_stay_quantiles(inputs.bookings, inputs.weather)


def approx_busy_hotels(
    spark: SparkSession,
    data_dir: str | Inputs,
    min_share: float = HEAVY_HITTER_SHARE,
    error_share: float = HEAVY_HITTER_ERROR_SHARE,
) -> DataFrame:
    """Find hotels that account for at least ``min_share`` of all bookings, with estimated counts."""
    bookings = Inputs.from_tables(spark, data_dir).bookings
    return find_frequent_keys(bookings, "hotel_id", min_share, error_share)
