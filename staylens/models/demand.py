"""Demand models: regression of check-ins on temperature, and next-year check-in forecasts."""

import calendar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    col,
    concat,
    count,
    covar_pop,
    element_at,
    explode,
    expr,
    lit,
    pmod,
    transform,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zip_with,
)

from staylens.functions.dates import plain_date
from staylens.functions.temperature import is_plausible
from staylens.inputs import DEFAULT_YEAR, Inputs
from staylens.operators.fence import fence
from staylens.plans.counting import (
    HOTEL_DAY_KEY,
    to_checkin_readings,
    aggregate_daily_totals,
)
from staylens.records.weather import filter_valid_dates
from staylens.storage.workspace import materialize

MIN_DAYS = 30

MONTHS = range(1, 13)
# A month is off-season if its check-ins are below this fraction of the hotel's peak month.
OFF_SEASON_SHARE = 0.25
OUTLIER_THRESHOLDS = (0, 1, 2)


def fit_demand(
    bookings_df: DataFrame, weather_df: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Fit a least-squares linear regression of daily check-ins on temperature for each hotel.

    Every day with a plausible reading is included, even if it has no bookings.
    """
    return (
        to_checkin_readings(filter_valid_dates(weather_df.filter(is_plausible())))
        .join(aggregate_daily_totals(bookings_df), HOTEL_DAY_KEY, "left")
        .fillna(0, "booking_cnt")
        .groupBy("hotel_id")
        .agg(
            count("*").alias("day_cnt"),
            avg("avg_tmp").alias("mean_tmp"),
            avg("booking_cnt").alias("mean_demand"),
            var_pop("avg_tmp").alias("tmp_variance"),
            var_pop("booking_cnt").alias("demand_variance"),
            covar_pop("avg_tmp", "booking_cnt").alias("covariance"),
            (F.min("avg_tmp") < F.max("avg_tmp")).alias("tmp_varies"),
            (F.min("booking_cnt") < F.max("booking_cnt")).alias("demand_varies"),
        )
        .filter((col("day_cnt") >= min_days) & col("tmp_varies"))
        .withColumn("slope", try_divide("covariance", "tmp_variance"))
        .selectExpr(
            "hotel_id",
            "day_cnt",
            "slope",
            "mean_demand - slope * mean_tmp AS intercept",
            "if(demand_varies, slope * covariance / demand_variance, NULL) AS r_squared",
        )
    )


def demand_temperature_fit(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Fit a linear regression of daily check-ins on temperature for each hotel."""
    inputs = Inputs.from_tables(spark, data_dir)
    return fit_demand(inputs.bookings, inputs.weather)


def forecast_months(bookings_df: DataFrame, last_year: int) -> DataFrame:
    """Return monthly baseline, next-year and forecast check-ins per hotel active in ``last_year``.

    This is a seasonal naive forecast: each month keeps its daily rate, but off-season outliers are
    set to zero. The largest monthly count treated as an outlier is chosen by two-fold
    cross-validation within ``last_year``, with bookings assigned to folds by id.
    """
    monthly_df = materialize(
        _monthly_checkins(bookings_df, last_year), "monthly-checkins"
    )
    errors = monthly_df.agg(
        *(F.sum(_split_half_error(threshold)) for threshold in OUTLIER_THRESHOLDS)
    ).first()
    best_threshold = min(zip((error or 0 for error in errors), OUTLIER_THRESHOLDS))[1]
    month_length_ratios = [
        calendar.monthrange(last_year + 1, month)[1]
        / calendar.monthrange(last_year, month)[1]
        for month in MONTHS
    ]
    return (
        monthly_df.withColumn(
            "whole", zip_with("one_half", "other_half", lambda a, b: a + b)
        )
        .withColumn("regular", _zero_off_season_outliers("whole", best_threshold))
        .withColumn("month_no", explode(lit(list(MONTHS))))
        .select(
            "hotel_id",
            "month_no",
            _value_for_month(col("whole")).alias("last_year_cnt"),
            _value_for_month(col("next_year")).alias("actual_cnt"),
            (
                _value_for_month(col("regular"))
                * _value_for_month(lit(month_length_ratios))
            ).alias("forecast_cnt"),
        )
    )


def _monthly_checkins(bookings_df: DataFrame, last_year: int) -> DataFrame:
    """Return arrays of monthly counts per hotel for both ``last_year`` folds and the next year."""
    split_names = ("one_half", "other_half", "next_year")
    year = F.year("day")
    split = when(year == last_year, pmod(xxhash64("id"), 2)).when(
        year == last_year + 1, 2
    )
    slotted_df = bookings_df.withColumn("day", plain_date("checkin")).withColumn(
        "slot", split * len(MONTHS) + F.month("day")
    )

    def count_by_month(split_index: int) -> Column:
        slots = (split_index * len(MONTHS) + month for month in MONTHS)
        return expr(
            "array(" + ", ".join(f"count_if(slot = {slot})" for slot in slots) + ")"
        )

    return (
        fence(slotted_df, "slot")
        .filter("slot IS NOT NULL")
        .groupBy("hotel_id")
        .agg(
            *(
                count_by_month(split_index).alias(name)
                for split_index, name in enumerate(split_names)
            )
        )
        .filter("array_max(one_half) > 0 OR array_max(other_half) > 0")
    )


def _zero_off_season_outliers(counts_col: str, threshold: int) -> Column:
    off_season_cutoff = array_max(counts_col) * OFF_SEASON_SHARE
    return transform(
        counts_col,
        lambda n: when((n <= threshold) & (n < off_season_cutoff), 0).otherwise(n),
    )


def _split_half_error(threshold: int) -> Column:
    """Return a hotel's total absolute error when each fold is predicted from the other."""
    predicted = concat(
        _zero_off_season_outliers("one_half", threshold),
        _zero_off_season_outliers("other_half", threshold),
    )
    abs_errors = zip_with(
        predicted, concat("other_half", "one_half"), lambda a, b: F.abs(a - b)
    )
    return aggregate(abs_errors, lit(0).cast("bigint"), lambda acc, error: acc + error)


def _value_for_month(values: Column) -> Column:
    return element_at(values, col("month_no"))


def hotel_demand_forecast(
    spark: SparkSession, data_dir: str | Inputs, last_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Forecast each hotel's monthly check-ins for the next year, alongside the actual counts."""
    return forecast_months(Inputs.from_tables(spark, data_dir).bookings, last_year)
