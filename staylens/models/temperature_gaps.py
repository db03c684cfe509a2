"""Impute missing daily hotel temperatures.

The baseline is a linear interpolation between the hotel's previous and next readings. This is
sensitive to a single faulty reading, so it is blended with the median of the surrounding days. A
blend weight is fitted for each level of disagreement between the two estimates, using
leave-one-out predictions of the observed readings.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    dayofmonth,
    expr,
    floor,
    get,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
)

from staylens.functions.temperature import FREEZING_POINT, is_plausible
from staylens.inputs import Inputs
from staylens.operators.lookup import look_up
from staylens.records.weather import filter_valid_dates
from staylens.storage.workspace import materialize

HOLDOUT_DAYS = (10, 20, 30)
SURROUNDING_DAYS = 4
DISAGREEMENT_LEVELS = 6

# L2 penalty in squared degrees; shrinks blend weights towards zero to stabilize rare levels.
RIDGE_PENALTY = 50.0
# Round fitted parameters so that estimates do not depend on floating-point summation order.
PARAMETER_DIGITS = 3


def impute_missing_temperatures(days: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return the (hotel_id, day, known_tmp, ...) rows with null ``known_tmp``, adding an estimate.

    Hotels with no readings fall back to their city's monthly mean, then to the overall mean.
    """
    baselines = materialize(_with_baseline_estimates(days), "temperature-guesses")
    observed = baselines.filter("known_tmp IS NOT NULL")
    weights, overall_mean = _fit_blend_weights(observed)
    blended = col("line") + get(lit(weights), _disagreement_level()) * col(
        "median_offset"
    )

    city_month_keys = ["country", "city", "month"]
    cities = hotels.select("hotel_id", "country", "city")
    city_means = (
        observed.join(cities, "hotel_id")
        .groupBy(*city_month_keys)
        .agg(F.round(avg("known_tmp"), PARAMETER_DIGITS).alias("city_mean"))
    )
    missing = baselines.filter("known_tmp IS NULL").join(cities, "hotel_id", "left")
    return look_up(missing, city_means, city_month_keys, "left").select(
        *days.columns,
        coalesce(blended, "city_mean", lit(overall_mean)).alias("predicted_tmp"),
    )


def _with_baseline_estimates(days: DataFrame) -> DataFrame:
    """Add interpolated ``line`` and ``median_offset`` (median - line), excluding the current day."""
    over_clause = "OVER (PARTITION BY hotel_id ORDER BY day_no)"
    hotel_window = Window.partitionBy("hotel_id").orderBy("day_no")
    surrounding = concat(
        collect_list("known_tmp").over(
            hotel_window.rangeBetween(-SURROUNDING_DAYS, -1)
        ),
        collect_list("known_tmp").over(hotel_window.rangeBetween(1, SURROUNDING_DAYS)),
    )
    fraction = expr("(day_no - before.day_no) / (after.day_no - before.day_no)")
    interpolated = col("before.known_tmp") + fraction * expr(
        "after.known_tmp - before.known_tmp"
    )
    mid_index = (size("surrounding") - 1) / 2
    low, high = (
        get("surrounding", round_fn(mid_index).cast("int"))
        for round_fn in (floor, ceil)
    )
    return (
        days.withColumn("day_no", unix_date("day"))
        .withColumn(
            "reading", when(isnotnull("known_tmp"), struct("day_no", "known_tmp"))
        )
        .withColumns(
            {
                "before": expr(f"lag(reading) IGNORE NULLS {over_clause}"),
                "after": expr(f"lead(reading) IGNORE NULLS {over_clause}"),
                "surrounding": sort_array(surrounding),
            }
        )
        .withColumn(
            "line", coalesce(interpolated, "before.known_tmp", "after.known_tmp")
        )
        .withColumn("median_offset", coalesce((low + high) / 2 - col("line"), lit(0.0)))
        .select(
            *days.columns, trunc("day", "month").alias("month"), "line", "median_offset"
        )
    )


def _disagreement_level() -> Column:
    return least(F.abs("median_offset").cast("int"), lit(DISAGREEMENT_LEVELS - 1))


def _fit_blend_weights(observed: DataFrame) -> tuple[list[float], float]:
    """Return the ridge regression weight (0 to 1) per disagreement level, and the overall mean."""
    offset = col("median_offset")
    residual = col("known_tmp") - col("line")
    weight = coalesce(F.sum(offset * residual), lit(0.0)) / (
        F.sum(offset * offset) + RIDGE_PENALTY
    )
    level_stats = (
        observed.groupBy(_disagreement_level().alias("level"))
        .agg(
            weight.alias("pull"),
            F.sum("known_tmp").alias("total"),
            count("*").alias("readings"),
        )
        .collect()
    )
    weights = [0.0] * DISAGREEMENT_LEVELS
    for row in level_stats:
        weights[row.level] = round(min(max(row.pull, 0.0), 1.0), PARAMETER_DIGITS)
    if not level_stats:
        return weights, FREEZING_POINT
    mean = sum(row.total for row in level_stats) / sum(
        row.readings for row in level_stats
    )
    return weights, round(mean, PARAMETER_DIGITS)


def backtest_imputation(weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """Mask every hotel's plausible readings on three holdout days per month and impute them."""
    is_holdout = dayofmonth("day").isin(*HOLDOUT_DAYS)
    days = filter_valid_dates(weather.filter(is_plausible())).select(
        "hotel_id",
        "day_text",
        "avg_tmp",
        "day",
        when(~is_holdout, col("avg_tmp")).alias("known_tmp"),
    )
    return impute_missing_temperatures(days, hotels).drop("day", "known_tmp")


def temperature_gap_model(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Return predicted and actual temperatures for the holdout days."""
    inputs = Inputs.from_tables(spark, data_dir)
    return backtest_imputation(inputs.weather, inputs.hotels)
