"""Measure the impact of dropping late-arriving readings to help choose an allowed lateness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from staylens.functions.dates import intended_date, utc_day
from staylens.functions.positions import position_rank
from staylens.functions.temperature import is_warm
from staylens.inputs import Inputs
from staylens.operators.fence import fence
from staylens.operators.lookup import never_broadcast
from staylens.plans.counting import HOTEL_DAY_KEY, aggregate_daily_totals, sum_where

DELAY_DAYS = (1, 3, 7, 14, 30, 90, 365)


def sweep_delays(
    bookings: DataFrame, readings: DataFrame, delays: Sequence[int]
) -> DataFrame:
    """For each delay, measure the error from dropping readings sent more than that many days late.

    ``readings`` must contain all accepted messages with their ``msg_time``. Compared with the final
    readings, ``wrong_day_cnt`` hotel-days are misclassified, ``missed_cnt`` of the ``kept_cnt``
    bookings are wrongly excluded and ``surplus_cnt`` are wrongly included. A reading with an
    unparseable date always counts as late. All delays share one aggregation and one join.
    """
    delays = sorted(set(delays))
    readings_with_lateness = readings.select(
        "hotel_id",
        col("day_text").alias("checkin"),
        "avg_tmp",
        position_rank().alias("position"),
        datediff(utc_day("msg_time"), intended_date("day_text")).alias("days_after"),
    )
    daily_outcomes = (
        fence(readings_with_lateness, "days_after")
        .groupBy(*HOTEL_DAY_KEY)
        .agg(
            max_by("avg_tmp", "position").alias("final_tmp"),
            array(*map(_aggregate_for_delay, delays)).alias("outcomes"),
        )
    )
    is_warm_final = is_warm("final_tmp")
    is_warm_at_cutoff = is_warm("timely_tmp")
    return (
        daily_outcomes.join(
            never_broadcast(aggregate_daily_totals(bookings)), HOTEL_DAY_KEY, "left"
        )
        .fillna(0, "booking_cnt")
        .select("final_tmp", "booking_cnt", inline("outcomes"))
        .groupBy("delay_days")
        .agg(
            F.sum("late_cnt").alias("late_message_cnt"),
            count_if(is_warm_final != is_warm_at_cutoff).alias("wrong_day_cnt"),
            sum_where(is_warm_final, "booking_cnt").alias("kept_cnt"),
            sum_where(is_warm_final & ~is_warm_at_cutoff, "booking_cnt").alias(
                "missed_cnt"
            ),
            sum_where(is_warm_at_cutoff & ~is_warm_final, "booking_cnt").alias(
                "surplus_cnt"
            ),
        )
    )


def _aggregate_for_delay(delay: int) -> Column:
    """Build an aggregate struct of a hotel-day's late message count and last on-time reading."""
    is_on_time = col("days_after") <= delay
    return struct(
        lit(delay).alias("delay_days"),
        (count("*") - count_if(is_on_time)).alias("late_cnt"),
        max_by("avg_tmp", when(is_on_time, col("position"))).alias("timely_tmp"),
    )


def weather_delay_sweep(
    spark: SparkSession, data_dir: str | Inputs, delays: Sequence[int] = DELAY_DAYS
) -> DataFrame:
    """Show how many bookings would be miscounted for each allowed lateness in ``delays``."""
    inputs = Inputs.from_tables(spark, data_dir)
    return sweep_delays(
        inputs.bookings, inputs.screened_weather.accepted_with("msg_time"), delays
    )
