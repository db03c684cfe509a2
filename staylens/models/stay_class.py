"""Predict a booking's stay class without using its check-out date.

Each class is scored as its *share* of the hotel's stays times the *lift* of the booking's profile
(package flag, children flag and lead time bucket). Lift is the ratio of a profile's observed stays
in the class to the count expected from its hotels' shares, so it captures only the effect that the
hotel does not explain. With neutral lifts, the model predicts the hotel's most frequent class.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    log1p,
    transform,
    trim,
    when,
)

from staylens.functions.dates import days_between
from staylens.functions.stays import STANDARD_SCHEME, has_children
from staylens.inputs import DEFAULT_YEAR, Inputs
from staylens.operators.fence import fence
from staylens.operators.lookup import look_up
from staylens.records.bookings import classify_stays
from staylens.records.screening import Screened
from staylens.storage.workspace import materialize

CLASS_CODES = tuple(band.code for band in STANDARD_SCHEME.bands)

# Lead times are bucketed on a log scale, with one extra bucket for nulls.
LEAD_TIME_BUCKETS = 7
PROFILE_CNT = 4 * (LEAD_TIME_BUCKETS + 1)

# Pseudo-counts that shrink small hotels towards the overall shares and rare profiles towards lift 1.
SHARE_SMOOTHING = 3.0
LIFT_SMOOTHING = 10.0
LIFT_DIGITS = 6


@dataclass(frozen=True)
class StayClassModel:
    """Fitted (hotel_id, shares) table, fallback shares for unseen hotels, and per-profile lifts."""

    hotel_shares: DataFrame
    overall_shares: list[float]
    lifts: list[list[float]]

    def predict(self, bookings: DataFrame) -> DataFrame:
        """Add ``predicted_type`` to profiled bookings, breaking ties by the lowest class code."""
        shares = coalesce("shares", lit(self.overall_shares))
        lifts = get(from_json(lit(str(self.lifts)), "array<array<double>>"), "profile")
        best_position = array_position("scores", array_max("scores")).cast("int")
        return (
            look_up(bookings, self.hotel_shares, ["hotel_id"], "left")
            .withColumn("scores", _per_class_array(lambda i: shares[i] * lifts[i]))
            .withColumn(
                "predicted_type", element_at(lit(list(CLASS_CODES)), best_position)
            )
            .drop("shares", "scores")
        )


def assign_booking_profiles(screened: Screened) -> DataFrame:
    """Return classified bookings with a ``profile`` id computed without the check-out date."""
    lead_days = col("lead_days")
    lead_bucket = least(
        floor(log1p(greatest(lead_days, lit(0)))), lit(LEAD_TIME_BUCKETS - 1)
    )
    profile = (
        when(lead_days.isNull(), LEAD_TIME_BUCKETS).otherwise(lead_bucket) * 4
        + trim("is_package").eqNullSafe("1").cast("int") * 2
        + has_children().cast("int")
    )
    bookings = screened.accepted_with("date_time", "is_package")
    profiled = bookings.withColumn(
        "lead_days", days_between("date_time", "checkin")
    ).withColumn("profile", profile.cast("int"))
    return classify_stays(fence(profiled, "profile"))


def fit_stay_classes(bookings: DataFrame) -> StayClassModel:
    """Fit the model in a single pass over the profiled bookings with a known stay class."""
    class_counts = _per_class_array(
        lambda i: count_if(col("stay_type") == CLASS_CODES[i])
    )
    counts = materialize(
        bookings.filter(col("stay_type").isin(*CLASS_CODES))
        .groupBy("hotel_id", "profile")
        .agg(class_counts.alias("stays"), count("*").alias("total")),
        "class-counts",
    )

    def sum_stays(class_index: int) -> Column:
        return F.sum(col("stays")[class_index])

    overall = _per_class_array(
        lambda i: coalesce(sum_stays(i) / F.sum("total"), lit(0.0))
    )
    overall_shares = counts.agg(overall).first()[0]
    smoothed_shares = _per_class_array(
        lambda i: (sum_stays(i) + SHARE_SMOOTHING * overall_shares[i])
        / (F.sum("total") + SHARE_SMOOTHING)
    )
    hotel_shares = counts.groupBy("hotel_id").agg(smoothed_shares.alias("shares"))
    lift = _per_class_array(
        lambda i: (sum_stays(i) + LIFT_SMOOTHING)
        / (F.sum(col("total") * col("shares")[i]) + LIFT_SMOOTHING)
    )
    # Round so that predictions do not depend on floating-point summation order.
    rounded = transform(lift, lambda value: F.round(value, LIFT_DIGITS))
    fitted = dict(
        counts.join(hotel_shares, "hotel_id").groupBy("profile").agg(rounded).collect()
    )
    lifts = [
        fitted.get(profile, [1.0] * len(CLASS_CODES)) for profile in range(PROFILE_CNT)
    ]
    return StayClassModel(hotel_shares, overall_shares, lifts)


def _per_class_array(build_expr: Callable[[int], Column]) -> Column:
    return array(*(build_expr(i) for i in range(len(CLASS_CODES))))


def stay_class_model(
    spark: SparkSession, data_dir: str | Inputs, training_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Train on the ``training_year`` partition and predict stay classes for all other years."""
    profiled = assign_booking_profiles(
        Inputs.from_tables(spark, data_dir).screened_bookings
    )
    model = fit_stay_classes(profiled.filter(col("folder_year") == training_year))
    return model.predict(profiled.filter(col("folder_year") != training_year)).select(
        "folder_year", "id", "hotel_id", "checkin", "stay_type", "predicted_type"
    )
