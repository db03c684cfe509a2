"""Hotel stay summary, top-hotel preview, control totals and booking-level drill-down."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, row_number, when

from staylens.functions.dates import format_timestamp
from staylens.functions.stays import STANDARD_SCHEME, StayScheme, has_children
from staylens.functions.temperature import FREEZING_POINT, is_warm
from staylens.inputs import DEFAULT_YEAR, Inputs
from staylens.operators.lookup import broadcast_if_few, look_up
from staylens.plans.counting import (
    CLEANED_COLUMNS,
    HOTEL_DAY_KEY,
    to_checkin_readings,
    aggregate_daily_totals,
    kept_bookings,
    count_warm_bookings,
    filter_warm_days,
    with_hotel_names,
    with_most_popular,
)
from staylens.records.bookings import classify_stays, validate_bookings
from staylens.records.weather import latest_readings, screen_weather
from staylens.storage.workspace import materialize

PREVIEW_ROWS = 20


def summarise(
    bookings: DataFrame,
    weather: DataFrame,
    hotels: DataFrame,
    group_cols: Sequence[str] = (),
    scheme: StayScheme = STANDARD_SCHEME,
    warm_threshold: float = FREEZING_POINT,
) -> DataFrame:
    """Count warm check-ins by stay class for each hotel and ``group_cols`` combination.

    Each row also includes the hotel name and the most popular stay class.
    """
    counts = count_warm_bookings(bookings, weather, group_cols, scheme, warm_threshold)
    return with_hotel_names(with_most_popular(counts, scheme), hotels)


def with_run_timestamp(
    summary: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Prepend a ``timestamp`` column set to ``run_time``, which defaults to the current time."""
    return summary.select(
        lit(format_timestamp(run_time or datetime.now())).alias("timestamp"), "*"
    )


def get_top_hotels(summary: DataFrame, top_n: int) -> DataFrame:
    """Return the top hotels by booking count, ranked in ``place``. Ties go to the lower ID."""
    sort_order = [desc("all_cnt"), asc("hotel_id")]
    top_hotels = summary.orderBy(*sort_order).limit(top_n)
    return top_hotels.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def summary_preview_top20(
    spark: SparkSession, data_dir: str | Inputs, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Preview the 20 hotels with the most warm check-ins in the given year."""
    inputs = Inputs.from_tables(spark, data_dir, year)
    top_hotels = get_top_hotels(
        summarise(inputs.bookings, inputs.weather, inputs.hotels), PREVIEW_ROWS
    )
    return top_hotels.select(
        "place", "hotel_id", "hotel_name", "all_cnt", "child_cnt", "most_popular"
    )


def compute_control_totals(inputs: Inputs) -> DataFrame:
    """Return one row of exact input and retained record counts, parsing each topic only once."""
    warm_booking_cnt = when(is_warm(), col("booking_cnt"))
    hotel_totals = (
        to_checkin_readings(inputs.weather)
        .join(aggregate_daily_totals(inputs.bookings), HOTEL_DAY_KEY, "left")
        .groupBy("hotel_id")
        .agg(count("*").alias("days"), F.sum(warm_booking_cnt).alias("kept"))
    )
    partial_totals = [
        inputs.raw_bookings.selectExpr("count(*) AS booking_rows"),
        inputs.screened_hotels.rows.selectExpr(
            "count(*) AS hotel_message_cnt",
            "count(DISTINCT if(reason IS NULL, hotel_id, NULL)) AS hotel_cnt",
        ),
        hotel_totals.selectExpr(
            "count(*) AS weather_hotel_cnt",
            "sum(days) AS weather_day_cnt",
            "sum(kept) AS cleaned_rows",
            "count(kept) AS cleaned_hotel_cnt",
        ),
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_totals
    )
    return unioned.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in unioned.columns)
    )


def profile_counts(
    spark: SparkSession, data_dir: str | Inputs, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the control totals for the given year."""
    return compute_control_totals(Inputs.from_tables(spark, data_dir, year))


def drill_down(
    inputs: Inputs,
    hotel_id: int,
    stay_label: str | None = None,
    only_with_children: bool = False,
) -> DataFrame:
    """Return one hotel's cleaned bookings, optionally filtered by stay class.

    Every text representation of an ID contains its digits, so a substring filter drops rows
    without them before parsing. The hotel's warm days are counted and, if there are few enough,
    broadcast to avoid shuffling the bookings.
    """
    if stay_label is not None and stay_label not in STANDARD_SCHEME.tie_order:
        raise ValueError(
            f"{stay_label} is none of {', '.join(STANDARD_SCHEME.tie_order)}"
        )
    id_digits = str(abs(hotel_id))
    hotel_filter = col("hotel_id") == hotel_id
    raw_bookings = inputs.raw_bookings.filter(col("hotel_id").contains(id_digits))
    messages = inputs.weather_messages.filter(
        col("msg_value").cast("string").contains(id_digits)
    )
    bookings = validate_bookings(raw_bookings).accepted.filter(hotel_filter)
    weather = latest_readings(screen_weather(messages).accepted.filter(hotel_filter))
    if only_with_children:
        bookings = bookings.filter(has_children())
    warm_days = broadcast_if_few(
        materialize(filter_warm_days(weather), "hotel-weather")
    )
    cleaned = classify_stays(look_up(bookings, warm_days, HOTEL_DAY_KEY)).select(
        *CLEANED_COLUMNS
    )
    return (
        cleaned
        if stay_label is None
        else cleaned.filter(STANDARD_SCHEME.label() == stay_label)
    )


def hotel_drilldown(
    spark: SparkSession,
    data_dir: str | Inputs,
    year: int = DEFAULT_YEAR,
    hotel_id: int | None = None,
    stay_label: str | None = None,
    only_with_children: bool = True,
) -> DataFrame:
    """Return the bookings that contribute to a summary row.

    Defaults to the hotel with the most warm check-ins and its most popular stay class.
    """
    inputs = Inputs.from_tables(spark, data_dir, year)
    if hotel_id is None or stay_label is None:
        summary = with_most_popular(
            count_warm_bookings(inputs.bookings, inputs.weather)
        )
        if hotel_id is not None:
            summary = summary.filter(col("hotel_id") == hotel_id)
        top_hotel = (
            get_top_hotels(summary, 1).select("hotel_id", "most_popular").first()
        )
        if top_hotel is None:
            return (
                kept_bookings(inputs.bookings, inputs.weather)
                .select(*CLEANED_COLUMNS)
                .limit(0)
            )
        hotel_id = top_hotel.hotel_id
        stay_label = stay_label or top_hotel.most_popular
    return drill_down(inputs, hotel_id, stay_label, only_with_children)
