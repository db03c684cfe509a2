"""Stay trends over time: monthly summaries, year-over-year comparison and nightly occupancy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    trunc,
    when,
)

from staylens.functions.dates import lenient_date, month_text, plain_date
from staylens.functions.stays import STANDARD_SCHEME, has_children, is_regular_stay
from staylens.inputs import DEFAULT_YEAR, Inputs
from staylens.operators.fence import fence
from staylens.plans.counting import (
    HOTEL_DAY_KEY,
    sum_counts,
    aggregate_daily_counts,
    count_warm_bookings,
    filter_warm_days,
    with_hotel_names,
    with_most_popular,
)
from staylens.records.bookings import classify_stays


def summarise_by_month(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Summarise bookings per hotel and check-in month, including the previous month's count."""
    daily_counts = aggregate_daily_counts(bookings).join(
        filter_warm_days(weather), HOTEL_DAY_KEY
    )
    counts_with_month = daily_counts.withColumn(
        "month", trunc(lenient_date("checkin"), "month")
    )
    hotel_window = Window.partitionBy("hotel_id").orderBy("month")
    is_consecutive = lag("month").over(hotel_window) == add_months("month", -1)
    previous_cnt = when(is_consecutive, lag("all_cnt").over(hotel_window)).otherwise(0)
    monthly_counts = sum_counts(counts_with_month, ["hotel_id", "month"]).select(
        "hotel_id",
        coalesce(month_text("month"), lit("unknown")).alias("checkin_month"),
        *STANDARD_SCHEME.count_columns,
        when(isnotnull("month"), previous_cnt).alias("previous_cnt"),
    )
    return with_most_popular(monthly_counts)


def stay_summary_by_month(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Summarise each hotel by month, grouping unparseable check-in dates under ``unknown``."""
    inputs = Inputs.from_tables(spark, data_dir)
    return summarise_by_month(inputs.bookings, inputs.weather)


def compare_years(yearly_counts: DataFrame, old_year: int, new_year: int) -> DataFrame:
    """Return growth, each year's top stay class and a change status for hotels in either year."""
    year = col("folder_year")
    status = (
        when(col("old_cnt") == 0, "new")
        .when(col("new_cnt") == 0, "gone")
        .when(col("old_popular") != col("new_popular"), "class_changed")
        .otherwise("same_class")
    )
    return (
        yearly_counts.withColumns(
            {"is_old": year == old_year, "is_new": year == new_year}
        )
        .filter("is_old OR is_new")
        .groupBy("hotel_id")
        .agg(
            *STANDARD_SCHEME.sums_where("is_old", "old_"),
            *STANDARD_SCHEME.sums_where("is_new", "new_"),
        )
        .select(
            "hotel_id",
            col("old_all_cnt").alias("old_cnt"),
            col("new_all_cnt").alias("new_cnt"),
            expr("try_divide(new_all_cnt - old_all_cnt, old_all_cnt)").alias("growth"),
            STANDARD_SCHEME.most_popular("old_").alias("old_popular"),
            STANDARD_SCHEME.most_popular("new_").alias("new_popular"),
        )
        .withColumn("status", status)
    )


def summary_year_over_year(
    spark: SparkSession,
    data_dir: str | Inputs,
    old_year: int = DEFAULT_YEAR,
    new_year: int = DEFAULT_YEAR + 1,
) -> DataFrame:
    """Report year-over-year growth, added or dropped hotels and changes in the top stay class."""
    inputs = Inputs.from_tables(spark, data_dir, old_year, new_year)
    counts = count_warm_bookings(inputs.bookings, inputs.weather, ["folder_year"])
    return with_hotel_names(compare_years(counts, old_year, new_year), inputs.hotels)


def compute_occupancy(bookings: DataFrame) -> DataFrame:
    """Count active stays, stays with children and arrivals per hotel and occupied night.

    Each stay produces one arrival and one departure event, regardless of its length. A running sum
    of the daily deltas gives the occupancy until the next event. Window partitions stay small
    because each hotel has at most one row per calendar day.
    """
    stays = classify_stays(bookings).withColumn("arrival", plain_date("checkin"))
    daily_deltas = (
        fence(stays, "arrival")
        .filter(isnotnull("arrival") & is_regular_stay())
        .select(
            "hotel_id",
            has_children().cast("int").alias("family"),
            expr(
                "stack(2, arrival, 1, date_add(arrival, stay_days), -1) AS (day, change)"
            ),
        )
        .groupBy("hotel_id", "day")
        .agg(
            F.sum("change").alias("stay_change"),
            F.sum(col("change") * col("family")).alias("child_change"),
            count_if(col("change") > 0).alias("arrivals"),
        )
    )
    hotel_window = Window.partitionBy("hotel_id").orderBy("day")
    occupancy = daily_deltas.withColumns(
        {
            "stay_cnt": F.sum("stay_change").over(hotel_window),
            "child_cnt": F.sum("child_change").over(hotel_window),
            "lasts": datediff(lead("day").over(hotel_window), "day"),
        }
    )
    return (
        occupancy.filter("stay_cnt > 0")
        .withColumn("since", expr("explode(sequence(0, lasts - 1))"))
        .selectExpr(
            "hotel_id",
            "date_add(day, since) AS night",
            "stay_cnt",
            "child_cnt",
            "if(since = 0, arrivals, 0) AS arrival_cnt",
        )
    )


def hotel_nightly_occupancy(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Compute each hotel's nightly occupancy from stays of 1 to 30 days, regardless of weather."""
    return compute_occupancy(Inputs.from_tables(spark, data_dir).bookings)
