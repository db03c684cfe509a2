"""Streaming jobs that join bookings with static weather data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.rules import DEFAULT_RULES, CountingRules
from staylens.inputs import DEFAULT_YEAR, Inputs, open_delivery, standing_weather
from staylens.jobs.stored_summary import (
    BOOKING_REJECTS,
    booking_increments,
    read_current_summary,
    initialise_summary,
    read_counting_rules,
)
from staylens.operators.lookup import prefilter_by_keys
from staylens.operators.months import prune_weather_partitions
from staylens.plans.counting import (
    CLEANED_COLUMNS,
    HOTEL_DAY_KEY,
    kept_bookings,
    count_warm_bookings,
)
from staylens.records.bookings import validate_bookings
from staylens.records.weather import READING_KEY
from staylens.session import run_concurrently
from staylens.storage.table_store import Changes, Table, TableStore
from staylens.storage.workspace import cached, new_scratch_path
from staylens.streaming.micro_batches import CommitFn, start_micro_batch_query

WARM_BOOKINGS = Table("kept_bookings", divided_by="folder_year")
WARM_BOOKINGS_SCHEMA = (
    "file_path string, folder_year int, id bigint, hotel_id bigint, checkin string, "
    "checkout string, avg_tmp double, stay_type int, cnt_child int"
)
WARM_BOOKINGS_COLUMNS = ("file_path", "folder_year", *CLEANED_COLUMNS)


def start_booking_files_stream(
    raw_bookings: DataFrame,
    weather: DataFrame,
    output_root: str,
    interval: str | None = None,
    rules: CountingRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append warm check-ins to ``WARM_BOOKINGS`` and invalid lines to ``BOOKING_REJECTS``.

    Both tables are stored under ``output_root``. Each batch of incoming files is parsed once and
    committed to both tables atomically, so every file is ingested exactly once.
    """

    def process_batch(batch_df: DataFrame, commit: CommitFn) -> None:
        validated = validate_bookings(batch_df)
        with cached(validated.rows):
            bookings = validated.accepted_with("file_path")
            hotel_days = bookings.select(*HOTEL_DAY_KEY)
            readings = prefilter_by_keys(
                prune_weather_partitions(hotel_days, weather), READING_KEY, hotel_days
            )
            warm_bookings = kept_bookings(
                bookings, readings, rules.scheme, rules.warm_above
            )
            tables = {
                WARM_BOOKINGS: warm_bookings.select(*WARM_BOOKINGS_COLUMNS),
                BOOKING_REJECTS: validated.rejected,
            }
            commit(Changes(tables))

    store = TableStore(raw_bookings.sparkSession, output_root)
    return start_micro_batch_query(raw_bookings, store, process_batch, interval, rules)


def read_warm_bookings(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the warm check-ins that :func:`start_booking_files_stream` has appended so far."""
    store = TableStore(spark, output_root)
    if store.has(WARM_BOOKINGS):
        return store.read(WARM_BOOKINGS)
    return spark.createDataFrame([], WARM_BOOKINGS_SCHEMA)


def stream_booking_files(
    spark: SparkSession, data_dir: str | Inputs, output_root: str | None = None
) -> DataFrame:
    """Stream a delivery's files, clean and classify the bookings, and return the output table.

    An archived delivery is restored under ``output_root``, so a rerun on that directory resumes.
    """
    output_root = output_root or new_scratch_path(spark, "booking-stream")
    weather, delivery = run_concurrently(
        spark,
        partial(standing_weather, Inputs.from_tables(spark, data_dir).weather_topic),
        partial(open_delivery, spark, data_dir, folder=f"{output_root}/delivery"),
    )
    start_booking_files_stream(
        delivery.stream(), weather, output_root
    ).awaitTermination()
    return read_warm_bookings(spark, output_root)


def start_running_summary_stream(
    raw_bookings: DataFrame,
    weather: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Add each batch of bookings to a stored summary using its rules, and store rejected rows."""

    def process_batch(batch_df: DataFrame, commit: CommitFn) -> None:
        with booking_increments(
            batch_df, weather, read_counting_rules(store)
        ) as increments:
            commit(Changes(increments))

    return start_micro_batch_query(raw_bookings, store, process_batch, interval)


def stream_running_summary(
    spark: SparkSession,
    data_dir: str | Inputs,
    opening_year: int = DEFAULT_YEAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Seed the summary from a completed year, then stream in the bookings of all other years."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "running-summary"))
    inputs = Inputs.from_tables(spark, data_dir, opening_year)
    weather = standing_weather(inputs.weather_topic)
    initialise_summary(store, count_warm_bookings(inputs.bookings, weather))
    booking_stream = inputs.booking_source.stream().filter(
        col("folder_year") != opening_year
    )
    start_running_summary_stream(booking_stream, weather, store).awaitTermination()
    summary = read_current_summary(store, inputs.hotels)
    return summary.withColumn("opening_cnt", expr("all_cnt - added_cnt")).drop(
        "added_cnt"
    )
