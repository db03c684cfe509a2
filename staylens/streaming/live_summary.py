"""Yearly summaries maintained incrementally from both the booking and weather streams.

A state table, the *ledger*, stores the running booking counts and latest reading per hotel and
check-in day. For the days in a micro-batch, the summary is updated with the delta between their new
and previous contributions. The delta is negative when a warm reading is corrected to a cold one.
The ledger is partitioned by check-in month, and a batch reads only the months it affects.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.dates import intended_date, utc_day
from staylens.functions.positions import position_rank
from staylens.functions.rules import DEFAULT_RULES, CountingRules
from staylens.functions.temperature import is_warm
from staylens.inputs import Inputs
from staylens.jobs.stored_summary import read_counting_rules
from staylens.operators.lookup import prefilter_by_keys
from staylens.operators.months import MONTH, month_of, collect_distinct_months
from staylens.plans.counting import HOTEL_DAY_KEY, sum_all_columns, with_most_popular
from staylens.records.bookings import classify_stays, validate_bookings
from staylens.records.weather import screen_weather
from staylens.schemas import POSITION_COLUMNS
from staylens.storage.table_store import Changes, Table, TableStore
from staylens.storage.workspace import cached, new_scratch_path
from staylens.streaming.micro_batches import CommitFn, start_micro_batch_query

# Each hotel-day has one ledger row per booking year, plus one with a null year for its reading.
LEDGER_KEY = [*HOTEL_DAY_KEY, "folder_year"]
SUMMARY_KEY = ["folder_year", "hotel_id"]


def _latest_reading_aggs() -> tuple[Column, Column]:
    return max_by("avg_tmp", "position").alias("avg_tmp"), F.max("position").alias(
        "position"
    )


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    count_cols = entries.drop(MONTH, *LEDGER_KEY, "avg_tmp", "position").columns
    sum_aggs = (F.sum(name).alias(name) for name in count_cols)
    return entries.groupBy(MONTH, *LEDGER_KEY).agg(*sum_aggs, *_latest_reading_aggs())


LEDGER = Table("ledger", _merge_ledger_entries, divided_by=MONTH)
SUMMARY = Table("summary", lambda counts: sum_all_columns(counts, SUMMARY_KEY))


def build_stay_events(
    raw_bookings: DataFrame, weather_messages: DataFrame, rules: CountingRules
) -> DataFrame:
    """Union valid bookings and readings into one event stream with a ``sent_day`` column.

    A booking has its typed columns and ``stay_type``. A reading has ``hotel_id``, its date as
    ``checkin``, ``avg_tmp`` and its position in the topic.
    """
    bookings = classify_stays(
        validate_bookings(raw_bookings).accepted_with("date_time"), rules.scheme
    )
    bookings = bookings.withColumn("sent_day", intended_date("date_time"))
    readings = screen_weather(weather_messages).accepted_with("msg_time")
    readings = readings.select(
        "hotel_id",
        col("day_text").alias("checkin"),
        "avg_tmp",
        *POSITION_COLUMNS,
        utc_day("msg_time").alias("sent_day"),
    )
    return bookings.drop("date_time", "stay_days").unionByName(
        readings, allowMissingColumns=True
    )


def build_ledger_entries(events: DataFrame, rules: CountingRules) -> DataFrame:
    """Aggregate a batch of events into ledger rows. Counts on reading rows are not meaningful."""
    dated_events = events.filter("checkin IS NOT NULL").withColumn(
        "position", position_rank()
    )
    entries = dated_events.groupBy(*LEDGER_KEY).agg(
        *rules.scheme.counts(), *_latest_reading_aggs()
    )
    return entries.withColumn(MONTH, month_of("checkin"))


def compute_summary_delta(
    store: TableStore, entries: DataFrame, rules: CountingRules
) -> DataFrame:
    """Compute the signed change in counts per year and hotel from new, cached ledger entries."""
    combined = entries.withColumn("is_stored", lit(False))
    if store.has(LEDGER):
        batch_keys = entries.select(*HOTEL_DAY_KEY)
        stored_entries = store.read(
            LEDGER,
            lambda df: prefilter_by_keys(df, HOTEL_DAY_KEY, batch_keys),
            collect_distinct_months(entries),
        )
        combined = combined.unionByName(
            stored_entries.withColumn("is_stored", lit(True))
        )
    day_window = Window.partitionBy(*HOTEL_DAY_KEY)
    is_stored = col("is_stored")
    reading_cols = {
        "now": max_by("avg_tmp", "position").over(day_window),
        "before": max_by("avg_tmp", when(is_stored, col("position"))).over(day_window),
    }
    warm_now, warm_before = (
        is_warm(name, above=rules.warm_above) for name in reading_cols
    )
    sign = warm_now.cast("int") - (is_stored & warm_before).cast("int")
    deltas = (
        combined.withColumns(reading_cols)
        .withColumn("sign", sign)
        .filter("folder_year IS NOT NULL AND sign != 0")
        .selectExpr(
            *SUMMARY_KEY, *(f"sign * {n} AS {n}" for n in rules.scheme.count_columns)
        )
    )
    return sum_all_columns(deltas, SUMMARY_KEY)


def start_summary_stream(
    raw_bookings: DataFrame,
    weather_messages: DataFrame,
    store: TableStore,
    interval: str | None = None,
    rules: CountingRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain ``SUMMARY`` so it matches a batch run over all received data, in any order."""

    def process_batch(events: DataFrame, commit: CommitFn) -> None:
        with cached(build_ledger_entries(events, rules)) as entries:
            commit(
                Changes(
                    {
                        LEDGER: entries,
                        SUMMARY: compute_summary_delta(store, entries, rules),
                    }
                )
            )

    events = build_stay_events(raw_bookings, weather_messages, rules).drop(
        "id", "checkout", "sent_day"
    )
    return start_micro_batch_query(events, store, process_batch, interval, rules)


def live_summary(store: TableStore) -> DataFrame:
    """Return the current summary, excluding hotels whose counts were fully retracted."""
    return with_most_popular(
        store.read(SUMMARY).filter("all_cnt > 0"), read_counting_rules(store).scheme
    )


def stream_summary_corrections(
    spark: SparkSession, data_dir: str | Inputs, store_dir: str | None = None
) -> DataFrame:
    """Process all available bookings and weather and return the summary for every year."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "live-summary"))
    inputs = Inputs.from_tables(spark, data_dir)
    streams = inputs.booking_source.stream(), inputs.weather_topic.stream()
    start_summary_stream(*streams, store).awaitTermination()
    return live_summary(store)
