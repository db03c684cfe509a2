"""Incremental upserts into the hotel and temperature tables.

Each batch is deduplicated to the latest record per key and committed as a table increment; the
record with the highest topic position wins. Cost therefore scales with batch size rather than table
size, stale or duplicate records have no effect, and earlier messages are never reread.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylens.inputs import DEFAULT_YEAR, Inputs, end_of_year
from staylens.operators.latest import upsert_with_audit
from staylens.operators.lookup import prefilter_by_keys
from staylens.records.hotels import latest_hotels, screen_hotels
from staylens.records.weather import READING_KEY, latest_readings, screen_weather
from staylens.schemas import POSITION_COLUMNS
from staylens.sources.topics import (
    Offsets,
    Topic,
    get_next_offsets,
    get_offsets_for_timestamp,
)
from staylens.storage.quarantine import REJECTED_HOTELS, REJECTED_WEATHER
from staylens.storage.table_store import Changes, Increments, Table, TableStore
from staylens.storage.workspace import new_scratch_path

HOTELS = Table("hotels", latest_hotels)
HOTEL_REJECTS = Table(
    REJECTED_HOTELS, lambda rejects: rejects.dropDuplicates(list(POSITION_COLUMNS))
)
READINGS = Table("readings", latest_readings)
WEATHER_REJECTS = Table(REJECTED_WEATHER)

SECOND_LOAD_FROM = end_of_year(DEFAULT_YEAR)


def _hotel_increments(messages: DataFrame) -> Increments:
    validated = screen_hotels(messages)
    return {
        HOTELS: latest_hotels(validated.accepted),
        HOTEL_REJECTS: validated.rejected,
    }


def _weather_increments(messages: DataFrame) -> Increments:
    validated = screen_weather(messages)
    return {
        READINGS: latest_readings(validated.accepted),
        WEATHER_REJECTS: validated.rejected,
    }


def get_committed_offsets(store: TableStore) -> dict[int, int]:
    """Return the next offset to read for each partition of the store's topic."""
    return {
        int(partition): offset
        for partition, offset in store.bookmark("offsets", {}).items()
    }


def _load_incrementally(
    store: TableStore,
    topic: Topic,
    build_increments: Callable[[DataFrame], Increments],
    end: Offsets | None,
) -> None:
    """Commit new records, rejects and offsets atomically, so a failed run is safe to retry."""
    start = get_committed_offsets(store)
    messages = topic.read(start, end)
    next_offsets = {**start, **get_next_offsets(messages)}
    store.commit(
        Changes(build_increments(messages), bookmarks={"offsets": next_offsets})
    )


def merge_hotel_load(store: TableStore, messages: DataFrame) -> None:
    """Upsert an arbitrary batch of hotel messages into the store and record its rejects."""
    store.commit(Changes(_hotel_increments(messages)))


def load_hotels_incrementally(
    store: TableStore, topic: Topic, end: Offsets | None = None
) -> None:
    """Upsert hotel messages from the committed offsets up to ``end`` (default: latest)."""
    _load_incrementally(store, topic, _hotel_increments, end)


def get_hotel_changes(store: TableStore) -> DataFrame:
    """Return the stored hotels with their ``change`` type from the latest batch."""
    existing, updates = store.read_last_change(HOTELS)
    return upsert_with_audit(existing, updates, ["hotel_id"]).drop("previous")


def hotels_incremental_upsert(
    spark: SparkSession,
    data_dir: str | Inputs,
    second_load_from: datetime = SECOND_LOAD_FROM,
    store_dir: str | None = None,
) -> DataFrame:
    """Load the hotel topic in two batches split by message time; return the second's changes."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "hotels"))
    messages = Inputs.from_tables(spark, data_dir).hotel_messages
    merge_hotel_load(store, messages.filter(col("msg_time") < second_load_from))
    merge_hotel_load(store, messages.filter(col("msg_time") >= second_load_from))
    return get_hotel_changes(store)


def load_weather_incrementally(
    store: TableStore, topic: Topic, end: Offsets | None = None
) -> None:
    """Upsert weather messages from the committed offsets up to ``end`` (default: latest)."""
    _load_incrementally(store, topic, _weather_increments, end)


def get_weather_changes(store: TableStore, touched_only: bool = False) -> DataFrame:
    """Return stored readings with their previous value and ``change`` type from the latest run."""
    existing, updates = store.read_last_change(READINGS)
    if touched_only:
        existing = prefilter_by_keys(
            existing, READING_KEY, updates.select(*READING_KEY)
        )
    changes = upsert_with_audit(existing, updates, READING_KEY).selectExpr(
        *existing.columns, "previous.avg_tmp AS previous_tmp", "change"
    )
    return changes.filter("change != 'untouched'") if touched_only else changes


def weather_incremental_upsert(
    spark: SparkSession,
    data_dir: str | Inputs,
    second_run_from: datetime = SECOND_LOAD_FROM,
    store_dir: str | None = None,
) -> DataFrame:
    """Load the weather topic up to a timestamp, resume, and return the second run's changes."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "weather"))
    inputs = Inputs.from_tables(spark, data_dir)
    cutoff_offsets = get_offsets_for_timestamp(inputs.weather_messages, second_run_from)
    load_weather_incrementally(store, inputs.weather_topic, cutoff_offsets)
    load_weather_incrementally(store, inputs.weather_topic)
    return get_weather_changes(store)
