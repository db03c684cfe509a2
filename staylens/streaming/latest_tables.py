"""Upsert topic messages into a table of the latest record per key, with no lateness limit."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.temperature import is_warm
from staylens.inputs import Inputs
from staylens.operators.latest import latest_by_key
from staylens.records.hotels import HOTEL_FIELDS, screen_hotels
from staylens.records.screening import Screened
from staylens.records.weather import READING_KEY, screen_weather
from staylens.schemas import POSITION_COLUMNS
from staylens.storage.table_store import Changes, Table, TableStore
from staylens.storage.workspace import new_scratch_path
from staylens.streaming.micro_batches import CommitFn, start_micro_batch_query

_latest_with_count = partial(latest_by_key, add_up=["accepted_cnt"])

LIVE_HOTELS = Table("live_hotels", partial(_latest_with_count, keys=["hotel_id"]))
LIVE_READINGS = Table("live_readings", partial(_latest_with_count, keys=READING_KEY))
REJECTED_MESSAGES = Table("rejected_messages")


def start_hotels_stream(
    messages: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``LIVE_HOTELS``: the latest record and accepted message count per hotel."""
    return _start_upsert_stream(
        messages, screen_hotels, HOTEL_FIELDS, LIVE_HOTELS, store, interval
    )


def start_weather_stream(
    messages: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``LIVE_READINGS``: the latest reading and accepted message count per hotel-day."""
    fields = (*READING_KEY, "avg_tmp")
    return _start_upsert_stream(
        messages, screen_weather, fields, LIVE_READINGS, store, interval
    )


def _start_upsert_stream(
    messages: DataFrame,
    validate: Callable[[DataFrame], Screened],
    fields: Sequence[str],
    table: Table,
    store: TableStore,
    interval: str | None,
) -> StreamingQuery:
    def upsert(batch_df: DataFrame, commit: CommitFn) -> None:
        validated = validate(batch_df)
        records = validated.accepted.selectExpr(
            *fields, *POSITION_COLUMNS, "1L AS accepted_cnt"
        )
        commit(
            Changes({table: table.fold(records), REJECTED_MESSAGES: validated.rejected})
        )

    return start_micro_batch_query(messages, store, upsert, interval)


def stream_hotels_latest(
    spark: SparkSession, data_dir: str | Inputs, store_dir: str | None = None
) -> DataFrame:
    """Process all available hotel messages and return the latest record per hotel."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "live-hotels"))
    messages = Inputs.from_tables(spark, data_dir).hotel_topic.stream()
    start_hotels_stream(messages, store).awaitTermination()
    return store.read(LIVE_HOTELS)


def stream_weather_latest(
    spark: SparkSession, data_dir: str | Inputs, store_dir: str | None = None
) -> DataFrame:
    """Process all available weather messages and return the latest temperature per hotel-day."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "live-weather"))
    messages = Inputs.from_tables(spark, data_dir).weather_topic.stream()
    start_weather_stream(messages, store).awaitTermination()
    return store.read(LIVE_READINGS).select(
        *READING_KEY, "avg_tmp", is_warm().alias("is_warm"), "accepted_cnt"
    )
