"""Repair and replay quarantined weather messages.

A repaired message keeps its original topic position, so it is ordered as if it had been valid when
sent and never overwrites a later correction.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from staylens.functions.text import utf8_text
from staylens.inputs import Inputs
from staylens.jobs.upserts import (
    READINGS,
    WEATHER_REJECTS,
    load_weather_incrementally,
    get_weather_changes,
)
from staylens.records.weather import latest_readings, screen_weather
from staylens.storage.table_store import Changes, TableStore
from staylens.storage.workspace import new_scratch_path

# (pattern, replacement) pairs for unambiguous formatting errors, applied in order.
WEATHER_REPAIR_RULES = {
    "semicolons between the fields": (r"\A([^,;]*);([^,;]*);", "$1,$2,"),
    "padding or a zero fraction on the id": (r"\A\s*([+-]?[0-9]+)(?:\.0*)?\s*,", "$1,"),
    "a decimal comma": (r"\A([^,]*,[^,]*,\s*[+-]?[0-9]+),(?=[0-9])", "$1."),
    "the Celsius sign": (r"(?<=[0-9]) ?°?C\s*\z", ""),
}


def repair_weather_messages(messages: DataFrame) -> DataFrame:
    """Fix known formatting errors in the message values."""
    text = utf8_text("msg_value")
    for pattern, replacement in WEATHER_REPAIR_RULES.values():
        text = regexp_replace(text, pattern, replacement)
    return messages.withColumn("msg_value", text.cast("binary"))


def replay_weather(store: TableStore) -> None:
    """Repair the store's rejected messages and upsert the valid results into its readings.

    This is idempotent. The original messages remain unchanged in the quarantine table.
    """
    repaired = screen_weather(
        repair_weather_messages(store.read(WEATHER_REJECTS).drop("reason"))
    )
    store.commit(Changes({READINGS: latest_readings(repaired.accepted)}))


def weather_quarantine_replay(
    spark: SparkSession, data_dir: str | Inputs, store_dir: str | None = None
) -> DataFrame:
    """Load the weather topic, replay repaired messages and return the affected hotel-days."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "weather"))
    load_weather_incrementally(store, Inputs.from_tables(spark, data_dir).weather_topic)
    replay_weather(store)
    return get_weather_changes(store, touched_only=True)
