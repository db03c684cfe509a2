"""Ingest the hotel and weather topics into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from staylens.inputs import Inputs
from staylens.operators.sequences import profile_partitions
from staylens.schemas import POSITION_COLUMNS
from staylens.storage.quarantine import REJECTED_HOTELS, REJECTED_WEATHER, Quarantine


def hotels_parsed(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Parse valid hotel messages into eight typed fields, repairing addresses split by commas."""
    return Inputs.from_tables(spark, data_dir).screened_hotels.accepted


def hotels_latest(
    spark: SparkSession, data_dir: str | Inputs, quarantine_dir: str | None = None
) -> DataFrame:
    """Return the latest record for each hotel and quarantine malformed messages."""
    inputs = Inputs.from_tables(spark, data_dir)
    Quarantine(spark, quarantine_dir).keep(REJECTED_HOTELS, inputs.screened_hotels)
    return inputs.hotels


def hotel_quarantine(
    spark: SparkSession, data_dir: str | Inputs, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed hotel messages and return their topic positions and rejection reasons."""
    validated = Inputs.from_tables(spark, data_dir).screened_hotels
    return build_replay_list(
        Quarantine(spark, quarantine_dir).keep(REJECTED_HOTELS, validated)
    )


def weather_parsed(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Parse valid weather messages into hotel id, date string and mean temperature."""
    return Inputs.from_tables(spark, data_dir).screened_weather.accepted


def weather_latest(
    spark: SparkSession, data_dir: str | Inputs, quarantine_dir: str | None = None
) -> DataFrame:
    """Return the latest reading for each hotel-day and quarantine malformed messages."""
    inputs = Inputs.from_tables(spark, data_dir)
    Quarantine(spark, quarantine_dir).keep(REJECTED_WEATHER, inputs.screened_weather)
    return inputs.weather


def weather_quarantine(
    spark: SparkSession, data_dir: str | Inputs, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed weather messages and return their topic positions and rejection reasons."""
    validated = Inputs.from_tables(spark, data_dir).screened_weather
    return build_replay_list(
        Quarantine(spark, quarantine_dir).keep(REJECTED_WEATHER, validated)
    )


def build_replay_list(rejected_messages: DataFrame) -> DataFrame:
    """Return each rejected message's topic position, rejection reason and payload size."""
    return rejected_messages.select(
        *POSITION_COLUMNS, "reason", length("msg_value").alias("value_bytes")
    )


def topic_offsets_report(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Report offsets read, gaps, null values and out-of-order messages per partition of both topics."""
    inputs = Inputs.from_tables(spark, data_dir)
    hotel_messages = inputs.hotel_messages.withColumn("source", lit("hotel"))
    weather_messages = inputs.weather_messages.withColumn("source", lit("weather"))
    return profile_partitions(hotel_messages.unionByName(weather_messages), ["source"])
