"""Booking, hotel and weather inputs for all jobs, from raw rows to validated, current tables."""

from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.months import write_partitioned_by_month
from staylens.records.bookings import validate_bookings
from staylens.records.hotels import latest_hotels, screen_hotels
from staylens.records.screening import Screened
from staylens.records.weather import latest_readings, screen_weather
from staylens.sources.archive import restore_delivery
from staylens.sources.booking_files import BookingFiles
from staylens.sources.tables import BookingTable, read_delivery_lines, table_path
from staylens.sources.topics import StoredTopic, Topic

# Default year for yearly reports.
DEFAULT_YEAR = 2016


def end_of_year(year: int) -> datetime:
    """Return the exclusive end of the year: midnight UTC on the following January 1."""
    return datetime(year + 1, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Inputs:
    """The data sources for bookings, hotel records and temperature readings.

    ``years`` limits bookings to those year partitions; topics are always read in full. Each input
    is opened lazily on first access and then reused.
    """

    booking_source: BookingTable | BookingFiles
    hotel_topic: Topic
    weather_topic: Topic
    years: tuple[int, ...] = ()

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: "str | Inputs", *years: int
    ) -> "Inputs":
        """Build inputs from the ``bookings``, ``hotel_messages`` and ``weather_messages`` tables.

        ``data_dir`` also accepts an :class:`Inputs`, so any report can run on CSV files and Kafka.
        """
        if isinstance(data_dir, Inputs):
            return replace(data_dir, years=years)
        return cls(
            BookingTable(spark, table_path(data_dir, "bookings")),
            StoredTopic(spark, table_path(data_dir, "hotel_messages")),
            StoredTopic(spark, table_path(data_dir, "weather_messages")),
            years,
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the inputs."""
        return self.booking_source.spark

    @cached_property
    def raw_bookings(self) -> DataFrame:
        """Unvalidated bookings, with fields as strings."""
        return self.booking_source.read(*self.years)

    @cached_property
    def hotel_messages(self) -> DataFrame:
        """All messages in the hotel topic, from the earliest offset to the latest."""
        return self.hotel_topic.read()

    @cached_property
    def weather_messages(self) -> DataFrame:
        """All messages in the weather topic, from the earliest offset to the latest."""
        return self.weather_topic.read()

    @cached_property
    def screened_bookings(self) -> Screened:
        """Bookings split into valid and rejected rows."""
        return validate_bookings(self.raw_bookings)

    @cached_property
    def screened_hotels(self) -> Screened:
        """Hotel messages split into parsed records and rejected messages."""
        return screen_hotels(self.hotel_messages)

    @cached_property
    def screened_weather(self) -> Screened:
        """Weather messages split into parsed readings and rejected messages."""
        return screen_weather(self.weather_messages)

    @property
    def bookings(self) -> DataFrame:
        """Valid bookings with typed columns."""
        return self.screened_bookings.accepted

    @cached_property
    def hotels(self) -> DataFrame:
        """The latest record for each hotel."""
        return latest_hotels(self.screened_hotels.accepted)

    @cached_property
    def weather(self) -> DataFrame:
        """The latest reading for each hotel and day."""
        return latest_readings(self.screened_weather.accepted)


def require_booking_files(inputs: Inputs) -> BookingFiles:
    """The booking files of inputs that must have some."""
    if not isinstance(inputs.booking_source, BookingFiles):
        raise ValueError("this report needs the bookings as a folder of CSV files")
    return inputs.booking_source


def open_delivery(
    spark: SparkSession, data_dir: str | Inputs, *years: int, folder: str | None = None
) -> BookingFiles:
    """The inputs' booking files, or a data folder's archived delivery, restored to files."""
    if isinstance(data_dir, Inputs):
        return require_booking_files(data_dir)
    return restore_delivery(read_delivery_lines(spark, data_dir), *years, folder=folder)


def standing_weather(topic: Topic) -> DataFrame:
    """Materialize the topic's latest readings for reuse across multiple joins."""
    return write_partitioned_by_month(
        latest_readings(screen_weather(topic.read()).accepted)
    )
