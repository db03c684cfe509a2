"""Quarantine rejected input unmodified, with its reason, so that it can be fixed and replayed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staylens.records.screening import Screened
from staylens.storage.workspace import new_scratch_path, write_table

REJECTED_FILES = "refused_files"
REJECTED_BOOKINGS = "rejected_bookings"
REJECTED_HOTELS = "rejected_hotel_messages"
REJECTED_WEATHER = "rejected_weather_messages"


class Quarantine:
    """A folder that stores a run's rejected rows, with one Parquet table per input.

    Defaults to scratch space when no folder is given.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.folder = folder or new_scratch_path(spark, "quarantine")

    def keep(self, table: str, screened: Screened) -> DataFrame:
        """Write an input's rejected rows and return the written table."""
        return write_table(screened.rejected, f"{self.folder}/{table}")

    def keeping(self, table: str, screened: Screened) -> Callable[[], DataFrame]:
        """Return a deferred :meth:`keep` call for :func:`staylens.session.run_concurrently`."""
        return partial(self.keep, table, screened)
