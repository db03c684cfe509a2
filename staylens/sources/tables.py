"""Readers for inputs stored as Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from staylens.schemas import DELIVERY_LINES_SCHEMA, RAW_BOOKINGS_SCHEMA
from staylens.storage.filesystem import SharedPath, escape_glob

BYTES_PER_BATCH = 64 * 2**30


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def batch_limit_options(files_per_batch: int | None) -> dict[str, str]:
    """Return the file source option limiting a micro-batch by file count if given, else by bytes."""
    if files_per_batch:
        return {"maxFilesPerTrigger": str(files_per_batch)}
    return {"maxBytesPerTrigger": str(BYTES_PER_BATCH)}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet table as files are added to it."""
    pattern = escape_glob(path)
    if SharedPath(spark, path).is_file():
        # The streaming file source rejects a single file's path but accepts a glob matching it.
        parent, separator, name = pattern.rpartition("/")
        pattern = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**batch_limit_options(files_per_batch))
        .parquet(pattern)
    )


def read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """An archived delivery of booking files: one row per file and line."""
    return read_table(
        spark, table_path(data_dir, "booking_csv_lines"), DELIVERY_LINES_SCHEMA
    )


@dataclass(frozen=True)
class BookingTable:
    """Reader for raw bookings in a Parquet table: the CSV fields as strings, and ``folder_year``."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self, *years: int) -> DataFrame:
        """Read bookings for the given years (all by default). The year filter is pushed down."""
        bookings = read_table(self.spark, self.path, RAW_BOOKINGS_SCHEMA)
        return bookings.filter(col("folder_year").isin(*years)) if years else bookings

    def stream(self) -> DataFrame:
        """Stream bookings for all years as they arrive."""
        return stream_table(
            self.spark, self.path, RAW_BOOKINGS_SCHEMA, self.files_per_batch
        )

    def years(self) -> list[int]:
        """Return the sorted years that have bookings."""
        return sorted(
            year for (year,) in self.read().select("folder_year").distinct().collect()
        )
