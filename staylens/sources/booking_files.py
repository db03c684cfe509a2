"""Read raw bookings from ``year=YYYY`` folders of semicolon-delimited CSV files with headers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from staylens.functions.csv_fields import SEPARATOR, raw_fields, values_by_position
from staylens.functions.reuse import built_once
from staylens.operators.fence import fence
from staylens.schemas import BOOKING_FIELDS
from staylens.sources.tables import batch_limit_options
from staylens.storage.filesystem import SharedPath

HEADER = SEPARATOR.join(BOOKING_FIELDS)

# A data file is a non-hidden .csv file directly under a year folder. The rule is expressed as a
# glob for file listing and as a regex for paths relative to the root.
ANY_YEAR_GLOB = "[0-9][0-9][0-9][0-9]"
DATA_FILE_GLOB = "[^_.]*.csv"
YEAR_FOLDER_PATTERN = r"\Ayear=[0-9]{4}/"
DATA_FILE_PATTERN = YEAR_FOLDER_PATTERN + r"[^_./][^/]*\.csv\z"
# The glob also matches folders named like data files, so their contents must be filtered out.
NESTED_FILE_PATTERN = r"/year=[0-9]{4}/[^/]*\.csv/"

# Use the CSV source only to skip headers and blank lines, because its parser fails on very wide
# lines. Lines never contain line terminators, so this separator and quote give one field per line.
LINE_READ_OPTIONS = {
    "schema": "line_text string",
    "header": True,
    "sep": "\n",
    "quote": "\r",
}
# Partition discovery fails on unexpected folders, and a name such as export[1].csv makes it read
# other files twice.
NO_PARTITION_DISCOVERY = {"recursiveFileLookup": "true"}


@built_once
def folder_year(name: str = "file_path") -> Column:
    """Extract the year from a relative path's leading ``year=YYYY`` folder, or null if absent."""
    return when(col(name).rlike(YEAR_FOLDER_PATTERN), _parse_year(name))


@built_once
def _parse_year(name: str) -> Column:
    return col(name).substr(len("year=") + 1, 4).try_cast("int")


@built_once
def is_data_file(name: str = "file_path") -> Column:
    """Check whether a path relative to the root is a data file included in the scan."""
    return col(name).rlike(DATA_FILE_PATTERN)


def with_booking_fields(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the eleven booking fields, parsed by position, ignoring extras."""
    other_columns = [name for name in lines.columns if name != "line_text"]
    tokenized = lines.select(
        *other_columns, raw_fields(wanted=len(BOOKING_FIELDS)).alias("fields")
    )
    return fence(tokenized, "fields").select(
        *other_columns, *values_by_position(BOOKING_FIELDS)
    )


def _percent_decode(text: Column) -> Column:
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


@dataclass(frozen=True)
class BookingFiles:
    """Reader for the data files under ``root``, which may be a glob matching several deliveries.

    Rows have ``file_path`` (relative to the root), the eleven fields as strings, and
    ``folder_year``. Blank lines and each file's header are skipped. Fields are parsed by position,
    and missing or empty ones are null. Temporary, hidden and nested files are ignored. With
    ``escaped_names``, stored file names are percent-encoded and ``file_path`` holds the originals.
    """

    spark: SparkSession
    root: str
    files_per_batch: int | None = None
    escaped_names: bool = False

    def read(self, *years: int) -> DataFrame:
        """Read bookings for the given years (all by default), listing only those years' folders."""
        return _parse_booking_lines(self.data_lines(*years))

    def stream(self) -> DataFrame:
        """Stream bookings for all years as files arrive. Files must be written atomically."""
        options = NO_PARTITION_DISCOVERY | batch_limit_options(self.files_per_batch)
        reader = self.spark.readStream.options(**options)
        return _parse_booking_lines(
            self._with_origin(reader.csv(self._pattern(), **LINE_READ_OPTIONS))
        )

    def data_lines(self, *years: int) -> DataFrame:
        """Read all non-header, non-blank lines as ``line_text``, with source file metadata."""
        reader = self.spark.read.options(**NO_PARTITION_DISCOVERY)
        return self._with_origin(
            reader.csv(self._existing(*years), **LINE_READ_OPTIONS)
        )

    def opening_lines(self, *years: int) -> DataFrame:
        """Read all lines in the first split of each data file as ``line_text``, in file order."""
        lines = self.spark.read.options(**NO_PARTITION_DISCOVERY).text(
            self._existing(*years)
        )
        first_split_lines = self._with_origin(
            lines.filter("_metadata.file_block_start = 0")
        )
        return first_split_lines.withColumnRenamed("value", "line_text")

    def all_lines(self) -> DataFrame:
        """Read all non-hidden files under the root as (file_path, line_no, line_text) rows.

        Line numbers are not consecutive, and are ordered only within a file's first split.
        """
        lines = self.spark.read.options(**NO_PARTITION_DISCOVERY).text(self.root)
        root = SharedPath(self.spark, self.root).qualified()
        depth = len([part for part in root.split("/") if part])
        relative_path = regexp_replace(
            "_metadata.file_path", f"^(?:[^/]+/+){{{depth}}}", ""
        )
        split_offset = when(col("_metadata.file_block_start") > 0, 2**62).otherwise(0)
        return lines.select(
            _percent_decode(relative_path).alias("file_path"),
            (split_offset + monotonically_increasing_id()).alias("line_no"),
            col("value").alias("line_text"),
        )

    def years(self) -> list[int]:
        """Return the sorted years that have data files, without opening any file."""
        if not self._existing():
            return []
        listing = self.spark.read.load(
            self._pattern(), "binaryFile", **NO_PARTITION_DISCOVERY
        )
        distinct_years = self._with_origin(listing).select("folder_year").distinct()
        return sorted(year for (year,) in distinct_years.collect())

    def _pattern(self, *years: int) -> str:
        year_glob = (
            "{" + ",".join(f"{year:04d}" for year in years) + "}"
            if years
            else ANY_YEAR_GLOB
        )
        return f"{self.root.rstrip('/')}/year={year_glob}/{DATA_FILE_GLOB}"

    def _existing(self, *years: int) -> list[str]:
        """Return a list with the glob for the years' data files, or an empty list if none match."""
        pattern = self._pattern(*years)
        if not SharedPath(self.spark, self.root).matches_any():
            raise FileNotFoundError(f"there is no bookings folder {self.root}")
        return [pattern] if SharedPath(self.spark, pattern).matches_any() else []

    def _with_origin(self, df: DataFrame) -> DataFrame:
        """Add source file metadata and drop rows from nested files.

        This runs for every row, so typical paths short-circuit before any regex is evaluated.
        """
        uri = col("_metadata.file_path")
        is_nested = uri.contains(".csv/") & uri.rlike(NESTED_FILE_PATTERN)
        stored_path = _percent_decode(col("file_path"))
        file_path = _percent_decode(stored_path) if self.escaped_names else stored_path
        return (
            df.filter(~is_nested)
            .select(
                substring_index(uri, "/", -2).alias("file_path"),
                uri.alias("file_uri"),
                "*",
            )
            .withColumns(
                {"file_path": file_path, "folder_year": _parse_year("file_path")}
            )
        )


def _parse_booking_lines(lines: DataFrame) -> DataFrame:
    return with_booking_fields(lines).select(
        "file_path", *BOOKING_FIELDS, "folder_year"
    )
