"""Read booking files with varying schemas by resolving columns from each file's header."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    transform,
    translate,
    when,
)

from staylens.functions.csv_fields import unquote_field, raw_fields
from staylens.functions.text import is_blank
from staylens.operators.fence import fence
from staylens.operators.lookup import broadcast_if_few, look_up
from staylens.schemas import BOOKING_FIELDS
from staylens.sources.booking_files import BookingFiles
from staylens.storage.workspace import materialize

REQUIRED_FIELDS = ("id", "hotel_id", "srch_ci", "srch_co", "srch_children_cnt")


@dataclass(frozen=True)
class NamedBookingFiles(BookingFiles):
    """Like :class:`BookingFiles`, but files may have any number of columns in any order.

    Column names are matched without trimming, ignoring ASCII case. A file is rejected unless its
    header has each of the ``REQUIRED_FIELDS`` exactly once. Rows also include the raw ``line_text``.
    """

    def __post_init__(self) -> None:
        object.__setattr__(self, "_headers", {})

    @classmethod
    def of(cls, files: BookingFiles) -> "NamedBookingFiles":
        """Create a reader for the same files that resolves columns by header name."""
        return cls(files.spark, files.root, escaped_names=files.escaped_names)

    def headers(self, *years: int) -> DataFrame:
        """Return each data file with the column ``names`` in its header (empty for a blank file).

        Headers are read from the first split of each file and cached.
        """
        if years and () in self._headers:
            return self._headers[()].filter(col("folder_year").isin(*years))
        if years not in self._headers:
            self._headers[years] = materialize(self._read_headers(years), "headers")
        return self._headers[years]

    def refused(self, *years: int) -> DataFrame:
        """Return the rejected files with their ``missing`` and ``repeated`` required columns."""
        invalid_headers = (
            self.headers(*years)
            .withColumns(_header_errors())
            .filter(~_is_header_valid())
        )
        return invalid_headers.select("file_path", "missing", "repeated").distinct()

    def read(self, *years: int) -> DataFrame:
        """Read bookings for the given years (all by default) from files with a valid header."""
        positions = array(*(array_position("names", name) for name in BOOKING_FIELDS))
        valid_headers = (
            self.headers(*years)
            .withColumns(_header_errors())
            .filter(_is_header_valid())
        )
        positions_by_file = broadcast_if_few(
            valid_headers.select("file_uri", positions.alias("places"))
        )
        lines = look_up(self.data_lines(*years), positions_by_file, ["file_uri"])
        booking_columns = (
            unquote_field(get("fields", col("places")[index].cast("int") - 1)).alias(
                name
            )
            for index, name in enumerate(BOOKING_FIELDS)
        )
        tokenized = fence(lines.withColumn("fields", raw_fields()), "fields")
        return tokenized.select(
            "file_path", *booking_columns, "folder_year", "line_text"
        )

    def stream(self) -> DataFrame:
        """Raise ``ValueError``, since streaming only supports parsing fields by position."""
        raise ValueError("booking files cannot be streamed by their header names")

    def _read_headers(self, years: tuple[int, ...]) -> DataFrame:
        def normalize_name(raw_name: Column) -> Column:
            return translate(
                unquote_field(raw_name), string.ascii_uppercase, string.ascii_lowercase
            )

        return (
            self.opening_lines(*years)
            .withColumn(
                "line_no", when(~is_blank("line_text"), monotonically_increasing_id())
            )
            .groupBy("file_uri", "file_path", "folder_year")
            .agg(min_by("line_text", "line_no").alias("line_text"))
            .withColumn(
                "names", coalesce(transform(raw_fields(), normalize_name), array())
            )
            .drop("line_text")
        )


def _header_errors() -> dict[str, Column]:
    def count_occurrences(name: Column) -> Column:
        return size(F.filter("names", lambda header_name: header_name == name))

    required = lit(list(REQUIRED_FIELDS))
    return {
        "missing": F.filter(required, lambda name: count_occurrences(name) == 0),
        "repeated": F.filter(required, lambda name: count_occurrences(name) > 1),
    }


def _is_header_valid() -> Column:
    return size("missing") + size("repeated") == 0
