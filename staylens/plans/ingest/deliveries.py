"""Checking and reading a delivery of booking files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    min_by,
    octet_length,
    posexplode,
    when,
)

from staylens.functions.csv_fields import unquote_field, raw_fields
from staylens.functions.text import is_blank
from staylens.inputs import DEFAULT_YEAR, Inputs, require_booking_files, open_delivery
from staylens.operators.lookup import look_up
from staylens.records.bookings import validate_bookings
from staylens.sources.booking_files import (
    HEADER,
    folder_year,
    is_data_file,
    with_booking_fields,
)
from staylens.sources.named_files import NamedBookingFiles
from staylens.sources.tables import read_delivery_lines
from staylens.storage.workspace import materialize


def scan_bookings_csv(
    spark: SparkSession, data_dir: str | Inputs, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Read a delivery's data files for one year as string columns."""
    return open_delivery(spark, data_dir, year).read(year).drop("folder_year")


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's type, header validity and line counts from (file_path, line_no, line_text).

    Every line is validated as a booking and the header's contribution is subtracted afterwards,
    so a single aggregation is enough and no per-file sort is needed.
    """
    annotated_lines = lines.select(
        "file_path",
        when(~is_blank("line_text"), col("line_no")).alias("filled_line_no"),
        (col("line_text") == HEADER).alias("is_proper_header"),
        "line_text",
    )
    validated = validate_bookings(with_booking_fields(annotated_lines))
    non_blank_count = count("filled_line_no")
    is_invalid = isnotnull("filled_line_no") & isnotnull("reason")
    return validated.rows.groupBy("file_path").agg(
        folder_year().alias("folder_year"),
        is_data_file().alias("is_data"),
        _header_satisfies(col("is_proper_header")).alias("header_ok"),
        (count("*") - non_blank_count).alias("blank_lines"),
        greatest(non_blank_count - 1, lit(0)).alias("data_lines"),
        (count_if(is_invalid) - _header_satisfies(is_invalid).cast("int")).alias(
            "invalid_lines"
        ),
    )


def _header_satisfies(condition: Column) -> Column:
    return coalesce(min_by(condition, "filled_line_no"), lit(False))


def booking_files_audit(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Check a delivery for unexpected files, incorrect headers, and blank or invalid lines."""
    if isinstance(data_dir, Inputs):
        return audit_files(require_booking_files(data_dir).all_lines())
    return audit_files(read_delivery_lines(spark, data_dir))


def profile_delivery(files: NamedBookingFiles) -> DataFrame:
    """Profile each header column by year: file coverage, position, null count and maximum length.

    Fields are pre-aggregated by file and position, so only the aggregates are joined to the headers.
    """
    headers = files.headers()
    value = unquote_field(col("raw"))
    field_stats = (
        files.data_lines()
        .select("file_uri", posexplode(raw_fields()).alias("place", "raw"))
        .groupBy("file_uri", "place")
        .agg(
            count("*").alias("lines"),
            count(value).alias("filled"),
            F.max(octet_length(value)).alias("longest"),
        )
    )
    field_stats = materialize(field_stats, "field-tallies")
    column_stats = (
        headers.select("*", posexplode("names").alias("place", "column_name"))
        .filter("column_name IS NOT NULL")
        .groupBy("file_uri", "file_path", "folder_year", "column_name")
        .agg(F.min("place").alias("place"))
        .join(field_stats.drop("lines"), ["file_uri", "place"], "left")
        .join(
            field_stats.filter("place = 0").select("file_uri", "lines"),
            "file_uri",
            "left",
        )
        .fillna(0, ["lines", "filled"])
        .groupBy("folder_year", "column_name")
        .agg(
            count_distinct("file_path").alias("file_cnt"),
            (F.min("place") + 1).alias("min_ordinal"),
            (F.max("place") + 1).alias("max_ordinal"),
            F.sum("lines").alias("row_cnt"),
            (F.sum("lines") - F.sum("filled")).alias("null_cnt"),
            F.max("longest").alias("max_bytes"),
        )
    )
    files_per_year = headers.groupBy("folder_year").agg(
        count_distinct("file_path").alias("all_files")
    )
    return look_up(column_stats, files_per_year, ["folder_year"]).selectExpr(
        *column_stats.columns[:3],
        "all_files - file_cnt AS absent_file_cnt",
        *column_stats.columns[3:]
    )


def delivery_column_profile(
    spark: SparkSession, data_dir: str | Inputs, delivery_root: str | None = None
) -> DataFrame:
    """Profile the header columns of a delivery, or of the files under ``delivery_root`` if set."""
    if delivery_root:
        return profile_delivery(NamedBookingFiles(spark, delivery_root))
    return profile_delivery(NamedBookingFiles.of(open_delivery(spark, data_dir)))
