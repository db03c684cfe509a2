"""Column-level profiling of the input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import BinaryType, StringType, StructField

from staylens.inputs import Inputs
from staylens.sources.tables import table_path


def profile_columns(table: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its type, null count and maximum length, in a single scan."""
    profiles = [
        _profile_column(field, ordinal)
        for ordinal, field in enumerate(table.schema, start=1)
    ]
    return table.agg(array(*profiles).alias("profiles")).select(
        lit(table_name).alias("table_name"), inline("profiles")
    )


def _profile_column(field: StructField, ordinal: int) -> Column:
    column = col(f"`{field.name}`")
    has_length = isinstance(field.dataType, StringType | BinaryType)
    max_bytes = F.max(octet_length(column)) if has_length else lit(None).cast("int")
    return struct(
        lit(field.name).alias("column_name"),
        lit(ordinal).alias("ordinal"),
        lit(field.dataType.simpleString()).alias("data_type"),
        count("*").alias("row_cnt"),
        count_if(column.isNull()).alias("null_cnt"),
        max_bytes.alias("max_bytes"),
    )


def input_column_profile(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Profile the three input tables as stored to detect schema drift."""
    table_names = ("bookings", "hotel_messages", "weather_messages")
    if isinstance(data_dir, Inputs):
        tables = [
            data_dir.raw_bookings,
            data_dir.hotel_messages,
            data_dir.weather_messages,
        ]
    else:
        tables = [
            spark.read.parquet(table_path(data_dir, name)) for name in table_names
        ]
    bookings, hotels, weather = map(profile_columns, tables, table_names)
    return bookings.unionByName(hotels).unionByName(weather)
