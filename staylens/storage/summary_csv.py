"""Read and write published summaries as folders of semicolon-delimited CSV files with headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staylens.functions.stays import STANDARD_SCHEME, StayScheme
from staylens.storage.filesystem import escape_glob

CSV_OPTIONS = {"sep": ";", "header": "true", "lineSep": "\n"}


def summary_schema(scheme: StayScheme = STANDARD_SCHEME) -> StructType:
    """Return the schema of a published summary, with columns in file order."""
    return StructType(
        [
            StructField("timestamp", StringType()),
            StructField("hotel_id", LongType()),
            StructField("hotel_name", StringType()),
            *(StructField(name, LongType()) for name in scheme.count_columns),
            StructField("most_popular", StringType()),
        ]
    )


def write_summary_csv(summary: DataFrame, path: str) -> None:
    """Write a summary to a folder that must not exist. Whitespace around names is trimmed."""
    summary.write.options(**CSV_OPTIONS).csv(path, mode="errorifexists")


def read_summary_csv(
    spark: SparkSession, path: str, scheme: StayScheme = STANDARD_SCHEME
) -> DataFrame:
    """Read a published summary with an explicit schema. Empty names are read as null."""
    return (
        spark.read.schema(summary_schema(scheme))
        .options(**CSV_OPTIONS)
        .csv(escape_glob(path))
    )
