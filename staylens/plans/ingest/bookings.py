"""Parse, classify and clean raw bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, isnull, when

from staylens.functions.dates import lenient_date
from staylens.functions.stays import STANDARD_SCHEME
from staylens.inputs import DEFAULT_YEAR, Inputs
from staylens.plans.counting import CLEANED_COLUMNS, kept_bookings
from staylens.records.bookings import classify_stays
from staylens.session import run_concurrently
from staylens.storage.quarantine import REJECTED_BOOKINGS, REJECTED_WEATHER, Quarantine


def bookings_typed(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Return valid bookings for all years, with the summary's five input fields as typed columns."""
    return Inputs.from_tables(spark, data_dir).bookings


def bookings_quarantine(
    spark: SparkSession, data_dir: str | Inputs, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine and return bookings with an unparseable hotel id, booking id or child count."""
    validated = Inputs.from_tables(spark, data_dir).screened_bookings
    rejected = Quarantine(spark, quarantine_dir).keep(REJECTED_BOOKINGS, validated)
    return rejected.select(
        "folder_year",
        "id",
        "hotel_id",
        "srch_ci",
        "srch_co",
        "srch_children_cnt",
        "reason",
    )


def stay_classes(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Return every valid booking with its stay length and class, regardless of weather."""
    classified = classify_stays(
        Inputs.from_tables(spark, data_dir).bookings.drop("cnt_child")
    )
    return classified.withColumn("stay_label", STANDARD_SCHEME.label())


def bookings_cleaned(
    spark: SparkSession,
    data_dir: str | Inputs,
    year: int = DEFAULT_YEAR,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Return a year's bookings with an above-freezing check-in, adding temperature and stay class."""
    inputs = Inputs.from_tables(spark, data_dir, year)
    quarantine = Quarantine(spark, quarantine_dir)
    run_concurrently(
        spark,
        quarantine.keeping(REJECTED_BOOKINGS, inputs.screened_bookings),
        quarantine.keeping(REJECTED_WEATHER, inputs.screened_weather),
    )
    return kept_bookings(inputs.bookings, inputs.weather).select(*CLEANED_COLUMNS)


def profile_date_strings(raw_bookings: DataFrame) -> DataFrame:
    """Return each distinct check-in or check-out string with its frequency and parse result."""
    parse_status = (
        when(isnull("parsed_date"), "unparseable")
        .when(col("parsed_date") == col("date_text"), "plain")
        .otherwise("lenient")
    )
    return (
        raw_bookings.select(explode(array("srch_ci", "srch_co")).alias("date_text"))
        .filter("date_text != ''")
        .groupBy("date_text")
        .agg(count("*").alias("use_cnt"))
        .withColumn("parsed_date", lenient_date("date_text").cast("string"))
        .withColumn("form", parse_status)
    )


def lenient_dates(spark: SparkSession, data_dir: str | Inputs) -> DataFrame:
    """Report how the lenient date parser interprets each date string in the bookings."""
    return profile_date_strings(Inputs.from_tables(spark, data_dir).raw_bookings)
