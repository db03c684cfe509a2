"""Main job: publish a summary from one year of bookings and the hotel and weather topics."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    element_at,
    explode,
    lit,
    sequence,
    transform,
)

from staylens.functions.rules import CountingRules
from staylens.functions.stays import STANDARD_SCHEME, StayScheme
from staylens.functions.temperature import FREEZING_POINT
from staylens.inputs import DEFAULT_YEAR, Inputs, open_delivery
from staylens.plans.summary.hotel_summary import with_run_timestamp, summarise
from staylens.session import run_concurrently
from staylens.sources.booking_files import BookingFiles
from staylens.sources.named_files import NamedBookingFiles
from staylens.sources.topics import Topic
from staylens.storage.filesystem import SharedPath, generate_unique_name
from staylens.storage.publishing import publish_summary
from staylens.storage.quarantine import (
    REJECTED_FILES,
    REJECTED_BOOKINGS,
    REJECTED_HOTELS,
    REJECTED_WEATHER,
    Quarantine,
)
from staylens.storage.summary_csv import read_summary_csv
from staylens.storage.workspace import materialize, new_scratch_path, write_table

UNMATCHED_HOTELS = "hotels_without_record"


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a summary run.

    A ``strict`` run publishes only if all input is valid. Rejected records are written to
    ``quarantine_dir``, which defaults to a new directory under ``_quarantine`` next to the output.
    ``run_time`` defaults to the current time.
    An empty summary is published only with ``allow_empty``: it usually means the year was mistyped
    or its data has not arrived, and publishing it would block the real summary.
    """

    scheme: StayScheme = STANDARD_SCHEME
    warm_above: float = FREEZING_POINT
    strict: bool = False
    allow_empty: bool = False
    quarantine_dir: str | None = None
    run_time: datetime | None = None


@dataclass(frozen=True)
class SummaryRun:
    """The result of a run: the summary and the persisted data quality violations by cause."""

    summary: DataFrame
    offenders: Mapping[str, DataFrame]
    quarantine_dir: str

    def offence_report(self) -> DataFrame:
        """Count violations per cause in stage order; ``ends_run`` flags the first failing stage."""
        causes = list(self.offenders)
        tagged = (df.select(lit(c).alias("cause")) for c, df in self.offenders.items())
        counts = array(*(count_if(col("cause") == cause) for cause in causes))
        first_failure = array_position(
            transform("counts", lambda count: count > 0), True
        )
        stage = col("stage")
        return (
            reduce(DataFrame.union, tagged)
            .agg(counts.alias("counts"))
            .withColumn("stage", explode(sequence(lit(1), lit(len(causes)))))
            .select(
                stage,
                element_at(lit(causes), stage).alias("cause"),
                element_at("counts", stage).alias("offenders"),
                (stage == first_failure).alias("ends_run"),
            )
        )


class StrictRunError(RuntimeError):
    """Raised when a strict run finds invalid input and does not publish; see ``run`` for details."""

    def __init__(self, cause: str, violation_count: int, run: SummaryRun):
        super().__init__(
            f"{cause}: {violation_count} offenders, kept in {run.quarantine_dir}"
        )
        self.cause = cause
        self.run = run


def summarise_year(
    spark: SparkSession,
    year: int,
    bookings_root: str,
    hotel_topic: Topic,
    weather_topic: Topic,
    output_dir: str,
    options: RunOptions = RunOptions(),
) -> SummaryRun:
    """Summarise the CSV files in ``bookings_root/year=YYYY`` into a new CSV directory."""
    inputs = Inputs(
        BookingFiles(spark, bookings_root), hotel_topic, weather_topic, (year,)
    )
    return run_summary(inputs, output_dir, options)


def run_summary(
    inputs: Inputs, output_dir: str, options: RunOptions = RunOptions()
) -> SummaryRun:
    """Summarise the inputs, quarantine rejected records, report unmatched hotels and publish.

    ``output_dir`` is published atomically. If it already exists, ``FileExistsError`` is raised
    before any input is read.
    """
    spark = inputs.spark
    output_path = SharedPath(spark, output_dir)
    output_path.require_absent()
    if not options.allow_empty and inputs.raw_bookings.isEmpty():
        raise FileNotFoundError(f"there are no bookings to publish in {output_dir}")
    quarantine = Quarantine(
        spark,
        options.quarantine_dir
        or f"{output_path.sibling('_quarantine')}/{generate_unique_name('run')}",
    )
    bookings = inputs.screened_bookings
    if isinstance(inputs.booking_source, BookingFiles):
        # Counts and rejects each scan the input. That is cheap for Parquet, but parse CSV only once.
        bookings = bookings.parsed_once()
    summary = summarise(
        bookings.accepted,
        inputs.weather,
        inputs.hotels,
        (),
        options.scheme,
        options.warm_above,
    )
    summary, rejected_hotels, rejected_weather, rejected_bookings = run_concurrently(
        spark,
        partial(materialize, summary, "summary"),
        quarantine.keeping(REJECTED_HOTELS, inputs.screened_hotels),
        quarantine.keeping(REJECTED_WEATHER, inputs.screened_weather),
        quarantine.keeping(REJECTED_BOOKINGS, bookings),
    )
    unmatched = summary.filter("hotel_name IS NULL").selectExpr(
        "hotel_id", "all_cnt AS kept_cnt"
    )
    violations = {
        "bad_hotel_message": rejected_hotels,
        "bad_weather_message": rejected_weather,
        "bad_booking": rejected_bookings,
        "hotel_without_record": write_table(
            unmatched, f"{quarantine.folder}/{UNMATCHED_HOTELS}"
        ),
    }
    if isinstance(inputs.booking_source, NamedBookingFiles):
        rejected_files = inputs.booking_source.refused(*inputs.years)
        violations["refused_file"] = write_table(
            rejected_files, f"{quarantine.folder}/{REJECTED_FILES}"
        )
    run = SummaryRun(
        with_run_timestamp(summary, options.run_time), violations, quarantine.folder
    )
    if options.strict and (
        first_failure := run.offence_report().filter("ends_run").first()
    ):
        raise StrictRunError(first_failure.cause, first_failure.offenders, run)
    publish_summary(
        run.summary, output_path, CountingRules(options.scheme, options.warm_above)
    )
    return run


def hotel_stay_summary(
    spark: SparkSession,
    data_dir: str | Inputs,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the job on stored tables, counting a year's warm-day check-ins by hotel and stay class."""
    inputs = Inputs.from_tables(spark, data_dir, year)
    output_dir = output_dir or new_scratch_path(spark, "published")
    return run_summary(inputs, output_dir, RunOptions(allow_empty=True)).summary


def hotel_stay_summary_files(
    spark: SparkSession,
    data_dir: str | Inputs,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the job end to end on CSV files and read back the published summary."""
    delivery = open_delivery(spark, data_dir, year)
    inputs = replace(Inputs.from_tables(spark, data_dir, year), booking_source=delivery)
    output_dir = output_dir or new_scratch_path(spark, "published")
    run_summary(inputs, output_dir, RunOptions(allow_empty=True))
    return read_summary_csv(spark, output_dir)


def strict_run_check(
    spark: SparkSession,
    data_dir: str | Inputs,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the job in strict mode and report violations per stage, whether or not it published."""
    inputs = Inputs.from_tables(spark, data_dir, year)
    output_dir = output_dir or new_scratch_path(spark, "published")
    try:
        run = run_summary(inputs, output_dir, RunOptions(strict=True, allow_empty=True))
    except StrictRunError as error:
        run = error.run
    return run.offence_report()
