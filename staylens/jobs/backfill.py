"""Resumable backfill of yearly summaries that skips years already published."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staylens.functions.rules import DEFAULT_RULES, CountingRules
from staylens.inputs import Inputs
from staylens.plans.summary.hotel_summary import with_run_timestamp, summarise
from staylens.records.bookings import validate_bookings
from staylens.session import run_concurrently
from staylens.sources.booking_files import BookingFiles
from staylens.storage.filesystem import SharedPath, generate_unique_name
from staylens.storage.publishing import (
    is_published,
    prepare_publish_target,
    publish_summary,
    read_published_summary,
    read_published_rules,
)
from staylens.storage.quarantine import (
    REJECTED_BOOKINGS,
    REJECTED_HOTELS,
    REJECTED_WEATHER,
    Quarantine,
)
from staylens.storage.workspace import materialize, new_scratch_path

YEARS_PER_PASS = 4


def backfill(
    inputs: Inputs,
    output_root: str,
    years_per_pass: int = YEARS_PER_PASS,
    quarantine_root: str | None = None,
    rules: CountingRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish ``output_root/year=YYYY`` for each input year and return the union of all years.

    A year is complete once its marker file is written, so a restart processes only the remaining
    years. Completed years, including those published by the main job, are not recomputed and must
    have used the same ``rules``. Each batch of ``years_per_pass`` years shares one weather join;
    smaller batches lose less work on failure. If ``quarantine_root`` is set, each batch writes its
    rejected records there.
    """
    spark, run_time = inputs.spark, datetime.now()
    years = inputs.years or inputs.booking_source.years()
    if not years:
        return _summarise_years(inputs, years, quarantine_root, rules)
    year_paths = {
        year: SharedPath(spark, f"{output_root}/year={year}") for year in years
    }
    pending_years = [
        year for year, path in year_paths.items() if not is_published(path)
    ]
    for year, path in year_paths.items():
        if year in pending_years:
            prepare_publish_target(path)
        else:
            rules.require_same(read_published_rules(path), path)

    def publish_year(df: DataFrame, year: int) -> None:
        summary = with_run_timestamp(
            df.filter(col("folder_year") == year).drop("folder_year"), run_time
        )
        publish_summary(summary, year_paths[year], rules)

    for start in range(0, len(pending_years), years_per_pass):
        batch_years = pending_years[start : start + years_per_pass]
        summaries = _summarise_years(inputs, batch_years, quarantine_root, rules)
        run_concurrently(
            spark, *(partial(publish_year, summaries, year) for year in batch_years)
        )
    published = (_read_year(spark, year, path) for year, path in year_paths.items())
    return reduce(DataFrame.unionByName, published)


def _summarise_years(
    inputs: Inputs,
    years: Sequence[int],
    quarantine_root: str | None,
    rules: CountingRules,
) -> DataFrame:
    bookings = validate_bookings(inputs.booking_source.read(*years))
    if quarantine_root and isinstance(inputs.booking_source, BookingFiles):
        bookings = bookings.parsed_once()
    join_inputs = bookings.accepted, inputs.weather, inputs.hotels
    summaries = summarise(*join_inputs, ["folder_year"], rules.scheme, rules.warm_above)
    actions = [partial(materialize, summaries, "summary")]
    if quarantine_root:
        quarantine = Quarantine(
            inputs.spark, f"{quarantine_root}/{generate_unique_name('run')}"
        )
        actions += [
            quarantine.keeping(REJECTED_BOOKINGS, bookings),
            quarantine.keeping(REJECTED_HOTELS, inputs.screened_hotels),
            quarantine.keeping(REJECTED_WEATHER, inputs.screened_weather),
        ]
    return run_concurrently(inputs.spark, *actions)[0]


def _read_year(spark: SparkSession, year: int, folder: SharedPath) -> DataFrame:
    summary = read_published_summary(spark, folder)
    return summary.drop("timestamp").select(lit(year).alias("folder_year"), "*")


def summary_backfill_years(
    spark: SparkSession, data_dir: str | Inputs, output_root: str | None = None
) -> DataFrame:
    """Backfill the summary for every year partition. Reuse ``output_root`` to resume a run."""
    inputs = Inputs.from_tables(spark, data_dir)
    return backfill(inputs, output_root or new_scratch_path(spark, "published"))
