"""End-to-end yearly summaries for exports of any layout, resolving columns by header name."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.rules import DEFAULT_RULES, CountingRules
from staylens.inputs import Inputs, open_delivery
from staylens.jobs.backfill import backfill
from staylens.sources.named_files import NamedBookingFiles
from staylens.sources.topics import Topic
from staylens.storage.filesystem import SharedPath
from staylens.storage.quarantine import REJECTED_FILES
from staylens.storage.workspace import new_scratch_path, write_table


def summarise_export(
    spark: SparkSession,
    bookings_root: str,
    hotel_topic: Topic,
    weather_topic: Topic,
    output_dir: str,
    rules: CountingRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish ``output_dir/year=YYYY`` for every year of an export and return all rows.

    ``output_dir`` must not exist. The rejected-files report and any invalid lines and messages are
    written to its ``_quarantine`` subdirectory.
    """
    inputs = Inputs(NamedBookingFiles(spark, bookings_root), hotel_topic, weather_topic)
    return _publish(inputs, output_dir, rules)


def _publish(inputs: Inputs, output_dir: str, rules: CountingRules) -> DataFrame:
    SharedPath(inputs.spark, output_dir).require_absent()
    quarantine_root = f"{output_dir}/_quarantine"
    write_table(inputs.booking_source.refused(), f"{quarantine_root}/{REJECTED_FILES}")
    return backfill(inputs, output_dir, quarantine_root=quarantine_root, rules=rules)


def summary_by_header_names(
    spark: SparkSession, data_dir: str | Inputs, output_dir: str | None = None
) -> DataFrame:
    """Summarise every year of a delivery, resolving each file's columns from its header."""
    files = NamedBookingFiles.of(open_delivery(spark, data_dir))
    inputs = replace(Inputs.from_tables(spark, data_dir), booking_source=files)
    return _publish(
        inputs, output_dir or new_scratch_path(spark, "published"), DEFAULT_RULES
    )
