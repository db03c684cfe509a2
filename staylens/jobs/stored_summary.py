"""Incremental summary, stored as counts so new bookings can be merged without a full recompute."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from staylens.functions.rules import DEFAULT_RULES, CountingRules
from staylens.inputs import DEFAULT_YEAR, Inputs, open_delivery
from staylens.operators.lookup import look_up, prefilter_by_keys
from staylens.operators.months import prune_weather_partitions
from staylens.plans.counting import (
    HOTEL_DAY_KEY,
    sum_all_columns,
    aggregate_daily_counts,
    count_warm_bookings,
    sum_warm_day_counts,
    with_hotel_names,
    with_most_popular,
)
from staylens.records.bookings import validate_bookings
from staylens.records.weather import READING_KEY
from staylens.schemas import BOOKING_FIELDS, POSITION_COLUMNS
from staylens.session import run_concurrently
from staylens.storage.filesystem import SharedPath
from staylens.storage.quarantine import REJECTED_BOOKINGS
from staylens.storage.table_store import Changes, Increments, Table, TableStore
from staylens.storage.workspace import cached, materialize, new_scratch_path

COUNTS = Table("counts", lambda counts: sum_all_columns(counts, ["hotel_id"]))
BOOKING_REJECTS = Table(REJECTED_BOOKINGS)
MERGED_FILES = Table("merged_files")


def initialise_summary(
    store: TableStore, summary: DataFrame, rules: CountingRules = DEFAULT_RULES
) -> None:
    """Seed the store with a summary's counts and rules; if already seeded, check the rules."""
    if store.has(COUNTS):
        rules.require_same(read_counting_rules(store), store.root)
    else:
        baseline = summary.selectExpr(
            "hotel_id", *rules.scheme.count_columns, "0L AS added_cnt"
        )
        store.commit(Changes({COUNTS: baseline}, bookmarks={"rules": rules.to_json()}))


def read_counting_rules(store: TableStore) -> CountingRules:
    """Return the store's counting rules, or the defaults if none are saved."""
    return CountingRules.from_json(store.bookmark("rules", DEFAULT_RULES.to_json()))


@contextmanager
def booking_increments(
    raw_bookings: DataFrame, weather: DataFrame, rules: CountingRules
) -> Iterator[Increments]:
    """Yield the summary increments for new bookings: their counts and rejected rows.

    For a small delivery, only the weather partitions for its months are read, and only the readings
    for its days are shuffled.
    """
    validated = validate_bookings(raw_bookings)
    with cached(
        aggregate_daily_counts(validated.accepted, scheme=rules.scheme)
    ) as daily_counts:
        readings = prefilter_by_keys(
            prune_weather_partitions(daily_counts, weather),
            READING_KEY,
            daily_counts.select(*HOTEL_DAY_KEY),
        )
        counts = sum_warm_day_counts(
            daily_counts, readings, (), rules.scheme, rules.warm_above
        )
        yield {
            COUNTS: counts.withColumn("added_cnt", col("all_cnt")),
            BOOKING_REJECTS: validated.rejected,
        }


def stored_counts(store: TableStore) -> DataFrame:
    """Return the current summary; ``added_cnt`` counts the bookings added since initialisation."""
    return with_most_popular(store.read(COUNTS), read_counting_rules(store).scheme)


def read_current_summary(store: TableStore, hotels: DataFrame) -> DataFrame:
    """Return :func:`stored_counts` joined with the current hotel names."""
    return with_hotel_names(stored_counts(store), hotels)


def merge_delivery(
    store: TableStore, delivery_name: str, raw_bookings: DataFrame, weather: DataFrame
) -> None:
    """Merge a delivery's bookings, as read by :class:`BookingFiles`, into the summary.

    Files are tracked by delivery name, path and checksum in the same commit as their counts, so a
    rerun merges only new files. A previously merged file whose checksum has changed cannot safely
    be skipped or merged again, so it raises ``ValueError``.
    """
    fields = (coalesce(name, lit("")) for name in BOOKING_FIELDS)
    checksum = F.sum(xxhash64(*fields).cast("decimal(28)")).alias("checksum")
    files = raw_bookings.groupBy(lit(delivery_name).alias("delivery"), "file_path").agg(
        checksum
    )
    if store.has(MERGED_FILES):
        manifest = store.read(MERGED_FILES).withColumnRenamed("checksum", "recorded")
        checksums = materialize(
            files.join(manifest, ["delivery", "file_path"], "left"), "files"
        )
        if mismatch := checksums.filter("checksum != recorded").first():
            raise ValueError(
                f"{mismatch.file_path} of the delivery {delivery_name} was merged with other "
                "content; give a new delivery a name of its own"
            )
        files = checksums.filter("recorded IS NULL").drop("recorded")
        raw_bookings = look_up(raw_bookings, files, ["file_path"], "left_semi")
    with booking_increments(
        raw_bookings, weather, read_counting_rules(store)
    ) as increments:
        store.commit(Changes({**increments, MERGED_FILES: files}))


def summary_merge_delivery(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    store_dir: str | None = None,
    delivery_name: str | None = None,
) -> DataFrame:
    """Store a year's summary, then merge in that year's files from the archived delivery.

    ``delivery_name`` defaults to the fully qualified path of ``data_dir``.
    """
    if isinstance(data_dir, Inputs):
        raise ValueError(
            "this report needs a data folder; merge files with merge-delivery"
        )
    store = TableStore(spark, store_dir or new_scratch_path(spark, "summary"))
    inputs = Inputs.from_tables(spark, data_dir, year)
    weather, delivery = run_concurrently(
        spark,
        partial(materialize, inputs.weather.drop(*POSITION_COLUMNS), "weather"),
        partial(open_delivery, spark, data_dir, year),
    )
    initialise_summary(store, count_warm_bookings(inputs.bookings, weather))
    name = delivery_name or SharedPath(spark, data_dir).qualified()
    merge_delivery(store, name, delivery.read(year), weather)
    return read_current_summary(store, inputs.hotels)
