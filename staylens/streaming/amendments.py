"""Yearly summaries that count each amended booking once, using its latest version.

A table holds each booking's current version. For the ids in a micro-batch, the summary is updated
with the delta between their new and previous contributions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.rules import DEFAULT_RULES, CountingRules
from staylens.functions.stays import StayScheme
from staylens.inputs import Inputs, standing_weather
from staylens.jobs.stored_summary import BOOKING_REJECTS, read_counting_rules
from staylens.operators.lookup import look_up, prefilter_by_keys
from staylens.operators.months import prune_weather_partitions
from staylens.plans.counting import (
    HOTEL_DAY_KEY,
    sum_all_columns,
    filter_warm_days,
    with_most_popular,
)
from staylens.records.bookings import classify_stays, validate_bookings
from staylens.records.screening import Screened
from staylens.schemas import BOOKING_FEED_SCHEMA
from staylens.sources.tables import stream_table, table_path
from staylens.storage.table_store import Changes, Table, TableStore
from staylens.storage.workspace import cached, new_scratch_path
from staylens.streaming.micro_batches import CommitFn, start_micro_batch_query

# Booking ids are sequential, so a batch's ids fall into only a few ranges. Ranges are assigned to
# partitions round-robin, and a batch reads only the partitions that contain its ids.
IDS_PER_RANGE = 2**24
NUM_ID_PARTITIONS = 256


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the last received version per id, with ``version_cnt`` summed over all versions."""
    ordering = struct("received_at", "arrival_no")
    value_cols = [
        name for name in versions.columns if name not in ("id", "version_cnt")
    ]
    return (
        versions.groupBy("id")
        .agg(
            max_by(struct(*value_cols), ordering).alias("latest"),
            F.sum("version_cnt").alias("version_cnt"),
        )
        .select("id", "latest.*", "version_cnt")
    )


CURRENT_BOOKINGS = Table(
    "current_bookings", _get_latest_versions, divided_by="id_folder"
)
AMENDED_SUMMARY = Table(
    "amended_summary", lambda df: sum_all_columns(df, ["folder_year", "hotel_id"])
)


def start_amendments_stream(
    feed: DataFrame,
    weather: DataFrame,
    store: TableStore,
    interval: str | None = None,
    rules: CountingRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain ``CURRENT_BOOKINGS`` and ``AMENDED_SUMMARY`` from a feed of full booking versions.

    The current version has the highest ``received_at``, with ties broken by ``arrival_no``, however
    late it arrives. Invalid rows never replace a version and are written to ``BOOKING_REJECTS``.
    ``weather`` is static.
    """

    def process_batch(batch_df: DataFrame, commit: CommitFn) -> None:
        validated = validate_bookings(batch_df)
        with cached(_get_incoming_versions(validated)) as incoming:
            warm_days = filter_warm_days(
                prune_weather_partitions(incoming, weather), rules.warm_above
            )
            classified = classify_stays(
                look_up(incoming, warm_days, HOTEL_DAY_KEY, "left"), rules.scheme
            )
            with cached(classified.drop("stay_days")) as versions:
                increments = {
                    CURRENT_BOOKINGS: versions,
                    AMENDED_SUMMARY: _compute_summary_delta(
                        store, versions, rules.scheme
                    ),
                    BOOKING_REJECTS: validated.rejected,
                }
                commit(Changes(increments))

    return start_micro_batch_query(feed, store, process_batch, interval, rules)


def _get_incoming_versions(validated: Screened) -> DataFrame:
    id_partition = expr(f"int(pmod(id div {IDS_PER_RANGE}, {NUM_ID_PARTITIONS}))")
    versions = validated.accepted_with("received_at", "arrival_no")
    return _get_latest_versions(
        versions.withColumns({"id_folder": id_partition, "version_cnt": lit(1)})
    )


def _compute_summary_delta(
    store: TableStore, versions: DataFrame, scheme: StayScheme
) -> DataFrame:
    """Return the counts of the new, cached ``versions`` minus those of the ones they replace."""
    if not store.has(CURRENT_BOOKINGS):
        return _count_warm_versions(versions, scheme)
    partitions = [
        value for (value,) in versions.select("id_folder").distinct().collect()
    ]
    previous = store.read(
        CURRENT_BOOKINGS,
        lambda df: prefilter_by_keys(df, ["id"], versions.select("id")),
        partitions,
    )
    new_counts = _count_warm_versions(
        _get_latest_versions(previous.unionByName(versions)), scheme
    )
    negated_cols = {
        name: -col(name) for name in (*scheme.count_columns, "superseded_cnt")
    }
    return AMENDED_SUMMARY.fold(
        new_counts.union(
            _count_warm_versions(previous, scheme).withColumns(negated_cols)
        )
    )


def _count_warm_versions(versions: DataFrame, scheme: StayScheme) -> DataFrame:
    """Count versions with a warm check-in day (non-null ``avg_tmp``) per year and hotel."""
    superseded_count = F.sum(col("version_cnt") - 1).alias("superseded_cnt")
    warm_versions = versions.filter("avg_tmp IS NOT NULL")
    return warm_versions.groupBy("folder_year", "hotel_id").agg(
        *scheme.counts(), superseded_count
    )


def amended_summary(store: TableStore) -> DataFrame:
    """Return the current summary, excluding hotels with no bookings left after amendments."""
    counts = store.read(AMENDED_SUMMARY).filter("all_cnt > 0")
    return with_most_popular(counts, read_counting_rules(store).scheme)


def stream_booking_amendments(
    spark: SparkSession,
    data_dir: str | Inputs,
    store_dir: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Process all available booking versions in the feed and return the summary for every year."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "amended-summary"))
    weather = standing_weather(Inputs.from_tables(spark, data_dir).weather_topic)
    versions = stream_table(
        spark, feed or table_path(data_dir, "booking_feed"), BOOKING_FEED_SCHEMA
    )
    start_amendments_stream(versions, weather, store).awaitTermination()
    return amended_summary(store)
