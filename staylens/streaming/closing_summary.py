"""The live summary with bounded state: each check-in day closes after the allowed lateness.

A closed day's contribution to the summary is final, and fully closed months are evicted from the
ledger. Later events for a closed day are stored in ``EXCLUDED_EVENTS`` with a reason. Spark's
built-in watermark is unsuitable here: it silently drops late rows, and bookings made a year ahead
would push a watermark on the check-in day past every open day.

Each *run* of the job processes all available data. A custom *watermark* (the ``clock`` bookmark)
advances only between runs, so results do not depend on how a backlog is split into micro-batches.
It tracks the slower stream and never decreases. A stream's progress is the ``WATERMARK_QUANTILE``
of the send dates in its latest run, so a stream that runs ahead closes no days and a few outlier
dates have no effect.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    percentile,
    unix_date,
    when,
)

from staylens.functions.dates import intended_date
from staylens.functions.rules import DEFAULT_RULES, CountingRules
from staylens.inputs import Inputs
from staylens.jobs.stored_summary import read_counting_rules
from staylens.operators.fence import fence
from staylens.plans.counting import sum_all_columns, with_most_popular
from staylens.storage.table_store import Changes, Table, TableStore
from staylens.storage.workspace import cached, new_scratch_path
from staylens.streaming.live_summary import (
    LEDGER,
    SUMMARY,
    SUMMARY_KEY,
    build_ledger_entries,
    build_stay_events,
    compute_summary_delta,
)
from staylens.streaming.micro_batches import CommitFn, start_micro_batch_query

EXCLUDED_EVENTS = Table("set_aside")
# Event counts for the current run, by source stream and send date.
SENT_DAY_COUNTS = Table(
    "sending_days", lambda counts: sum_all_columns(counts, ["source", "sent_day"])
)
SOURCES = BOOKING, READING = "booking", "reading"
WATERMARK_QUANTILE = 0.99
EPOCH_DATE = date(1970, 1, 1)


@dataclass(frozen=True)
class Lateness:
    """Allowed lateness: a check-in day accepts events until ``delay_days`` after it.

    An idle stream holds the watermark at most ``idle_days`` behind the other stream.
    """

    delay_days: int = 14
    idle_days: int = 30


def run_closing_summary(
    raw_bookings: DataFrame,
    weather_messages: DataFrame,
    store: TableStore,
    lateness: Lateness = Lateness(),
    rules: CountingRules = DEFAULT_RULES,
) -> None:
    """Process all available data in both streams, then close days past the allowed lateness.

    ``SUMMARY`` counts on-time events, however early, and ``EXCLUDED_EVENTS`` stores the rest. Their
    ``reason`` is ``late`` if they were sent, or arrived, after their day had closed, and
    ``undated`` if their day cannot be parsed and so would never close.
    """

    def process_batch(events: DataFrame, commit: CommitFn) -> None:
        tagged = _with_epoch_day(events).withColumn(
            "reason", _exclusion_reason(store.bookmark("clock"), lateness)
        )
        on_time = tagged.filter("reason IS NULL")
        with cached(tagged), cached(build_ledger_entries(on_time, rules)) as entries:
            increments = {
                SUMMARY: compute_summary_delta(store, entries, rules),
                LEDGER: entries,
                EXCLUDED_EVENTS: tagged.filter("reason IS NOT NULL")
                .drop("day")
                .hint("rebalance"),
                SENT_DAY_COUNTS: tagged.groupBy("source", "sent_day").count(),
            }
            commit(Changes(increments))

    source = when(isnull("avg_tmp"), BOOKING).otherwise(READING)
    events = build_stay_events(raw_bookings, weather_messages, rules).withColumn(
        "source", source
    )
    start_micro_batch_query(
        events, store, process_batch, rules=rules
    ).awaitTermination()
    if store.has(SENT_DAY_COUNTS):
        _close_days(store, lateness)


def _with_epoch_day(df: DataFrame) -> DataFrame:
    """Add a ``day`` column holding the check-in date as days since the Unix epoch."""
    return fence(df.withColumn("day", unix_date(intended_date("checkin"))), "day")


def _exclusion_reason(watermark: int | None, lateness: Lateness) -> Column:
    days_since_checkin = greatest(unix_date("sent_day"), lit(watermark)) - col("day")
    return when(isnull("day"), "undated").when(
        days_since_checkin > lateness.delay_days, "late"
    )


def _close_days(store: TableStore, lateness: Lateness) -> None:
    """Finish a run by advancing the watermark and dropping closed months from the ledger."""
    sent_counts = store.read(SENT_DAY_COUNTS)
    quantile_day = percentile(
        unix_date("sent_day"), WATERMARK_QUANTILE, col("count")
    ).cast("int")
    run_progress = dict(
        sent_counts.filter("sent_day <= current_date()")
        .groupBy("source")
        .agg(quantile_day)
        .collect()
    )
    if not run_progress:
        return
    progress = store.bookmark("days_reached", {}) | run_progress
    watermark = _advance_watermark(
        store.bookmark("clock"), progress, run_progress, lateness
    )
    first_open_day = EPOCH_DATE + timedelta(
        max(watermark - lateness.delay_days, (date.min - EPOCH_DATE).days)
    )
    store.commit(
        Changes(
            {},
            replace={SENT_DAY_COUNTS: sent_counts.limit(0)},
            bookmarks={"clock": watermark, "days_reached": progress},
            drop={LEDGER: range(100 * first_open_day.year + first_open_day.month)},
        )
    )


def _advance_watermark(
    watermark: int | None,
    progress: Mapping[str, int],
    run_progress: Mapping[str, int],
    lateness: Lateness,
) -> int:
    """Return the watermark after a run in which the streams in ``run_progress`` sent events."""
    candidates = [] if watermark is None else [watermark]
    if len(progress) == len(SOURCES):
        candidates.append(min(progress.values()))
    if len(run_progress) < len(SOURCES):
        candidates.append(min(run_progress.values()) - lateness.idle_days)
    return max(candidates)


def read_open_days(store: TableStore, lateness: Lateness = Lateness()) -> DataFrame:
    """Read the ledger entries for check-in days that are still open."""
    is_closed = (
        col("day") < lit(store.bookmark("clock")).cast("int") - lateness.delay_days
    )
    return (
        _with_epoch_day(store.read(LEDGER))
        .filter(~is_closed.eqNullSafe(True))
        .drop("day")
    )


def read_closing_summary(store: TableStore) -> DataFrame:
    """Read the summary per year and hotel, with counts of excluded bookings and readings.

    Each excluded event is counted in one row, even if that row has no counted bookings. A reading
    is assigned to the year of its date or, if that cannot be parsed, the year it was sent.
    """
    year = coalesce("folder_year", F.year(intended_date("checkin")), F.year("sent_day"))
    excluded_counts = store.read(EXCLUDED_EVENTS).select(
        year.alias("folder_year"),
        "hotel_id",
        *(
            (col("source") == s).cast("long").alias(f"set_aside_{s}_cnt")
            for s in SOURCES
        ),
    )
    summary = store.read(SUMMARY).filter("all_cnt > 0")
    combined = summary.unionByName(excluded_counts, allowMissingColumns=True).fillna(0)
    return with_most_popular(
        sum_all_columns(combined, SUMMARY_KEY), read_counting_rules(store).scheme
    )


def stream_summary_bounded_lateness(
    spark: SparkSession,
    data_dir: str | Inputs,
    lateness: Lateness = Lateness(),
    store_dir: str | None = None,
) -> DataFrame:
    """Stream bookings and weather with bounded state and return the summary for every year."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "closing-summary"))
    inputs = Inputs.from_tables(spark, data_dir)
    streams = inputs.booking_source.stream(), inputs.weather_topic.stream()
    run_closing_summary(*streams, store, lateness)
    return read_closing_summary(store)
