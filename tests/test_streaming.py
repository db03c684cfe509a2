"""Test that streaming results match batch results across arrival orders, batch boundaries and restarts."""

import random
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from staylens import Inputs
from staylens.inputs import standing_weather
from staylens.jobs.stored_summary import (
    BOOKING_REJECTS,
    read_current_summary,
    initialise_summary,
    stored_counts,
)
from staylens.plans.counting import count_warm_bookings
from staylens.sources.booking_files import HEADER, BookingFiles
from staylens.storage.filesystem import SharedPath
from staylens.storage.table_store import TableStore
from staylens.streaming import (
    amendments,
    arriving_bookings,
    closing_summary,
    latest_tables,
    live_summary,
)
from staylens.streaming.micro_batches import await_queries
from staylens.streaming.topic_health import stream_topic_health
from tests.awkward import generate_edge_case_tables
from tests.support import (
    append_table_files,
    assert_same_rows,
    make_booking,
    make_booking_line,
    make_message,
    make_messages,
    rows_of,
    version,
    write_files,
)


def make_micro_batches(num_batches: int = 3) -> list[dict[str, list[dict]]]:
    """Shuffle the rows of each edge-case table and split them into micro-batches."""
    rng = random.Random(4)
    shuffled = {
        name: rng.sample(rows, len(rows))
        for name, rows in generate_edge_case_tables().items()
    }
    return [
        {name: rows[i::num_batches] for name, rows in shuffled.items()}
        for i in range(num_batches)
    ]


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing a batch's output."""
    last_batch_id = max(
        int(path.name) for path in checkpoint_dir.glob("commits/[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "rejects"),
    [
        (latest_tables.stream_hotels_latest, "hotel_quarantine"),
        (latest_tables.stream_weather_latest, "weather_quarantine"),
        (live_summary.stream_summary_corrections, None),
        (stream_topic_health, None),
    ],
)
def test_restarts_and_batch_replays_are_idempotent(
    spark, awkward, tmp_path, job, rejects
):
    for batch in make_micro_batches():
        result_df = job(
            spark,
            append_table_files(tmp_path / "in", **batch),
            store_dir=str(tmp_path / "store"),
        )
        remove_last_commit(tmp_path / "store/checkpoint")
    assert_same_rows(result_df, awkward.result(job.__name__))
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.version == 3
    if rejects:
        rejected_df = store.read(latest_tables.REJECTED_MESSAGES)
        assert rejected_df.count() == awkward.result(rejects).num_rows


@pytest.mark.parametrize("batches", [1, 2])
def test_stream_fails_after_checkpoint_loss(spark, tmp_path, batches):
    def run_stream(**new_rows):
        data_dir = append_table_files(tmp_path / "in", **new_rows)
        latest_tables.stream_weather_latest(spark, data_dir, str(tmp_path / "store"))

    for offset in range(batches):
        run_stream(weather_messages=[make_message("1,2016-06-01,20", offset)])
    (tmp_path / "store/checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="behind the stored tables"):
        run_stream()
    assert TableStore(spark, str(tmp_path / "store")).version == batches


def test_stream_with_trigger_interval_keeps_processing_new_data(spark, tmp_path):
    def publish_reading(temperature, offset):
        reading = make_message(f"1,2016-06-01,{temperature}", offset)
        staging_dir = Path(
            append_table_files(
                tmp_path / f"staged-{offset}", weather_messages=[reading]
            )
        )
        (file,) = staging_dir.glob("weather_messages.parquet/*")
        file.rename(tmp_path / f"in/weather_messages.parquet/{offset}.parquet")

    topic = Inputs.from_tables(spark, append_table_files(tmp_path / "in")).weather_topic
    store = TableStore(spark, str(tmp_path / "store"))
    query = latest_tables.start_weather_stream(
        topic.stream(), store, interval="100 milliseconds"
    )
    try:
        for offset, temperature in enumerate([5, -1], start=1):
            publish_reading(temperature, offset)
            # Wait twice: the first call may return after a listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            latest_df = store.read(latest_tables.LIVE_READINGS)
            assert rows_of(latest_df.select("avg_tmp", "accepted_cnt")) == [
                (temperature, offset)
            ]
    finally:
        query.stop()


def test_query_failure_stops_other_queries(spark):
    rate_df = spark.readStream.format("rate").load()
    healthy_query = rate_df.writeStream.start(format="noop")
    failing_query = rate_df.select(raise_error("stop")).writeStream.start(format="noop")
    with pytest.raises(StreamingQueryException):
        await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_running_summary_counts_each_booking_exactly_once(spark, awkward, tmp_path):
    full_inputs = Inputs.from_tables(spark, awkward.data_dir, 2016)
    for batch in make_micro_batches():
        store = TableStore(spark, str(tmp_path / "store"))
        initialise_summary(
            store, count_warm_bookings(full_inputs.bookings, full_inputs.weather)
        )
        stream_inputs = Inputs.from_tables(
            spark, append_table_files(tmp_path / "in", **batch)
        )
        booking_stream = stream_inputs.booking_source.stream().filter(
            "folder_year != 2016"
        )
        await_queries(
            arriving_bookings.start_running_summary_stream(
                booking_stream, full_inputs.weather, store
            )
        )
        remove_last_commit(tmp_path / "store/checkpoint")
    expected = awkward.result("stream_running_summary").drop_columns("opening_cnt")
    assert_same_rows(
        read_current_summary(store, full_inputs.hotels).drop("added_cnt"), expected
    )
    rejects_sql = "FROM bookings_quarantine WHERE folder_year <> 2016"
    expected_rejects = awkward.query(rejects_sql, "bookings_quarantine")
    assert store.read(BOOKING_REJECTS).count() == expected_rejects.num_rows


def test_each_booking_file_is_ingested_exactly_once(spark, tmp_path):
    data_dir = append_table_files(
        tmp_path / "in", weather_messages=make_messages(["1,2016-06-01,20"])
    )
    weather_df = Inputs.from_tables(spark, data_dir).weather
    output_dir = tmp_path / "out"
    lines = [
        HEADER,
        make_booking_line(),
        make_booking_line(),
        make_booking_line("2"),
        make_booking_line("none"),
    ]
    paths = ["year=2016/a.csv", "year=2016/a[1].csv", "year=2017/a.csv"]
    for new_paths in (paths[:2], [paths[2], "year=2017/b.csv.tmp"]):
        source = BookingFiles(
            spark, write_files(tmp_path / "files", dict.fromkeys(new_paths, lines))
        )
        await_queries(
            arriving_bookings.start_booking_files_stream(
                source.stream(), weather_df, str(output_dir)
            )
        )
        remove_last_commit(output_dir / "checkpoint")

    warm_bookings_df = arriving_bookings.read_warm_bookings(spark, str(output_dir))
    assert dict(
        warm_bookings_df.groupBy("file_path").count().collect()
    ) == dict.fromkeys(paths, 2)
    assert list(output_dir.glob("data/kept_bookings-*/folder_year=2017/*.parquet"))
    rejected_df = (
        TableStore(spark, str(output_dir))
        .read(BOOKING_REJECTS)
        .select("file_path", "reason")
    )
    assert rows_of(rejected_df) == [(path, "bad_hotel_id") for path in paths]


def test_archived_delivery_stream_resumes_after_interruption(
    spark, awkward, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    args = spark, awkward.data_dir, str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SharedPath, "create_text", raise_interrupted)
        arriving_bookings.stream_booking_files(*args)
    for _ in range(2):
        warm_bookings_df = arriving_bookings.stream_booking_files(*args)
        assert_same_rows(warm_bookings_df, awkward.result("stream_booking_files"))


def test_out_of_order_amendments_match_batch_result_across_restarts(
    spark, awkward, tmp_path
):
    append_table_files(
        tmp_path / "in",
        weather_messages=generate_edge_case_tables()["weather_messages"],
    )
    for batch in make_micro_batches():
        data_dir = append_table_files(
            tmp_path / "in", booking_feed=batch["booking_feed"]
        )
        result_df = amendments.stream_booking_amendments(
            spark, data_dir, str(tmp_path / "store")
        )
        remove_last_commit(tmp_path / "store/checkpoint")
    assert_same_rows(result_df, awkward.result("stream_booking_amendments"))


def test_amendment_updates_booking_unless_stale_or_invalid(spark, tmp_path):
    append_table_files(
        tmp_path / "in",
        weather_messages=make_messages(["1,2016-06-01,20", "2,2016-06-01,20"]),
    )

    def apply_amendments(*versions):
        data_dir = append_table_files(tmp_path / "in", booking_feed=versions)
        summary_df = amendments.stream_booking_amendments(
            spark, data_dir, str(tmp_path / "store")
        )
        return rows_of(
            summary_df.select("folder_year", "hotel_id", "all_cnt", "superseded_cnt")
        )

    assert apply_amendments(version(make_booking("1"), 1)) == [(2016, 1, 1, 0)]
    updated = version(make_booking("2", year=2017, id="+01"), 2)
    invalid = version(make_booking("none"), 3)
    stale = version(make_booking("1"), 4, received="2016-04-30")
    assert apply_amendments(updated, invalid, stale) == [(2017, 2, 1, 2)]
    assert apply_amendments(version(make_booking("2", checkin=None), 5)) == []
    assert TableStore(spark, str(tmp_path / "store")).read(BOOKING_REJECTS).count() == 1


@pytest.mark.parametrize("job", ["ledger", "running summary", "booking files"])
def test_single_day_batch_prunes_other_month_partitions(spark, tmp_path, job):
    readings = make_messages(
        f"1,{day},20" for day in ("2016-05-31", "2016-06-01", "2016-07-01", "soon")
    )
    inputs = Inputs.from_tables(
        spark, append_table_files(tmp_path / "in", weather_messages=readings)
    )
    store_dir = str(tmp_path / "store")
    if job == "ledger":
        live_summary.stream_summary_corrections(spark, inputs, store_dir)
        partitioned_df = TableStore(spark, store_dir).read(live_summary.LEDGER)
    else:
        partitioned_df = standing_weather(inputs.weather_topic)
    other_month_files = [
        file for file in partitioned_df.inputFiles() if "month=201606" not in file
    ]
    assert len(other_month_files) == 3
    for file in other_month_files:
        Path(file.removeprefix("file:")).write_text(
            "spoiled on purpose, so that opening it fails"
        )

    append_table_files(tmp_path / "in", bookings=[make_booking()])
    booking_stream = inputs.booking_source.stream().withColumn(
        "file_path", lit("year=2016/a.csv")
    )
    if job == "ledger":
        result_df = live_summary.stream_summary_corrections(spark, inputs, store_dir)
    elif job == "running summary":
        await_queries(
            arriving_bookings.start_running_summary_stream(
                booking_stream, partitioned_df, TableStore(spark, store_dir)
            )
        )
        result_df = stored_counts(TableStore(spark, store_dir))
    else:
        await_queries(
            arriving_bookings.start_booking_files_stream(
                booking_stream, partitioned_df, store_dir
            )
        )
        result_df = arriving_bookings.read_warm_bookings(spark, store_dir)
    assert result_df.count() == 1


def test_bookings_are_added_and_retracted_as_readings_arrive(spark, tmp_path):
    def ingest_and_get_counts(**new_rows):
        data_dir = append_table_files(tmp_path / "in", **new_rows)
        summary_df = live_summary.stream_summary_corrections(
            spark, data_dir, str(tmp_path / "store")
        )
        return dict(summary_df.select("folder_year", "all_cnt").collect())

    def make_readings(temperature, offset):
        return [make_message(f"1,2016-06-01,{temperature}", offset)]

    assert (
        ingest_and_get_counts(
            bookings=[make_booking(), make_booking(), make_booking(year=2017)]
        )
        == {}
    )
    assert ingest_and_get_counts(weather_messages=make_readings(5, offset=10)) == {
        2016: 2,
        2017: 1,
    }
    assert (
        ingest_and_get_counts(
            weather_messages=make_readings(-1, offset=30), bookings=[make_booking()]
        )
        == {}
    )
    assert ingest_and_get_counts(weather_messages=make_readings(9, offset=20)) == {}
    assert ingest_and_get_counts(weather_messages=make_readings(1, offset=40)) == {
        2016: 3,
        2017: 1,
    }


def test_closed_day_is_evicted_from_state_and_excludes_late_events(spark, tmp_path):
    lateness_policy = closing_summary.Lateness(delay_days=3)

    def run_batch(sent_day, checkin_days, *readings, booked_at=None):
        """Process June bookings and (day, temperature) readings sent on ``sent_day``."""
        sent_date = f"2016-06-{sent_day:02d}"
        store = TableStore(spark, str(tmp_path / "store"))
        data_dir = append_table_files(
            tmp_path / "in",
            bookings=[
                make_booking(
                    checkin=f"2016-06-{day:02d}", date_time=booked_at or sent_date
                )
                for day in checkin_days
            ],
            weather_messages=[
                make_message(
                    f"1,2016-06-{day:02d},{temperature}",
                    store.version * 100 + day,
                    sent=sent_date,
                )
                for day, temperature in readings
            ],
        )
        job = closing_summary.stream_summary_bounded_lateness
        row = job(spark, data_dir, lateness_policy, store.root).first()
        ledger_df = closing_summary.read_open_days(
            TableStore(spark, store.root), lateness_policy
        )
        open_days = {int(entry.checkin[-2:]) for entry in ledger_df.collect()}
        return (
            row.all_cnt,
            row.set_aside_booking_cnt,
            row.set_aside_reading_cnt,
            open_days,
        )

    assert run_batch(2, [1, 2], (1, 5), (2, 5)) == (2, 0, 0, {1, 2})
    # An on-time correction is applied, and a bad timestamp in one stream does not close any days.
    assert run_batch(4, [9], (2, -5), booked_at="2016-12-31") == (1, 1, 0, {1, 2})
    assert run_batch(10, [10], (10, 5)) == (2, 1, 0, {10})
    # These events were sent on time but arrive after their days have closed.
    assert run_batch(2, [1], (1, -5), (2, 5)) == (2, 2, 2, {10})
    # The bad timestamp has no lasting effect: weather advances, but bookings hold the watermark back.
    assert run_batch(30, [], (30, 5)) == (2, 2, 2, {10, 30})


def test_backlog_summary_is_independent_of_batching_and_loses_no_events(
    spark, awkward, tmp_path
):
    for batch in make_micro_batches():
        inputs = Inputs.from_tables(spark, append_table_files(tmp_path / "in", **batch))
    rate_limited_inputs = replace(
        inputs,
        booking_source=replace(inputs.booking_source, files_per_batch=1),
        weather_topic=replace(inputs.weather_topic, files_per_batch=1),
    )
    store_dir = str(tmp_path / "store")
    summary_df = closing_summary.stream_summary_bounded_lateness(
        spark, rate_limited_inputs, store_dir=store_dir
    )
    assert_same_rows(summary_df, awkward.result("stream_summary_bounded_lateness"))

    store = TableStore(spark, store_dir)
    assert store.bookmark("batch_id") == 2
    for source, count in (
        store.read(closing_summary.EXCLUDED_EVENTS).groupBy("source").count().collect()
    ):
        assert summary_df.agg(F.sum(f"set_aside_{source}_cnt")).first()[0] == count


def test_days_close_while_booking_stream_is_idle_and_early_bookings_are_counted(
    spark, tmp_path
):
    append_table_files(
        tmp_path / "in", bookings=[make_booking(date_time="2009-01-01 10:00:00")]
    )
    ledger_row_counts = []
    for start_day in (0, 100, 200):
        days = {
            n: str(date(2016, 1, 1) + timedelta(n))
            for n in range(start_day, start_day + 100)
        }
        readings = [make_message(f"1,{day},20", n, sent=day) for n, day in days.items()]
        data_dir = append_table_files(tmp_path / "in", weather_messages=readings)
        store_dir = f"{tmp_path}/store"
        summary_df = closing_summary.stream_summary_bounded_lateness(
            spark, data_dir, store_dir=store_dir
        )
        ledger_row_counts.append(
            TableStore(spark, store_dir).read(live_summary.LEDGER).count()
        )
    # From the second run on, state is bounded by allowed lateness + idle allowance + up to one month.
    assert max(ledger_row_counts[1:]) <= 14 + 30 + 31
    assert rows_of(summary_df.select("all_cnt", "set_aside_booking_cnt")) == [(1, 0)]
