"""Tests for the batch jobs: outputs, validation failures, recovery and idempotency."""

from datetime import datetime
from pathlib import Path

import pytest

from staylens import Inputs
from staylens.functions.rules import CountingRules
from staylens.jobs import backfill, replay, stored_summary, topic_archive, upserts
from staylens.jobs.yearly_summary import (
    RunOptions,
    StrictRunError,
    run_summary,
    summarise_year,
)
from staylens.plans.counting import count_warm_bookings
from staylens.plans.summary.what_if import TRAVEL_SCHEME
from staylens.schemas import MESSAGES_SCHEMA
from staylens.sources.booking_files import HEADER, BookingFiles
from staylens.storage import publishing
from staylens.storage.filesystem import SharedPath
from staylens.storage.summary_csv import summary_schema
from staylens.storage.table_store import TableStore
from tests.support import (
    append_table_files,
    assert_same_rows,
    make_booking,
    make_booking_line,
    make_dataframe,
    hotel,
    make_message,
    make_messages,
    rows_of,
    write_files,
)

VALID_TABLES = {
    "bookings": [
        make_booking(),
        make_booking(checkout="unknown"),
        make_booking(checkin="2016-01-01"),
    ],
    "hotel_messages": make_messages([hotel(1, " Inn ")]),
    "weather_messages": make_messages(["1,2016-06-01,20", "2,2016-06-01,20"]),
}


def read_csv_lines(folder: Path) -> set[str]:
    return {
        line
        for file in folder.glob("*.csv")
        for line in file.read_text("utf-8").splitlines()
    }


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def stop(*_):
    raise InterruptedError


def test_yearly_summary_end_to_end(spark, tmp_path):
    lines = [
        make_booking_line("1", checkout="2016-06-02", srch_children_cnt="2"),
        make_booking_line("1", checkout="2016-06-20"),
        make_booking_line("1", checkin="2016-06-02"),
        make_booking_line("1", checkin="2016-6-1"),
        make_booking_line("2", checkout=None),
        make_booking_line("none"),
    ]
    files = {"year=2016/a.csv": [HEADER, *lines], "year=2017/a.csv": [HEADER, *lines]}
    readings = [
        *("1,2016-06-01,-1", "1,2016-06-01,5"),
        *("1,2016-06-02,5", "1,2016-06-02,-1"),
        *("2,2016-06-01,1", ""),
    ]
    inputs = Inputs.from_tables(
        spark,
        append_table_files(
            tmp_path / "topics",
            hotel_messages=make_messages(
                [hotel(1, "Old"), hotel(1, "Bed; Board"), None]
            ),
            weather_messages=make_messages(readings),
        ),
    )
    summarise_year(
        spark,
        2016,
        write_files(tmp_path / "bookings", files),
        inputs.hotel_topic,
        inputs.weather_topic,
        str(tmp_path / "out"),
        RunOptions(run_time=datetime(2017, 1, 2)),
    )
    assert read_csv_lines(tmp_path / "out") == {
        ";".join(summary_schema().names),
        '2017-01-02 00:00:00.0;1;"Bed; Board";2;1;1;0;0;0;1;SHORT_STAY',
        "2017-01-02 00:00:00.0;2;;1;0;0;1;0;0;0;ERRONEOUS_DATA",
    }
    quarantine_dfs = {
        path.name: spark.read.parquet(str(path))
        for path in tmp_path.glob("_quarantine/*/*")
    }
    assert {
        name: [row[-1] for row in df.collect()] for name, df in quarantine_dfs.items()
    } == {
        "rejected_bookings": ["bad_hotel_id"],
        "rejected_hotel_messages": ["no_second_line"],
        "rejected_weather_messages": ["too_few_fields"],
        "hotels_without_record": [1],
    }


def test_summary_does_not_overwrite_existing_output(spark, tmp_path):
    write_files(tmp_path / "out", {"keep.txt": ["mine"]})
    inputs = Inputs.from_tables(
        spark, append_table_files(tmp_path / "in", **VALID_TABLES)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        run_summary(inputs, str(tmp_path / "out"))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_strict_run_publishes_when_input_is_valid(spark, tmp_path):
    inputs = Inputs.from_tables(
        spark, append_table_files(tmp_path / "in", **VALID_TABLES)
    )
    run = run_summary(inputs, str(tmp_path / "out"), RunOptions(strict=True))
    assert len(read_csv_lines(tmp_path / "out")) == 2
    assert (
        rows_of(run.offence_report().select("offenders", "ends_run"))
        == [(0, False)] * 4
    )


@pytest.mark.parametrize(
    ("faults", "cause"),
    [
        ({"bookings": [make_booking("2")]}, "hotel_without_record"),
        (
            {
                "bookings": [make_booking("x")],
                "weather_messages": [make_message("", 9)],
            },
            "bad_weather_message",
        ),
    ],
)
def test_strict_run_reports_first_violation_and_publishes_nothing(
    spark, tmp_path, faults, cause
):
    append_table_files(tmp_path / "in", **VALID_TABLES)
    inputs = Inputs.from_tables(spark, append_table_files(tmp_path / "in", **faults))
    with pytest.raises(StrictRunError, match=cause):
        run_summary(inputs, str(tmp_path / "out"), RunOptions(strict=True))
    assert not (tmp_path / "out").exists()


def test_interrupted_backfill_reprocesses_only_incomplete_years(
    spark, awkward, tmp_path, monkeypatch
):
    inputs = Inputs.from_tables(spark, awkward.data_dir)
    original_write = publishing.write_summary_csv

    def write_then_fail_on_second_year(summary, path):
        original_write(summary, path)
        if (tmp_path / "year=2016").exists():
            stop()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publishing, "write_summary_csv", write_then_fail_on_second_year)
        backfill.backfill(inputs, str(tmp_path), years_per_pass=1)
    assert [path.name for path in tmp_path.glob("year=*")] == ["year=2016"]
    mtimes_before = get_file_mtimes(tmp_path / "year=2016")

    resumed_df = backfill.backfill(inputs, str(tmp_path))
    assert_same_rows(resumed_df, awkward.result("summary_backfill_years"))
    assert get_file_mtimes(tmp_path / "year=2016") == mtimes_before
    assert ";".join(summary_schema().names) in read_csv_lines(tmp_path / "year=2019")


def test_backfill_skips_published_year_and_quarantines_rejects(spark, tmp_path):
    append_table_files(tmp_path / "in", **VALID_TABLES)
    data_dir = append_table_files(
        tmp_path / "in",
        bookings=[make_booking(year=2017), make_booking("x", year=2017)],
    )
    run_summary(
        Inputs.from_tables(spark, data_dir, 2016), str(tmp_path / "out/year=2016")
    )
    mtimes_before = get_file_mtimes(tmp_path / "out/year=2016")

    inputs = Inputs.from_tables(spark, data_dir)
    quarantine_dir = tmp_path / "rejects"
    summary_df = backfill.backfill(
        inputs, str(tmp_path / "out"), quarantine_root=str(quarantine_dir)
    )
    assert rows_of(summary_df.select("folder_year", "all_cnt")) == [
        (2016, 2),
        (2017, 1),
    ]
    assert rows_of(summary_df.select("hotel_name")) == 2 * [(" Inn ",)]
    assert get_file_mtimes(tmp_path / "out/year=2016") == mtimes_before
    (table_path,) = quarantine_dir.glob("*/rejected_bookings")
    assert rows_of(spark.read.parquet(str(table_path)).select("hotel_id")) == [("x",)]


def test_backfill_does_not_overwrite_unmanaged_directory(spark, awkward, tmp_path):
    write_files(tmp_path, {"year=2017/other.csv": ["mine"]})
    with pytest.raises(FileExistsError):
        backfill.backfill(Inputs.from_tables(spark, awkward.data_dir), str(tmp_path))
    assert read_csv_lines(tmp_path / "year=2017") == {"mine"}


def test_backfill_reprocesses_partially_published_year(spark, tmp_path, monkeypatch):
    def fail_after_partial_copy(_source, target):
        write_files(Path(str(target)), {"_SUCCESS": [], "_exact/rows/_SUCCESS": []})
        stop()

    inputs = Inputs.from_tables(spark, append_table_files(tmp_path, **VALID_TABLES))
    output_dir = f"{tmp_path}/out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "move_to", fail_after_partial_copy)
        backfill.backfill(inputs, output_dir)
    assert rows_of(backfill.backfill(inputs, output_dir).select("all_cnt")) == [(2,)]


def test_summary_updates_use_stored_rules_and_reject_mismatches(spark, tmp_path):
    append_table_files(tmp_path, **VALID_TABLES)
    data_dir = append_table_files(
        tmp_path, weather_messages=[make_message("1,2016-06-02,5", 9)]
    )
    inputs = Inputs.from_tables(spark, data_dir)
    store = TableStore(spark, f"{tmp_path}/store")
    output_dir = SharedPath(spark, f"{tmp_path}/out/year=2016")
    run_summary(inputs, str(output_dir), RunOptions(TRAVEL_SCHEME, warm_above=10))
    rules = publishing.read_published_rules(output_dir)
    assert rules == CountingRules(TRAVEL_SCHEME, 10)

    stored_summary.initialise_summary(
        store, publishing.read_published_summary(spark, output_dir), rules
    )
    lines = [HEADER, make_booking_line(), make_booking_line(checkin="2016-06-02")]
    delivery_files = BookingFiles(
        spark, write_files(tmp_path / "files", {"year=2016/a.csv": lines})
    )
    stored_summary.merge_delivery(
        store, "monday", delivery_files.read(), inputs.weather
    )
    merged = stored_summary.stored_counts(store).first()
    assert (merged.added_cnt, merged.short_break_cnt, merged.most_popular) == (
        1,
        2,
        "short_break",
    )
    with pytest.raises(ValueError, match="other rules"):
        stored_summary.initialise_summary(
            store, count_warm_bookings(inputs.bookings, inputs.weather)
        )
    with pytest.raises(ValueError, match="other rules"):
        backfill.backfill(inputs, f"{tmp_path}/out")


def test_archive_stores_messages_exactly_once_across_failures_and_new_partitions(
    spark, tmp_path, monkeypatch
):
    def run_archive(*new_messages):
        inputs = Inputs.from_tables(
            spark, append_table_files(tmp_path, weather_messages=new_messages)
        )
        store = TableStore(spark, f"{tmp_path}/archive")
        topic_archive.archive_topics(store, {"weather": inputs.weather_topic})
        return store, inputs.weather_messages

    run_archive(make_message(b"\xff", 7), make_message(None, 9))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "move_to", stop)
        run_archive(make_message("ab", 12), make_message("", 3, partition=4))
    run_archive()
    store, source_df = run_archive()
    assert_same_rows(
        store.read(topic_archive.ARCHIVE).select(MESSAGES_SCHEMA.names), source_df
    )
    assert rows_of(topic_archive.describe_archive(store)) == [
        ("weather", 0, 1, 2, 7, 9, 1, True),
        ("weather", 0, 2, 1, 12, 12, 2, False),
        ("weather", 4, 2, 1, 3, 3, 0, True),
    ]


def test_hotel_upsert_is_idempotent(spark, tmp_path):
    first_batch = [
        make_message(hotel(hotel_id, "first"), 10 + hotel_id) for hotel_id in (1, 2, 3)
    ]
    second_batch = [
        make_message(hotel(i, "second"), offset)
        for i, offset in ((1, 20), (2, 5), (4, 6))
    ]
    store = TableStore(spark, str(tmp_path))
    for batch in (first_batch, [*second_batch, make_message(None, 7)]):
        upserts.merge_hotel_load(store, make_dataframe(spark, batch, MESSAGES_SCHEMA))
    assert rows_of(
        upserts.get_hotel_changes(store).select("hotel_id", "name", "change")
    ) == [
        (1, "second", "updated"),
        (2, "first", "stale"),
        (3, "first", "untouched"),
        (4, "second", "inserted"),
    ]
    before_df = store.read(upserts.HOTELS)
    upserts.merge_hotel_load(store, make_dataframe(spark, batch, MESSAGES_SCHEMA))
    assert_same_rows(store.read(upserts.HOTELS), before_df)
    assert store.read(upserts.HOTEL_REJECTS).count() == 1


def test_incremental_weather_load_resumes_from_committed_offsets(
    spark, awkward, tmp_path, monkeypatch
):
    topic = Inputs.from_tables(spark, awkward.data_dir).weather_topic

    def run_load(end=None):
        upserts.load_weather_incrementally(
            store := TableStore(spark, str(tmp_path)), topic, end
        )
        return store

    committed_offsets = upserts.get_committed_offsets(run_load(end={0: 2**31, 1: 0}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "move_to", stop)
        run_load()
    assert (
        upserts.get_committed_offsets(TableStore(spark, str(tmp_path)))
        == committed_offsets
    )
    run_load()
    store = run_load()
    assert store.read_last_change(upserts.READINGS)[1].isEmpty()
    assert_same_rows(store.read(upserts.READINGS), awkward.result("weather_latest"))
    rejected_df = store.read(upserts.WEATHER_REJECTS)
    assert rejected_df.count() == awkward.result("weather_quarantine").num_rows


def test_each_delivery_file_is_merged_exactly_once(spark, tmp_path):
    inputs = Inputs.from_tables(
        spark, append_table_files(tmp_path / "in", **VALID_TABLES)
    )
    store = TableStore(spark, str(tmp_path / "store"))

    def merge_files(delivery_name, *file_names):
        lines = [
            HEADER,
            make_booking_line(checkout="2016-06-20"),
            make_booking_line("none"),
        ]
        root = write_files(
            tmp_path / delivery_name,
            {f"year=2016/{name}": lines for name in file_names},
        )
        stored_summary.initialise_summary(
            store, count_warm_bookings(inputs.bookings, inputs.weather)
        )
        delivery_df = BookingFiles(spark, root).read(2016)
        stored_summary.merge_delivery(store, delivery_name, delivery_df, inputs.weather)
        row = stored_summary.read_current_summary(store, inputs.hotels).first()
        return row.all_cnt, row.added_cnt, row.most_popular

    assert merge_files("monday", "a.csv") == (3, 1, "ERRONEOUS_DATA")
    assert merge_files("monday", "a.csv", "b.csv") == (4, 2, "LONG_STAY")
    assert merge_files("tuesday", "a.csv") == (5, 3, "LONG_STAY")
    assert store.read(stored_summary.BOOKING_REJECTS).count() == 3


def test_replay_fills_gaps_without_overwriting_newer_readings(spark, tmp_path):
    # Synthetic records, deliberately malformed.
    values = [
        *("1;2016-06-01;3,5", " 2.0,2016-06-01,-4 °C"),
        *("3,2016-06-01,1", "3,2016-06-01,21C"),
        *("4,2016-06-01,7,5", "4,2016-06-01,8"),
        *("5,2016-06-01,nan", "5,2016-06-01,1,2,3", "5.5,2016-06-01,1", None),
    ]
    data_dir = append_table_files(
        tmp_path / "in", weather_messages=make_messages(values)
    )
    replayed_df = replay.weather_quarantine_replay(
        spark, data_dir, str(tmp_path / "store")
    )
    assert rows_of(
        replayed_df.select("hotel_id", "avg_tmp", "previous_tmp", "change")
    ) == [
        (1, 3.5, None, "inserted"),
        (2, -4.0, None, "inserted"),
        (3, 21.0, 1.0, "updated"),
        (4, 8.0, 8.0, "stale"),
    ]
    store = TableStore(spark, str(tmp_path / "store"))
    before_df = store.read(upserts.READINGS)
    replay.replay_weather(store)
    assert_same_rows(store.read(upserts.READINGS), before_df)
