import shlex

import pytest

from staylens.catalog import REPORTS
from staylens.cli import main
from staylens.jobs import stored_summary, topic_archive, upserts
from staylens.sources.booking_files import HEADER
from staylens.storage.summary_csv import read_summary_csv
from staylens.storage.table_store import TableStore
from staylens.streaming import (
    closing_summary,
    latest_tables,
    live_summary,
    topic_health,
)
from staylens.streaming.amendments import AMENDED_SUMMARY
from staylens.streaming.arriving_bookings import read_warm_bookings
from tests.support import (
    append_table_files,
    make_booking,
    make_booking_line,
    hotel,
    make_message,
    make_messages,
    version,
    write_files,
)

BOOKINGS_ARG = "--bookings {0}/files"
HOTELS_ARG = "--hotels {0}/hotel_messages.parquet"
WEATHER_ARG = "--weather {0}/weather_messages.parquet"
SOURCE_ARGS = f"{BOOKINGS_ARG} {HOTELS_ARG} {WEATHER_ARG}"


@pytest.fixture
def run(spark, tmp_path):
    lines = [
        HEADER,
        make_booking_line("1"),
        make_booking_line("2"),
        make_booking_line(checkin="soon"),
    ]
    write_files(tmp_path / "files", {"year=2016/a.csv": lines})
    append_table_files(
        tmp_path,
        bookings=[make_booking()],
        booking_feed=[version(make_booking("1"), 1), version(make_booking("2"), 2)],
        hotel_messages=make_messages([hotel(1)]),
        weather_messages=make_messages(["1,2016-06-01,20", "2,2016-06-01,4"]),
    )
    return lambda command: main(shlex.split(command.format(tmp_path)), spark)


def test_summary_publishes_once(spark, run, tmp_path, capsys):
    command = f"summary --year 2016 {SOURCE_ARGS} --output {{0}}/out"
    assert run(f"{command} --strict") == 1
    assert "hotel_without_record" in capsys.readouterr().err
    assert run(f"{command} --strict --totals --warm-above 5") == 0
    assert "cleaned_rows" in capsys.readouterr().out
    assert run(command) == 1
    assert read_summary_csv(spark, str(tmp_path / "out")).count() == 1


def test_year_without_bookings_is_not_published(run, tmp_path, capsys):
    assert run(f"summary --year 2061 {SOURCE_ARGS} --output {{0}}/out") == 1
    assert "no bookings" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_published_summary_seeds_incremental_counts(spark, run, tmp_path):
    assert run(f"backfill {SOURCE_ARGS} --output {{0}}/out") == 0
    store_args = "--store {0}/store --opening {0}/out/year=2016"
    assert run(f"load-weather {WEATHER_ARG} --store {{0}}/weather") == 0
    source_args = f"{BOOKINGS_ARG} --weather store:{{0}}/weather"
    assert (
        run(f"merge-delivery --year 2016 {source_args} --delivery monday {store_args}")
        == 0
    )
    assert (
        run(
            f"follow-bookings --bookings {{0}}/bookings.parquet {WEATHER_ARG} {store_args}"
        )
        == 0
    )
    counts = TableStore(spark, str(tmp_path / "store")).read(stored_summary.COUNTS)
    assert dict(counts.select("hotel_id", "all_cnt").collect()) == {1: 3, 2: 2}


@pytest.mark.parametrize(
    ("command", "table", "row_cnt"),
    [
        (f"load-hotels {HOTELS_ARG}", upserts.HOTELS, 1),
        (f"load-weather {WEATHER_ARG}", upserts.READINGS, 2),
        (f"follow-hotels {HOTELS_ARG}", latest_tables.LIVE_HOTELS, 1),
        (f"follow-weather {WEATHER_ARG}", latest_tables.LIVE_READINGS, 2),
        (f"follow-health {HOTELS_ARG} {WEATHER_ARG}", topic_health.DAILY_METRICS, 2),
        (f"follow-summary {BOOKINGS_ARG} {WEATHER_ARG}", live_summary.SUMMARY, 2),
        (
            f"follow-summary {BOOKINGS_ARG} {WEATHER_ARG} --close-after 3",
            closing_summary.EXCLUDED_EVENTS,
            1,
        ),
        (
            f"follow-summary {BOOKINGS_ARG} {WEATHER_ARG} --warm-above 5",
            live_summary.SUMMARY,
            1,
        ),
        (
            f"follow-amendments --feed {{0}}/booking_feed.parquet {WEATHER_ARG}",
            AMENDED_SUMMARY,
            1,
        ),
        (f"archive-topics {HOTELS_ARG} {WEATHER_ARG}", topic_archive.ARCHIVE, 3),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_command_populates_store_table(spark, run, tmp_path, command, table, row_cnt):
    assert run(command + " --store {0}/store") == 0
    assert run(f"export {table.name} --store {{0}}/store --save {{0}}/copy") == 0
    assert spark.read.parquet(str(tmp_path / "copy")).count() == row_cnt


def test_export_fails_for_missing_table(run, capsys):
    assert run("export counts --store {0}/store") == 1
    assert "has no table counts" in capsys.readouterr().err


def test_follow_files_and_report_save_write_output(spark, run, tmp_path):
    assert run(f"follow-files {BOOKINGS_ARG} {WEATHER_ARG} --output {{0}}/out") == 0
    assert read_warm_bookings(spark, str(tmp_path / "out")).count() == 2
    assert run("report booking_funnel --data {0} --save {0}/funnel") == 0
    assert spark.read.parquet(str(tmp_path / "funnel")).first().kept_cnt == 1


def test_report_accepts_source_paths_parameters_and_output_dir(
    spark, run, tmp_path, capsys
):
    report_args = "--set year=2016 --set output_dir={0}/out"
    assert (
        run(f"report hotel_stay_summary {SOURCE_ARGS} --by-header-names {report_args}")
        == 0
    )
    assert read_summary_csv(spark, str(tmp_path / "out")).count() == 2
    assert run(f"report booking_files_audit {BOOKINGS_ARG}") == 0
    assert run(f"report input_column_profile {SOURCE_ARGS}") == 0
    stdout = capsys.readouterr().out
    assert "year=2016/a.csv" in stdout and "guest_note" in stdout
    assert run("report booking_funnel --data {0} --set colour=red") == 1
    assert "takes no parameter" in capsys.readouterr().err


def test_closing_summary_sleeps_for_interval_between_runs(run, monkeypatch):
    def interrupt_sleep(seconds):
        raise InterruptedError(seconds)

    monkeypatch.setattr("staylens.cli.sleep", interrupt_sleep)
    options = "--store {0}/store --close-after 3 --interval '2 minutes'"
    with pytest.raises(InterruptedError, match="120"):
        run(f"follow-summary {BOOKINGS_ARG} {WEATHER_ARG} {options}")


def test_replay_weather_adds_repaired_reading(spark, run, tmp_path):
    append_table_files(
        tmp_path, weather_messages=[make_message("3,2016-06-01,4,5", offset=9)]
    )
    assert run(f"load-weather {WEATHER_ARG} --store {{0}}/store") == 0
    assert run("replay-weather --store {0}/store") == 0
    assert (
        TableStore(spark, str(tmp_path / "store")).read(upserts.READINGS).count() == 3
    )


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert set(REPORTS) <= set(capsys.readouterr().out.split())
