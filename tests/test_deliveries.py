"""Deliveries of booking files: wide lines, other layouts, and files that come twice."""

from pathlib import Path

import pytest

from staylens import Inputs
from staylens.catalog import REPORTS
from staylens.jobs.named_exports import summarise_export
from staylens.jobs.stored_summary import summary_merge_delivery
from staylens.plans.ingest.deliveries import (
    booking_files_audit,
    delivery_column_profile,
)
from staylens.sources.archive import filter_data_file_lines, restore_delivery
from staylens.sources.booking_files import HEADER, BookingFiles
from staylens.sources.named_files import NamedBookingFiles
from staylens.sources.tables import read_delivery_lines
from tests.support import (
    append_table_files,
    assert_same_rows,
    make_booking_line,
    make_file_line_rows,
    get_final_plan,
    hotel,
    make_messages,
    rows_of,
    write_files,
)

TOPICS = {
    "hotel_messages": make_messages([hotel(1, " Inn ")]),
    "weather_messages": make_messages(["1,2016-06-01,20"]),
}
CSV_LAYOUTS = {
    "year=2016/usual.csv": [HEADER, make_booking_line()],
    "year=2016/turned.csv": [
        " ",
        'SRCH_CO;note;"Hotel_Id";;srch_children_cnt;srch_ci;id;note',
        '2016-06-02;"a;b";1;x;2;2016-06-01;5' + ";" * 30_000,
        "2016-06-02;;none;x;2;2016-06-01;6",
    ],
    "year=2017/refused.csv": [
        "id;id;hotel_id; srch_ci;srch_co;srch_children_cnt",
        "1;1;1;;;0",
    ],
    "year=2017/blank.csv": [""],
}


def write_delivery_tables(folder: Path, files: dict) -> str:
    return append_table_files(
        folder, booking_csv_lines=make_file_line_rows(files), **TOPICS
    )


@pytest.mark.parametrize(
    ("name", "bookings"),
    [
        ("scan_bookings_csv", "count_if(hotel_id = '1')"),
        ("booking_files_audit", "sum(data_lines - invalid_lines)"),
        ("hotel_stay_summary_files", "sum(all_cnt)"),
        ("summary_merge_delivery", "sum(added_cnt)"),
        ("stream_booking_files", "count(*)"),
    ],
)
def test_lines_with_extra_fields_are_parsed_as_bookings(
    spark, tmp_path, name, bookings
):
    lines = [
        make_booking_line() + ";" * 100_000,
        make_booking_line(guest_note='"a;b"') + ';"x"' * 100_000,
    ]
    data_dir = write_delivery_tables(
        tmp_path, {"year=2016/a.csv": [HEADER + ";" * 100_000, *lines]}
    )
    assert REPORTS[name](spark, data_dir).selectExpr(bookings).first()[0] == 2


def test_reads_and_restores_only_data_files_for_requested_year(
    spark, awkward, tmp_path, settings
):
    lines = read_delivery_lines(spark, awkward.data_dir)
    with settings({"spark.sql.maxMetadataStringLength": "10000"}):
        assert "StringStartsWith(file_path,year=2017/)" in get_final_plan(
            filter_data_file_lines(lines, 2017)
        )
    restore_delivery(lines, 2017, folder=str(tmp_path))
    restored_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert restored_files == [tmp_path / "volume-0/year=2017/a.csv"]


def test_non_data_files_on_disk_are_skipped_but_audited(spark, awkward, tmp_path):
    files = {}
    for path, _, text in sorted(read_delivery_lines(spark, awkward.data_dir).collect()):
        if ":" not in path and not path.startswith(("/", "..")):
            files.setdefault(path, []).append(text)
    delivery = BookingFiles(spark, write_files(tmp_path / "in box", files))
    expected_sql = "FROM scan_bookings_csv WHERE file_path NOT LIKE '%:%'"
    scanned_df = delivery.read(2016).drop("folder_year")
    assert_same_rows(scanned_df, awkward.query(expected_sql, "scan_bookings_csv"))
    visible_paths = [
        path for path in files if not Path(path).name.startswith((".", "_a."))
    ]
    expected_audit = [
        row
        for row in rows_of(awkward.result("booking_files_audit"))
        if row[0] in visible_paths
    ]
    assert (
        rows_of(booking_files_audit(spark, Inputs(delivery, None, None)))
        == expected_audit
    )


def test_resolves_columns_by_name_and_quarantines_invalid_input(spark, tmp_path):
    inputs = Inputs.from_tables(spark, append_table_files(tmp_path, **TOPICS))
    output_dir = tmp_path / "out"
    sources = (
        write_files(tmp_path / "files", CSV_LAYOUTS),
        inputs.hotel_topic,
        inputs.weather_topic,
    )
    summary = summarise_export(spark, *sources, str(output_dir))
    assert rows_of(summary) == [(2016, 1, " Inn ", 2, 1, 1, 0, 1, 0, 0, "SHORT_STAY")]
    assert rows_of(
        spark.read.parquet(str(output_dir / "_quarantine/refused_files"))
    ) == [
        (
            "year=2017/blank.csv",
            ["id", "hotel_id", "srch_ci", "srch_co", "srch_children_cnt"],
            [],
        ),
        ("year=2017/refused.csv", ["srch_ci"], ["id"]),
    ]
    (rejected_dir,) = output_dir.glob("_quarantine/*/rejected_bookings")
    rejected_df = spark.read.parquet(str(rejected_dir)).select(
        "file_path", "line_text", "reason"
    )
    path = "year=2016/turned.csv"
    assert rows_of(rejected_df) == [(path, CSV_LAYOUTS[path][3], "bad_hotel_id")]
    assert all(
        list((output_dir / f"year={year}").glob("*.csv")) for year in (2016, 2017)
    )
    with pytest.raises(FileExistsError):
        summarise_export(spark, *sources, str(output_dir))


def test_each_file_uses_its_own_header_across_volumes_and_splits(
    spark, tmp_path, settings
):
    lines = read_delivery_lines(spark, write_delivery_tables(tmp_path, CSV_LAYOUTS))
    multi_volume_rows = (
        NamedBookingFiles.of(restore_delivery(lines, volume_bits=0)).read().toArrow()
    )
    with settings({"spark.sql.files.maxPartitionBytes": "8k"}):
        original_files = NamedBookingFiles(
            spark, write_files(tmp_path / "files", CSV_LAYOUTS)
        )
        assert_same_rows(multi_volume_rows, original_files.read())
    assert multi_volume_rows.num_rows == 3


def test_delivery_profile_reads_column_names_from_file_headers(spark, tmp_path):
    profile = delivery_column_profile(
        spark, "", delivery_root=write_files(tmp_path, CSV_LAYOUTS)
    )
    assert {
        (2016, "hotel_id", 2, 0, 3, 11, 3, 0, 4),
        (2016, "note", 1, 1, 2, 2, 2, 1, 3),
        (2017, " srch_ci", 1, 1, 4, 4, 1, 1, None),
        (2017, "id", 1, 1, 1, 1, 1, 0, 1),
    } <= set(rows_of(profile))


def test_new_delivery_can_reuse_file_names_but_not_delivery_name(spark, tmp_path):
    monday_dir, tuesday_dir = (
        write_delivery_tables(
            tmp_path / day,
            {"year=2016/a.csv": [HEADER, *count * [make_booking_line()]]},
        )
        for day, count in (("monday", 1), ("tuesday", 2))
    )

    def merge_delivery(data_dir, delivery_name=None):
        return summary_merge_delivery(
            spark, data_dir, 2016, str(tmp_path / "store"), delivery_name
        ).first()

    assert merge_delivery(monday_dir, "first").all_cnt == 1
    with pytest.raises(ValueError, match="year=2016/a.csv"):
        merge_delivery(tuesday_dir, "first")
    assert (
        merge_delivery(tuesday_dir).all_cnt == merge_delivery(tuesday_dir).all_cnt == 3
    )
