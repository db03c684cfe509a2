"""Test reports against hand-calculated results on small input tables. All rows are synthetic."""

from datetime import date

import pytest

from staylens.catalog import REPORTS
from staylens.sources.booking_files import HEADER
from tests.support import (
    append_table_files,
    assert_same_rows,
    make_booking,
    make_booking_line,
    make_file_line_rows,
    make_dataframe,
    hotel,
    hotel_value,
    make_message,
    make_messages,
    rows_of,
)

SHORT = "SHORT_STAY"
ERRONEOUS = "ERRONEOUS_DATA"
STANDARD = "STANDARD_STAY"
# The seven counts and the most popular stay class for booking groups reused below.
ONE_SHORT_STAY = (1, 0, 1, 0, 0, 0, 0, SHORT)
ONE_ERRONEOUS_STAY = (1, 0, 0, 1, 0, 0, 0, ERRONEOUS)
TWO_FAMILY_STAYS = (2, 2, 0, 0, 2, 0, 0, STANDARD)

TABLES = {
    "hotel_messages": make_messages(
        map(
            hotel_value,
            [
                "1,Inn,XA,Town,1 Road,10,50,u0z0",
                "1,Inn,XA,Town,1 Road,10.0,50.0,u0z0",
                "2, inn ,XA,Town,2 Road, Floor 1,10.1,50.1,u0z0",
                "3,Lodge,XB,Port,a1,a2,a3,20,40,sr00",
                "5,Idle,XB,Port,5 Road,20,40,sr01",
            ],
        )
    ),
    "weather_messages": [
        *make_messages(
            ["1,2016-06-01,10", "1,2016-06-02,-2", "1,2016-06-05,4", "1,2016-07-01,20"]
        ),
        make_message("2,2016-06-01,-1", 4),
        make_message("2,2016-06-01,3", 5, sent="2017-02-01"),
        make_message("4,2017-06-01,36", 6, sent="2017-06-02"),
    ],
    "bookings": [
        make_booking("1", "2016-06-01", "2016-06-04", id="1", srch_children_cnt="1"),
        make_booking("1", "2016-06-01", "2016-06-04", id="001", srch_children_cnt="1"),
        make_booking("1", "2016-06-02", "2016-06-03", id="2"),
        make_booking("1", "2016-06-04", "2016-06-05", id="3"),
        make_booking("1", "2016-07-01", None, 2017, id="4"),
        make_booking("2", "2016-06-01", "2016-06-01", id="5"),
        make_booking("3", "2016-06-01", "2016-06-02", id="5"),
        make_booking("4", "2017-06-01", "2017-08-01", 2017, id="6"),
        make_booking("none", id="7"),
    ],
    "booking_csv_lines": make_file_line_rows(
        {
            "year=2016/a.csv": [
                "",
                HEADER,
                make_booking_line(),
                " ",
                make_booking_line("none"),
                HEADER,
            ],
            "year=2016/old/a.csv": [HEADER.upper()],
            "notes.txt": [""],
        }
    ),
}

EXPECTED = {
    "booking_files_audit": [
        ("year=2016/a.csv", 2016, True, True, 2, 3, 2),
        ("year=2016/old/a.csv", 2016, False, False, 0, 0, 0),
        ("notes.txt", None, False, False, 1, 0, 0),
    ],
    "bookings_without_weather": [
        (2016, 3, 1, "2016-06-04", "no_such_day"),
        (2016, 5, 3, "2016-06-01", "no_hotel_weather"),
    ],
    "hotel_source_reconciliation": [
        (1, True, 4, 5, 3, "complete"),
        (2, True, 1, 1, 1, "complete"),
        (3, True, 0, 1, 0, "no_weather"),
        (4, False, 1, 1, 1, "no_record"),
        (5, True, 0, 0, 0, "no_bookings"),
    ],
    "repeated_booking_ids": [(1, 2, 1, 2), (5, 2, 2, 1)],
    "doubtful_stay_causes": [
        (1, 3, 1, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 1, 0),
        (4, 1, 0, 0, 1, 0, 0),
    ],
    "hotel_address_repair": [
        (0, 2, 2, 9, "joined", "2 Road Floor 1", "u0z0", None),
        (0, 3, 3, 10, "text_lost", "a1a3", "sr00", "a2"),
    ],
    "hotel_exact_duplicates": [
        (1, "Inn", "XA", "Town", "1 Road", 10.0, 50.0, "u0z0", 2)
    ],
    "hotel_duplicate_clusters": [(1, 1, 2), (2, 1, 2), (3, 3, 2), (5, 3, 2)],
    "summary_by_house": [(1, "Inn", 2, 3, 2, 1, 0, 2, 0, 0, STANDARD)],
    "weather_coverage_gaps": [
        (1, date(2016, 6, 3), date(2016, 6, 4), 2, 1),
        (1, date(2016, 6, 6), date(2016, 6, 30), 25, 0),
    ],
    "weather_revisions": [(2, "2016-06-01", 2, -1.0, 3.0, 3.0, True, False)],
    "checkin_weather_asof": [
        (2016, 3, 1, "2016-06-04", -2.0, 2, False),
        (2016, 5, 3, "2016-06-01", None, None, None),
    ],
    "whole_stay_weather": 2
    * [(1, 1, "2016-06-01", "2016-06-04", 2, 1, -2.0, 4.0, -12.0)],
    "summary_restatement": [(2, 0, 1, 1, 0, None, SHORT)],
    "summary_without_repeats": [
        (2016, 1, 1, 1, 0, 0, 1, 0, 0, STANDARD, 1),
        (2016, 2, *ONE_SHORT_STAY, 0),
        (2017, 1, *ONE_ERRONEOUS_STAY, 0),
        (2017, 4, *ONE_ERRONEOUS_STAY, 0),
    ],
    "stay_summary_by_region": [
        ("city", "XA", "Town", 2, 4, 2, 1, 1, 2, 0, 0, STANDARD),
        ("city", None, None, 1, *ONE_ERRONEOUS_STAY),
        ("country", "XA", None, 2, 4, 2, 1, 1, 2, 0, 0, STANDARD),
        ("country", None, None, 1, *ONE_ERRONEOUS_STAY),
        ("total", None, None, 3, 5, 2, 1, 2, 2, 0, 0, ERRONEOUS),
    ],
    "top_hotels_per_country": [
        ("XA", STANDARD, 1, 1, "Inn", 2, 1.0),
        ("XA", ERRONEOUS, 1, 1, "Inn", 1, 1.0),
        ("XA", SHORT, 1, 2, " inn ", 1, 1.0),
    ],
    "stay_summary_by_month": [
        (1, "2016-06", *TWO_FAMILY_STAYS, 0),
        (1, "2016-07", *ONE_ERRONEOUS_STAY, 2),
        (2, "2016-06", *ONE_SHORT_STAY, 0),
        (4, "2017-06", *ONE_ERRONEOUS_STAY, 0),
    ],
    "summary_year_over_year": [
        (1, "Inn", 2, 1, -0.5, STANDARD, ERRONEOUS, "class_changed"),
        (2, " inn ", 1, 0, -1.0, SHORT, None, "gone"),
        (4, None, 0, 1, None, None, ERRONEOUS, "new"),
    ],
    "hotel_nightly_occupancy": [
        (1, date(2016, 6, 1), 2, 2, 2),
        (1, date(2016, 6, 2), 3, 2, 1),
        (1, date(2016, 6, 3), 2, 2, 0),
        (1, date(2016, 6, 4), 1, 0, 1),
        (3, date(2016, 6, 1), 1, 0, 1),
    ],
    "family_stay_preference": [
        (1, 2, 1, 2 / 3, STANDARD, ERRONEOUS, True),
        (2, 0, 1, 0.0, None, SHORT, None),
        (4, 0, 1, 0.0, None, ERRONEOUS, None),
    ],
    "stay_mix_by_temperature": [
        (0, *ONE_SHORT_STAY, 1.0),
        (5, *ONE_SHORT_STAY, None),
        (10, *TWO_FAMILY_STAYS, 3.0),
        (20, *ONE_ERRONEOUS_STAY, None),
        (40, *ONE_ERRONEOUS_STAY, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return append_table_files(tmp_path_factory.mktemp("by-hand"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    result = REPORTS[name](spark, data_dir)
    assert_same_rows(result, make_dataframe(spark, EXPECTED[name], result.schema))


def test_column_profile_counts_nulls_and_bytes(spark, data_dir):
    assert {
        ("bookings", "id", 1, "string", 9, 0, 3),
        ("bookings", "guest_note", 6, "string", 9, 9, None),
        ("bookings", "srch_co", 8, "string", 9, 1, 10),
        ("bookings", "folder_year", 12, "int", 9, 0, None),
        ("hotel_messages", "msg_time", 6, "timestamp", 5, 0, None),
        ("weather_messages", "msg_value", 2, "binary", 7, 0, 15),
    } <= set(rows_of(REPORTS["input_column_profile"](spark, data_dir)))


def test_demand_temperature_fit_is_exact_for_linear_data(spark, tmp_path):
    parity_by_day = {f"2016-06-{day:02d}": day % 2 for day in range(1, 31)}
    data_dir = append_table_files(
        tmp_path,
        weather_messages=make_messages(
            f"1,{day},{10 * is_odd}" for day, is_odd in parity_by_day.items()
        ),
        bookings=[
            make_booking(checkin=day)
            for day, is_odd in parity_by_day.items()
            for _ in range(1 + 2 * is_odd)
        ],
    )
    (fit,) = REPORTS["demand_temperature_fit"](spark, data_dir).collect()
    assert tuple(fit) == pytest.approx((1, 30, 0.2, 1.0, 1.0))


def test_conflicting_readings_are_disputed_unless_third_identifies_outlier(
    spark, tmp_path
):
    locations = {1: "XA,Town", 2: "xa, TOWN ", 3: "XA,town"}
    readings = ["1,day 1,-5", "2,day 1,25", "1,day 2,-5", "2,day 2,25", "3,day 2,24"]
    data_dir = append_table_files(
        tmp_path,
        hotel_messages=make_messages(
            hotel(hotel_id, place=location) for hotel_id, location in locations.items()
        ),
        weather_messages=make_messages(readings),
    )
    assert [
        row[:5] for row in rows_of(REPORTS["weather_outliers"](spark, data_dir))
    ] == [
        (1, "day 1", -5.0, 10.0, "disputed"),
        (1, "day 2", -5.0, 24.0, "far_from_city"),
        (2, "day 1", 25.0, 10.0, "disputed"),
    ]


def test_cross_report_invariants_hold(spark, awkward):
    def run_report(name):
        return REPORTS[name](spark, awkward.data_dir).toPandas()

    regions = run_report("stay_summary_by_region")
    totals = regions.groupby("level").sum(numeric_only=True)
    assert len(totals) == 3 and len(totals.drop_duplicates()) == 1
    grand_total = totals.loc["total"]
    assert run_report("stay_summary_by_month").all_cnt.sum() == grand_total.all_cnt
    assert (
        run_report("stay_mix_by_temperature").query("band_top > 0").all_cnt.sum()
        == grand_total.all_cnt
    )
    assert (
        run_report("summary_without_repeats").eval("all_cnt + repeat_cnt").sum()
        == grand_total.all_cnt
    )
    erroneous_counts = run_report("doubtful_stay_causes").eval(
        "no_checkout_cnt + unparseable_cnt + too_long_cnt"
    )
    assert erroneous_counts.sum() == grand_total.erroneous_stay_cnt
    assert run_report("repeated_booking_ids").eval("1 <= version_cnt <= row_cnt").all()
    assert (
        run_report("summary_restatement")
        .eval("new_cnt == old_cnt + gained_cnt - lost_cnt")
        .all()
    )
    revisions = run_report("weather_revisions").merge(
        run_report("weather_latest"), how="left"
    )
    assert revisions.last_tmp.equals(revisions.avg_tmp)
    gaps = sorted(run_report("weather_coverage_gaps").itertuples(index=False))
    assert all(
        a[0] != b[0] or (b.gap_start - a.gap_end).days > 1
        for a, b in zip(gaps, gaps[1:])
    )
