"""Tests for reports called with non-default arguments."""

import pytest

from staylens import StayClass, StayScheme
from staylens.plans.ingest.bookings import bookings_cleaned
from staylens.plans.summary.hotel_summary import hotel_drilldown
from staylens.plans.summary.what_if import (
    summary_custom_bands,
    temperature_threshold_sweep,
)
from staylens.plans.weather.delays import weather_delay_sweep
from staylens.plans.weather.outliers import weather_outliers
from staylens.plans.weather.rescue import summary_with_rescued_weather
from tests.support import (
    append_table_files,
    assert_same_rows,
    make_booking,
    hotel,
    make_message,
    make_messages,
    rows_of,
)

CLEANED_BOOKINGS_SQL = "SELECT id, hotel_id, checkin, checkout, avg_tmp, stay_type, cnt_child FROM kept_bookings"


def test_cleans_requested_year_and_quarantines_its_rejects(spark, awkward, tmp_path):
    cleaned_df = bookings_cleaned(spark, awkward.data_dir, 2017, str(tmp_path))
    assert_same_rows(
        cleaned_df,
        awkward.query(
            f"{CLEANED_BOOKINGS_SQL} WHERE folder_year = 2017", "kept_bookings"
        ),
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_bookings"))
    assert rows_of(rejected_df.select("folder_year").distinct()) == [(2017,)]


@pytest.mark.parametrize("hotel_id", [-5, 0, 2, 4])
def test_drilldown_matches_all_hotel_id_formats(spark, awkward, hotel_id):
    actual_df = hotel_drilldown(
        spark, awkward.data_dir, 2016, hotel_id, "ERRONEOUS_DATA", False
    )
    expected_sql = f"{CLEANED_BOOKINGS_SQL} WHERE folder_year = 2016 AND hotel_id = {hotel_id} AND stay_type = 0"
    assert_same_rows(actual_df, awkward.query(expected_sql, "kept_bookings"))


def test_drilldown_rejects_unknown_stay_class(spark, awkward):
    with pytest.raises(ValueError, match="SHORT_STAY"):
        hotel_drilldown(spark, awkward.data_dir, 2016, 1, "BRIEF_STAY")


def test_custom_bands_use_configured_tie_break_order(spark, tmp_path):
    data_dir = append_table_files(
        tmp_path,
        bookings=[make_booking(), make_booking(checkout=None)],
        weather_messages=make_messages(["1,2016-06-01,20"]),
    )
    brief = StayClass(1, "brief", "brief_cnt", 1, 3)
    other = StayClass(0, "other", "other_cnt")
    scheme = StayScheme((brief,), other, tie_order=("other", "brief"))
    assert rows_of(summary_custom_bands(spark, data_dir, scheme=scheme)) == [
        (1, "brief", 1, 0.5, False),
        (1, "other", 1, 0.5, True),
    ]


def test_thresholds_can_be_fractional_and_are_exclusive(spark, tmp_path):
    weather = make_messages(["1,2016-06-01,2.5"])
    data_dir = append_table_files(
        tmp_path, bookings=[make_booking()], weather_messages=weather
    )
    sweep_df = temperature_threshold_sweep(
        spark, data_dir, thresholds=[2.5, -1, 2.25, -1]
    )
    assert sorted(rows_of(sweep_df.select("threshold", "all_cnt"))) == [
        (-1.0, 1),
        (2.25, 1),
    ]


def test_fallback_reading_is_used_only_within_max_age(spark, tmp_path):
    data_dir = append_table_files(
        tmp_path,
        bookings=[make_booking(checkin=f"2016-06-0{day}") for day in range(1, 6)],
        weather_messages=make_messages(["1,2016-06-01,20", "1,2016-06-02,NaN"]),
    )
    summary_df = summary_with_rescued_weather(spark, data_dir, max_age_days=2)
    assert rows_of(summary_df.select("all_cnt", "rescued_cnt")) == [(2, 1)]


def test_short_delay_misses_late_arriving_correction(spark, tmp_path):
    weather = [
        make_message("1,2016-06-01,20", 1),
        make_message("1,2016-06-01,-2", 2, sent="2016-06-06"),
    ]
    data_dir = append_table_files(
        tmp_path, bookings=[make_booking()] * 3, weather_messages=weather
    )
    assert rows_of(weather_delay_sweep(spark, data_dir, [0, 4, 5])) == [
        (0, 2, 0, 0, 0, 0),
        (4, 1, 1, 0, 0, 3),
        (5, 0, 0, 0, 0, 0),
    ]


def test_fahrenheit_reading_is_flagged_as_outlier_from_city_median(spark, tmp_path):
    temperatures = {1: 26.6, 2: -3, 3: -4, 4: -999.9}
    data_dir = append_table_files(
        tmp_path,
        bookings=[make_booking("1")],
        hotel_messages=make_messages(map(hotel, temperatures)),
        weather_messages=make_messages(
            f"{h},2016-06-01,{reading}" for h, reading in temperatures.items()
        ),
    )
    assert rows_of(weather_outliers(spark, data_dir).drop("day_text")) == [
        (1, 26.6, -3.0, "far_from_city", 1, True),
        (4, -999.9, -3.0, "impossible", 0, False),
    ]
    assert weather_outliers(spark, data_dir, max_deviation=30).count() == 1
