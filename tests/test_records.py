"""Screening bookings and messages. The broken records here are made up for the tests."""

from staylens.records.bookings import validate_bookings
from staylens.records.hotels import HOTEL_FIELDS, latest_hotels, screen_hotels
from staylens.records.weather import latest_readings, screen_weather
from staylens.schemas import MESSAGES_SCHEMA, RAW_BOOKINGS_SCHEMA
from tests.support import (
    make_booking,
    make_dataframe,
    hotel,
    hotel_value,
    make_message,
    make_messages,
    rows_of,
)


def collect_in_offset_order(df, *columns):
    return [tuple(row) for row in df.orderBy("msg_offset").select(*columns).collect()]


def test_valid_hotel_record_parses_into_eight_fields(spark):
    value = hotel_value("31,Lakeside Inn,XA,Rivertown,4 Mill Lane,25,12,s9v8")
    result = screen_hotels(
        make_dataframe(spark, make_messages([value]), MESSAGES_SCHEMA)
    )
    assert collect_in_offset_order(result.accepted, *HOTEL_FIELDS) == [
        (31, "Lakeside Inn", "XA", "Rivertown", "4 Mill Lane", 25.0, 12.0, "s9v8")
    ]


def test_address_with_commas_is_repaired_using_trailing_fields(spark):
    cases = {
        "a1,a2,25,12,gg": ("a1a2", 25.0, 12.0, "gg", True),
        "a1,a2,a3,25,12,gg": ("a1a3", 25.0, 12.0, "gg", True),
        "a1,5,25,12,gg": ("a1", 5.0, 25.0, "12,gg", False),
        ",25,12,": ("", 25.0, 12.0, "", False),
    }
    values = [hotel_value(f"1,Inn,XA,Town,{suffix}") for suffix in cases]
    accepted_df = screen_hotels(
        make_dataframe(spark, make_messages(values), MESSAGES_SCHEMA)
    ).accepted
    assert collect_in_offset_order(accepted_df, *HOTEL_FIELDS[4:], "repaired") == list(
        cases.values()
    )


def test_malformed_hotel_messages_are_rejected_with_payload_and_reason(spark):
    cases = {
        None: "no_second_line",
        b"": "no_second_line",
        hotel(1).rstrip().encode(): "no_second_line",
        b"header\n\n": "empty_record",
        b"header\n12,h\xff\n": "too_few_fields",
        hotel(" 1").encode(): "bad_id",
        hotel(1, longitude="east").encode(): "bad_coordinates",
    }
    result = screen_hotels(make_dataframe(spark, make_messages(cases), MESSAGES_SCHEMA))
    assert result.accepted.isEmpty()
    assert result.rejected.columns == [*MESSAGES_SCHEMA.names, "reason"]
    assert collect_in_offset_order(result.rejected, "msg_value", "reason") == list(
        cases.items()
    )


def test_latest_hotel_is_selected_by_partition_and_offset_not_timestamp(spark):
    messages = [
        make_message(
            hotel("007", "by partition"), offset=1, partition=2, sent="2015-01-01"
        ),
        make_message(
            hotel("+7", "by offset"), offset=2**40, partition=1, sent="2018-01-01"
        ),
        make_message(hotel(7, "rejected", latitude="?"), offset=9, partition=3),
        make_message(None, offset=10, partition=3),
    ]
    hotels_df = latest_hotels(
        screen_hotels(make_dataframe(spark, messages, MESSAGES_SCHEMA)).accepted
    )
    assert rows_of(hotels_df.select("hotel_id", "name")) == [(7, "by partition")]


def test_readings_are_deduplicated_by_raw_date_string(spark):
    values = ["1,2016-01-05,5", "+1,2016-01-05,-1", "1,2016-1-5,2", "1,,3"]
    weather_df = latest_readings(
        screen_weather(
            make_dataframe(spark, make_messages(values), MESSAGES_SCHEMA)
        ).accepted
    )
    expected = [("2016-01-05", -1), ("2016-1-5", 2), ("", 3)]
    assert collect_in_offset_order(weather_df, "day_text", "avg_tmp") == expected


def test_malformed_weather_messages_report_first_failed_check(spark):
    cases = {
        None: "too_few_fields",
        "x,day": "too_few_fields",
        "x,day,y": "bad_hotel_id",
        "1,day,3,5": "bad_temperature",
    }
    rejected_df = screen_weather(
        make_dataframe(spark, make_messages(cases), MESSAGES_SCHEMA)
    ).rejected
    assert [
        reason for (reason,) in collect_in_offset_order(rejected_df, "reason")
    ] == list(cases.values())


def test_bookings_are_rejected_only_for_invalid_integer_fields(spark):
    raw_bookings = [
        make_booking(" +07.9 ", checkin="", checkout=" never ", srch_children_cnt="-1"),
        make_booking("x", id=None, guest_note="first"),
        make_booking(id="1e3", srch_children_cnt="", guest_note="second"),
        make_booking(srch_children_cnt=str(2**31), guest_note="third"),
    ]
    result = validate_bookings(make_dataframe(spark, raw_bookings, RAW_BOOKINGS_SCHEMA))
    assert rows_of(result.accepted) == [(2016, 1, 7, None, " never ", -1)]
    assert rows_of(result.rejected.select("guest_note", "reason")) == [
        ("first", "bad_hotel_id"),
        ("second", "bad_id"),
        ("third", "bad_children"),
    ]
