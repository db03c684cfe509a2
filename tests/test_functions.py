"""Test column expressions against known cases and pure Python reference implementations."""

import itertools
import math
import random
import re
import struct
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array

from staylens.functions import geo
from staylens.functions.dates import (
    days_between,
    intended_date,
    lenient_date,
    plain_date,
    format_timestamp,
    utc_day,
)
from staylens.functions.numbers import (
    lenient_integer,
    number,
    shortest_text,
    strict_integer,
)
from staylens.functions.positions import position_rank
from staylens.functions.stays import ERRONEOUS, SHORT, STANDARD_SCHEME, StayScheme
from staylens.functions.temperature import is_finite, is_plausible, is_warm
from staylens.functions.text import closed_line, comma_fields, utf8_text
from tests.support import make_dataframe, parse_utc

INTEGER_PIECES = [
    *"0199+-. \t\x00\x1c\x7f\x85\xa0eL٣",
    "214748364",
    "922337203685477580",
]


def evaluate_expression(spark, expression, values, schema="v string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return (
        make_dataframe(spark, rows, schema).select(expression).toArrow()[0].to_pylist()
    )


def assert_expression_results(spark, expression, cases: dict, schema="v string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, schema))) == cases
    )


def generate_fuzz_strings(tokens, count=5000, longest=6):
    """Random runs of the pieces: deliberately broken text, made up for the test."""
    rng, empty = random.Random(7), tokens[0][:0]
    return [
        empty.join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_strict_integer_parsing(spark):
    cases = {"+7": 7, "007": 7, str(-(2**63)): -(2**63)}
    invalid_inputs = [" 7", "7\n", "7.0", "", "-", "٧", str(2**63), None]
    assert_expression_results(
        spark, strict_integer("v"), cases | dict.fromkeys(invalid_inputs)
    )


def test_strict_integer_fast_path_matches_reference(spark):
    def parse_reference(text):
        is_integer = re.fullmatch(r"[+-]?[0-9]+", text)
        return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None

    inputs = generate_fuzz_strings(INTEGER_PIECES, longest=4)
    assert evaluate_expression(spark, strict_integer("v"), inputs) == list(
        map(parse_reference, inputs)
    )


@pytest.mark.parametrize(("data_type", "bits"), [("bigint", 63), ("int", 31)])
def test_lenient_integer_matches_reference(spark, data_type, bits):
    def parse_reference(text):
        match = re.fullmatch(r"[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]*)?[\x00-\x20]*", text)
        return (
            int(match[1]) if match and -(2**bits) <= int(match[1]) < 2**bits else None
        )

    inputs = generate_fuzz_strings(INTEGER_PIECES, longest=4)
    assert evaluate_expression(spark, lenient_integer("v", data_type), inputs) == list(
        map(parse_reference, inputs)
    )


def test_number_parsing(spark):
    cases = {
        "5": 5.0,
        "5.": 5.0,
        "-.5": -0.5,
        " 3.5d\r\n": 3.5,
        "1E+3f": 1e3,
        "1e999": math.inf,
    }
    invalid_inputs = [
        "nan",
        "inf",
        "3,5",
        "21C",
        ".",
        "1e",
        "0x1p3",
        "Infinityd",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        number("v"),
        cases | {"-Infinity": -math.inf} | dict.fromkeys(invalid_inputs),
    )
    assert all(
        map(math.isnan, evaluate_expression(spark, number("v"), ["NaN", "-NaN"]))
    )


def test_number_fast_path_matches_reference(spark):
    def parse_reference(text):
        trimmed = text.strip("".join(map(chr, range(0x21))))
        if re.fullmatch(r"[+-]?(NaN|Infinity)", trimmed):
            return float(trimmed)
        decimal_match = re.fullmatch(
            r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[dDfF]?", trimmed
        )
        return float(decimal_match[1]) if decimal_match else None

    tokens = ["NaN", "nan", "Infinity", "INFINITY", "inf", "0x1p3", "0X1P3"]
    inputs = generate_fuzz_strings(
        [*"00159+-..eEdfFL_, \r\x00\x7f\xa0٣", *tokens], count=20_000, longest=4
    )
    parsed_values = evaluate_expression(spark, number("v"), inputs)
    assert list(map(repr, parsed_values)) == [
        repr(parse_reference(text)) for text in inputs
    ]


def test_doubles_are_formatted_with_fewest_round_trip_digits(spark):
    cases = {
        25.0: "25.0",
        -0.0: "-0.0",
        5e-4: "5.0E-4",
        1.25e7: "1.25E7",
        2e23: "2.0E23",
    }
    assert_expression_results(
        spark, shortest_text("v"), cases | {-math.inf: "-Infinity"}, "v double"
    )

    rng = random.Random(3)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(500)]
    values = [
        *filter(math.isfinite, values),
        *(rng.uniform(-180, 180) for _ in range(2000)),
    ]
    for value, text in zip(
        values, evaluate_expression(spark, shortest_text("v"), values, "v double")
    ):
        digits = [
            re.sub(r"[eE].*|\D", "", formatted).strip("0")
            for formatted in (text, repr(value))
        ]
        assert float(text) == value
        assert len(digits[0]) == len(digits[1])


def test_lenient_date_parsing(spark):
    cases = {
        "2016-10-01 12:00": date(2016, 10, 1),
        " 2016- 1-5": date(2016, 1, 5),
        "2016-13-45": date(2017, 2, 14),
        "2016-02-30": date(2016, 3, 1),
        "2016-00-00": date(2015, 11, 30),
        "16-10-01": date(16, 10, 1),
        "0000-13-01": date(1, 1, 1),
    }
    invalid_inputs = [
        "abc",
        "2016/10/01",
        "2016-10",
        "",
        "20161001",
        "2016--1-05",
        "9999-12-32",
        None,
    ]
    assert_expression_results(
        spark, lenient_date("v"), cases | dict.fromkeys(invalid_inputs)
    )


def test_date_fast_paths_match_reference(spark):
    def parse_reference(text):
        match = re.match(r"[ \t]*([0-9]+)-[ \t]*([0-9]+)-[ \t]*([0-9]+)", text)
        if not match or max(map(len, match.groups())) > 4:
            return None
        year, month = divmod(int(match[1]) * 12 + int(match[2]) - 1, 12)
        cycles, year = divmod(year - 1, 400)
        ordinal = (
            date(year + 1, month + 1, 1).toordinal()
            + cycles * 146_097
            + int(match[3])
            - 1
        )
        return (
            date.fromordinal(ordinal) if 1 <= ordinal <= date.max.toordinal() else None
        )

    rng = random.Random(5)
    parts = (
        [
            "2016",
            "2016",
            "0000",
            "9999",
            "16",
            " 016",
            "+016",
            "-016",
            "20160",
            "02016",
            "2016000",
        ],
        ["-02", "-12", "-2", "- 2", "-13", "-", "-002", "-2 "],
        ["-29", "-31", "-5", "-00", "-", "- 5", "-005", "-00005"],
        ["", "", " ", "T", "T10:00", "-", "x", "\x7f", "\n"],
    )
    inputs = ["".join(map(rng.choice, parts)) for _ in range(6000)]
    expected_dates = list(map(parse_reference, inputs))
    assert evaluate_expression(spark, lenient_date("v"), inputs) == expected_dates
    expected_plain_dates = [
        day if str(day) == text else None for day, text in zip(expected_dates, inputs)
    ]
    assert evaluate_expression(spark, plain_date("v"), inputs) == expected_plain_dates


def test_only_intended_date_accepts_slash_separators(spark):
    parsed_dates = array(lenient_date("v"), intended_date("v"))
    assert_expression_results(
        spark,
        parsed_dates,
        {"2016/10/1": [None, date(2016, 10, 1)], "soon": [None, None]},
    )


def test_position_rank_is_exact_at_partition_and_offset_bounds(spark):
    partitions = [-(2**31), 0, 1, 2**31 - 1]
    offsets = [-(2**63), 0, 2**63 - 2, 2**63 - 1]
    positions = list(itertools.product(partitions, offsets))
    ranks = evaluate_expression(
        spark, position_rank(), positions, "msg_partition int, msg_offset bigint"
    )
    assert ranks == sorted(set(ranks))


def test_day_calculations_ignore_session_time_zone(spark):
    dates_spanning_dst = ("2016-03-12", "2016-03-14")
    assert_expression_results(
        spark, days_between("a", "b"), {dates_spanning_dst: 2}, "a string, b string"
    )
    timestamp_cases = {
        parse_utc("2017-01-01"): date(2017, 1, 1),
        parse_utc("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    assert_expression_results(spark, utc_day("v"), timestamp_cases, "v timestamp")


def test_formatted_timestamp_has_at_least_one_fractional_digit():
    assert format_timestamp(datetime(2021, 3, 4, 5, 6, 7)) == "2021-03-04 05:06:07.0"
    assert (
        format_timestamp(datetime(2021, 3, 4, 5, 6, 7, 20_000))
        == "2021-03-04 05:06:07.02"
    )


def test_invalid_utf8_decoding_matches_python(spark):
    tokens = [
        bytes([byte]) for byte in b"a\x80\xbf\xc0\xc2\xe0\xa0\xed\x9f\xf0\x90\xf4\xff"
    ]
    values = generate_fuzz_strings(tokens)
    expected = [value.decode(errors="replace") for value in values]
    assert evaluate_expression(spark, utf8_text("v"), values, "v binary") == expected


def test_line_extraction_and_field_splitting(spark):
    second_line_cases = {"a\nb\nc": "b", "a\r\nb\r\n": "b\r", "\n\n": "", "a\nb": None}
    assert_expression_results(spark, closed_line("v", 2), second_line_cases)
    assert_expression_results(
        spark,
        comma_fields("v", at_most=3),
        {"a,b,c,d": ["a", "b", "c,d"], ",": ["", ""]},
    )


def test_temperature_predicates(spark):
    predicates = array(is_warm("v"), is_finite("v"), is_plausible("v"))
    cases = {
        0.1: [True, True, True],
        0.0: [False, True, True],
        -999.9: [False, True, False],
        math.inf: [True, False, False],
        math.nan: [False, False, False],
        None: [False, None, None],
    }
    assert_expression_results(spark, predicates, cases, "v double")


def test_stay_class_boundaries(spark):
    lengths_by_code = {
        1: [-2, 0, 1],
        2: [2, 7],
        3: [8, 14],
        4: [15, 30],
        0: [31, 400, None],
    }
    cases = {
        days: code for code, lengths in lengths_by_code.items() for days in lengths
    }
    assert_expression_results(spark, STANDARD_SCHEME.code("v"), cases, "v int")


def test_most_popular_breaks_ties_by_tie_order(spark):
    cases = {
        (2, 2, 2, 2, 2): "SHORT_STAY",
        (1, 2, 2, 0, 0): "ERRONEOUS_DATA",
        (0, 1, 2, 2, 2): "STANDARD_STAY",
        (0, 0, 1, 2, 2): "STANDARD_EXTENDED_STAY",
        (0, 0, 0, 1, 2): "LONG_STAY",
        (0, 0, 0, 0, 0): None,
    }
    schema = ", ".join(
        f"{stay_class.count_column} bigint" for stay_class in STANDARD_SCHEME.classes
    )
    assert_expression_results(spark, STANDARD_SCHEME.most_popular(), cases, schema)


def test_ambiguous_stay_scheme_is_rejected():
    with pytest.raises(ValueError, match="code of its own"):
        StayScheme((SHORT,), SHORT, (SHORT.label, SHORT.label))
    with pytest.raises(ValueError, match="tie_order"):
        StayScheme((SHORT,), ERRONEOUS, (SHORT.label,))


def test_geohash_encoding(spark):
    schema = "longitude double, latitude double"
    cases = {
        (10.40744, 57.64911): "u4pr",
        (0.0, 0.0): "s000",
        (-1e-30, -1e-30): "7zzz",
        (180.0, 90.0): "zzzz",
        (-180.0, -90.0): "0000",
        (0.0, 90.5): None,
        (math.nan, 0.0): None,
    }
    assert_expression_results(spark, geo.geohash_of(), cases, schema)
    assert_expression_results(
        spark, geo.geohash_of(length=7), {(10.40744, 57.64911): "u4pruyd"}, schema
    )


def test_distance_across_antimeridian(spark):
    chord = geo.euclidean_distance(
        geo.point_in_space("a", "north"), geo.point_in_space("b", "north")
    )
    rows = [(179.5, -179.5, 0.0)]
    (distance,) = evaluate_expression(
        spark, geo.chord_to_arc(chord), rows, "a double, b double, north double"
    )
    assert distance == pytest.approx(math.radians(1) * geo.EARTH_RADIUS_KM, abs=1e-9)
