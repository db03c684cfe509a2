"""Input tables full of edge cases. All text here, broken or not, is made up for the tests."""

import random
from datetime import date, timedelta

from staylens.schemas import BOOKING_FIELDS
from staylens.sources.booking_files import HEADER
from tests.support import (
    HOTEL_HEADER,
    make_booking,
    make_file_line_rows,
    make_message,
    version,
)

HOTEL_IDS = [-5, 0, *range(1, 22), 2**63 - 1, -(2**63)]
DAYS = [date(2016, 11, 25) + timedelta(days) for days in range(55)]
SENT_TIMESTAMPS = [
    "2016-11-26",
    "2016-12-11",
    "2016-12-31 23:59:59.999",
    "2017-01-01",
    "2017-01-20 06:00",
]

EDGE_CASE_INTEGERS = [
    *(
        None,
        "",
        " 3 ",
        "+004",
        "2.9",
        "5.",
        ".5",
        "1e1",
        "n/a",
        "-",
        "\x7f6",
        "\t7\x00",
        "٣",
    ),
    "99999999999999999999",
]
EDGE_CASE_CHILD_COUNTS = ["-1", "3000000000", *EDGE_CASE_INTEGERS]
EDGE_CASE_DATES = (
    "|2016-12-1|2016-12-01 | 2016- 12-1|2016-12-02T10:00|2016-13-45|2016-00-00|16-12-01|2016/12/03"
    "|2016-12|9999-12-31|9999-12-32|0001-01-01|0000-12-31|0000-13-01|2016-12-00001|2016-02-30"
    "|1582-10-10|unknown|2016-12-é"
).split("|")
EDGE_CASE_READINGS = (
    "0|-0.0|NaN|-NaN|Infinity|-Infinity|1e999|1e-320|-999.9| 3.5d\r\n|.5F|5.|35|35.01|-20|90"
    "|nan|inf|3,5|21C||0x10|NaNd|1e"
).split("|")
NAMES = [
    *'Inn| inn |INN|Ünn|ünn||  |A;B|say "hi"|back\\slash|end\\|\\"|x\ry|"|#1|🌴'.split(
        "|"
    ),
    "Lodge, The",
]
ADDRESSES = [
    "1 Road",
    "",
    "1 Road, Floor 2",
    "1 Road, A, B",
    "1 Road, 7",
    "1 Road,,",
    "4,5,6",
]
PLACES = ["XA,Town", "XA,town", "XA,", ",Town", "XB,Port"]
COORDINATES = [
    *(
        "10.001,50.001",
        "10.004,50.003",
        "10.0010,5.0001e1",
        "10.03,50.01",
        "0,-0.0",
        "-0.0,0",
    ),
    *(
        "180,0.001",
        "-179.999,0",
        "45,90",
        "-120,89.999",
        "-1e-30,5e-4",
        "NaN,1",
        "1,Infinity",
    ),
    *("50,100", "1.25e7,2", "x,1", ","),
]
GEOHASHES = ["u0yz", "u0z9", "s000", "U0YZ", "", "u0yz\r", "2401"]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    bookings = [_random_booking(rng) for _ in range(1500)]
    return {
        "bookings": bookings + rng.choices(bookings, k=100),
        "booking_csv_lines": _random_delivery(rng),
        "hotel_messages": _generate_topic_messages(
            rng, [_random_hotel_payload(rng) for _ in range(160)]
        ),
        "weather_messages": _generate_topic_messages(
            rng, [_random_weather_payload(rng) for _ in range(1800)]
        ),
        "booking_feed": [
            version(row, arrival_no, rng.choice(SENT_TIMESTAMPS))
            for row, arrival_no in zip(
                bookings, rng.sample(range(-5, 5000), len(bookings))
            )
        ],
    }


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, odd_share: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < odd_share else default


def _random_hotel_id(rng: random.Random) -> str:
    return str(_maybe_edge_case(rng, rng.choice(HOTEL_IDS), [1], odd_share=0.2))


def _random_booking(rng: random.Random) -> dict:
    checkin_date = rng.choice(DAYS)
    nights = rng.choice([-2, 0, 1, 2, 3, 4, 7, 8, 14, 15, 30, 31, 90, 91])
    booked_at = f"{checkin_date - timedelta(rng.choice([-20, 0, 5, 90, 800]))} 10:00:00"
    return make_booking(
        hotel=_maybe_edge_case(rng, _random_hotel_id(rng), EDGE_CASE_INTEGERS, 0.05),
        checkin=_maybe_edge_case(rng, str(checkin_date), [None, *EDGE_CASE_DATES]),
        checkout=_maybe_edge_case(
            rng, str(checkin_date + timedelta(nights)), [None, *EDGE_CASE_DATES]
        ),
        year=rng.choice([2016, 2016, 2017, 2019]),
        id=_maybe_edge_case(rng, str(rng.randrange(1200)), EDGE_CASE_INTEGERS, 0.05),
        srch_children_cnt=_maybe_edge_case(
            rng, rng.choice("0012"), EDGE_CASE_CHILD_COUNTS
        ),
        date_time=_maybe_edge_case(rng, booked_at, [None, "soon"]),
        is_package=rng.choice(["0", "1", None]),
    )


def _random_delivery(rng: random.Random) -> list[dict]:
    def random_csv_line() -> str:
        note = rng.choice([None, '""', '"a;b"', '"say \\"hi\\""', " ünï "])
        row = _random_booking(rng) | {"guest_note": note}
        line = ";".join(row[name] or "" for name in BOOKING_FIELDS).replace("\x00", "")
        return _maybe_edge_case(
            rng, line, ["", " \t", HEADER, "7;cut", ";;;", "#1;2", f"{line};extra"]
        )

    paths = (
        "year=2016/a.csv|year=2016/b c+d%20é.csv|year=2016/[x]*.csv|year=2017/a.csv|year=0099/a.csv"
        "|year=2016/_a.csv|year=2016/_a=1.csv|year=2016/.a.csv|year=2016/.csv|year=2016/a.CSV"
        "|year=2016/a.csv.tmp|year=2016/old/a.csv|year=2016/day=1/a.csv|year=2016/dir.csv/a.csv"
        "|year=16/a.csv|year=20160/a.csv|Year=2016/a.csv|a.csv|../year=2016/a.csv|/year=2016/a.csv"
        "|year=2016/10:30.csv|year=2016/10%3A30.csv|year=2016/dir.csv/year=2016/a.csv"
    ).split("|")
    header_variants = [[HEADER], [HEADER], [HEADER.upper()], ["", "  ", HEADER], []]
    files = {
        path: [*rng.choice(header_variants), *(random_csv_line() for _ in range(60))]
        for path in paths
    }
    return make_file_line_rows(
        files | {"year=2016/header.csv": [HEADER], "year=2016/blank.csv": ["", " "]}
    )


def _random_hotel_payload(rng: random.Random) -> bytes | None:
    ids_with_record = HOTEL_IDS[:-6] + HOTEL_IDS[-2:]
    hotel_id = _maybe_edge_case(
        rng, rng.choice(ids_with_record), ["+1", "002", " 3", "x"]
    )
    field_choices = (NAMES, PLACES, ADDRESSES, COORDINATES, GEOHASHES)
    record = ",".join([str(hotel_id), *map(rng.choice, field_choices)])
    payload = f"{HOTEL_HEADER}\n{record}\n".encode()
    malformed_payloads = [
        *(None, b"", b"\n\n", b"h\n1,short\n", payload[:-1], payload + payload),
        payload.replace(b"Road", b"R\xff\xe2\x82d\xed\xa0\x80"),
    ]
    return _maybe_edge_case(rng, payload, malformed_payloads)


def _random_weather_payload(rng: random.Random) -> bytes | None:
    hotel_id = _maybe_edge_case(
        rng, _random_hotel_id(rng), ["+1", "002", " 3", "4.0", ""], 0.05
    )
    day = _maybe_edge_case(rng, rng.choice(DAYS), EDGE_CASE_DATES)
    reading = _maybe_edge_case(rng, round(rng.gauss(6, 9), 1), EDGE_CASE_READINGS, 0.2)
    payload = f"{hotel_id},{day},{reading}".encode().replace(
        b"20,", b"21,", hotel_id == "20"
    )
    return _maybe_edge_case(
        rng, payload, [None, b"", b"1,2016-12-01", b"1,\xff\xf0\x9f,4"], 0.02
    )


def _generate_topic_messages(
    rng: random.Random, payloads: list[bytes | None]
) -> list[dict]:
    """Build messages with some duplicates and non-contiguous offsets that span a chunk boundary."""
    sent_payloads = [
        payload for payload in payloads for _ in range(_maybe_edge_case(rng, 1, [2, 3]))
    ]
    first_offset = 2**31 - len(sent_payloads)
    return [
        make_message(
            payload, first_offset + 2 * i, rng.randrange(3), rng.choice(SENT_TIMESTAMPS)
        )
        for i, payload in enumerate(sent_payloads)
    ]
