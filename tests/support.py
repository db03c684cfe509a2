"""Helpers for building test data and comparing results against the reference SQL."""

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens import plain_sql
from staylens.schemas import (
    BOOKING_FEED_SCHEMA,
    BOOKING_FIELDS,
    DELIVERY_LINES_SCHEMA,
    MESSAGES_SCHEMA,
    RAW_BOOKINGS_SCHEMA,
)

TABLE_SCHEMAS = {
    "bookings": RAW_BOOKINGS_SCHEMA,
    "booking_csv_lines": DELIVERY_LINES_SCHEMA,
    "hotel_messages": MESSAGES_SCHEMA,
    "weather_messages": MESSAGES_SCHEMA,
    "booking_feed": BOOKING_FEED_SCHEMA,
}
HOTEL_HEADER = "Id,Name,Country,City,Address,Longitude,Latitude,Geohash"


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_booking(
    hotel="1", checkin="2016-06-01", checkout="2016-06-04", year=2016, **fields
) -> dict:
    """Build a raw booking record, defaulting to a valid three-day stay."""
    defaults = dict.fromkeys(BOOKING_FIELDS) | {"id": "1", "srch_children_cnt": "0"}
    stay = {
        "hotel_id": hotel,
        "srch_ci": checkin,
        "srch_co": checkout,
        "folder_year": year,
    }
    return defaults | stay | fields


def version(row: dict, arrival_no: int, received="2016-05-01") -> dict:
    """Convert a raw booking to a booking feed row by adding arrival metadata."""
    return row | {"arrival_no": arrival_no, "received_at": parse_utc(received)}


def make_booking_line(*args, **fields) -> str:
    row = make_booking(*args, **fields)
    return ";".join(row[name] or "" for name in BOOKING_FIELDS)


def make_file_line_rows(files: dict[str, Sequence[str]]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_files(root: Path, files: dict[str, Sequence[str]]) -> str:
    for path, lines in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(root)


def make_message(
    value: str | bytes | None, offset: int, partition=0, sent="2016-06-02"
) -> dict:
    return {
        "msg_key": None,
        "msg_value": value.encode() if isinstance(value, str) else value,
        "topic": "test",
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": parse_utc(sent),
        "msg_time_type": 0,
    }


def make_messages(values: Iterable[str | bytes | None], **kwargs) -> list[dict]:
    """Build one message per value, at consecutive offsets in a single partition."""
    return [
        make_message(value, offset, **kwargs) for offset, value in enumerate(values)
    ]


def hotel_value(record: str) -> str:
    return f"{HOTEL_HEADER}\n{record}\n"


def hotel(
    hotel_id, name="Inn", longitude=10.0, latitude=50.0, place="XA,Town", geohash="u0z0"
):
    """Build the CSV payload of a hotel message."""
    return hotel_value(
        f"{hotel_id},{name},{place},1 Road,{longitude},{latitude},{geohash}"
    )


def make_arrow_table(rows: Sequence[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_table_files(folder: Path, **tables: Sequence[dict]) -> str:
    """Append a Parquet file to each given table and create any other missing tables as empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(tables.get(name, []), schema), table_dir / file_name
            )
    return str(folder)


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, in a sort order that tolerates floating-point rounding."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert column names, types and rows match, with float tolerance and NaN equal to NaN."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def get_final_plan(result: DataFrame) -> str:
    """Return the final adaptive (AQE) physical plan of an already executed DataFrame."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


class SqlOracle:
    """Run reference SQL in DuckDB over a data directory, materializing each statement once."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self._duckdb = duckdb.connect()
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self._duckdb.read_parquet(str(files)).create_view(name)

    def result(self, name: str) -> pa.Table:
        return self.query(f"FROM {name}", name)

    def query(self, sql: str, *dependencies: str) -> pa.Table:
        for name in dependencies:
            for table_name in (*plain_sql.resolve_dependencies(name), name):
                table_sql = plain_sql.get_raw_sql(table_name)
                self._duckdb.execute(
                    f"CREATE TABLE IF NOT EXISTS {table_name} AS\n{table_sql}"
                )
        return self._duckdb.sql(sql).to_arrow_table()
