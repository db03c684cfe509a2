"""Tests that compare each report with its reference SQL query and run it on empty tables."""

import re
from pathlib import Path

import pytest

from staylens import plain_sql
from staylens.catalog import REPORTS
from tests.support import append_table_files, assert_same_rows, get_final_plan

TIMESTAMPED_REPORTS = {
    "hotel_stay_summary": "unstamped_summary",
    "hotel_stay_summary_files": "unstamped_delivery_summary",
}
EMPTY_INPUT_ROW_COUNTS = {
    "profile_counts": 1,
    "approx_profile_counts": 1,
    "strict_run_check": 4,
    "input_column_profile": 26,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return append_table_files(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name in plain_sql.names()]
)
def test_report_matches_reference_sql(spark, tables, name):
    expected = tables.result(name)
    assert expected.num_rows > 0
    result_df = REPORTS[name](spark, tables.data_dir)
    assert_same_rows(result_df, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_final_plan(result_df)
    )


@pytest.mark.parametrize("name", TIMESTAMPED_REPORTS)
def test_summary_matches_reference_sql_and_has_single_timestamp(spark, tables, name):
    summary = REPORTS[name](spark, tables.data_dir).toArrow()
    (timestamp,) = set(summary[0].to_pylist())
    assert summary.schema.names[0] == "timestamp"
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d+", timestamp)
    assert_same_rows(
        summary.drop_columns("timestamp"), tables.result(TIMESTAMPED_REPORTS[name])
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_empty_tables(spark, empty_dir, name):
    assert len(REPORTS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


def test_build_query_includes_dependencies(awkward):
    actual = awkward.query(plain_sql.build_query("summary_preview_top20"))
    assert_same_rows(actual, awkward.result("summary_preview_top20"))


def test_readme_lists_every_report():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert re.findall(r"^\| \[`(\w+)`\]", readme, re.MULTILINE) == list(REPORTS)
