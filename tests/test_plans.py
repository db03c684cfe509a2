"""Scalability tests for the physical plans: scan pruning, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql.functions import input_file_name, lit, spark_partition_id

from staylens import Inputs
from staylens.catalog import REPORTS
from staylens.operators import proximity
from staylens.operators.lookup import prefilter_by_keys
from staylens.operators.sequences import build_version_history
from staylens.plans.counting import count_warm_bookings
from staylens.records.hotels import HOTEL_DETAILS
from staylens.storage.workspace import materialize
from staylens.streaming.arriving_bookings import (
    start_booking_files_stream,
    read_warm_bookings,
)
from staylens.streaming.micro_batches import await_queries
from tests.support import (
    append_table_files,
    make_booking,
    get_final_plan,
    hotel,
    make_messages,
    rows_of,
)

BOOKING_CNT = 60_000
TOPIC_SCAN = "FileScan parquet [msg_value"

# AQE skew join thresholds, scaled down to match the test data.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Write a third of the bookings to one warm hotel-day key and a third to a key with no weather."""
    data_dir = tmp_path_factory.mktemp("skewed")
    hotel_ids = [(1, 2, 3 + i % 1000)[i % 3] for i in range(BOOKING_CNT)]
    bookings = [
        make_booking(str(hotel_id), id=str(i)) for i, hotel_id in enumerate(hotel_ids)
    ]
    for part in range(8):
        append_table_files(data_dir, bookings=bookings[part::8])
    readings = [f"{hotel_id},2016-06-01,20" for hotel_id in range(1, 1003, 2)]
    return append_table_files(
        data_dir,
        weather_messages=make_messages(readings),
        hotel_messages=make_messages([hotel(1)]),
    )


def test_summary_pushes_down_year_filter_and_prunes_columns(spark, sample, settings):
    inputs = Inputs.from_tables(spark, sample.data_dir, 2016)
    with settings({"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_final_plan(count_warm_bookings(inputs.bookings, inputs.weather))
    assert "EqualTo(folder_year,2016)" in plan
    assert [
        re.findall(r"(\w+):", scan) for scan in re.findall(r"ReadSchema: (.*)", plan)
    ] == [
        ["id", "srch_ci", "srch_co", "srch_children_cnt", "hotel_id", "folder_year"],
        ["msg_value", "msg_partition", "msg_offset"],
    ]


def test_summary_aggregates_before_all_three_shuffles(spark, sample):
    inputs = Inputs.from_tables(spark, sample.data_dir, 2016)
    plan = get_final_plan(count_warm_bookings(inputs.bookings, inputs.weather))
    assert re.findall(r"Exchange .*\n\W+(\w+)", plan) == ["HashAggregate"] * 3
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "bookings_without_weather",
        "checkin_weather_asof",
        "summary_with_rescued_weather",
        "whole_stay_weather",
    ],
)
def test_report_scans_reused_topic_once(spark, sample, name):
    result_df = REPORTS[name](spark, sample.data_dir)
    result_df.toArrow()
    assert get_final_plan(result_df).count(TOPIC_SCAN) == 1


def test_drilldown_uses_broadcast_join_without_shuffling_bookings(
    spark, settings, skewed_dir
):
    with settings(SMALL_CLUSTER_CONF):
        plan = get_final_plan(
            REPORTS["hotel_drilldown"](spark, skewed_dir, only_with_children=False)
        )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_deduplicated_bookings_are_aggregated_by_day_before_weather_join(spark, sample):
    plan = get_final_plan(REPORTS["summary_without_repeats"](spark, sample.data_dir))
    join_subtree = plan.partition("SortMergeJoin")[2]
    grouping_keys = re.search(r"HashAggregate\(keys=\[(.*?)\]", join_subtree)[1]
    assert re.findall(r"(\w+)#", grouping_keys) == [
        "folder_year",
        "hotel_id",
        "checkin",
    ]


def test_districts_do_not_broadcast_neighbouring_cells_or_hotels(
    spark, tmp_path, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df, purpose):
        plans.append(get_final_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(proximity, "materialize", capture_plan_and_materialize)
    latitudes = {1: 50.0, 2: 50.004, 3: 50.008, 4: 50.02}
    data_dir = append_table_files(
        tmp_path,
        bookings=[make_booking("3")],
        hotel_messages=make_messages(
            hotel(hotel_id, latitude=lat) for hotel_id, lat in latitudes.items()
        ),
        weather_messages=make_messages(["3,2016-06-01,20"]),
    )
    result_df = REPORTS["hotel_districts"](spark, data_dir)
    assert rows_of(result_df) == [(1, 3, 1, 0, "STANDARD_STAY"), (4, 1, 0, 0, None)]
    assert any("Generate explode" in plan for plan in plans)
    for plan in (*plans, get_final_plan(result_df)):
        assert "BroadcastExchange" not in plan


def test_version_history_scans_hotel_topic_once(spark, sample):
    hotels_df = Inputs.from_tables(spark, sample.data_dir).screened_hotels.accepted
    history_df = build_version_history(hotels_df, "hotel_id", HOTEL_DETAILS)
    history_df.toArrow()
    assert get_final_plan(history_df).count(TOPIC_SCAN) == 1


@pytest.mark.parametrize(
    "name",
    [
        "bookings_cleaned",
        "bookings_without_weather",
        "checkin_weather_asof",
        "whole_stay_weather",
    ],
)
def test_skewed_join_key_is_split_across_tasks(spark, settings, skewed_dir, name):
    with settings(SMALL_CLUSTER_CONF):
        result_df = REPORTS[name](spark, skewed_dir).withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = (
            result_df.toArrow()["task"].value_counts().field("counts").to_pylist()
        )
    assert sum(rows_per_task) >= BOOKING_CNT / 3
    assert max(rows_per_task) <= BOOKING_CNT / 3 / 4
    joins = re.findall(r"SortMergeJoin(\S*)", get_final_plan(result_df))
    assert joins and set(joins) == {"(skew=true)"}


def test_streaming_splits_skewed_join_key_across_tasks(
    spark, settings, skewed_dir, tmp_path
):
    inputs = Inputs.from_tables(spark, skewed_dir)
    stream_df = inputs.booking_source.stream().withColumn(
        "file_path", lit("year=2016/a.csv")
    )
    with settings(SMALL_CLUSTER_CONF):
        await_queries(
            start_booking_files_stream(stream_df, inputs.weather, str(tmp_path))
        )
    warm_bookings_df = read_warm_bookings(spark, str(tmp_path))
    rows_per_task = dict(
        warm_bookings_df.groupBy(input_file_name()).count().collect()
    ).values()
    assert sum(rows_per_task) >= BOOKING_CNT / 3
    assert max(rows_per_task) <= BOOKING_CNT / 3 / 4


@pytest.mark.parametrize(
    ("max_keys", "row_cnt", "is_broadcast"), [(3, 3, True), (2, 1000, False)]
)
def test_prefilter_broadcasts_keys_only_within_limit(
    spark, max_keys, row_cnt, is_broadcast
):
    filtered_df = prefilter_by_keys(
        spark.range(1000), ["id"], spark.range(3).toDF("key"), max_keys
    )
    assert len(filtered_df.collect()) == row_cnt
    assert ("Broadcast" in get_final_plan(filtered_df)) == is_broadcast
    assert "Exchange hashpartitioning" not in get_final_plan(filtered_df)
