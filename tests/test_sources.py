import json
from datetime import datetime
from unittest.mock import MagicMock

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    SimpleDataSourceStreamReader,
)

from staylens.schemas import DELIVERY_LINES_SCHEMA, MESSAGES_SCHEMA, RAW_BOOKINGS_SCHEMA
from staylens.sources.archive import restore_delivery
from staylens.sources.booking_files import HEADER, BookingFiles
from staylens.sources.tables import BookingTable, read_delivery_lines, table_path
from staylens.sources.topics import (
    KafkaTopic,
    StoredTopic,
    get_next_offsets,
    get_offsets_for_timestamp,
)
from tests.support import (
    append_table_files,
    assert_same_rows,
    make_booking,
    make_booking_line,
    make_file_line_rows,
    make_dataframe,
    make_message,
    rows_of,
    parse_utc,
    write_files,
)


def test_lists_only_data_files_for_requested_year(spark, tmp_path):
    lines = [HEADER, make_booking_line()]
    ignored_paths = [
        "year=2016/_a.csv",
        "year=2016/a.csv.tmp",
        "year=2016/old/a.csv",
        "year=2015/a.txt",
    ]
    paths = ["year=2016/a.csv", "year=2017/a.csv", *ignored_paths]
    root = write_files(tmp_path, dict.fromkeys(paths, lines))
    source = BookingFiles(spark, root)
    (input_file,) = source.read(2016).inputFiles()
    assert input_file.endswith("/year=2016/a.csv")
    assert source.years() == [2016, 2017]
    assert source.read(2015).isEmpty()
    assert source.read(2015).dtypes == source.read(2016).dtypes


def test_missing_bookings_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        BookingFiles(spark, str(tmp_path / "absent")).read(2016)


def test_splitting_files_into_volumes_preserves_rows(spark, awkward):
    delivery = restore_delivery(
        read_delivery_lines(spark, awkward.data_dir), volume_bits=1
    )
    assert_same_rows(
        delivery.read(2016).drop("folder_year"), awkward.result("scan_bookings_csv")
    )


def test_restore_delivery_prevents_path_traversal(spark, tmp_path):
    traversal_path = "../" * 12 + f"{tmp_path}/escaped.csv".lstrip("/")
    restore_delivery(
        make_dataframe(
            spark,
            make_file_line_rows({traversal_path: [HEADER]}),
            DELIVERY_LINES_SCHEMA,
        )
    )
    assert not list(tmp_path.iterdir())


def test_year_partitioned_table_supports_pruning_and_streaming(spark, tmp_path):
    raw_df = make_dataframe(
        spark, [make_booking(year=2016), make_booking(year=2017)], RAW_BOOKINGS_SCHEMA
    )
    raw_df.write.partitionBy("folder_year").parquet(str(tmp_path / "bookings"))
    table = BookingTable(spark, str(tmp_path / "bookings"))
    assert rows_of(table.read(2017).select("folder_year")) == [(2017,)]

    writer = table.stream().writeStream.trigger(availableNow=True)
    query = writer.start(
        str(tmp_path / "copy"), checkpointLocation=str(tmp_path / "state")
    )
    query.awaitTermination()
    assert_same_rows(spark.read.parquet(str(tmp_path / "copy")), raw_df)


def test_parquet_topic_reads_offset_range(spark, tmp_path):
    messages = [
        make_message("", offset, partition, sent=f"{2015 + offset + partition}-01-01")
        for partition in range(3)
        for offset in range(3)
    ]
    data_dir = append_table_files(tmp_path, hotel_messages=messages)
    topic = StoredTopic(spark, table_path(data_dir, "hotel_messages"))
    bounded_df = topic.read(start={0: 2, 1: 1}, end={1: 2, 2: 1})
    assert rows_of(bounded_df.select("msg_partition", "msg_offset")) == [
        (0, 2),
        (1, 1),
        (2, 0),
    ]
    assert get_next_offsets(bounded_df) == {0: 3, 1: 2, 2: 1}
    assert get_offsets_for_timestamp(topic.read(), parse_utc("2018-01-01")) == {
        1: 2,
        2: 1,
    }


@pytest.fixture(scope="module")
def kafka_topic(spark) -> KafkaTopic:
    class Echo(DataSource):
        """Fake Kafka connector that emits one record whose value is its options as JSON."""

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def record(self):
            value = json.dumps(dict(self.options)).encode()
            return None, value, "weather", 1, 5, datetime(2016, 1, 1), 0

        def reader(self, schema):
            record = self.record()

            class Reader(DataSourceReader):
                def read(self, partition):
                    yield record

            return Reader()

        def simpleStreamReader(self, schema):
            record = self.record()

            class Reader(SimpleDataSourceStreamReader):
                def initialOffset(self):
                    return {"sent": 0}

                def read(self, start):
                    return iter([record][start["sent"] :]), {"sent": 1}

            return Reader()

    class TwoPartitionTopic(KafkaTopic):
        def partitions(self):
            return [0, 1]

    spark.dataSource.register(Echo)
    return TwoPartitionTopic(
        spark,
        "broker.invalid:9092",
        "weather",
        options={"maxOffsetsPerTrigger": "7"},
        source_format="Echo",
    )


KAFKA_OPTIONS = {
    "kafka.bootstrap.servers": "broker.invalid:9092",
    "subscribe": "weather",
    "maxrecordsperpartition": "5000000",
    "maxoffsetspertrigger": "7",
}


def test_kafka_topic_forwards_offset_range_and_renames_columns(kafka_topic):
    messages_df = kafka_topic.read(start={1: 5})
    assert messages_df.schema == MESSAGES_SCHEMA
    assert json.loads(messages_df.first().msg_value) == KAFKA_OPTIONS | {
        "startingoffsets": '{"weather": {"0": -2, "1": 5}}',
        "endingoffsets": "latest",
    }


def test_kafka_partition_lookup_uses_topic_credentials():
    mock_spark = MagicMock()
    admin = (
        mock_spark._jvm.org.apache.kafka.clients.admin.AdminClient.create.return_value
    )
    partitions = [
        MagicMock(**{"partition.return_value": partition_id})
        for partition_id in (2, 0, 1)
    ]
    admin.describeTopics().allTopicNames().get()[
        "weather"
    ].partitions.return_value = partitions
    topic = KafkaTopic(
        mock_spark, "broker.invalid", "weather", {"kafka.security.protocol": "SSL"}
    )
    assert topic.partitions() == [0, 1, 2] and admin.close.called
    admin_config = dict(
        call.args for call in mock_spark._jvm.java.util.Properties().put.mock_calls
    )
    assert admin_config == {
        "security.protocol": "SSL",
        "bootstrap.servers": "broker.invalid",
    }


def test_kafka_stream_starts_at_earliest_offset(spark, kafka_topic, tmp_path):
    writer = kafka_topic.stream().writeStream
    query = writer.start(
        str(tmp_path / "copy"), checkpointLocation=str(tmp_path / "state")
    )
    query.processAllAvailable()
    query.stop()
    (message,) = StoredTopic(spark, str(tmp_path / "copy")).read().collect()
    assert json.loads(message.msg_value) == KAFKA_OPTIONS | {
        "startingoffsets": "earliest"
    }
