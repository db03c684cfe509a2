"""Read message topics from Kafka or a Parquet copy into a common schema."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from staylens.schemas import MESSAGES_SCHEMA
from staylens.sources.tables import read_table, stream_table
from staylens.storage.workspace import materialize

# Maps partition to offset. It stays small, as a topic has few partitions regardless of its size.
Offsets = Mapping[int, int]

# The Kafka source's columns in message schema order, and its sentinels for unbounded offsets.
KAFKA_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)
EARLIEST = -2
LATEST = -1

# Without these, one task would read a whole partition and one micro-batch the whole backlog.
KAFKA_LIMITS = {
    "maxRecordsPerPartition": "5000000",
    "maxOffsetsPerTrigger": "1000000000",
}


@dataclass(frozen=True)
class StoredTopic:
    """Reader for a topic that was copied into a Parquet table."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(
        self, start: Offsets | None = None, end: Offsets | None = None
    ) -> DataFrame:
        """Read messages from ``start`` (inclusive) to ``end`` (exclusive), unbounded if omitted."""
        messages = read_table(self.spark, self.path, MESSAGES_SCHEMA)
        partition = col("msg_partition")
        offset = col("msg_offset")
        # Pair each exact bound with a looser one that can be pushed down to skip Parquet row groups.
        if start:
            messages = messages.filter(
                ~partition.isin(*start) | (offset >= min(start.values()))
            )
            messages = messages.filter(
                ~partition.isin(*start) | (offset >= _lookup_partition_offset(start))
            )
        if end:
            messages = messages.filter(
                ~partition.isin(*end) | (offset < max(end.values()))
            )
            messages = messages.filter(
                ~partition.isin(*end) | (offset < _lookup_partition_offset(end))
            )
        return messages

    def stream(self) -> DataFrame:
        """Stream all messages as they arrive."""
        return stream_table(
            self.spark, self.path, MESSAGES_SCHEMA, self.files_per_batch
        )


@dataclass(frozen=True)
class KafkaTopic:
    """Reader for a Kafka topic. The session needs the ``spark-sql-kafka`` package.

    The Kafka source requires offsets for all partitions or none, so reading an offset range first
    fetches the partition list from the brokers. ``options`` are passed through to the source, for
    credentials or to override :data:`KAFKA_LIMITS`.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    source_format: str = "kafka"

    def read(
        self, start: Offsets | None = None, end: Offsets | None = None
    ) -> DataFrame:
        """Read messages from ``start`` (inclusive) to ``end`` (exclusive), unbounded if omitted.

        The result is materialized eagerly, because a live topic's end offsets keep advancing and
        all outputs of a run must be computed from the same snapshot.
        """
        reader = self.spark.read.format(self.source_format).options(
            **self._connection(),
            startingOffsets=self._bound(start, EARLIEST) if start else "earliest",
            endingOffsets=self._bound(end, LATEST) if end else "latest",
        )
        return materialize(_to_message_schema(reader.load()), "topic")

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""
        reader = self.spark.readStream.format(self.source_format)
        return _to_message_schema(
            reader.options(**self._connection(), startingOffsets="earliest").load()
        )

    def partitions(self) -> list[int]:
        """List the current partitions, including empty ones, using the connector's AdminClient."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self._connection().items():
            if key.startswith("kafka."):
                properties.put(key.removeprefix("kafka."), value)
        admin = jvm.org.apache.kafka.clients.admin.AdminClient.create(properties)
        try:
            description = (
                admin.describeTopics([self.name]).allTopicNames().get()[self.name]
            )
            return sorted(info.partition() for info in description.partitions())
        finally:
            admin.close()

    def _connection(self) -> dict[str, str]:
        required_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        return {**KAFKA_LIMITS, **self.options, **required_options}

    def _bound(self, offsets: Offsets, default_offset: int) -> str:
        all_offsets = {**dict.fromkeys(self.partitions(), default_offset), **offsets}
        return json.dumps({self.name: all_offsets})


Topic = StoredTopic | KafkaTopic


def get_next_offsets(messages: DataFrame) -> dict[int, int]:
    """Return the starting offset of the next read for each non-empty partition."""
    return dict(
        messages.groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
    )


def get_offsets_for_timestamp(
    messages: DataFrame, timestamp: datetime
) -> dict[int, int]:
    """Return each partition's lowest offset with a message time at or after ``timestamp``, if any."""
    messages_since = messages.filter(col("msg_time") >= timestamp)
    return dict(
        messages_since.groupBy("msg_partition").agg(F.min("msg_offset")).collect()
    )


def _lookup_partition_offset(offsets: Offsets) -> Column:
    entries = ", ".join(
        f"{int(partition)}, {int(offset)}L" for partition, offset in offsets.items()
    )
    return expr(f"try_element_at(map({entries}), msg_partition)")


def _to_message_schema(records: DataFrame) -> DataFrame:
    return records.select(*KAFKA_COLUMNS).toDF(*MESSAGES_SCHEMA.names)
