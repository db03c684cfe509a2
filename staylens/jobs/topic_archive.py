"""Incrementally archive topics to durable storage before broker retention expires."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, when

from staylens.inputs import Inputs
from staylens.jobs.upserts import SECOND_LOAD_FROM
from staylens.session import run_concurrently
from staylens.sources.topics import Offsets, Topic, get_next_offsets
from staylens.storage.table_store import Changes, Table, TableStore
from staylens.storage.workspace import new_scratch_path

ARCHIVE = Table("archived_messages")


def archive_topics(
    store: TableStore,
    topics: Mapping[str, Topic],
    end_offsets: Mapping[str, Offsets] | None = None,
) -> None:
    """Append each topic's raw messages from its committed offsets up to its ``end_offsets``.

    A partition with no committed offset is read from the beginning, so new partitions are picked up
    automatically. Messages are tagged with ``source`` (their key in ``topics``) and ``run_no``.
    Messages and offsets are committed atomically, so a failed run is safe to retry.
    """
    run_no = store.bookmark("runs", 0) + 1

    def read_batch(source: str) -> tuple[DataFrame, Offsets]:
        start_offsets = {
            int(part): offset
            for part, offset in store.bookmark(f"offsets of {source}", {}).items()
        }
        messages = topics[source].read(start_offsets, (end_offsets or {}).get(source))
        tagged = messages.withColumns({"source": lit(source), "run_no": lit(run_no)})
        return tagged, start_offsets | get_next_offsets(messages)

    batches, next_offsets = zip(
        *run_concurrently(store.spark, *(partial(read_batch, s) for s in topics))
    )
    bookmarks = {
        f"offsets of {source}": offsets for source, offsets in zip(topics, next_offsets)
    }
    messages = reduce(DataFrame.unionByName, batches)
    store.commit(Changes({ARCHIVE: messages}, bookmarks=bookmarks | {"runs": run_no}))


def describe_archive(store: TableStore) -> DataFrame:
    """Return archive statistics per topic partition and run, flagging each partition's first run."""
    first_run = F.min("run_no").over(Window.partitionBy("source", "msg_partition"))
    return (
        store.read(ARCHIVE)
        .groupBy("source", "msg_partition", "run_no")
        .agg(
            count("*").alias("message_cnt"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("value_bytes"),
        )
        .withColumn("is_new_partition", col("run_no") == first_run)
    )


def _end_offsets_before(topic: Topic, moment: datetime) -> dict[int, int]:
    """Return a topic's end offsets as of ``moment``, as if its last partition did not exist yet."""
    cutoff = F.min(when(col("msg_time") >= moment, col("msg_offset")))
    partitions = (
        topic.read().groupBy("msg_partition").agg(F.min("msg_offset"), cutoff).collect()
    )
    end_offsets = {
        partition: offset for partition, _, offset in partitions if offset is not None
    }
    return end_offsets | {
        partition: earliest for partition, earliest, _ in sorted(partitions)[-1:]
    }


def topic_archive_resume(
    spark: SparkSession,
    data_dir: str | Inputs,
    second_run_from: datetime = SECOND_LOAD_FROM,
    store_dir: str | None = None,
) -> DataFrame:
    """Archive both topics in two runs, simulating new messages and a new partition in between."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "topic-archive"))
    inputs = Inputs.from_tables(spark, data_dir)
    topics = {"hotel": inputs.hotel_topic, "weather": inputs.weather_topic}
    if not store.has(ARCHIVE):
        offset_lookups = (
            partial(_end_offsets_before, topic, second_run_from)
            for topic in topics.values()
        )
        archive_topics(
            store, topics, dict(zip(topics, run_concurrently(spark, *offset_lookups)))
        )
    archive_topics(store, topics)
    return describe_archive(store)
