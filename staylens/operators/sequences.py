"""Comparing neighbouring messages without sorting a whole key's messages in one task.

Messages are cut into chunks of consecutive offsets. An offset occurs once in its partition, so a
chunk has at most ``2 ** chunk_bits`` rows. Neighbours are compared inside each chunk, and the
chunks are then stitched together from one summary row each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lag,
    max_by,
    min_by,
    shiftright,
    struct,
)

from staylens.schemas import POSITION_COLUMNS

CHUNK_BITS = 18


def profile_partitions(
    messages: DataFrame, keys: Sequence[str] = (), chunk_bits: int = CHUNK_BITS
) -> DataFrame:
    """Per partition: its messages, offset range, skipped offsets, null values and disorder.

    A message is out of order if its time is before that of the message at the next lower offset.
    """
    partition = [*keys, "msg_partition"]
    in_chunk = Window.partitionBy(*partition, "chunk").orderBy("msg_offset")
    chunks = (
        messages.select(
            *keys,
            *POSITION_COLUMNS,
            "msg_time",
            isnull("msg_value").alias("is_null"),
            _chunk_id(chunk_bits),
        )
        .withColumn("steps_back", col("msg_time") < lag("msg_time").over(in_chunk))
        .groupBy(*partition, "chunk")
        .agg(
            count("*").alias("message_cnt"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if("is_null").alias("null_value_cnt"),
            count_if("steps_back").alias("inner_cnt"),
            min_by("msg_time", "msg_offset").alias("first_time"),
            max_by("msg_time", "msg_offset").alias("last_time"),
        )
    )
    across = Window.partitionBy(*partition).orderBy("chunk")
    offset_span = F.max("last_offset") - F.min("first_offset")
    return (
        chunks.withColumn(
            "steps_back", col("first_time") < lag("last_time").over(across)
        )
        .groupBy(*partition)
        .agg(
            F.sum("message_cnt").alias("message_cnt"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (offset_span - (F.sum("message_cnt") - 1)).alias("skipped_offsets"),
            F.sum("null_value_cnt").alias("null_value_cnt"),
            (F.sum("inner_cnt") + count_if("steps_back")).alias("out_of_order_cnt"),
        )
    )


def build_version_history(
    records: DataFrame, key: str, values: Sequence[str], chunk_bits: int = CHUNK_BITS
) -> DataFrame:
    """One row per run of a key's consecutive records with equal values.

    A row has the key, the values and position of the run's first record, ``version_no`` from 1,
    ``message_cnt`` and ``is_current``. NaN equals NaN and 0 equals -0.
    """
    chunk = [key, "msg_partition", "chunk"]
    in_chunk = Window.partitionBy(*chunk).orderBy("msg_offset")
    runs = (
        records.select(
            key,
            *POSITION_COLUMNS,
            struct(*values).alias("content"),
            _chunk_id(chunk_bits),
        )
        # The join below would add this filter to only one side, and both would scan the records.
        .filter(" AND ".join(f"`{name}` IS NOT NULL" for name in chunk))
        .withColumn("changed", col("content") != lag("content").over(in_chunk))
        .withColumn("step", count_if("changed").over(in_chunk))
        .groupBy(*chunk, "step")
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            min_by("content", "msg_offset").alias("content"),
            count("*").alias("message_cnt"),
        )
    )
    first = min_by(struct("content", *POSITION_COLUMNS), struct(*POSITION_COLUMNS))
    return (
        runs.join(_version_numbers(runs, key), chunk)
        .withColumn("version_no", (col("opening_version") + col("step")).cast("int"))
        .groupBy(key, "version_no", "last_version")
        .agg(first.alias("first"), F.sum("message_cnt").alias("message_cnt"))
        .select(
            key,
            "first.content.*",
            "version_no",
            *(f"first.{name}" for name in POSITION_COLUMNS),
            "message_cnt",
            (col("version_no") == col("last_version")).alias("is_current"),
        )
    )


def _version_numbers(runs: DataFrame, key: str) -> DataFrame:
    """Per chunk, the version that it opens with and the key's last version."""
    whole_key = Window.partitionBy(key)
    across = whole_key.orderBy("msg_partition", "chunk")
    continues = col("opening").eqNullSafe(lag("closing").over(across))
    return (
        runs.groupBy(key, "msg_partition", "chunk")
        .agg(
            min_by("content", "step").alias("opening"),
            max_by("content", "step").alias("closing"),
            F.max("step").alias("steps"),
        )
        .withColumn("started", col("steps") + (~continues).cast("int"))
        .select(
            key,
            "msg_partition",
            "chunk",
            (F.sum("started").over(across) - col("steps")).alias("opening_version"),
            F.sum("started").over(whole_key).alias("last_version"),
        )
    )


def _chunk_id(chunk_bits: int) -> Column:
    return shiftright("msg_offset", chunk_bits).alias("chunk")
