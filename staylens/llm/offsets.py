"""Running totals and row numbers over groups of any size, without sorting a group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, xxhash64

from staylens.llm.columns import content_hash

BUCKETS_PER_PARTITION = 16


def with_offsets(
    df: DataFrame, group_cols: list[str], order_cols: list[Column], amount: Column
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount`` within each group of wrapped rows.

    Rows are sorted by the hash of ``order_cols``, then by ``order_cols``, then by content hash. The
    leading hash bits split each group into evenly sized buckets. A first pass over only the needed
    columns computes the bucket totals, and the full rows are shuffled once. The result is
    independent of input partitioning and bucket count, so task retries are deterministic.
    ``group_cols`` must not contain nulls.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = (BUCKETS_PER_PARTITION * num_partitions - 1).bit_length()
    sort_hash = xxhash64(*order_cols)
    bucketed = df.withColumns(
        {
            "_lot": sort_hash,
            "_bucket": shiftright(sort_hash, 64 - bucket_bits),
            "_amount": amount.cast("long"),
        }
    )
    bucket_cols = [*group_cols, "_bucket"]
    bucket_offsets = (
        bucketed.groupBy(bucket_cols)
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            *bucket_cols,
            _exclusive_prefix_sum(group_cols, [col("_bucket")]).alias("_start")
        )
    )
    sort_keys = [col("_lot"), *order_cols, col("_amount"), content_hash(df)]
    offset = col("_start") + _exclusive_prefix_sum(bucket_cols, sort_keys)
    return bucketed.join(bucket_offsets, bucket_cols).select(
        *df.columns, offset.alias("offset")
    )


def _exclusive_prefix_sum(group_cols: list[str], order_cols: list[Column]) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_amount").over(window) - col("_amount")
