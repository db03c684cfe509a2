"""Helpers for skewed or highly selective joins against large lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

# 16 MB at 8 bytes per key.
MAX_BROADCAST_KEYS = 2_000_000
# 50 MB at 100 bytes per row.
MAX_BROADCAST_ROWS = 500_000


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``table`` with few rows per key, splitting skewed keys across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. A table that was just
    aggregated by the join keys prevents this, leaving the hot key in one task. Also joining on a
    hash of the keys restores skew handling and gives the sort a cheap leading column. Spark still
    broadcasts the table if it is small enough. The keys must have the same types on both sides.

    If only counts are needed, aggregate ``rows`` by the keys and use a plain join instead.
    """
    key_hash = xxhash64(*keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(table.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def never_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a table that grows with the input.

    Spark estimates the size of a parsed topic from its compressed files, which can be 20 times too
    low. A sort-merge join spills to disk as needed and computes both sides concurrently.
    """
    return table.hint("merge")


def broadcast_if_few(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join for a narrow table of at most ``max_rows``, else a sort-merge join.

    This triggers a count, so the table should be materialized or cached.
    """
    return broadcast(table) if table.count() <= max_rows else never_broadcast(table)


def prefilter_by_keys(
    table: DataFrame,
    keys: Sequence[str],
    keys_df: DataFrame,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Prefilter a large table with a broadcast semi join on ``keys_df`` to reduce shuffle volume.

    The columns of ``keys_df`` must match ``keys`` in type and order. It is counted, so it should
    be cached. If it has more than ``max_keys`` rows, the table is returned unfiltered; otherwise
    it is filtered by key hash. Unmatched rows may remain, so the caller must still match the keys.
    """
    if keys_df.count() > max_keys:
        return table
    hashes = keys_df.select(xxhash64(*keys_df.columns).alias("_wanted"))
    return table.join(broadcast(hashes), xxhash64(*keys) == col("_wanted"), "left_semi")
