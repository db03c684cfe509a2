"""Deterministic shuffling into equal-sized shards, using a Feistel permutation of row numbers.

Global row numbers are assigned once, independently of the seed. The mapping from row number to
shard and slot is arithmetic and invertible, so a data loader can resume mid-epoch, or start another
epoch with a new seed, without a stored index.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from staylens.llm.columns import wrap_rows, unwrap_rows
from staylens.llm.feistel import permute, integer_divide, unpermute
from staylens.llm.offsets import with_offsets


@dataclass(frozen=True)
class ShardLayout:
    """The mapping of ``rows`` numbered rows onto ``shards`` shards for a given ``seed``."""

    rows: int
    shards: int
    seed: int = 0

    def __post_init__(self):
        if self.shards < 1:
            raise ValueError("there must be at least one shard")

    def position(self, row_number: Column) -> Column:
        """Return a row's shuffled position. Positions are assigned to shards round-robin."""
        return permute(row_number, *self._domain_and_key())

    def shard(self, position: Column) -> Column:
        """Return the shard that a position belongs to."""
        return (position % self.shards).cast("int")

    def slot(self, position: Column) -> Column:
        """Return the index of a position within its shard."""
        return integer_divide(position, self.shards)

    def row_number(self, shard: Column, slot: Column) -> Column:
        """Return the original row number for a given shard and slot."""
        return unpermute(slot * self.shards + shard, *self._domain_and_key())

    def _domain_and_key(self) -> tuple[Column, Column]:
        return lit(max(self.rows, 1)).cast("long"), lit(self.seed).cast("long")


def assign_shards(
    df: DataFrame, num_shards: int, key: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, replacing input columns with the same names.

    Shard sizes differ by at most one row, and each shard's slots are contiguous from 0. The result
    depends only on the ``key`` values and the seed. Every row gets a unique slot, even with a null
    or duplicate key; ties on the key are broken by the remaining columns. Empty input produces
    an empty result.
    """
    layout = ShardLayout(df.count(), num_shards, seed)
    sort_cols = [col("row")[name] for name in key]
    numbered_df = with_offsets(wrap_rows(df), [], sort_cols, lit(1))
    positioned_df = numbered_df.withColumn("position", layout.position(col("offset")))
    position = col("position")
    return unwrap_rows(
        positioned_df,
        row_number=col("offset"),
        shard=layout.shard(position),
        slot=layout.slot(position),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, sorted by ``slot`` in file name order.

    A shard larger than one task's share of the rows is written by multiple tasks.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
