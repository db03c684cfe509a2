"""Deduplicate and upsert records, keeping the latest message per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from staylens.functions.positions import position_rank
from staylens.schemas import POSITION_COLUMNS


def latest_by_key(
    records: DataFrame, keys: Sequence[str], add_up: Sequence[str] = ()
) -> DataFrame:
    """Return the latest record per key by position, summing ``add_up`` over all the key's records.

    Using an aggregation instead of a window lets each task reduce a hot key to one row before the
    shuffle. Each column is aggregated separately, so unused columns are pruned. The result has
    the same columns as the input and can be deduplicated again together with new records.
    """

    def build_agg_sql(name: str) -> str:
        if name in add_up:
            return f"sum(`{name}`)"
        return f"max({name})" if name == "msg_partition" else f"max_by(`{name}`, _rank)"

    value_cols = [name for name in records.columns if name not in keys]
    return (
        records.withColumn("_rank", position_rank())
        .groupBy(*keys)
        .agg(*(expr(build_agg_sql(name)).alias(name) for name in value_cols))
        .select(*records.columns)
    )


def upsert_with_audit(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the result of upserting ``source`` into ``target``, with each row's change type.

    Both inputs must have one record per key. ``previous`` is the target record, if any. ``change``
    is ``inserted``, ``updated``, ``stale`` (the source record was not newer) or ``untouched``.
    """
    record = struct(*(name for name in target.columns if name not in keys))
    joined = target.select(*keys, record.alias("previous")).join(
        source.select(*keys, record.alias("offered")), list(keys), "full"
    )
    previous = col("previous")
    incoming = col("offered")
    previous_pos, incoming_pos = (
        struct(*(row[n] for n in POSITION_COLUMNS)) for row in (previous, incoming)
    )
    change = (
        when(previous.isNull(), "inserted")
        .when(incoming.isNull(), "untouched")
        .when(incoming_pos > previous_pos, "updated")
        .otherwise("stale")
    )
    latest = when(col("change").isin("inserted", "updated"), incoming).otherwise(
        previous
    )
    return (
        joined.withColumn("change", change)
        .withColumn("winner", latest)
        .select(*keys, "winner.*", "previous", "change")
    )
