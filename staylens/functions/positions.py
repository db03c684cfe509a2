"""Sort key for topic messages."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from staylens.functions.reuse import built_once

OFFSETS_PER_PARTITION = 2**64


@built_once
def position_rank() -> Column:
    """Return an exact decimal sort key that orders messages by partition, then offset.

    A struct would give the same ordering, but Spark sorts all rows to find the maximum struct per
    key. A decimal is fixed-width, so Spark can use hash aggregation instead.
    """
    return expr(f"decimal(msg_partition) * {OFFSETS_PER_PARTITION}BD + msg_offset")
