"""Two-stage aggregation of Spark's mergeable sketches, avoiding a single-reducer bottleneck."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

MERGE_GROUPS = 1024

# A sketch that tracks m items has a count error below ERROR_FACTOR / m of the total row count.
ERROR_FACTOR = 3


def merge_group_key() -> Column:
    """Return the grouping key for the first stage of a sketch merge.

    Each input task emits one sketch, so a global aggregation over a million tasks would send a
    million sketches to one reducer. This key first distributes them across ``MERGE_GROUPS`` groups.
    """
    return pmod(spark_partition_id(), MERGE_GROUPS).alias("merge_group")


def find_frequent_keys(
    df: DataFrame, key: str, min_share: float, error_share: float
) -> DataFrame:
    """Return (key, approx_cnt, total_cnt) for keys with at least ``min_share`` of the rows.

    Counts are overestimated by less than ``error_share`` of all rows, regardless of row order. No
    frequent key is missed, and none below ``min_share - error_share`` is reported. A task's
    shuffle size does not grow with the number of distinct keys that it reads.
    """
    if not 0 < 2 * error_share < min_share <= 1:
        raise ValueError("shares must satisfy 0 < 2 * error_share < min_share <= 1")
    max_tracked = math.ceil(ERROR_FACTOR / error_share)
    # At most this many keys can reach the share threshold, so the top-k limit drops none of them.
    max_keys = math.ceil(1 / (min_share - error_share))
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_keys})"
    return (
        df.groupBy(merge_group_key())
        .agg(
            expr(f"approx_top_k_accumulate(`{key}`, {max_tracked})").alias("sketch"),
            count("*").alias("row_cnt"),
        )
        # Group by a constant so that empty input yields no group; Spark fails on zero sketches.
        .groupBy(lit("all"))
        .agg(expr(top_k_sql).alias("leaders"), F.sum("row_cnt").alias("total_cnt"))
        .select(inline("leaders").alias(key, "approx_cnt"), "total_cnt")
        .filter(col("approx_cnt") / col("total_cnt") >= min_share)
    )
