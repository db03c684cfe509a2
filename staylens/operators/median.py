"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, get, greatest, least, median, percentile_approx

from staylens.operators.lookup import look_up

SKETCH_ACCURACY = 10_000


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return ``median`` and ``value_cnt`` of finite values per non-null key, scanning ``df`` twice.

    Spark's built-in median holds every distinct value of a group in one task's memory. To avoid
    this, a quantile sketch first finds lower and upper bounds for the median. Clamping values to
    these bounds preserves the median and leaves only about ``4 / accuracy`` of them distinct.
    """
    margin = min(2 / accuracy, 0.5)
    bounds = df.groupBy(*keys).agg(
        percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        )
    )
    clamped = least(greatest(value_col, get("bracket", 0)), get("bracket", 1))
    with_bounds = look_up(df.select(*keys, value_col), bounds, keys)
    return with_bounds.groupBy(*keys).agg(
        median(clamped).alias("median"), count("*").alias("value_cnt")
    )
