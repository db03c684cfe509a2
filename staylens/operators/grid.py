"""Cubic 3D grid cells, used as join keys by the spatial operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from staylens.functions.geo import AXES, EARTH_RADIUS_KM, vector_norm
from staylens.functions.reuse import built_once


@built_once
def cell_of(point: str, side: float) -> Column:
    """Return the (x, y, z) index of the cell containing a point, for cell size ``side``."""
    return struct(*(floor(col(point)[axis] / side).alias(axis) for axis in AXES))


def distance_to_cell(point: Column, cell: str, side: float) -> Column:
    """Return the minimum distance from a point to a cell, or 0 if the point is inside it."""
    offsets = (F.abs(point[axis] - _cell_centre(cell, axis, side)) for axis in AXES)
    return vector_norm(*(greatest(offset - side / 2, lit(0.0)) for offset in offsets))


@built_once
def meets_surface(cell: str, side: float) -> Column:
    """Return whether a cell may intersect the Earth's surface; false positives are possible."""
    return (
        F.abs(
            vector_norm(*(_cell_centre(cell, axis, side) for axis in AXES))
            - EARTH_RADIUS_KM
        )
        <= side
    )


def _cell_centre(cell: str, axis: str, side: float) -> Column:
    return (col(cell)[axis] + 0.5) * side


def collect_cell_members(
    points: DataFrame, keys: Sequence[str], capacity: int
) -> DataFrame:
    """Return one row per cell, with ``members`` sorted by ``id`` and an ``is_crowded`` flag.

    Members are structs of the non-key columns. A cell with more than ``capacity`` points is
    flagged and truncated to its first ``capacity + 1`` members, so the caller must handle the rest.
    Spark applies the limit before the shuffle, so no task collects all points of a dense cell.
    """
    member = struct(
        "id", *(name for name in points.columns if name not in (*keys, "id"))
    )
    # Sorting by the hash first avoids most of the slow string and struct comparisons.
    rank = row_number().over(Window.partitionBy("_hash", *keys).orderBy("id"))
    return (
        points.withColumn("_hash", xxhash64(*keys))
        .withColumn("_rank", rank)
        .filter(col("_rank") <= capacity + 1)
        .groupBy("_hash", *keys)
        .agg(
            sort_array(collect_list(member)).alias("members"),
            (count("*") > capacity).alias("is_crowded"),
        )
        .drop("_hash")
    )
