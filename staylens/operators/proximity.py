"""Exact single-linkage clustering of nearby points without enumerating all neighbour pairs.

Cells are sized so that all points in a cell are neighbours (Gan and Tao, SIGMOD 2015). Clustering
then reduces to finding connected cells, and one pair of points within the radius connects two
cells. A subset of each cell's points is compared first. Only pairs of cells that remain in
different components are searched exhaustively.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, struct

from staylens.functions.geo import AXES, euclidean_distance, arc_to_chord
from staylens.operators.components import connected_components, with_component
from staylens.operators.fence import fence
from staylens.operators.grid import (
    collect_cell_members,
    cell_of,
    distance_to_cell,
    meets_surface,
)
from staylens.operators.lookup import look_up, never_broadcast
from staylens.operators.nearest import RESOLUTION_KM, find_nearest_within_radius
from staylens.storage.workspace import materialize

CELL_CAPACITY = 16

# Each cell is identified by its anchor: the minimum point id in the cell.
PAIR_KEY = ("anchor", "other_anchor")

# Neighbours are at most two cells away on each axis. By symmetry, only half the offsets are needed.
NEIGHBOUR_OFFSETS = [
    offset for offset in itertools.product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def cluster_by_proximity(
    points: DataFrame, radius_km: float, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Map (id, point) to (id, group_id), the minimum id reachable by hops within the radius.

    ``points`` is read several times and should be cheap to scan. There can be as many cells as
    points, so cells always use shuffle joins, regardless of the input file size.
    """
    radius = arc_to_chord(radius_km)
    cell_size = radius / math.sqrt(len(AXES))
    indexed = points.select("id", "point", cell_of("point", cell_size).alias("cell"))
    cells = collect_cell_members(indexed, ["cell"], capacity).withColumn(
        "anchor", expr("members[0].id")
    )
    anchors = indexed.groupBy("cell").agg(F.min("id").alias("anchor"))
    points_with_anchor = look_up(indexed, never_broadcast(anchors), ["cell"]).drop(
        "cell"
    )

    pairs = materialize(_compare_cells(cells, cell_size, radius), "cell-pairs")
    components = connected_components(pairs.filter("touches").select(*PAIR_KEY))
    unresolved = materialize(
        _filter_unconnected_pairs(pairs.filter("NOT touches"), components), "cell-pairs"
    )
    if not unresolved.isEmpty():
        extra_edges = _resolve_crowded_pairs(
            unresolved, points_with_anchor, radius_km, capacity
        )
        components = connected_components(components.union(extra_edges))
    clustered = with_component(
        points_with_anchor, "anchor", never_broadcast(components), "group_id"
    )
    return clustered.select("id", "group_id")


def _compare_cells(cells: DataFrame, cell_size: float, radius: float) -> DataFrame:
    """Return cell pairs with members within the radius, or left inconclusive by truncation."""
    offsets_sql = ", ".join(
        f"struct({x} AS x, {y} AS y, {z} AS z)" for x, y, z in NEIGHBOUR_OFFSETS
    )
    other_cell = struct(
        *((col("cell")[axis] + col("step")[axis]).alias(axis) for axis in AXES)
    )
    # Explode only the cell keys to keep rows narrow; join members just for the pairs that exist.
    adjacent = (
        cells.select("cell", expr(f"explode(array({offsets_sql}))").alias("step"))
        .select("cell", other_cell.alias("other_cell"))
        .filter(meets_surface("other_cell", cell_size))
    )
    neighbour_cells = cells.toDF(*(f"other_{name}" for name in cells.columns))

    def has_neighbour(point: Column) -> Column:
        cell_in_range = (
            distance_to_cell(point, "other_cell", cell_size) <= radius + RESOLUTION_KM
        )
        return cell_in_range & exists(
            "other_members.point",
            lambda other: euclidean_distance(point, other) <= radius,
        )

    # Spark's size estimate ignores the explode, so it would broadcast dozens of rows per cell.
    return (
        look_up(adjacent, never_broadcast(neighbour_cells), ["other_cell"])
        .transform(look_up, never_broadcast(cells), ["cell"])
        .withColumn("touches", exists("members.point", has_neighbour))
        .transform(fence, "touches")
        .filter("touches OR is_crowded OR other_is_crowded")
        .select(*PAIR_KEY, "touches")
    )


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the pairs whose cells belong to different connected components."""
    for anchor_col in PAIR_KEY:
        pairs = with_component(
            pairs, anchor_col, never_broadcast(components), f"{anchor_col}_group"
        )
    return pairs.filter("anchor_group != other_anchor_group").select(*PAIR_KEY)


def _resolve_crowded_pairs(
    unresolved: DataFrame,
    points_with_anchor: DataFrame,
    radius_km: float,
    capacity: int,
) -> DataFrame:
    """Return the unresolved cell pairs connected by at least one pair of points within the radius."""
    join_keys = ["other_anchor"]
    queries = look_up(points_with_anchor, unresolved, ["anchor"])
    other_points = points_with_anchor.withColumnRenamed("anchor", "other_anchor")
    candidates = look_up(other_points, unresolved, join_keys, "left_semi")
    matches = find_nearest_within_radius(
        queries, candidates, join_keys, radius_km, any_will_do=True, capacity=capacity
    )
    return matches.join(points_with_anchor, "id").select(*PAIR_KEY).distinct()
