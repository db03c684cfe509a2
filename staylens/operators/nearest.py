"""An exact nearest-neighbour join that avoids all-pairs comparisons in dense areas.

Each query point probes the grid cells within its search radius. Sparse cells are searched
exhaustively. In a dense cell, a subset of the points is used to tighten the radius, and the search
continues in the sub-cells still within it. The grid is therefore refined only in dense areas.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from staylens.functions.geo import AXES, chord_to_arc, euclidean_distance, arc_to_chord
from staylens.operators.fence import fence
from staylens.operators.grid import (
    collect_cell_members,
    cell_of,
    distance_to_cell,
    meets_surface,
)
from staylens.operators.lookup import look_up, never_broadcast
from staylens.storage.workspace import Passes

CELL_CAPACITY = 64
# A power of two, so that a point's sub-cell lies in its parent cell despite floating-point rounding.
SUBDIVISION_FACTOR = 4
# Points less than 0.1 mm apart are treated as the same location.
RESOLUTION_KM = 1e-7


def find_nearest_within_radius(
    queries: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    radius_km: float,
    any_will_do: bool = False,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Find each query point's nearest candidate with matching ``keys`` within the radius.

    Both inputs must have the ``keys`` columns, an ``id`` unique per key and a 3D ``point``. The
    result has ``keys``, the query's ``id``, ``distance_km`` and ``nearest``, a struct of the
    candidate's non-key columns. Ties are broken by lowest id, and unmatched queries are omitted.
    With ``any_will_do``, a query stops at the first candidate found within the radius.
    """
    radius = arc_to_chord(radius_km)
    cell_size = radius * SUBDIVISION_FACTOR
    probes = _explode_search_cells(
        queries.select(*keys, "id", "point", lit(radius).alias("reach")), cell_size
    )
    match_dfs = []
    with Passes("nearest") as checkpoints:
        while True:
            indexed = candidates.withColumn("cell", cell_of("point", cell_size))
            results = checkpoints.add(_search_cells(probes, indexed, keys, capacity))
            match_dfs.append(results.filter(col("best.chord") <= radius))
            unresolved = (
                results.filter(col("best.chord") > radius) if any_will_do else results
            )
            dense_probes = unresolved.select(
                *keys,
                "id",
                "point",
                least("reach", "best.chord").alias("reach"),
                explode("crowded_cells").alias("cell"),
            )
            if cell_size < RESOLUTION_KM or dense_probes.isEmpty():
                break
            candidates = checkpoints.add(
                _deduplicate_candidates(indexed, dense_probes, keys),
                replacing=candidates,
            )
            cell_size /= SUBDIVISION_FACTOR
            probes = _explode_search_cells(dense_probes, cell_size)
        best = reduce(DataFrame.unionByName, match_dfs)
        if len(match_dfs) > 1:
            best = results = checkpoints.add(
                best.groupBy(*keys, "id").agg(F.min("best").alias("best"))
            )
        checkpoints.keep(results)
    distance = chord_to_arc(col("best.chord"))
    return best.select(*keys, "id", distance.alias("distance_km"), "best.nearest")


def _explode_search_cells(queries: DataFrame, cell_size: float) -> DataFrame:
    """Return one row per cell in each query's search radius, limited to its ``cell`` if present."""
    radius = col("reach") + RESOLUTION_KM
    for axis in AXES:
        centre = col("point")[axis]
        first = floor((centre - radius) / cell_size)
        last = floor((centre + radius) / cell_size)
        if "cell" in queries.columns:
            origin = col("cell")[axis] * SUBDIVISION_FACTOR
            first = greatest(first, origin)
            last = least(last, origin + (SUBDIVISION_FACTOR - 1))
        cell_indices = when(first <= last, sequence(first, last))
        queries = queries.withColumn(axis, explode(cell_indices))
    return (
        queries.withColumn("cell", struct(*AXES))
        .drop(*AXES)
        .filter(
            (distance_to_cell(col("point"), "cell", cell_size) <= radius)
            & meets_surface("cell", cell_size)
        )
    )


def _search_cells(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str], capacity: int
) -> DataFrame:
    """Return each query's ``best`` match in the probed cells, and the cells over capacity."""
    cell_key = [*keys, "cell"]
    chords = transform(
        "members.point", lambda point: euclidean_distance(point, col("point"))
    )
    # Members are sorted by id, so taking the first minimum breaks ties by lowest id.
    nearest = expr(
        "element_at(members, int(array_position(chords, array_min(chords))))"
    )
    best = struct(array_min("chords").alias("chord"), nearest.alias("nearest"))
    return (
        look_up(
            probes,
            never_broadcast(collect_cell_members(candidates, cell_key, capacity)),
            cell_key,
        )
        .withColumn("chords", chords)
        .withColumn("best", best)
        .transform(fence, "best")
        .groupBy(*keys, "id", "point", "reach")
        .agg(
            F.min("best").alias("best"),
            collect_list(when(col("is_crowded"), col("cell"))).alias("crowded_cells"),
        )
    )


def _deduplicate_candidates(
    candidates: DataFrame, dense_probes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter candidates to cells still being searched, keeping the lowest id per key and point."""
    cell_key = [*keys, "cell"]
    payload_cols = [
        name for name in candidates.columns if name not in (*cell_key, "id", "point")
    ]
    return (
        look_up(
            candidates, dense_probes.select(*cell_key).distinct(), cell_key, "left_semi"
        )
        .groupBy(*keys, "point")
        .agg(F.min(struct("id", *payload_cols)).alias("lowest"))
        .select(*keys, "point", "lowest.*")
        .select(*(name for name in candidates.columns if name != "cell"))
    )
