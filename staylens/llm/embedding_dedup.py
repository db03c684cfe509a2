"""Deduplicate embeddings using lattice LSH candidates verified by exact cosine similarity.

Two vectors *collide* if the home cell of one is the home cell or a probed cell of the other. Only
packed keys are shuffled to find cells with collisions. These cells are split into tiles of bounded
size, each one matrix product, so a skewed cell is spread over many tasks. A tile returns edge
counts and a spanning forest, never its pairs. A pair is counted only at its first collision.

Cell keys are larger than a short vector, so they are recomputed instead of shuffled with it.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from staylens.llm.columns import wrap_rows, unwrap_rows
from staylens.llm.lattice import LatticeHashing
from staylens.llm.ragged import (
    slice_by_weight,
    from_lists,
    parent_indices,
    run_bounds,
    to_lists,
)
from staylens.llm.words import mix_bits
from staylens.operators.components import (
    connected_components,
    contract_edges,
    with_component,
)
from staylens.operators.lookup import look_up, never_broadcast
from staylens.storage.workspace import Passes

BLOCK_ROWS = 512
# Tables per pass limits shuffle disk usage; probes (visits) per key range limits task memory.
TABLES_PER_PASS = 8
VISITS_PER_RANGE = 500_000
_HASH_BATCH_SIZE = 256
_COMPARE_BATCH_SIZE = 128
_RESOLVE_BATCH_SIZE = 2048

_PACKET_SCHEMA = (
    "range bigint, first_node bigint, cells array<bigint>, places array<int>"
)


@dataclass(frozen=True)
class _LshSearch:
    """A family of LSH tables scaled to a cosine similarity threshold."""

    hashing: LatticeHashing
    min_cosine: float

    @property
    def per_table(self) -> int:
        return 1 + self.hashing.probes

    def cells(self, vectors: pa.Array, tables: range) -> np.ndarray:
        values, bounds = from_lists(vectors)
        lengths = np.diff(bounds)
        distance = math.sqrt(2 - 2 * self.min_cosine)
        keys = np.empty((len(vectors), len(tables), self.per_table), np.int64)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for chunk in np.array_split(
                indices, math.ceil(len(indices) / _HASH_BATCH_SIZE)
            ):
                unit_vectors = _l2_normalise(
                    values[bounds[chunk, None] + np.arange(length)]
                )
                keys[chunk] = self.hashing.cells(unit_vectors, distance, tables)
        return keys


def dedup_embeddings(
    input_df: DataFrame,
    min_cosine: float = 0.95,
    hashing: LatticeHashing | None = None,
    block_rows: int = BLOCK_ROWS,
    key: str = "vec_id",
    embedding_col: str = "embedding",
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the connected component's smallest key) and ``kept``.

    Pairs with a double-precision cosine below ``min_cosine`` are never linked; ``hashing`` controls
    recall above that threshold. By default it is sized to the vector count, for a recall of 0.99.

    Identical vectors are always linked and are searched only once. Vectors that are null, empty or
    zero, or contain a null or non-finite element, are never linked, nor are vectors of different
    lengths. Duplicate rows are linked to each other. A row is kept if its key equals its component
    ID, which is null only if the component has no non-null key. The new columns replace input
    columns of the same name. Empty input gives an empty result.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    vector = col(embedding_col)
    fingerprint = struct(xxhash64(vector), xxhash64(size(vector), vector))
    wrapped_df = wrap_rows(
        input_df,
        key=col(key),
        vector=vector,
        fingerprint=when(_is_finite_nonzero(vector), fingerprint),
    )
    with Passes("embeddings") as passes:
        nodes_df = passes.add(_deduplicate_vectors(wrapped_df))
        count = nodes_df.count()
        search = _LshSearch(hashing or LatticeHashing.for_size(count), min_cosine)
        all_tables = range(search.hashing.tables)
        edge_dfs = []
        for start in all_tables[::TABLES_PER_PASS]:
            tables = all_tables[start : start + TABLES_PER_PASS]
            probes_df = passes.add(
                _find_colliding_probes(nodes_df, count, search, tables)
            )
            pass_edges_df = _build_tiles(probes_df, nodes_df, block_rows).mapInArrow(
                partial(_compare_tiles, search),
                "node bigint, root bigint, links bigint",
            )
            edge_dfs.append(passes.add(pass_edges_df, replacing=probes_df))
        edges_df = reduce(DataFrame.union, edge_dfs)
        components_df = connected_components(edges_df.select("node", "root"))
        members_df = with_component(
            nodes_df.drop("vector"), "node", components_df, "root"
        )
        component_ids_df = members_df.groupBy("root").agg(
            F.min("key").alias("component_id")
        )
        link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
        assignments_df = look_up(
            members_df.join(link_counts_df, "node", "left"), component_ids_df, ["root"]
        ).selectExpr(
            "fingerprint", "component_id", "copies - 1 + coalesce(links, 0) AS n_links"
        )
        assignments_df = passes.keep(passes.add(assignments_df))
    component_id = coalesce("component_id", "key")
    return unwrap_rows(
        look_up(wrapped_df, assignments_df, ["fingerprint"], "left"),
        n_links=coalesce("n_links", lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("key")),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _deduplicate_vectors(wrapped_df: DataFrame) -> DataFrame:
    """Return one node per distinct vector, with its number of ``copies`` and their smallest key."""
    return (
        wrapped_df.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "vector")
        .agg(F.count("*").alias("copies"), F.min("key").alias("key"))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_colliding_probes(
    nodes_df: DataFrame, count: int, search: _LshSearch, tables: range
) -> DataFrame:
    """Return the probes in ``tables`` that share a cell. ``count`` is the number of nodes."""
    ranges = max(
        1, math.ceil(count * len(tables) * search.per_table / VISITS_PER_RANGE)
    )
    map_fn = partial(_emit_probe_packets, search, tables, ranges)
    reduce_fn = partial(_filter_colliding_probes, search, tables)
    return (
        nodes_df.select("node", "vector")
        .mapInArrow(map_fn, _PACKET_SCHEMA)
        .groupBy("range")
        .applyInArrow(
            lambda packets: reduce_fn(packets),
            "cell bigint, node bigint, table int, at_home boolean",
        )
        .distinct()
    )


def _emit_probe_packets(
    search: _LshSearch, tables: range, ranges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed probes per run of consecutive nodes; ``places`` indexes the run's cell array.

    Each run sends one probe per cell to that cell's key range, however skewed the cell is. Probes
    that already collide within the run are sent together to a range chosen by hashing the run's
    first node.
    """
    for batch in batches:
        node = batch["node"].to_numpy()
        runs = run_bounds(node - np.arange(len(node)))
        for start, stop, salt in zip(
            runs, runs[1:], mix_bits(node[runs[:-1]].view(np.uint64))
        ):
            cells = search.cells(batch["vector"][start:stop], tables).ravel()
            first_indices = np.flatnonzero(~pd.Index(cells).duplicated())
            dup_indices = _duplicate_indices(cells)
            range_ids = np.append(
                cells[first_indices] % ranges,
                np.full(len(dup_indices), int(salt) % ranges),
            )
            order = np.argsort(range_ids, kind="stable")
            positions = np.append(first_indices, dup_indices)[order]
            bounds = run_bounds(range_ids[order])
            yield pa.record_batch(
                {
                    "range": range_ids[order[bounds[:-1]]],
                    "first_node": np.full(len(bounds) - 1, node[start]),
                    "cells": to_lists(cells[positions], bounds),
                    "places": to_lists(positions.astype(np.int32), bounds),
                }
            )


def _filter_colliding_probes(
    search: _LshSearch, tables: range, packets: pa.Table
) -> pa.Table:
    (cells, bounds), (positions, _) = from_lists(packets["cells"]), from_lists(
        packets["places"]
    )
    dup_indices = _duplicate_indices(cells)
    row, probe = np.divmod(positions[dup_indices], len(tables) * search.per_table)
    return pa.table(
        {
            "cell": cells[dup_indices],
            "node": packets["first_node"].to_numpy()[
                parent_indices(bounds)[dup_indices]
            ]
            + row,
            "table": tables.start + probe // search.per_table,
            "at_home": probe % search.per_table == 0,
        }
    )


def _duplicate_indices(cells: np.ndarray) -> np.ndarray:
    return np.flatnonzero(pd.Index(cells).duplicated(keep=False))


def _build_tiles(
    probes_df: DataFrame, nodes_df: DataFrame, block_rows: int
) -> DataFrame:
    """Split each home cell's probes into blocks and emit each block pair as a contiguous tile."""
    home_cells_df = (
        probes_df.groupBy("cell")
        .agg(
            ceil(F.count("*") / block_rows).alias("blocks"),
            F.max("at_home").alias("is_home"),
        )
        .where("is_home")
    )
    vectors_df = never_broadcast(nodes_df.select("node", "copies", "vector"))
    candidates_df = look_up(probes_df, home_cells_df, ["cell"]).join(vectors_df, "node")
    tile_cols = ["cell", "low", "high"]
    return (
        candidates_df.withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .selectExpr(
            "cell",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "cast(sign(block - partner) AS int) AS side",
            *("node", "copies", "table", "at_home", "vector"),
        )
        .repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols)
    )


def _compare_tiles(
    search: _LshSearch, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare complete tiles in chunks, buffering each batch's last tile as it may span batches."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = run_bounds(_assign_tile_ids(rows))
        for chunk in slice_by_weight(np.diff(bounds[:-1]), _RESOLVE_BATCH_SIZE):
            yield _find_new_edges(
                rows[bounds[chunk.start] : bounds[chunk.stop]], search
            )
        pending = rows[bounds[-2] :]
    if pending is not None:
        yield _find_new_edges(pending, search)


def _assign_tile_ids(rows: pa.RecordBatch) -> np.ndarray:
    tile_keys = np.column_stack(
        [rows[name].to_numpy() for name in ("cell", "low", "high")]
    )
    return np.append(0, (tile_keys[1:] != tile_keys[:-1]).any(axis=1).cumsum())


def _find_new_edges(rows: pa.RecordBatch, search: _LshSearch) -> pa.RecordBatch:
    """Return a local ``root`` and linked row count for each node with new edges in these tiles."""
    node = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    similar_pairs = np.hstack(list(_find_similar_pairs(rows, search.min_cosine)))
    src, dst = pairs = _filter_first_collisions(similar_pairs, rows, search)
    link_counts = np.bincount(
        np.append(src, dst), copies[np.append(dst, src)], len(rows)
    )
    contracted = contract_edges(pairs)
    root = np.arange(len(rows))
    root[contracted["node"].to_numpy()] = contracted["root"].to_numpy()
    linked = np.flatnonzero(link_counts)
    return pa.record_batch(
        {
            "node": node[linked],
            "root": node[root[linked]],
            "links": link_counts[linked].astype(np.int64),
        }
    )


def _find_similar_pairs(
    rows: pa.RecordBatch, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield (src, dst) row indices of similar pairs in each tile, where src is in its home cell."""
    node, side, is_home = (
        np.asarray(rows[name]) for name in ("node", "side", "at_home")
    )
    tile_ids = _assign_tile_ids(rows)
    bounds = run_bounds(tile_ids)
    for chunk in slice_by_weight(np.diff(bounds), _COMPARE_BATCH_SIZE):
        start = bounds[chunk.start]
        stop = bounds[chunk.stop]
        home_indices = start + np.flatnonzero(is_home[start:stop])
        unit_vectors = _l2_normalise(_to_padded_matrix(rows["vector"][start:stop]))
        src, dst = np.nonzero(
            (tile_ids[home_indices, None] == tile_ids[start:stop])
            & (side[home_indices, None] == -side[start:stop])
            & (node[home_indices, None] != node[start:stop])
            & (unit_vectors[home_indices - start] @ unit_vectors.T >= min_cosine)
        )
        yield np.stack([home_indices[src], start + dst])


def _filter_first_collisions(
    pairs: np.ndarray, rows: pa.RecordBatch, search: _LshSearch
) -> np.ndarray:
    """Keep only the pairs that did not collide in an earlier table.

    If a pair collides in both home cells, keep the one whose source has the lower node ID. Similar
    pairs usually collide in the first few tables, so few vectors are hashed for the later ones.
    """
    node = rows["node"].to_numpy()
    table = rows["table"].to_numpy()
    cells = np.empty((len(rows), search.per_table), np.int64)
    first_collisions = [pairs[:, :0]]
    for table_id in range(search.hashing.tables):
        if not pairs.size:
            break
        active_indices = np.flatnonzero(np.bincount(pairs.ravel()))
        vectors = rows["vector"].take(active_indices)
        cells[active_indices] = search.cells(vectors, range(table_id, table_id + 1))[
            :, 0
        ]
        src, dst = pairs
        in_src_cell, in_dst_cell = (
            (cells[a] == cells[b, :1]).any(axis=1) for a, b in (pairs[::-1], pairs)
        )
        is_current_table = table[src] == table_id
        first_collisions.append(
            pairs[:, is_current_table & ((node[src] < node[dst]) | ~in_dst_cell)]
        )
        pairs = pairs[:, ~(is_current_table | in_src_cell | in_dst_cell)]
    return np.hstack(first_collisions)


def _to_padded_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert lists to matrix rows, right-padding the shorter ones with zeros."""
    values, bounds = from_lists(lists)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, dividing by the largest magnitude first to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
