"""Connected components using large-star and small-star steps (Kiveris et al., SoCC 2014).

Each task first contracts the edges in its partition, in blocks of bounded size. This resolves most
small components locally. The star steps then merge components that span multiple blocks, and need
about log n iterations even for a chain of n nodes.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from staylens.operators.lookup import look_up
from staylens.storage.workspace import Passes

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edge_list: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map a two-column bigint edge list to (node, root), where root is the component's minimum id.

    Root nodes have no row of their own. Each pass is checkpointed to shared scratch storage, so
    losing an executor costs at most one pass. A checkpoint is deleted once the next is complete.
    """
    edges = (
        edge_list.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS root")
        .hint("rebalance", "root")
        .mapInArrow(
            partial(_contract_blocks, edges_per_block), "node bigint, root bigint"
        )
    )
    with Passes("components") as checkpoints:
        edges = checkpoints.add(edges)
        while not _is_star_forest(edges):
            edges = checkpoints.add(_large_star(edges), replacing=edges)
            edges = checkpoints.add(_small_star(edges), replacing=edges)
        return checkpoints.keep(edges)


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component root of ``node_col``, defaulting to the node itself."""
    labelled = look_up(df, components.toDF(node_col, "_root"), [node_col], "left")
    return labelled.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("degree"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND degree > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id in its neighbourhood."""
    joined = look_up(
        edges, _min_neighbours(edges).toDF("root", "lowest"), ["root"], "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    joined = look_up(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _contract_blocks(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        while buffer.shape[1] >= size:
            yield contract_edges(buffer[:, :size])
            buffer = buffer[:, size:]
    yield contract_edges(buffer)


def contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Contract a block of edges into a star forest with the same connected components."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        endpoint_roots = root[endpoints]
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = ids != ids[root]
    return pa.record_batch({"node": ids[is_leaf], "root": ids[root][is_leaf]})
