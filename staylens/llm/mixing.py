"""Weighted source mixing, using a binary splitting tree instead of a global shuffle.

Each source is read in a seeded hash order, for as many epochs as its target requires, and the
resulting stream is split into blocks. A binary tree over the shards distributes the exact block
quotas: each node samples its left child's blocks from its own without replacement. Shards therefore
have the same composition as under a uniform shuffle of all blocks, while the totals stay exact.
Each leaf gets a contiguous range of a permutation of each source's blocks, so shards never overlap.
Finally, each shard is shuffled locally.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from staylens.llm.columns import wrap_rows, let, unwrap_rows
from staylens.llm.feistel import permute, integer_divide
from staylens.llm.hypergeometric import sample_multivariate_hypergeometric
from staylens.llm.offsets import with_offsets
from staylens.operators.lookup import MAX_BROADCAST_ROWS, broadcast_if_few
from staylens.storage.workspace import Passes, materialize

# Sizes are in the unit of the size column, such as words or tokens.
BLOCK_SIZE = 4096
SHARD_SIZE = 2**24
MIN_SHARDS = 64
# Capped because each tree node stores two values per source and the sources table is broadcast.
MAX_SOURCES = MAX_BROADCAST_ROWS
LEVELS_PER_PASS = 6


def compute_source_sizes(
    docs: DataFrame, source_col: str = "source", size_col: str = "size"
) -> DataFrame:
    """Return the total ``source_size`` per ``source``, treating null as its own source."""
    return docs.groupBy(col(source_col).alias("source")).agg(
        F.sum(_non_negative_size(size_col)).alias("source_size")
    )


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to 0."""
    weight = when(isnull("source"), float(weights.get(None, 0)))
    for name in filter(lambda name: name is not None, weights):
        weight = weight.when(col("source") == name, float(weights[name]))
    return weight.otherwise(0.0)


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(array(*(lit(float(weight)) for weight in weights)), rank % len(weights))


def compute_source_targets(
    source_sizes: DataFrame, weight: Column, share: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Add ``weight`` and ``target`` to ``source_sizes``, allocating ``share`` of the total size.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    to the other sources by weight (water-filling). Targets are ``min(cap, level * weight)``. With
    the sources sorted by when they reach their caps, ``level`` is the maximum level obtained by
    capping any prefix of them.
    """
    cap = col("source_size") * float(max_epochs)
    global_window = Window.partitionBy()
    fill_order = Window.orderBy(try_divide(cap, "weight").asc_nulls_last(), "source")
    prefix_window = fill_order.rowsBetween(Window.unboundedPreceding, 0)
    budget = (
        share * F.sum("source_size").over(global_window)
        - F.sum(cap).over(prefix_window)
        + cap
    )
    reverse_order = Window.orderBy(
        try_divide(cap, "weight").desc_nulls_first(), desc("source")
    )
    uncapped_weight = F.sum("weight").over(
        reverse_order.rowsBetween(Window.unboundedPreceding, 0)
    )
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return (
        source_sizes.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("level", try_divide(budget, uncapped_weight))
        .withColumn("target", least(cap, level * col("weight")))
        .drop("level")
    )


def sample_mixture(
    docs: DataFrame,
    targets: DataFrame,
    shards: int | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
    key_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """Return one row per sampled document copy, with its ``epoch``, ``shard`` and ``slot``.

    ``targets`` is the output of ``compute_source_targets`` for these documents. Documents are never
    split, so a source misses its target by at most half a document, and copy counts within a source
    differ by at most one. The default is one shard per ``SHARD_SIZE``, with a minimum of
    ``MIN_SHARDS``. The result is deterministic for the same rows and seed, regardless of
    partitioning.

    Documents with a null or negative size count as size 0 and are never sampled. Rows with a null
    or duplicate key are treated as separate documents. Existing columns with the same names as the
    three output columns are overwritten. Empty input returns an empty result.
    """
    quotas = materialize(_compute_block_quotas(targets, block_size), "mix-quotas")
    num_sources, num_blocks = quotas.agg(
        count("*"), coalesce(F.sum("blocks"), lit(0))
    ).first()
    if num_sources > MAX_SOURCES:
        raise ValueError(
            f"cannot mix {num_sources} sources; group them into at most {MAX_SOURCES}"
        )
    shards = shards or max(MIN_SHARDS, math.ceil(num_blocks * block_size / SHARD_SIZE))
    shard_quotas = split_quotas(quotas, num_sources, shards, seed)
    block_assignments = materialize(
        _assign_blocks_to_shards(shard_quotas, quotas, seed), "mix-blocks"
    )

    rows = wrap_rows(
        docs,
        key=col(key_col),
        source=array(source_col),
        size=_non_negative_size(size_col),
    )
    rows = rows.join(broadcast(quotas.drop("blocks")), "source")
    copies = _explode_epochs(
        with_offsets(rows, ["rank"], [lit(seed), col("key")], col("size"))
    )
    copies = copies.withColumn("block", integer_divide(floor("middle"), block_size))
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("epoch", "key", lit(seed)), "rank", "middle"
    )
    slot = (row_number().over(shard_window) - 1).cast("long")
    sharded = copies.join(broadcast_if_few(block_assignments), ["rank", "block"])
    return unwrap_rows(sharded, "epoch", "shard", slot=slot)


def split_quotas(
    quotas: DataFrame, num_sources: int, shards: int, seed: int
) -> DataFrame:
    """Distribute each source's ``blocks`` quota across the shards.

    Sources are identified by ``rank``, from 0 to ``num_sources - 1``. Each output row has a
    ``shard``, a ``rank``, and the range (``first``, ``count``) of that source's draws assigned to
    the shard. Shard totals differ by at most one block.
    """
    depth = max(num_sources - 1, 0).bit_length()
    running_total = F.sum("blocks").over(Window.orderBy("rank")).alias("total")
    padding = array_repeat(coalesce(F.max("total"), lit(0)), 2**depth - num_sources)
    zero = lit(0).cast("long")
    nodes = quotas.select(running_total).agg(
        lit(0).alias("shard"),
        lit(shards).alias("shards"),
        concat(array(zero), sort_array(collect_list("total")), padding).alias("held"),
        array_repeat(zero, 2**depth + 1).alias("before"),
    )
    levels = (shards - 1).bit_length()
    with Passes("mix-tree") as passes:
        for start_level in range(0, max(levels, 1), LEVELS_PER_PASS):
            repartitioned = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "shard"
            )
            steps = min(LEVELS_PER_PASS, levels - start_level)
            expanded = _expand_nodes(
                repartitioned if start_level else nodes, steps, depth, seed
            )
            nodes = passes.add(expanded, replacing=nodes)
        passes.keep(nodes)

    def source_blocks(prefix_sums_col: str) -> Column:
        return get(prefix_sums_col, col("rank") + 1) - get(prefix_sums_col, col("rank"))

    return (
        nodes.withColumn("rank", explode(sequence(lit(0), lit(2**depth - 1))))
        .withColumns({"first": source_blocks("before"), "count": source_blocks("held")})
        .select("shard", "rank", "first", "count")
        .filter("count > 0")
    )


def _expand_nodes(nodes: DataFrame, levels: int, depth: int, seed: int) -> DataFrame:
    """Replace each node with its descendants ``levels`` levels down.

    A node covers ``shards`` consecutive shards starting at ``shard``. ``held`` counts its own
    blocks and ``before`` those of all preceding shards, both as prefix sums over the sources.
    """

    def make_node(*fields: Column) -> Column:
        return struct(
            *(field.alias(name) for field, name in zip(fields, nodes.columns))
        )

    def split_node(node: Column) -> Column:
        shard, shards, held, before = (node[name] for name in nodes.columns)
        left_shards = shiftright(shards, 1)
        num_draws = integer_divide(element_at(held, -1) * left_shards, shards)
        node_seed = xxhash64(lit(seed), shard, shards)

        def make_children(left: Column) -> Column:
            right = zip_with(held, left, lambda total, sampled: total - sampled)
            right_before = zip_with(
                before, left, lambda total, sampled: total + sampled
            )
            return array(
                make_node(shard, left_shards, left, before),
                make_node(
                    shard + left_shards, shards - left_shards, right, right_before
                ),
            )

        left_sample = sample_multivariate_hypergeometric(
            held, depth, num_draws, node_seed
        )
        return when(shards == 1, array(node)).otherwise(let(left_sample, make_children))

    initial = array(struct("*")).cast(f"array<{nodes.schema.simpleString()}>")
    steps = array_repeat(lit(0), levels)
    return nodes.select(
        inline(
            aggregate(
                steps, initial, lambda acc, _: flatten(transform(acc, split_node))
            )
        )
    )


def _non_negative_size(size_col: str) -> Column:
    return greatest(col(size_col).cast("long"), lit(0))


def _compute_block_quotas(targets: DataFrame, block_size: int) -> DataFrame:
    """Compute each source's block quota, wrapping ``source`` in an array for a null-safe join."""
    return targets.filter("target > 0 AND source_size > 0").select(
        array("source").alias("source"),
        (row_number().over(Window.orderBy("source")) - 1).alias("rank"),
        "source_size",
        "target",
        integer_divide(ceil("target") + block_size - 1, block_size).alias("blocks"),
    )


def _assign_blocks_to_shards(
    shard_quotas: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return the ``shard`` assigned to each ``block`` of each source."""
    draw = explode(sequence("first", col("first") + col("count") - 1))
    block = permute(col("draw"), col("blocks"), xxhash64(lit(seed), "rank"))
    return (
        shard_quotas.join(broadcast(quotas.select("rank", "blocks")), "rank")
        .withColumn("draw", draw)
        .select("rank", block.alias("block"), "shard")
    )


def _explode_epochs(df: DataFrame) -> DataFrame:
    """Emit one row per ``epoch`` in which the document's midpoint is below its source's target."""
    epochs = sequence(lit(0), floor(col("target") / col("source_size")).cast("int"))
    midpoint = col("epoch") * col("source_size") + col("offset") + col("size") / 2
    return (
        df.withColumn("epoch", explode(when(col("size") > 0, epochs)))
        .withColumn("middle", midpoint)
        .filter("middle < target")
    )
