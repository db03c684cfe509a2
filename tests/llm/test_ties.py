"""Test that rows with duplicate keys get the same positions regardless of input order.

A task retried after executor loss reads its shuffle blocks in a different order.
"""

import pytest
from pyspark.sql.functions import create_map, lit

from staylens.llm.mixing import (
    cyclic_weights,
    sample_mixture,
    compute_source_sizes,
    compute_source_targets,
)
from staylens.llm.packing import pack_pieces
from staylens.llm.sharding import assign_shards
from tests.support import make_dataframe

ROWS = [(n % 3 or None, "ab"[n % 2], 5, f"text {n}") for n in range(90)]


def mixed(rows):
    targets = compute_source_targets(compute_source_sizes(rows), cyclic_weights([1, 2]))
    return sample_mixture(rows, targets, shards=4, block_size=10).select(
        "tags.text", "shard", "slot"
    )


def sharded(rows):
    return assign_shards(rows, 4).select("tags.text", "shard", "slot")


def packed(rows):
    return pack_pieces(rows, 16, ["doc_id"], "size").select(
        "tags.text", "sequence_id", "offset"
    )


@pytest.mark.parametrize("placed", [mixed, sharded, packed])
def test_tie_breaking_is_independent_of_input_order(spark, placed):
    def collect_positions(rows):
        df = make_dataframe(
            spark, rows, "doc_id bigint, source string, size bigint, text string"
        )
        tagged_df = df.withColumn("tags", create_map(lit("text"), "text")).drop("text")
        return sorted(placed(tagged_df).collect())

    assert collect_positions(ROWS) == collect_positions(ROWS[::-1])
