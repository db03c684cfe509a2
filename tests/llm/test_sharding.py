import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from staylens.llm.feistel import permute, unpermute
from staylens.llm.queries import shard_manifest
from staylens.llm.sharding import ShardLayout, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_collisions_resolved,
    assert_no_python_in_plan,
    documents,
    with_colliding_columns,
)
from tests.support import make_dataframe, rows_of


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_permutation_is_bijective_and_round_trips_across_sizes(spark):
    indices_df = spark.range(1, 130).selectExpr(
        "id AS n", "explode(sequence(0, id - 1)) AS index"
    )
    n, key = col("n"), lit(7)
    rows = (
        indices_df.withColumn("position", permute(col("index"), n, key))
        .withColumn("back", unpermute(col("position"), n, key))
        .collect()
    )
    assert all(row.back == row["index"] for row in rows)
    assert {(row.n, row.position) for row in rows} == {
        (row.n, row["index"]) for row in rows
    }


def test_permutation_round_trips_for_very_large_row_counts(spark):
    n, key = lit(7 * 10**15 + 3), lit(1)
    last_indices_df = spark.range(500).select((n - 1 - col("id")).alias("index"))
    permuted_df = last_indices_df.withColumn("position", permute(col("index"), n, key))
    is_valid = (col("position") < n) & (
        unpermute(col("position"), n, key) == col("index")
    )
    assert permuted_df.filter(is_valid).count() == 500


def test_permutation_decorrelates_adjacent_indices(spark):
    positions = (
        spark.range(5000).select(permute(col("id"), lit(5000), lit(0))).collect()
    )
    positions = np.ravel(positions)
    assert abs(np.corrcoef(positions, np.arange(5000))[0, 1]) < 0.05
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.05


def test_shard_assignment_depends_on_seed_not_partitioning(spark, settings):
    docs = spark.range(1003).toDF("doc_id")
    sharded_df = assign_shards(docs, 40)
    assert_balanced_and_contiguous(sharded_df.collect(), 40)
    assert_no_python_in_plan(sharded_df)
    expected = rows_of(sharded_df)
    with settings({"spark.sql.shuffle.partitions": "3"}):
        assert rows_of(assign_shards(docs.repartition(5), 40)) == expected
    assert len(set(rows_of(assign_shards(docs, 40, seed=1))) & set(expected)) < 10


def test_layout_recovers_row_number_from_shard_and_slot(spark):
    sharded_df = assign_shards(spark.range(211).toDF("doc_id"), 7, seed=3)
    row_number = ShardLayout(211, 7, seed=3).row_number(col("shard"), col("slot"))
    assert sharded_df.filter(row_number == col("row_number")).count() == 211


def test_null_and_duplicate_keys_get_unique_slots(spark):
    docs = make_dataframe(
        spark, [(None,), (None,), (1,), (1,), (1,), (2,), (3,)], "doc_id bigint"
    )
    rows = assign_shards(with_colliding_columns(docs, "shard", "slot"), 3).collect()
    assert len(rows) == 7
    assert_balanced_and_contiguous(rows, 3)
    assert_collisions_resolved(rows, "shard", "slot")


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents(spark, []), 0)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_manifest_records_sizes_and_checksums_for_edge_case_texts(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(shard_manifest(spark, str(tmp_path)).collect())
    encoded = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert [(r.size, r.text_crc32) for r in rows] == [
        (len(b) + 16, zlib.crc32(b)) for b in encoded
    ]
    assert_balanced_and_contiguous(rows, 40)
