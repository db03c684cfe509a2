import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from staylens.llm.hypergeometric import (
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
)
from staylens.llm.mixing import (
    cyclic_weights,
    sample_mixture,
    named_weights,
    compute_source_sizes,
    compute_source_targets,
    split_quotas,
)
from staylens.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_collisions_resolved,
    assert_no_python_in_plan,
    documents,
    random_text,
    with_colliding_columns,
    tokenize,
)
from tests.support import make_dataframe, rows_of

SIZED_DOC_SCHEMA = "doc_id bigint, source string, size bigint"


def redistribute_targets(sizes: dict, weights: dict) -> dict:
    """Cap targets at 3x the source size, redistributing the excess until none exceeds its cap."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: 3 * sizes[s] for s in uncapped if scale * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


def test_samples_follow_the_hypergeometric_distribution(spark):
    params = (lit(value).cast("long") for value in (30, 12, 22))
    counts = dict(
        spark.range(20_000)
        .groupBy(sample_hypergeometric(*params, col("id")))
        .count()
        .collect()
    )
    assert set(counts) <= set(range(4, 13))
    for outcome in range(4, 13):
        expected = (
            20_000
            * math.comb(12, outcome)
            * math.comb(18, 22 - outcome)
            / math.comb(30, 22)
        )
        assert abs(counts.get(outcome, 0) - expected) <= 4 * math.sqrt(expected) + 1


def test_multivariate_samples_have_expected_mean_and_variance(spark):
    category_sizes = np.array([50_000, 0, 30_000, 20_000])
    cumulative_sizes = lit([0, *category_sizes.cumsum().tolist()]).cast("array<bigint>")
    sample_col = sample_multivariate_hypergeometric(
        cumulative_sizes, 2, lit(40_000), col("id")
    )
    counts = np.diff([row[0] for row in spark.range(400).select(sample_col).collect()])
    proportions = category_sizes / category_sizes.sum()
    assert (counts.sum(axis=1) == 40_000).all()
    assert counts.mean(axis=0) == pytest.approx(40_000 * proportions, abs=15)
    assert counts.var(axis=0) == pytest.approx(
        40_000 * proportions * (1 - proportions) * 0.6, rel=0.25
    )


@pytest.mark.parametrize("shards", [1, 7, 150])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, shards):
    block_counts = [900, 1, 250, 37, 400]
    quotas = make_dataframe(
        spark, list(enumerate(block_counts)), "rank int, blocks bigint"
    )
    blocks_by_rank = defaultdict(list)
    shard_sizes = Counter()
    for shard, rank, first_block, count in split_quotas(
        quotas, len(block_counts), shards, seed=0
    ).collect():
        blocks_by_rank[rank] += range(first_block, first_block + count)
        shard_sizes[shard] += count
    assert [sorted(blocks_by_rank[rank]) for rank in range(5)] == [
        list(range(n)) for n in block_counts
    ]
    assert (
        set(shard_sizes) == set(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_targets_are_capped_and_excess_is_redistributed_by_weight(spark):
    sizes = {"B": 10, "a": 9000, "b": 0, "c": 420, "d": 420, "é": 700, None: 55}
    sizes_df = make_dataframe(
        spark, list(sizes.items()), "source string, source_size bigint"
    )
    targets = compute_source_targets(sizes_df, cyclic_weights([1, 2, 3])).select(
        "source", "target"
    )
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sizes)}
    assert dict(targets.collect()) == pytest.approx(
        redistribute_targets(sizes, weights)
    )


def test_weighted_sources_are_capped_when_budget_exceeds_all_caps(spark):
    sizes_df = make_dataframe(
        spark, [("a", 10), ("b", 500), (None, 5)], "source string, source_size bigint"
    )
    targets = compute_source_targets(sizes_df, named_weights({"a": 1, None: 4})).select(
        "source", "target"
    )
    assert dict(targets.collect()) == {"a": 30, "b": 0, None: 15}


def test_mixture_meets_targets_and_is_deterministic(spark, settings):
    rng = random.Random(1)
    sources = rng.choices(["hot", "b", "c", "tiny", None], [60, 20, 10, 1, 9], k=3000)
    docs = make_dataframe(
        spark,
        [(i, s, rng.randint(1, 80)) for i, s in enumerate(sources)],
        SIZED_DOC_SCHEMA,
    )
    targets = compute_source_targets(
        compute_source_sizes(docs), cyclic_weights([1, 2, 3])
    )
    mixture = sample_mixture(docs, targets, shards=6, block_size=100)
    assert_no_python_in_plan(mixture)
    rows = mixture.collect()

    for source, _, _, target in targets.collect():
        assert abs(sum(row.size for row in rows if row.source == source) - target) <= 40
        copies = Counter(row.doc_id for row in rows if row.source == source)
        counts = [
            copies[i] for i, doc_source in enumerate(sources) if doc_source == source
        ]
        assert max(counts) <= 3 and max(counts) - min(counts) <= 1
    for shard in range(6):
        shard_rows = sorted(
            (row.slot, row.size, row.source) for row in rows if row.shard == shard
        )
        assert [slot for slot, _, _ in shard_rows] == list(range(len(shard_rows)))
        assert 6 * sum(r[1] for r in shard_rows) == pytest.approx(
            sum(r.size for r in rows), rel=0.06
        )
        assert (
            sum(a[2] != b[2] for a, b in zip(shard_rows, shard_rows[1:]))
            > len(shard_rows) / 2
        )
    with settings({"spark.sql.shuffle.partitions": "3"}):
        assert rows_of(sample_mixture(docs.repartition(5), targets, 6, 100)) == rows_of(
            mixture
        )


def test_rows_with_duplicate_or_null_ids_are_sampled_as_separate_documents(spark):
    edge_case_rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 7),
        (2, "a", None),
        (3, "a", -4),
        (4, "b", 0),
    ]
    docs = with_colliding_columns(
        make_dataframe(spark, edge_case_rows, SIZED_DOC_SCHEMA),
        "epoch",
        "shard",
        "slot",
    )
    targets = compute_source_targets(
        compute_source_sizes(docs), named_weights({"a": 1, "b": 1}), share=2
    )
    rows = sample_mixture(docs, targets, shards=2).collect()
    assert Counter(row.doc_id for row in rows) == {1: 4, None: 2}
    assert_collisions_resolved(rows, "epoch", "shard", "slot")


def test_empty_input_returns_no_rows(spark):
    docs = make_dataframe(spark, [], SIZED_DOC_SCHEMA)
    assert (
        sample_mixture(
            docs,
            compute_source_targets(compute_source_sizes(docs), cyclic_weights([1])),
        ).collect()
        == []
    )


def test_source_mix_reports_sampled_word_count_for_every_document(spark, tmp_path):
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS + [random_text(rng, rng.randint(1, 30)) for _ in range(200)]
    sources = ["b", "b", "b", "a", None]
    documents(spark, texts, sources=sources).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(source_mix(spark, str(tmp_path)).collect())

    assert [row.size for row in rows] == [len(tokenize(text)) for text in texts]
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
    sizes = {
        s: sum(row.size for row in rows if row.source == s) for s in ("a", "b", None)
    }
    for source, target in redistribute_targets(
        sizes, {"a": 1, "b": 2, None: 3}
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 15
