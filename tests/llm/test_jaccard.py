import itertools
import random

import pytest

from staylens.llm import jaccard, shingles
from staylens.llm.jaccard import SimilarityConfig, find_near_duplicates
from staylens.llm.queries import near_duplicate_groups, read_corpus_table
from staylens.operators.lookup import never_broadcast
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_collisions_resolved,
    documents,
    random_text,
    reference_connected_components,
    with_colliding_columns,
    tokenize,
)
from tests.support import make_dataframe


def get_shingles(text, width=5):
    words = tokenize(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_brute_force(texts, config=SimilarityConfig()):
    shingle_sets = [get_shingles(text, config.width) for text in texts]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= config.percent * (len(a) + len(b) - overlap)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_set), roots[i]) for i, shingle_set in enumerate(shingle_sets)
    ]


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(rng, text, num_edits, vocab_size=10**6):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(vocab_size)}"
    return " ".join(words)


def test_edge_cases_threshold_ties_and_transitive_chains_match_brute_force(spark):
    at_threshold = [make_numbered_words("a", 0, 14), make_numbered_words("a", 0, 12)]
    below_threshold = [
        make_numbered_words("b", 0, 104),
        make_numbered_words("b", 0, 83),
    ]
    chain = [
        make_numbered_words("c", 8 * step, 8 * step + 100)
        for step in (5, 0, 3, 1, 4, 2)
    ]
    long_text = random_text(random.Random(0), 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "one two THREE",
        "a a a a a",
        "a a a a",
        "été été",
    ]
    texts += [
        *at_threshold,
        *below_threshold,
        *chain,
        long_text,
        long_text[50_000:],
        long_text[: len(long_text) // 2],
    ]
    result = find_near_duplicates(documents(spark, texts).repartition(3))
    assert sorted(result.documents.collect()) == cluster_brute_force(texts)
    for src, dst, similarity in result.links.collect():
        a = get_shingles(texts[src])
        b = get_shingles(texts[dst])
        assert similarity == len(a & b) / len(a | b) >= 0.8


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(1, 70, 3), SimilarityConfig(2, 100, 1)],
)
def test_heavily_overlapping_documents_match_brute_force(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(shingles, "SHINGLES_PER_RANGE", 500)
    rng = random.Random(1)
    passages = [random_text(rng, rng.randint(4, 40)) for _ in range(7)]
    texts = [
        apply_random_edits(
            rng, " ".join(rng.sample(passages, 1 + i % 4)), rng.randrange(4), 3
        )
        for i in range(400)
    ]
    texts += [" ".join(rng.sample("abcdefghijklmnopqr", 8)) for _ in range(200)]
    result = find_near_duplicates(documents(spark, texts).repartition(4), similarity)
    assert sorted(result.documents.collect()) == cluster_brute_force(texts, similarity)


def test_every_link_option_returns_all_links_between_distinct_shingle_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "MEETING_GROWTH", 8)
    rng = random.Random(3)
    original = random_text(rng, 120)
    texts = [apply_random_edits(rng, original, i % 3) for i in range(150)]
    result = find_near_duplicates(documents(spark, texts), every_link=True)
    canonical_ids = dict(result.members.collect())
    assert all(canonical_ids[i] == 0 for i in range(0, 150, 3))
    shingle_sets = {
        i: get_shingles(text)
        for i, text in enumerate(texts)
        if canonical_ids.get(i, i) == i
    }
    expected = [
        (src, dst)
        for (src, a), (dst, b) in itertools.combinations(shingle_sets.items(), 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    assert (
        sorted((min(link[:2]), max(link[:2])) for link in result.links.collect())
        == expected
    )


def test_candidate_pair_count_is_linear_with_large_clusters_and_boilerplate(
    spark, monkeypatch
):
    pair_counts = []
    count_overlaps = jaccard._count_overlaps

    def count_overlaps_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return count_overlaps(pairs, *args)

    monkeypatch.setattr(jaccard, "_count_overlaps", count_overlaps_spy)
    rng = random.Random(2)
    original, duplicate, boilerplate = (random_text(rng, 150) for _ in range(3))
    texts = [apply_random_edits(rng, original, 1) for _ in range(1500)] + [
        duplicate
    ] * 1500
    texts += [f"{boilerplate} {random_text(rng, 40)}" for _ in range(1500)]
    rows = sorted(find_near_duplicates(documents(spark, texts)).documents.collect())
    assert [row.component_id for row in rows] == [0] * 1500 + [1500] * 1500 + [
        *range(3000, 4500)
    ]
    assert sum(pair_counts) < 2 * len(texts)


def test_keeps_one_row_per_group_with_null_and_duplicate_keys(spark):
    a, b, c = (make_numbered_words(prefix, 0, 40) for prefix in "abc")
    rows = [(None, a), (7, a), (5, f"{a} more"), (3, b), (3, b), (None, c), (None, c)]
    docs = with_colliding_columns(
        make_dataframe(spark, [*rows, (8, None), (9, "")], "doc_id bigint, text string")
    )
    result = find_near_duplicates(docs)
    assignments = sorted(
        (row.doc_id or 0, row.component_id or 0) for row in result.documents.collect()
    )
    assert assignments == [
        (0, 0),
        (0, 0),
        (0, 5),
        (3, 3),
        (3, 3),
        (5, 5),
        (7, 5),
        (8, 8),
        (9, 9),
    ]
    deduplicated = result.keep_one_per_group(docs).collect()
    assert sorted((row.doc_id or 0, row.text) for row in deduplicated) == [
        (0, c),
        (3, b),
        (5, f"{a} more"),
        (8, None),
        (9, ""),
    ]
    assert_collisions_resolved(deduplicated)


def test_duplicate_rows_count_once_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "broadcast_if_few", never_broadcast)
    texts = [
        make_numbered_words("a", 0, 44),
        make_numbered_words("a", 0, 49),
        make_numbered_words("b", 0, 44),
    ]
    docs = documents(spark, texts)
    duplicates = documents(spark, texts[:1], sources=["books"])
    result = find_near_duplicates(docs.union(duplicates))
    assert sorted(result.documents.collect()) == [
        (0, 40, 0),
        (0, 40, 0),
        (1, 45, 0),
        (2, 40, 2),
    ]
    assert [link.similarity for link in result.links.collect()] == [40 / 45]
    orderings = (docs.union(duplicates), duplicates.union(docs))
    deduplicated, deduplicated_reversed = (
        sorted(result.keep_one_per_group(df).collect()) for df in orderings
    )
    assert deduplicated == deduplicated_reversed and [
        row.doc_id for row in deduplicated
    ] == [0, 2]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    result = find_near_duplicates(docs)
    assert result.documents.collect() == result.links.collect() == []
    assert result.keep_one_per_group(docs).collect() == []


def test_sample_corpus_matches_brute_force(spark, data_root):
    docs = sorted(
        read_corpus_table(spark, f"{data_root}/sf0.001", "documents").collect()
    )
    expected = cluster_brute_force([doc.text for doc in docs])
    actual = sorted(near_duplicate_groups(spark, f"{data_root}/sf0.001").collect())
    assert actual == [
        (docs[i].doc_id, size, docs[root].doc_id) for i, size, root in expected
    ]
