import math

import numpy as np
import pytest

from staylens.llm import embedding_dedup
from staylens.llm.embedding_dedup import dedup_embeddings
from staylens.llm.lattice import NEIGHBOUR_STEPS, LatticeHashing, nearest_points
from tests.llm.support import (
    assert_collisions_resolved,
    reference_connected_components,
    with_colliding_columns,
)
from tests.support import make_dataframe

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def compute_collision_rate(lsh, left_vectors, right_vectors):
    a, b = (
        lsh.cells(vectors, math.sqrt(0.1)) for vectors in (left_vectors, right_vectors)
    )
    return ((a[:, :, :1] == b) | (b[:, :, :1] == a)).any(axis=(1, 2)).mean()


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_points(points)
    assert (
        NEIGHBOUR_STEPS.shape == (240, 8)
        and (np.square(NEIGHBOUR_STEPS).sum(axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert ((points - nearest) @ NEIGHBOUR_STEPS.T <= 1 + 1e-9).all()


def test_pairs_at_threshold_collide_and_unrelated_pairs_do_not():
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.normal(size=(1500, 64)))
    similar_vectors = rotate_to_cosine(rng, vectors, 0.95)
    assert compute_collision_rate(LatticeHashing(), vectors, similar_vectors) > 0.985
    assert (
        compute_collision_rate(LatticeHashing(probes=0), vectors, similar_vectors) < 0.9
    )
    assert compute_collision_rate(LatticeHashing(), vectors, vectors[::-1]) < 0.002


@pytest.mark.parametrize(
    ("size", "groups"), [(0, 4), (10**6, 5), (10**8, 6), (10**9, 7)]
)
def test_lsh_uses_finer_cells_for_larger_inputs_without_losing_recall(size, groups):
    rng = np.random.default_rng(3)
    lsh = LatticeHashing.for_size(size)
    vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    assert lsh.groups == groups
    assert (
        compute_collision_rate(lsh, vectors, rotate_to_cosine(rng, vectors, 0.95))
        > 0.985
    )


def test_links_and_components_match_brute_force_with_skewed_cells(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "VISITS_PER_RANGE", 1000)
    rng = np.random.default_rng(2)
    centroids = normalize_vectors(rng.normal(size=(150, 32)))
    dense_cluster = rotate_to_cosine(rng, np.repeat(centroids[:1], 250, axis=0), 0.993)
    matches = rotate_to_cosine(rng, centroids[:60], 0.985)
    near_misses = rotate_to_cosine(rng, centroids[60:120], 0.9499)
    vectors = rng.permutation(
        np.vstack(
            [centroids, dense_cluster, dense_cluster[:30], 7 * matches, near_misses]
        )
    )
    df = make_dataframe(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        actual = sorted(dedup_embeddings(df, block_rows=64).drop("embedding").collect())

    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert actual == [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in roots.items()
    ]


def test_zero_and_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_vectors = [
        [1.0, 0.0],
        [1e300, 1.0],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    rows = [
        *enumerate(valid_vectors + 2 * invalid_vectors),
        (4, [-1.0, 0.0]),
        (None, [-2.0, 0.0]),
    ]
    actual = dedup_embeddings(
        with_colliding_columns(
            make_dataframe(spark, rows, VECTOR_SCHEMA), "kept", "n_links"
        )
    ).collect()
    assert len(actual) == len(rows)
    assert {
        row.vec_id: (row.n_links, row.component_id, row.kept) for row in actual
    } == {
        **{i: (2, 0, i == 0) for i in range(3)},
        **{i: (0, i, True) for i in [3, *range(5, 17)]},
        4: (2, 4, True),
        None: (2, 4, False),
    }
    assert_collisions_resolved(actual, "kept", "n_links")


def test_empty_input_returns_no_rows(spark):
    assert dedup_embeddings(make_dataframe(spark, [], VECTOR_SCHEMA)).collect() == []
