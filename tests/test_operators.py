"""Test operators against brute force, using low limits to exercise the large-input code paths."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from staylens import Inputs
from staylens.functions.geo import EARTH_RADIUS_KM, point_in_space
from staylens.operators.components import connected_components
from staylens.operators.kmeans import run_kmeans
from staylens.operators.median import exact_median
from staylens.operators.nearest import find_nearest_within_radius
from staylens.operators.proximity import cluster_by_proximity
from staylens.operators.sequences import profile_partitions, build_version_history
from staylens.operators.sketching import find_frequent_keys
from staylens.records.hotels import HOTEL_DETAILS
from tests.support import assert_same_rows, make_dataframe, rows_of


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def great_circle_km(point_a, point_b) -> float:
    (lon1, lat1), (lon2, lat2) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term))
    )


def generate_clustered_coordinates(
    rng: random.Random, count: int, spread: float
) -> list[tuple[float, float]]:
    """Generate points near a town, the antimeridian, a pole and (0, 0), with dense clusters and duplicates."""
    points = []
    for _ in range(count):
        lon, lat = rng.choice([(10, 50), (180, -30), (0, 90), (0, 0)])
        stddev = spread * rng.choice([1, 1, 0.1, 0.001])
        lon += rng.uniform(0, 360) if lat == 90 else rng.gauss(0, stddev)
        points.append(((lon + 180) % 360 - 180, min(lat + rng.gauss(0, stddev), 90.0)))
    return points + rng.choices(points[:3], k=count // 3)


def make_points_df(spark, points, **columns):
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    coordinates_df = make_dataframe(
        spark, rows, "id bigint, longitude double, latitude double"
    )
    return coordinates_df.select("id", point_in_space().alias("point")).withColumns(
        columns
    )


@pytest.mark.parametrize("edges_per_block", [1, 40, 1_000_000])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_block):
    rng = random.Random(1)
    nodes = rng.sample(range(-(2**61), 2**61), 500)
    edges = [
        *itertools.pairwise(nodes[:150]),
        *((nodes[150], spoke) for spoke in nodes[150:320]),
        *(tuple(rng.choices(nodes[320:], k=2)) for _ in range(90)),
    ]
    actual_df = connected_components(
        make_dataframe(spark, edges * 2, "a bigint, b bigint"), edges_per_block
    )
    expected = {
        node: root
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    }
    assert sorted(rows_of(actual_df)) == sorted(expected.items())


@pytest.mark.parametrize("capacity", [2, 1000])
def test_nearest_neighbour_matches_brute_force(spark, capacity):
    rng = random.Random(2)
    candidates = generate_clustered_coordinates(rng, 400, spread=0.02)
    queries = generate_clustered_coordinates(rng, 200, spread=0.08) + candidates[:3]
    input_dfs = (
        make_points_df(spark, points, day=col("id") % 2)
        for points in (queries, candidates)
    )
    actual = find_nearest_within_radius(
        *input_dfs, ["day"], 3.0, capacity=capacity
    ).collect()

    expected = {}
    for query_id, point in enumerate(queries):
        candidate_ids = range(query_id % 2, len(candidates), 2)
        distance, nearest_id = min(
            (great_circle_km(point, candidates[i]), i) for i in candidate_ids
        )
        if distance <= 3.0:
            expected[query_id] = distance, nearest_id
    assert 0 < len(actual) == len(expected) < len(queries)
    for row in actual:
        distance, nearest_id = expected[row.id]
        assert row.distance_km == pytest.approx(distance, abs=1e-6)
        assert (
            row.nearest.id == nearest_id
            or candidates[row.nearest.id] != candidates[nearest_id]
        )


@pytest.mark.parametrize("capacity", [1, 1000])
def test_proximity_clusters_match_brute_force_components(spark, capacity):
    points = generate_clustered_coordinates(random.Random(3), 700, spread=0.015)
    edges = [
        (i, j)
        for i, j in itertools.combinations(range(len(points)), 2)
        if great_circle_km(points[i], points[j]) <= 0.5
    ]
    actual_df = cluster_by_proximity(make_points_df(spark, points), 0.5, capacity)
    assert sorted(rows_of(actual_df)) == sorted(
        find_connected_components(range(len(points)), edges).items()
    )


@pytest.mark.parametrize(("gap_km", "group_cnt"), [(0.4999, 1), (0.5001, 2)])
def test_dense_clusters_merge_only_if_closest_pair_is_within_radius(
    spark, gap_km, group_cnt
):
    def make_equator_point(km):
        return math.degrees(km / EARTH_RADIUS_KM), 0.0

    offsets_km = [step / 10_000 for step in reversed(range(200))]
    points = [make_equator_point(0.1 - offset) for offset in offsets_km]
    points += [make_equator_point(0.1 + gap_km + offset) for offset in offsets_km]
    actual_df = cluster_by_proximity(make_points_df(spark, points), 0.5, capacity=8)
    assert actual_df.select("group_id").distinct().count() == group_cnt


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(4)
    groups = {
        size: [rng.gauss(0, 9) for _ in range(size)] for size in (*range(1, 40), 20_000)
    }
    groups[0] = [1.0] * 500 + [2.0] * 500
    df = make_dataframe(
        spark,
        [(k, v) for k, values in groups.items() for v in values],
        "k int, v double",
    )
    actual_df = exact_median(df.repartition(5), ["k"], "v", accuracy)
    expected = [
        (k, statistics.median(values), len(values)) for k, values in groups.items()
    ]
    assert sorted(rows_of(actual_df)) == sorted(expected)


@pytest.mark.parametrize(
    "arrange", [sorted, lambda keys: random.Random(5).sample(keys, len(keys))]
)
@pytest.mark.parametrize("task_cnt", [1, 3])
def test_frequent_keys_meet_error_bounds_regardless_of_input_order(
    spark, task_cnt, arrange
):
    keys = (
        [0] * 10_000
        + [k for k in range(1, 40) for _ in range(10 * k)]
        + list(range(99, 12_000))
    )
    df = make_dataframe(spark, [(key,) for key in arrange(keys)], "k bigint")
    actual = find_frequent_keys(
        df.coalesce(task_cnt), "k", min_share=0.01, error_share=0.002
    ).collect()
    exact_counts, total = Counter(keys), len(keys)
    assert {key for key, n in exact_counts.items() if n >= 0.01 * total} <= {
        row.k for row in actual
    }
    for row in actual:
        assert row.total_cnt == total and exact_counts[row.k] >= 0.008 * total
        assert 0 <= row.approx_cnt - exact_counts[row.k] <= 0.002 * total


def test_version_history_spans_chunk_and_partition_boundaries(spark):
    rng = random.Random(6)
    values = [0.0, -0.0, 0.0, math.nan]
    rows = sorted(
        (rng.randrange(3), rng.randrange(3), offset, rng.choice(values))
        for offset in range(-50, 400)
    )
    expected = []
    for key, key_rows in itertools.groupby(rows, lambda row: row[0]):
        runs = [
            list(run)
            for _, run in itertools.groupby(key_rows, lambda row: math.isnan(row[3]))
        ]
        for version, run in enumerate(runs, start=1):
            expected.append(
                (key, version, *run[0][1:3], len(run), version == len(runs))
            )
    df = make_dataframe(
        spark, rows, "k int, msg_partition int, msg_offset bigint, v double"
    )
    assert (
        sorted(rows_of(build_version_history(df, "k", ["v"], chunk_bits=5).drop("v")))
        == expected
    )


def test_history_and_profile_are_independent_of_chunk_size(spark, awkward):
    inputs = Inputs.from_tables(spark, awkward.data_dir)
    history_df = build_version_history(
        inputs.screened_hotels.accepted, "hotel_id", HOTEL_DETAILS, chunk_bits=0
    )
    assert_same_rows(history_df, awkward.result("hotel_change_history"))
    expected_sql = (
        "SELECT * EXCLUDE source FROM topic_offsets_report WHERE source = 'weather'"
    )
    assert_same_rows(
        profile_partitions(inputs.weather_messages, chunk_bits=4),
        awkward.query(expected_sql, "topic_offsets_report"),
    )


def test_kmeans_seeds_clusters_missing_from_initial_assignment(spark):
    rng = random.Random(7)
    blob_centres = [(0, 0), (0, 9), (9, 0)]
    rows = [
        (i % 3, 0, [rng.gauss(mean, 0.3) for mean in blob_centres[i % 3]])
        for i in range(90)
    ]
    blobs_df = make_dataframe(spark, rows, "blob int, start int, xy array<double>")
    rows_by_cluster = defaultdict(list)
    for row in run_kmeans(blobs_df, "xy", 2, "start", k=3, tolerance=1e-6).collect():
        rows_by_cluster[row.cluster].append(row)
    assert sorted(rows_by_cluster) == [0, 1, 2]
    for cluster in rows_by_cluster.values():
        centroid = [
            statistics.fmean(axis) for axis in zip(*(row.xy for row in cluster))
        ]
        assert len({row.blob for row in cluster}) == 1
        assert all(
            row.distance == pytest.approx(math.dist(row.xy, centroid))
            for row in cluster
        )
