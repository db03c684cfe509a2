"""Lloyd's k-means, initialized from a given grouping so that the result is never worse than it.

``pyspark.ml`` supports only random initialization, whose result also depends on the partitioning.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    expr,
    get,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

Centroids = list[list[float]]


def run_kmeans(
    points: DataFrame,
    features: str,
    width: int,
    grouping: str,
    k: int,
    tolerance: float,
) -> DataFrame:
    """Add each point's ``cluster`` (0 to k-1) and its ``distance`` to the cluster centroid.

    ``features`` is an array of ``width`` doubles and ``grouping`` has at most ``k`` values; with
    fewer, the farthest points seed new clusters. Iteration stops when no centroid moves by more
    than ``tolerance``. Each iteration is one aggregation over ``points`` returning at most k rows.
    """
    means = array(*(avg(get(features, i)) for i in range(width))).alias("mean")
    groups = points.groupBy(grouping).agg(means).limit(k + 1).collect()
    if len(groups) > k:
        raise ValueError(f"{grouping} has more than {k} values")
    centroids = sorted(group.mean for group in groups) or [[0.0] * width]
    outlier = F.max(struct("nearest.distance", col(features).alias("point"))).alias(
        "outlier"
    )
    while True:
        assigned = points.withColumn("nearest", _nearest_centroid(features, centroids))
        clusters = sorted(
            assigned.groupBy("nearest.cluster").agg(means, outlier).collect()
        )
        updated = _update_centroids(clusters, k, tolerance) or centroids
        if len(clusters) in (0, len(updated)) and _has_converged(
            centroids, updated, tolerance
        ):
            break
        centroids = updated
    assigned_centroid = get(_centroids_literal(updated), col("nearest.cluster"))
    distance = _euclidean_distance(col(features), assigned_centroid)
    return assigned.select(
        *points.columns, "nearest.cluster", distance.alias("distance")
    )


def _update_centroids(clusters: list[Row], k: int, tolerance: float) -> Centroids:
    centroids = [cluster.mean for cluster in clusters]
    outliers = sorted((cluster.outlier for cluster in clusters), reverse=True)
    seeds = [outlier.point for outlier in outliers if outlier.distance > tolerance]
    return (centroids + seeds)[:k]


def _has_converged(previous: Centroids, current: Centroids, tolerance: float) -> bool:
    return (
        len(previous) == len(current)
        and max(map(math.dist, previous, current)) <= tolerance
    )


def _centroids_literal(centroids: Centroids) -> Column:
    rows = (", ".join(f"{value!r}D" for value in centroid) for centroid in centroids)
    return expr("array(" + ", ".join(f"array({row})" for row in rows) + ")")


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _nearest_centroid(features: str, centroids: Centroids) -> Column:
    distances = transform(
        _centroids_literal(centroids),
        lambda centroid, i: struct(
            _euclidean_distance(col(features), centroid).alias("distance"),
            i.alias("cluster"),
        ),
    )
    return array_min(distances)
