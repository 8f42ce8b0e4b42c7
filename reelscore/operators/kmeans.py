"""Weighted k-means whose result does not depend on how the points are partitioned.

Initial centroids are sampled by hash, and all sums use exact decimals. Each iteration is a single aggregation
over all points.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    count,
    expr,
    from_json,
    lit,
    log,
    max_by,
    posexplode,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from reelscore.scratch import checkpoint

Centroids = list[list[float]]

# NUM_INITS initialisations run together for TRIAL_ITERATIONS iterations, then only the best one continues.
NUM_INITS = 8
TRIAL_ITERATIONS = 5
MIN_IMPROVEMENT = 5e-4


def fit_centroids(points: DataFrame, clusters: int) -> Centroids:
    """Fit k-means to the arrays in column ``point`` and return the centroids in ascending order.

    Returns fewer than ``clusters`` centroids if there are not enough distinct points.
    """
    if clusters < 1:
        raise ValueError(f"clusters must be positive, got {clusters}")
    weighted_points = checkpoint(
        points.groupBy("point").agg(count("*").alias("weight"))
    )
    if weighted_points.isEmpty():
        return []
    centroid_sets = _init_centroids(weighted_points, clusters)
    for _ in range(TRIAL_ITERATIONS):
        costs, centroid_sets = zip(
            *_lloyd_step(weighted_points, centroid_sets), strict=True
        )
    cost, centroids = min(zip(costs, centroid_sets, strict=True))
    while True:
        ((new_cost, centroids),) = _lloyd_step(weighted_points, [centroids])
        if new_cost >= cost * (1 - MIN_IMPROVEMENT):
            return sorted(centroids)
        cost = new_cost


def nearest_centroid(point_col: str, centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to the point, breaking ties by the lowest index."""
    return _nearest_entry(point_col, _centroids_literal([centroids])[0])["cluster"]


def _centroids_literal(centroid_sets: list[Centroids]) -> Column:
    return from_json(lit(json.dumps(centroid_sets)), "array<array<array<double>>>")


def _nearest_entry(point_col: str, centroids: Column) -> Column:
    def build_cost_entry(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with(point_col, centroid, lambda a, b: (a - b) * (a - b))
        return struct(
            aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias("cost"),
            index.alias("cluster"),
        )

    return array_min(transform(centroids, build_cost_entry))


def _assign_clusters(
    weighted_points: DataFrame, centroid_sets: list[Centroids]
) -> DataFrame:
    nearest = transform(
        _centroids_literal(centroid_sets),
        lambda centroids: _nearest_entry("point", centroids),
    )
    return weighted_points.select("*", posexplode(nearest).alias("start", "nearest"))


def _init_centroids(weighted_points: DataFrame, clusters: int) -> list[Centroids]:
    """Initialise with k-means++, sampling each new centroid from the points in proportion to their current cost."""
    centroid_sets: list[Centroids] = [[] for _ in range(NUM_INITS)]
    for step in range(clusters):
        candidates = _assign_clusters(weighted_points, centroid_sets).withColumn(
            "odds", expr("weight * coalesce(nearest.cost, 1)")
        )
        uniform = (
            shiftrightunsigned(xxhash64(lit(str(step)), "start", "point"), 12) + 0.5
        ) / 2.0**52
        sampled = (
            candidates.filter("odds > 0")
            .groupBy("start")
            .agg(max_by("point", log(uniform) / col("odds")))
        )
        for set_index, point in sampled.collect():
            centroid_sets[set_index].append(point)
    return centroid_sets


def _lloyd_step(
    weighted_points: DataFrame, centroid_sets: list[Centroids]
) -> list[tuple[float, Centroids]]:
    """Run one iteration of Lloyd's algorithm and return each set's cost before the update and its new centroids."""
    value_exprs = [
        "nearest.cost",
        *(f"point[{dim}]" for dim in range(len(centroid_sets[0][0]))),
    ]
    sums = (
        expr(f"double(sum(CAST(weight * {value} AS decimal(38, 9))))")
        for value in value_exprs
    )
    cluster_stats = (
        _assign_clusters(weighted_points, centroid_sets)
        .groupBy("start", "nearest.cluster")
        .agg(F.sum("weight"), *sums)
    )
    costs = [0.0] * len(centroid_sets)
    updated_sets = [list(centroids) for centroids in centroid_sets]
    for set_index, cluster, weight, cost, *totals in sorted(cluster_stats.collect()):
        costs[set_index] += cost
        updated_sets[set_index][cluster] = [total / weight for total in totals]
    return list(zip(costs, updated_sets, strict=True))
