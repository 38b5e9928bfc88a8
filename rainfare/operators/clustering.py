"""K-means with multiple random initializations run in parallel.

A single run often converges to a poor local optimum, and sequential runs multiply the passes over
the data. Here all runs share each pass, and only per-cluster summaries are collected to the driver.
"""

import json
from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

Centroids = list[list[float]]

# Squared distances to a centroid up to this value are floating-point rounding error.
_SQUARED_DISTANCE_EPSILON = 1e-24
_TRIAL_ITERATIONS = 4


def _assign_clusters(points: DataFrame, centroids_by_run: list[Centroids]) -> DataFrame:
    """Return each point's nearest ``cluster`` and ``squared_distance`` for each run (``start``)."""
    all_centroids = F.from_json(
        F.lit(json.dumps(centroids_by_run)), "array<array<array<double>>>"
    )
    distances = F.expr(
        "transform(centres, centre -> aggregate("
        "zip_with(vector, centre, (a, b) -> (a - b) * (a - b)), 0d, (sum, term) -> sum + term))"
    )
    min_distance = F.array_min("distances")
    return (
        points.select("*", F.posexplode(all_centroids).alias("start", "centres"))
        .withColumn("distances", distances)
        .select(
            *points.columns,
            "start",
            F.array_position("distances", min_distance).alias("cluster"),
            min_distance.alias("squared_distance"),
        )
    )


def _summarize(
    points: DataFrame, centroids_by_run: list[Centroids], seed: int
) -> list[list[Row]]:
    """Collect one summary row per non-empty cluster, grouped by run."""
    distance = F.col("squared_distance")
    uniform = (
        F.shiftrightunsigned(F.xxhash64("id", "start", F.lit(seed)), 11) + 1
    ) / 2.0**53
    # Taking the smallest exponential key samples a point weighted by squared distance (k-means++).
    sampling_key = F.when(
        distance > _SQUARED_DISTANCE_EPSILON, -F.log(uniform) / distance
    )
    means = ", ".join(
        f"avg(vector[{axis}])" for axis in range(len(centroids_by_run[0][0]))
    )
    clusters = (
        _assign_clusters(points, centroids_by_run)
        .groupBy("start", "cluster")
        .agg(
            F.expr(f"array({means})").alias("mean"),
            F.sum(distance).alias("cost"),
            F.bit_xor(F.xxhash64("id")).alias("members"),
            F.min(sampling_key).alias("wait"),
            F.min_by("vector", sampling_key).alias("candidate"),
        )
    )
    clusters_by_run = defaultdict(list)
    for row in sorted(clusters.collect(), key=lambda row: (row.start, row.cluster)):
        clusters_by_run[row.start].append(row)
    return list(clusters_by_run.values())


def _update_centroids(clusters: list[Row], k: int) -> Centroids:
    """Return the cluster means, plus one newly sampled point if there are fewer than ``k``."""
    centroids = [row.mean for row in clusters]
    candidates = [(row.wait, row.candidate) for row in clusters if row.wait is not None]
    return (
        centroids + [min(candidates)[1]]
        if candidates and len(centroids) < k
        else centroids
    )


def k_means(
    points: DataFrame, k: int, dimensions: int, num_runs: int = 32
) -> DataFrame:
    """Add ``cluster`` and ``squared_distance`` to checkpointed points (``id``, ``vector``).

    After a few iterations, only the lowest-cost run continues until its assignments converge. The
    result has fewer than ``k`` clusters only if there are fewer than ``k`` distinct points.
    """
    centroids_by_run: list[Centroids] = [[[0.0] * dimensions]] * num_runs
    for seed in range(k + _TRIAL_ITERATIONS):
        summaries = _summarize(points, centroids_by_run, seed)
        if not summaries:
            return _assign_clusters(points, centroids_by_run).drop("start")
        centroids_by_run = [_update_centroids(clusters, k) for clusters in summaries]

    clusters = min(summaries, key=lambda rows: round(sum(row.cost for row in rows), 12))
    seen_assignments = set()
    while (
        assignment_hashes := frozenset(row.members for row in clusters)
    ) not in seen_assignments:
        seen_assignments.add(assignment_hashes)
        (clusters,) = _summarize(
            points, [_update_centroids(clusters, k)], -len(seen_assignments)
        )
    return _assign_clusters(points, [[row.mean for row in clusters]]).drop("start")
