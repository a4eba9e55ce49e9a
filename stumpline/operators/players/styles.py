"""Cluster batters into scoring styles by their shares of dot balls, singles and boundaries."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpline.functions.scoring import sum_columns
from stumpline.model import MatchTables
from stumpline.operators.frames import filter_not_null
from stumpline.scale.scratch import stash

SHOT_CONDITIONS = {
    "dot_share": "runs_batter = 0",
    "single_share": "runs_batter = 1",
    "boundary_share": "runs_batter IN (4, 6)",
}
# Scale factor for summing shares and squared distances as fixed-point integers.
FIXED_POINT_SCALE = 2**28


def shot_shares(tables: MatchTables, min_balls: int = 60) -> DataFrame:
    """Compute the share of dots, singles and boundaries for each batter with at least `min_balls` recorded balls."""
    by_id = (
        filter_not_null(tables.deliveries, "runs_batter")
        .groupBy("batter_id")
        .agg(
            F.count("*").alias("balls"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in SHOT_CONDITIONS.items()
            ),
        )
    )
    names = filter_not_null(tables.players, "name").selectExpr(
        "id AS batter_id", "name"
    )
    shares = [(F.sum(name) / F.sum("balls")).alias(name) for name in SHOT_CONDITIONS]
    batters = (
        by_id.join(names, "batter_id")
        .groupBy("name")
        .agg(*sum_columns("balls"), *shares)
    )
    return batters.filter(F.col("balls") >= min_balls)


def cluster_styles(
    shares: DataFrame, num_clusters: int = 4, num_starts: int = 8, iterations: int = 12
) -> DataFrame:
    """Add each batter's `style` using the best of several k-means starts. Style 0 has the lowest dot-ball share.

    Each iteration is one aggregation over all batters and starts. Sampling is seeded from the names and sums use
    integer arithmetic, so neither data size nor partitioning changes the algorithm or the result.
    """
    shares = stash(shares)
    if shares.isEmpty():
        return shares.withColumn("style", F.lit(0))
    points = shares.select(
        *SHOT_CONDITIONS,
        "name",
        F.explode(F.sequence(F.lit(0), F.lit(num_starts - 1))).alias("start"),
    )
    centroids = _init_centroids(points, num_clusters, num_starts)
    for _ in range(iterations):
        centroids, costs = _update_centroids(points, centroids)
    distances = _squared_distances(
        _array_literal(sorted(centroids[np.argmin(costs)].tolist()))
    )
    return shares.withColumn("style", _nearest_centroid(distances))


def _init_centroids(
    points: DataFrame, num_clusters: int, num_starts: int
) -> np.ndarray:
    """Initialize centroids with k-means++, sampling batters weighted by squared distance to the nearest centroid."""
    centroids = np.zeros((num_starts, 0, len(SHOT_CONDITIONS)))
    for cluster in range(num_clusters):
        uniform = (
            F.pmod(
                F.xxhash64("name", "start", F.lit(cluster)), F.lit(FIXED_POINT_SCALE)
            )
            + 0.5
        ) / FIXED_POINT_SCALE
        distance = (
            F.array_min(
                _squared_distances(_array_literal(centroids.tolist())[F.col("start")])
            )
            if cluster
            else F.lit(1.0)
        )
        sampling_key = F.struct(
            (distance / -F.log(uniform)).alias("speed"),
            F.array(*SHOT_CONDITIONS).alias("point"),
        )
        sampled = sorted(
            points.groupBy("start").agg(F.max(sampling_key)["point"]).collect()
        )
        centroids = np.concatenate(
            [centroids, [[point] for _, point in sampled]], axis=1
        )
    return centroids


def _update_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster means as new centroids, and each start's sum of squared distances before the update."""
    with_distances = points.withColumn(
        "distances",
        _squared_distances(_array_literal(centroids.tolist())[F.col("start")]),
    )
    measures = [F.array_min("distances"), *map(F.col, SHOT_CONDITIONS)]
    cluster_stats = with_distances.groupBy(
        "start", _nearest_centroid(F.col("distances"))
    ).agg(
        F.count("*"),
        *(F.sum((measure * FIXED_POINT_SCALE).cast("long")) for measure in measures),
    )
    new_centroids = centroids.copy()
    costs = np.zeros(len(centroids), np.int64)
    for start, cluster, cluster_size, cost, *totals in cluster_stats.collect():
        new_centroids[start, cluster] = np.array(totals) / (
            cluster_size * FIXED_POINT_SCALE
        )
        costs[start] += cost
    return new_centroids, costs


def _array_literal(values: list) -> Column:
    """Convert nested lists of numbers to a single array literal."""

    def to_sql(value: list | float) -> str:
        return (
            f"array({', '.join(map(to_sql, value))})"
            if isinstance(value, list)
            else f"{value!r}D"
        )

    return F.expr(to_sql(values))


def _squared_distances(centroids: Column) -> Column:
    return F.transform(
        centroids,
        lambda centroid: sum(
            (F.col(name) - centroid[i]) ** 2 for i, name in enumerate(SHOT_CONDITIONS)
        ),
    )


def _nearest_centroid(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
