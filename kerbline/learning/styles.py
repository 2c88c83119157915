"""Cluster drivers' sessions into driving styles using k-means on throttle and brake usage."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY
from kerbline.sources.scratch import materialize

# Half-width, in cells, of the grid summary used to initialize centroids. The summary has at most 257 x 257 rows.
SUMMARY_CELLS = 128
RESTARTS = 32

# The fit has converged when another iteration would reassign at most this fraction of the points.
CONVERGENCE_TOLERANCE = 0.001

_FEATURE_COLUMNS = {"throttle_diff": "full_throttle_share", "brake_diff": "brake_share"}

Centroid = list[float]


def style_points(lap_statistics: DataFrame) -> DataFrame:
    """Return each car's mean throttle and brake usage minus the session mean, to control for circuit and weather."""
    car_means = lap_statistics.groupBy(*CAR_KEY).agg(
        *(
            _deterministic_mean(column).alias(column)
            for column in _FEATURE_COLUMNS.values()
        )
    )
    session_window = Window.partitionBy("session_id")
    diffs = [
        F.round(F.col(column) - _deterministic_mean(column).over(session_window), 13)
        .cast("double")
        .alias(feature)
        for feature, column in _FEATURE_COLUMNS.items()
    ]
    return (
        car_means.select(
            *CAR_KEY, *diffs, F.count("*").over(session_window).alias("_cars")
        )
        .filter("_cars >= 2")
        .drop("_cars")
    )


def cluster_styles(points: DataFrame, num_clusters: int) -> DataFrame:
    """Add a `cluster` label to the output of `style_points`, numbered from 1 by increasing brake usage.

    Random restarts run on a small grid summary, where they are cheap. Lloyd's algorithm then refines the
    best result on all points, with one aggregation per iteration.
    """
    points = materialize(points, "style-points")
    centroids = _init_centroids(points, num_clusters)
    if not centroids:
        return points.withColumn("cluster", F.lit(None).cast("bigint"))
    centroids, means = _refine_centroids(points, centroids, num_clusters)
    means_by_braking = sorted(means, key=lambda mean: mean[::-1])
    labels = F.lit([means_by_braking.index(mean) + 1 for mean in means])
    return points.withColumn(
        "cluster", labels[_nearest_centroid(centroids)["place"]].cast("bigint")
    )


def _refine_centroids(
    points: DataFrame, centroids: list[Centroid], num_clusters: int
) -> tuple[list[Centroid], list[Centroid]]:
    """Run Lloyd's algorithm to convergence and return the centroids and means of the non-empty clusters."""
    mean = F.array(
        *(_deterministic_mean(feature).cast("double") for feature in _FEATURE_COLUMNS)
    ).alias("mean")
    while True:
        nearest = _nearest_centroid(centroids)
        farthest = F.max(
            F.struct(nearest["distance"], F.array(*_FEATURE_COLUMNS))
        ).alias("farthest")
        cluster_stats = points.groupBy(nearest["place"].alias("place")).agg(
            F.count("*").alias("size"), mean, farthest
        )
        clusters = sorted(cluster_stats.collect())
        centroids, means = [centroids[cluster.place] for cluster in clusters], [
            cluster.mean for cluster in clusters
        ]

        distance, farthest_point = max(cluster.farthest for cluster in clusters)
        if len(centroids) < num_clusters and distance > 0:
            centroids.append(farthest_point)
            continue
        num_reassigned = points.filter(
            _nearest_centroid(centroids)["place"] != _nearest_centroid(means)["place"]
        ).count()
        if num_reassigned <= CONVERGENCE_TOLERANCE * sum(
            cluster.size for cluster in clusters
        ):
            return centroids, means
        centroids = means


def _deterministic_mean(column: str) -> Column:
    """Average a column as decimals so that, unlike with doubles, the result does not depend on row order."""
    return F.avg(F.col(column).cast("decimal(18,15)"))


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and that centroid's index (`place`)."""
    distances = (
        " + ".join(
            f"pow({feature} - {float(coord)}D, 2)"
            for feature, coord in zip(_FEATURE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    candidates = ", ".join(
        f"struct({distance} AS distance, {i} AS place)"
        for i, distance in enumerate(distances)
    )
    return F.expr(f"array_min(array({candidates}))")


def _init_centroids(points: DataFrame, num_clusters: int) -> list[Centroid]:
    extent = points.select(F.max(F.greatest(*map(F.abs, _FEATURE_COLUMNS)))).scalar()
    cell = F.array(
        *(
            F.floor(F.try_divide(feature, extent) * SUMMARY_CELLS)
            for feature in _FEATURE_COLUMNS
        )
    )
    cells = (
        points.withColumn("cell", cell)
        .groupBy("cell")
        .agg(F.count("*"), *map(_deterministic_mean, _FEATURE_COLUMNS))
        .drop("cell")
    )
    summary = np.array(sorted(cells.collect()), dtype=float).reshape(-1, 3)
    weights = summary[:, 0]
    cell_means = summary[:, 1:]
    if len(cell_means) <= num_clusters:
        return cell_means.tolist()
    rng = np.random.default_rng(0)
    fits = [
        _fit_weighted_kmeans(cell_means, weights, num_clusters, rng)
        for _ in range(RESTARTS)
    ]
    return min(fits, key=lambda fit: fit[0])[1].tolist()


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means to convergence from one k-means++ initialization and return the cost and centroids."""

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(points[:, None] - centroids).sum(axis=2)

    centroids, sampling_weights = np.empty((0, 2)), weights
    for _ in range(num_clusters):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * compute_squared_distances(centroids).min(axis=1)
    best_cost = np.inf
    while (
        cost := weights
        @ (distances := compute_squared_distances(centroids)).min(axis=1)
    ) < best_cost:
        best_cost, labels = cost, distances.argmin(axis=1)
        for label in np.unique(labels):
            centroids[label] = np.average(
                points[labels == label], axis=0, weights=weights[labels == label]
            )
    return best_cost, centroids
