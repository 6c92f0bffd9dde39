"""K-means clustering of states by their weekly mention curves."""

import itertools
import json
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    datediff,
    from_json,
    inline,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from placesieve.functions.dates import floor_divide, post_day
from placesieve.functions.locations import mentioned_states
from placesieve.operators.dedup import distinct_posts
from placesieve.workspace import materialize

# All initialisations run in parallel for this many iterations; only the lowest-cost one continues.
_TRIAL_ITERATIONS = 6
_TOLERANCE = 1e-10


def build_weekly_curves(
    posts: DataFrame, first_day: date, weeks: int, min_posts: int
) -> DataFrame:
    """Return each state with at least ``min_posts`` posts and its ``curve``, the fraction of those posts per week."""
    week = floor_divide(datediff(post_day(), lit(first_day)), 7).alias("week")
    weekly_shares = [
        count_if(col("week") == index) / count("*") for index in range(weeks)
    ]
    return (
        distinct_posts(posts, week, mentioned_states().alias("states"))
        .filter(col("week").between(0, weeks - 1))
        .select(inline("states"), "week")
        .groupBy("country_code", "state")
        .agg(count("*").alias("post_count"), array(*weekly_shares).alias("curve"))
        .filter(col("post_count") >= min_posts)
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _assign_clusters(curves: DataFrame, starts: list[np.ndarray]) -> DataFrame:
    """Return the nearest centroid and its squared distance for each curve and initialisation (``start``)."""

    def squared_distance(centroid: Column) -> Column:
        return aggregate(
            zip_with("curve", centroid, lambda a, b: (a - b) * (a - b)),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    centroid_sets = from_json(
        lit(json.dumps([centroids.tolist() for centroids in starts])),
        "array<array<array<double>>>",
    )
    distances = transform(
        centroid_sets, lambda centroids: transform(centroids, squared_distance)
    )
    return curves.select("*", posexplode(distances).alias("start", "distances")).select(
        *curves.columns,
        "start",
        (array_position("distances", array_min("distances")) - 1)
        .cast("int")
        .alias("cluster_id"),
        array_min("distances").alias("distance"),
    )


def _init_centres(
    curves: DataFrame, placeholder_curve: list[float], clusters: int, starts: int
) -> list[np.ndarray]:
    """Run k-means++ for all starts at once. Each pass samples one centroid per start, favouring distant curves."""
    centroids = [np.array([placeholder_curve])] * starts
    for step in range(clusters):
        uniform = (
            pmod(xxhash64(lit(step), "start", *curves.columns), lit(2**40)) + 0.5
        ) / 2**40
        sampling_key = (col("distance") if step else lit(1.0)) / -log(uniform)
        sampled = (
            _assign_clusters(curves, centroids)
            .filter(sampling_key > 0)
            .groupBy("start")
            .agg(max_by("curve", sampling_key))
        )
        for start, curve in sampled.collect():
            centroids[start] = np.vstack([centroids[start][:step], curve])
    return centroids


def _update_centroids(cluster_stats: list[Row], clusters: int) -> np.ndarray:
    """Return the cluster means as the new centroids, promoting the farthest outlier to a centroid where it helps.

    The outlier is promoted if a cluster is empty, or if merging two clusters to free a centroid costs less than
    the outlier's current squared distance.
    """
    means = np.array([stats.mean for stats in cluster_stats])
    sizes = np.array([stats.size for stats in cluster_stats])
    outlier = max(stats.outlier for stats in cluster_stats)
    if len(means) < clusters:
        return (
            np.vstack([means, outlier.curve])
            if outlier.distance > _TOLERANCE**2
            else means
        )
    merge_costs = _squared_distances(means, means) / np.add.outer(1 / sizes, 1 / sizes)
    np.fill_diagonal(merge_costs, np.inf)
    if merge_costs.min() < outlier.distance - _TOLERANCE:
        pair = list(np.unravel_index(merge_costs.argmin(), merge_costs.shape))
        means[pair] = (
            np.average(means[pair], axis=0, weights=sizes[pair]),
            outlier.curve,
        )
    return means


def cluster_curves(curves: DataFrame, clusters: int = 4, starts: int = 40) -> DataFrame:
    """Add each curve's ``cluster_id`` and its squared ``distance`` to the cluster centroid.

    A single initialisation often converges to a poor local optimum, so many share the first passes over the data,
    identified by a ``start`` column. The best one then runs Lloyd's algorithm to convergence. Only per-cluster
    aggregates are collected to the driver.
    """
    curves = materialize(curves)
    if (first_row := curves.first()) is None:
        return _assign_clusters(curves, []).drop("start")
    centroid_sets = _init_centres(curves, first_row.curve, clusters, starts)
    aggregations = (
        array(*(avg(col("curve")[week]) for week in range(len(first_row.curve)))).alias(
            "mean"
        ),
        count("*").alias("size"),
        F.sum("distance").alias("cost"),
        F.max(struct("distance", "curve")).alias("outlier"),
    )
    for iteration in itertools.count(1):
        rows = sorted(
            _assign_clusters(curves, centroid_sets)
            .groupBy("start", "cluster_id")
            .agg(*aggregations)
            .collect()
        )
        clusterings = [
            list(cluster_stats)
            for _, cluster_stats in itertools.groupby(rows, lambda row: row.start)
        ]
        if iteration >= _TRIAL_ITERATIONS:
            clusterings = [
                min(
                    clusterings,
                    key=lambda cluster_stats: round(
                        sum(stats.cost for stats in cluster_stats), 9
                    ),
                )
            ]
        previous = centroid_sets[clusterings[0][0].start]
        centroid_sets = [
            _update_centroids(cluster_stats, clusters) for cluster_stats in clusterings
        ]
        if (
            len(centroid_sets) == 1
            and centroid_sets[0].shape == previous.shape
            and np.abs(centroid_sets[0] - previous).max() <= _TOLERANCE
        ):
            return _assign_clusters(curves, [previous]).drop("start")
