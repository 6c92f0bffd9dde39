"""Detect regions of discussion: communities of cities that are co-mentioned more often than expected by chance.

Uses Louvain-style modularity maximisation (Blondel et al., "Fast unfolding of communities in large networks", 2008):
nodes move to the neighbouring community with the highest gain, communities are aggregated into nodes, and the process
repeats. Plain label propagation is unsuitable because a few hub cities would pull every node into one community.
"""

import itertools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from placesieve.functions.locations import mentioned_places
from placesieve.operators.dedup import distinct_posts
from placesieve.operators.graph import symmetrize_edges
from placesieve.operators.joins import join_many_to_one
from placesieve.operators.pairs import count_items, count_item_sets, generate_item_pairs
from placesieve.workspace import materialize, materialize_with_metrics

# Convergence threshold: smaller modularity gains are treated as no improvement.
_MIN_MODULARITY_GAIN = 1e-3


def _relabel_endpoint(
    edges: DataFrame, endpoint: str, communities: DataFrame
) -> DataFrame:
    """Replace the node id in the ``endpoint`` column of each edge with its community id."""
    joined = join_many_to_one(
        edges,
        communities.select(col("node").alias(endpoint), col("group").alias("_group")),
        [endpoint],
    )
    return joined.withColumn(endpoint, col("_group")).drop("_group")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _is_move_allowed(sweep: int) -> Column:
    """Return whether ``node`` may move to community ``target`` in this sweep.

    Moving all nodes simultaneously would make neighbours oscillate indefinitely, so each sweep deactivates a
    pseudo-random third of them. If two nodes that label their own communities could swap, only the one with the
    larger id may move.
    """

    def is_active(node_col: str) -> Column:
        return pmod(xxhash64(node_col, lit(f"sweep {sweep}")), 3) > 0

    could_swap = (col("group") == col("node")) & is_active("target")
    return is_active("node") & ~(could_swap & (col("node") < col("target")))


def _move_nodes(
    edges: DataFrame, communities: DataFrame, total_weight: float, sweep: int
) -> DataFrame:
    """Move each node to the allowed community with the highest modularity gain.

    The result also includes each node's previous community (``old_group``) and its modularity contribution there
    (``fit``). Up to a constant, ``fit`` sums to the modularity before the move. ``missed`` is the gain lost because
    the node's best move was not allowed in this sweep.
    """
    stay_edges = communities.select(
        col("node").alias("source"),
        col("group").alias("target"),
        lit(0.0).alias("weight"),
    )
    neighbour_edges = _relabel_endpoint(
        edges.filter(col("source") != col("target")), "target", communities
    )
    community_weights = _sum_edge_weights(neighbour_edges.unionByName(stay_edges))
    volumes = communities.groupBy(col("group").alias("target")).agg(
        F.sum("degree").alias("volume")
    )
    candidates = join_many_to_one(
        community_weights, volumes, ["target"]
    ).withColumnRenamed("source", "node")
    is_current = col("target") == col("group")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0.0)
    gain = col("weight") - col("degree") * volume_without_node / total_weight
    is_allowed = is_current | _is_move_allowed(sweep)
    return (
        join_many_to_one(candidates, communities, ["node"])
        .groupBy("node", "degree", col("group").alias("old_group"))
        .agg(
            max_by(
                "target",
                when(is_allowed, struct(F.round(gain, 9), is_current, -col("target"))),
            ).alias("group"),
            (F.max(when(is_current, gain)) / total_weight).alias("fit"),
            ((F.max(gain) - F.max(when(is_allowed, gain))) / total_weight).alias(
                "missed"
            ),
        )
    )


def _run_local_moving(
    edges: DataFrame, total_weight: float, sweeps: Iterator[int]
) -> DataFrame | None:
    """Run the local moving phase and return the best communities, or None if they don't improve on singletons."""
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    communities = degrees.withColumn("group", col("node"))
    best_communities = None
    best_modularity = None
    had_no_moves = False
    metric_exprs = {
        "fit": F.sum("fit"),
        "missed": F.sum("missed"),
        "moves": count_if(expr("old_group <> `group`")),
    }
    while True:
        updated, metrics = materialize_with_metrics(
            _move_nodes(edges, communities, total_weight, next(sweeps)), **metric_exprs
        )
        if best_modularity is None:
            best_modularity = metrics.fit
        elif metrics.fit >= best_modularity + _MIN_MODULARITY_GAIN:
            best_communities = communities
            best_modularity = metrics.fit
        elif not had_no_moves:
            return (
                communities
                if best_communities is not None and metrics.fit > best_modularity
                else best_communities
            )
        if metrics.moves == 0 and metrics.missed < _MIN_MODULARITY_GAIN:
            return best_communities
        communities = updated.select("node", "degree", "group")
        had_no_moves = metrics.moves == 0


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of a weighted, undirected graph to a ``group``, iterating until modularity converges."""
    edges, graph_metrics = materialize_with_metrics(
        _sum_edge_weights(symmetrize_edges(edges)), weight=F.sum("weight")
    )
    membership = edges.select(col("source").alias("node"), "source").distinct()
    sweeps = itertools.count()
    while (
        graph_metrics["weight"]
        and (communities := _run_local_moving(edges, graph_metrics["weight"], sweeps))
        is not None
    ):
        membership = _relabel_endpoint(membership, "source", communities)
        edges = materialize(
            _sum_edge_weights(
                _relabel_endpoint(
                    _relabel_endpoint(edges, "source", communities),
                    "target",
                    communities,
                )
            )
        )
    return membership.select("node", col("source").alias("group"))


def _hash_node_id(column: str) -> Column:
    return shiftrightunsigned(xxhash64(to_json(column)), 1)


def _build_comention_edges(item_sets: DataFrame) -> DataFrame:
    """Build an edge for each pair of co-mentioned cities. A post with n cities adds a total weight of n / 2."""
    weighted = item_sets.withColumn("weight", try_divide("posts", size("items") - 1))
    return generate_item_pairs(weighted).select(
        _hash_node_id("item_a").alias("source"),
        _hash_node_id("item_b").alias("target"),
        "weight",
    )


def find_city_communities(posts: DataFrame) -> DataFrame:
    """Return each mentioned city with its post count, its region, and that region's size and most mentioned city.

    A city that is never co-mentioned forms a singleton region.
    """
    mentioned_cities = mentioned_places(
        "state", "city", filled=("country_code", "city")
    )
    item_sets = count_item_sets(distinct_posts(posts, mentioned_cities.alias("items")))
    cities = materialize(
        count_items(item_sets)
        .withColumn("node", _hash_node_id("item"))
        .join(find_communities(_build_comention_edges(item_sets)), "node", "left")
        .select(
            "item.*",
            col("posts").alias("post_count"),
            coalesce("group", "node").alias("region_id"),
        )
    )
    regions = cities.groupBy("region_id").agg(
        min_by("city", struct(-col("post_count"), "city")).alias("region_hub"),
        count("*").alias("region_cities"),
    )
    return join_many_to_one(cities, regions, ["region_id"]).select(
        *cities.columns, "region_hub", "region_cities"
    )
