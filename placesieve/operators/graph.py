"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation after an
executor failure to one iteration. Adjacency lists are never collected, so high-degree nodes are safe to process.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from placesieve.functions.values import zero_if_null
from placesieve.operators.joins import join_many_to_one
from placesieve.workspace import (
    cached,
    materialize,
    materialize_with_metrics,
    get_parallelism,
)


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``source`` to ``target`` edge and its reverse, preserving the other columns."""
    forward = struct("source", "target")
    backward = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(
        inline(array(forward, backward)), *edges.drop("source", "target").columns
    )


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following its ``parent`` chain.

    Returns ``node``, ``root``, ``depth`` and ``root_listed``, which is false when the chain ends at a parent that
    is missing from ``nodes``. The last three are null if the chain leads to a cycle.

    Uses pointer jumping, so a chain of length n takes log n iterations, and only unresolved nodes are updated.
    Every iteration resolves the shallowest unresolved node of each acyclic chain, so once an iteration resolves
    nothing, only cycles remain.
    """
    is_root = col("parent").isNull()
    is_resolved = col("root_listed").isNotNull()
    active = nodes.select(
        "node",
        coalesce("parent", "node").alias("root"),
        (~is_root).cast("long").alias("depth"),
        when(is_root, True).alias("root_listed"),
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        active, metrics = materialize_with_metrics(
            active, finished=count_if(is_resolved), open=count_if(~is_resolved)
        )
        no_progress = bool(resolved_dfs) and metrics["finished"] == 0
        all_nodes = _union_all([*resolved_dfs, active])
        resolved_dfs.append(active.filter(is_resolved))
        if no_progress or metrics["open"] == 0:
            return all_nodes.withColumns(
                {name: when(is_resolved, col(name)) for name in ("root", "depth")}
            )
        ancestors = all_nodes.select(
            col("node").alias("root"),
            struct("root", "depth", "root_listed").alias("ahead"),
        )
        active = join_many_to_one(
            active.filter(~is_resolved), ancestors, ["root"], "left"
        ).select(
            "node",
            coalesce("ahead.root", "root").alias("root"),
            (col("depth") + coalesce("ahead.depth", lit(0))).alias("depth"),
            when(col("ahead").isNull(), False)
            .otherwise(col("ahead.root_listed"))
            .alias("root_listed"),
        )


def _find_min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = join_many_to_one(
        edges, _find_min_neighbours(edges, "low"), ["low"], "left"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = join_many_to_one(edges, _find_min_neighbours(edges, "high"), ["high"])
    other_endpoint = when(col("low") == col("lowest"), col("high")).otherwise(
        col("low")
    )
    return joined.select(
        other_endpoint.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return nodes.filter((col("is_high") == 1) & (col("edges") > 1)).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of an undirected graph with its ``component``, the smallest node reachable from it.

    Node ids may be of any orderable type. A self-loop includes a node without connecting it to others. Uses the
    alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014): the edge count never grows, and iterations scale with the log of the graph's size, not its diameter.
    """
    endpoints = greatest("source", "target").alias("high"), least(
        "source", "target"
    ).alias("low")
    distinct_edges = materialize(edges.select(*endpoints).distinct())
    stars = distinct_edges.filter(col("high") != col("low"))
    while not _is_star_forest(stars):
        stars = materialize(_small_star(_large_star(stars)))
    nodes = distinct_edges.select(
        explode(array("high", "low")).alias("high")
    ).withColumn("low", col("high"))
    return (
        nodes.unionByName(stars)
        .groupBy(col("high").alias("node"))
        .agg(F.min("low").alias("component"))
    )


def _compute_node_weights(edges: DataFrame, links_per_part: int) -> DataFrame:
    outgoing = edges.select(col("source").alias("node"), col("weight").alias("leaving"))
    incoming = edges.select(
        col("target").alias("node"), col("weight").alias("arriving")
    )
    endpoints = outgoing.unionByName(incoming, allowMissingColumns=True)
    return endpoints.groupBy("node").agg(
        F.sum("leaving").alias("weight_out"),
        zero_if_null(F.sum("arriving")).alias("weight_in"),
        greatest(ceil(count("leaving") / links_per_part), lit(1)).alias("parts"),
    )


def _propagate_scores(contributions: DataFrame, links: DataFrame) -> DataFrame:
    sources = contributions.select(
        "node", "amount", explode(sequence(lit(1), "parts")).alias("part")
    )
    by_target = links.join(sources, ["node", "part"]).groupBy(
        col("target").alias("node"), "parts"
    )
    return by_target.agg(F.sum(col("amount") * col("share")).alias("amount"))


def pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    links_per_part: int = 1_000_000,
) -> DataFrame:
    """Run exactly ``iterations`` PageRank steps on distinct weighted edges; return ``node``, ``score``, ``weight_in``.

    Each iteration redistributes teleport and dangling-node mass uniformly, so scores always sum to 1. The final
    score is therefore a weighted sum of contributions: the uniform mass remaining after 0, 1, 2, ... hops. The loop
    computes only these contributions, which cover a shrinking set of nodes and need no global sum between iterations.

    Edges are partitioned once and cached. A node with more than ``links_per_part`` outgoing edges has them salted
    into parts, and its contribution is replicated to each part.
    """
    edges = materialize(edges)
    nodes = materialize(_compute_node_weights(edges, links_per_part))
    transitions = join_many_to_one(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    ).select(
        "node",
        (pmod(xxhash64("target"), col("parts")) + 1).alias("part"),
        "target",
        (damping * col("weight") / col("weight_out")).alias("share"),
    )
    transitions = join_many_to_one(
        transitions, nodes.select(col("node").alias("target"), "parts"), ["target"]
    )
    contributions = [nodes.select("node", "parts", lit(1.0).alias("amount"))]
    partitioned = materialize(transitions).repartition(
        get_parallelism(edges.sparkSession), "node", "part"
    )
    with cached(partitioned.sortWithinPartitions("node", "part")) as links:
        for _ in range(iterations):
            contributions.append(
                materialize(_propagate_scores(contributions[-1], links))
            )
    combined = _union_all(
        [df.withColumn("hops", lit(hops)) for hops, df in enumerate(contributions)]
    )
    mass_by_hops = dict(combined.groupBy("hops").sum("amount").collect())

    # Uniform score of each iteration, latest first: the mass lost by earlier iterations, divided by the node count.
    base_scores: list[float] = []
    for _ in contributions:
        retained_mass = sum(
            score * mass_by_hops.get(hops, 0.0)
            for hops, score in enumerate(base_scores, start=1)
        )
        base_scores.insert(0, (1 - retained_mass) / mass_by_hops.get(0, 1.0))
    scores = combined.groupBy("node").agg(
        F.sum(col("amount") * lit(base_scores)[col("hops")]).alias("score")
    )
    return scores.join(nodes.select("node", "weight_in"), "node")


def propagate_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate each seed's ``label`` breadth-first over undirected edges until no new nodes are reached.

    A node is labelled once, with the most common label among its labelled neighbours; ties go to the smallest.
    Returns ``node``, ``label`` and ``hops`` for every node with an edge; the last two are null if it is unreachable.
    """
    neighbours = materialize(
        symmetrize_edges(edges.select("source", "target")).distinct()
    )
    nodes = materialize(
        neighbours.select(col("source").alias("node"))
        .distinct()
        .join(seeds, "node", "left")
    )
    unlabelled = nodes.filter(col("label").isNull()).select("node")
    candidate_edges = materialize(
        join_many_to_one(
            neighbours.withColumnRenamed("target", "node"), unlabelled, ["node"]
        )
    )
    levels = [nodes.filter(col("label").isNotNull()).withColumn("hops", lit(0))]
    while True:
        frontier = levels[-1].select(col("node").alias("source"), "label")
        votes = (
            join_many_to_one(candidate_edges, frontier, ["source"])
            .groupBy("node", "label")
            .count()
        )
        top_labels = votes.groupBy("node").agg(
            min_by("label", struct(-col("count"), "label")).alias("label")
        )
        # A neighbour of the frontier is either unvisited or in the last two levels, so older levels can be skipped.
        new_nodes = top_labels.join(
            _union_all(levels[-2:]), "node", "left_anti"
        ).withColumn("hops", lit(len(levels)))
        level, metrics = materialize_with_metrics(new_nodes, nodes=count("*"))
        if metrics["nodes"] == 0:
            return nodes.select("node").join(_union_all(levels), "node", "left")
        levels.append(level)
