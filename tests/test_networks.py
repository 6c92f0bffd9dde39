"""Test the graph algorithms against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict

from placesieve.analytics import queries
from placesieve.definitions import get_sql_definition
from placesieve.operators import graph
from tests.support import assert_df_rows, run_sql


def reference_pagerank(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = defaultdict(float)
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return [(node, scores[node], in_degree[node]) for node in nodes]


def build_adjacency_list(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    return neighbours


def reference_connected_components(edges):
    neighbours = build_adjacency_list(edges)
    unvisited, rows = set(neighbours) - {None}, []
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } & unvisited
            unvisited -= frontier
            component = component | frontier
        rows += [(node, min(component), len(component)) for node in component]
    return rows


def test_author_influence(spark, data_dir):
    edges = run_sql(get_sql_definition("author_links"), data_dir)
    assert_df_rows(
        queries.author_influence(spark, data_dir), reference_pagerank(edges, 20)
    )


def test_splitting_hub_edges_preserves_pagerank_scores(spark):
    edges = (
        [(0, leaf) for leaf in range(1, 30)]
        + [(leaf, 0) for leaf in range(1, 10)]
        + [(0, 1)]
    )
    edges_df = spark.createDataFrame(
        [(*edge, n) for edge, n in Counter(edges).items()],
        ["source", "target", "weight"],
    )
    assert_df_rows(
        graph.pagerank(edges_df, 3, links_per_part=4), reference_pagerank(edges, 3)
    )


def test_repost_components(spark, data_dir):
    edges = run_sql(
        f"SELECT user_id, retweeted_user_id FROM ({get_sql_definition('latest_payloads')})",
        data_dir,
    )
    assert_df_rows(
        queries.repost_components(spark, data_dir),
        reference_connected_components(edges),
    )


def test_connected_components_on_long_paths(spark):
    shuffled = random.Random(0).sample(range(1_000, 1_300), 300)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled, shuffled[1:]),
        (2**63 - 1, 2**63 - 2),
        (-5, -5),
    ]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, ["source", "target"])
    )
    assert_df_rows(
        components_df, [row[:2] for row in reference_connected_components(edges)]
    )


def test_infer_author_country(spark, data_dir):
    neighbours = build_adjacency_list(
        run_sql(get_sql_definition("author_links"), data_dir)
    )
    profile_countries_sql = """
        SELECT user_id, arg_max(user_location.country_code, seq) FROM posts
        WHERE regexp_full_match(user_location.country_code, '[a-z]{2}') GROUP BY user_id"""
    labels = {
        author: (code, 0) for author, code in run_sql(profile_countries_sql, data_dir)
    }
    for hops in range(1, len(neighbours)):
        votes = {
            a: Counter(labels[n][0] for n in neighbours[a] if n in labels)
            for a in neighbours.keys() - labels
        }
        labels |= {
            author: (max(sorted(counts), key=counts.get), hops)
            for author, counts in votes.items()
            if counts
        }
    expected = [(author, *labels.get(author, (None, None))) for author in neighbours]
    assert_df_rows(queries.infer_author_country(spark, data_dir), expected)


def test_labels_propagate_multiple_hops_and_ties_break_lexicographically(spark):
    edges = [(node, node + 1) for node in range(8)] + [(1, 9), (9, 2), (20, 21)]
    seeds_df = spark.createDataFrame(
        [(0, "us"), (8, "gb"), (99, "in")], ["node", "label"]
    )
    expected = (
        [(n, "us", n) for n in range(4)]
        + [(n, "gb", 8 - n) for n in range(4, 9)]
        + [(9, "us", 2)]
    )
    labelled_df = graph.propagate_labels(
        spark.createDataFrame(edges, ["source", "target"]), seeds_df
    )
    assert_df_rows(labelled_df, [*expected, (20, None, None), (21, None, None)])


def test_find_roots_handles_deep_chains_missing_parents_and_cycles(spark):
    chain = [(0, None)] + [(node, node - 1) for node in range(1, 600)]
    cyclic = [(700, 700), (701, 702), (702, 703), (703, 701), (704, 701)]
    nodes_df = spark.createDataFrame(
        [*chain, *cyclic, (800, -1), (801, 800)], "node long, parent long"
    )
    expected = [(node, 0, node, True) for node, _ in chain] + [
        (node, None, None, None) for node, _ in cyclic
    ]
    assert_df_rows(
        graph.find_roots(nodes_df),
        [*expected, (800, -1, 1, False), (801, -1, 2, False)],
    )
