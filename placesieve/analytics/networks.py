"""Repost and reply graph analytics. Payloads are deduplicated to the latest fetch of each post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
)

from placesieve.country import INDIA, Country
from placesieve.functions.locations import is_country_code
from placesieve.functions.values import zero_if_null
from placesieve.operators import graph
from placesieve.operators.dedup import distinct_posts, latest_payloads
from placesieve.operators.joins import join_many_to_one
from placesieve.operators.payloads import rename_payload_key


def _build_author_edges(payloads: DataFrame) -> DataFrame:
    """Build an edge from each post's author to each author it reposts or replies to, excluding self-loops."""
    targets = array("retweeted_user_id", "in_reply_to_user_id").alias("addressed")
    latest = latest_payloads(payloads, col("user_id").alias("source"), targets)
    return latest.select("source", explode("addressed").alias("target")).filter(
        col("source") != col("target")
    )


def _with_group_size(df: DataFrame, group_col: str, size_col: str) -> DataFrame:
    """Add a group size column using an aggregate and join, since a window would put the largest group in one task."""
    sizes = df.groupBy(group_col).agg(count("*").alias(size_col))
    return join_many_to_one(df, sizes, [group_col], "left").select(
        *df.columns, size_col
    )


def measure_repost_spread(
    posts: DataFrame, payloads: DataFrame, country: Country = INDIA
) -> DataFrame:
    """Return repost, author and country counts and the first and last repost times for each original post."""
    original_id = col("retweeted_status_id").alias("original_id")
    reposts = latest_payloads(payloads, original_id, "user_id", "created_at").filter(
        col("original_id").isNotNull()
    )
    author_countries = distinct_posts(
        posts, col("user_location.country_code").alias("author_country")
    )
    fetched_ids = payloads.select(
        col("id").alias("original_id"), lit(1).alias("original_fetched")
    ).distinct()
    return (
        rename_payload_key(reposts)
        .join(author_countries, "tweet_id", "left")
        .groupBy("original_id")
        .agg(
            count("*").alias("reposts"),
            count_distinct("user_id").alias("authors"),
            count_distinct("author_country").alias("countries"),
            count_if(col("author_country") == country.code).alias("local_reposts"),
            F.min("created_at").alias("first_repost_at"),
            F.max("created_at").alias("last_repost_at"),
        )
        .join(fetched_ids, "original_id", "left")
        .withColumn("original_fetched", zero_if_null("original_fetched"))
    )


def build_reply_threads(payloads: DataFrame) -> DataFrame:
    """Return each fetched post with its thread root, reply depth and thread size.

    The root may be a post that was never fetched. Posts whose reply chain leads to a cycle get nulls.
    """
    replies = latest_payloads(
        payloads, col("in_reply_to_status_id").alias("parent")
    ).withColumnRenamed("id", "node")
    posts_with_root = graph.find_roots(replies).select(
        col("node").alias("id"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
        col("root_listed").cast("int").alias("root_fetched"),
    )
    return _with_group_size(posts_with_root, "root_id", "thread_posts")


def compute_author_pagerank(payloads: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank and weighted in-degree for each author in the repost and reply graph."""
    edges = (
        _build_author_edges(payloads)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return graph.pagerank(edges, iterations).withColumnsRenamed(
        {"node": "user_id", "weight_in": "links_in"}
    )


def find_repost_components(payloads: DataFrame) -> DataFrame:
    """Return each author's connected component in the repost graph, identified by its minimum user id, and its size."""
    edge_cols = (
        coalesce("user_id", "retweeted_user_id").alias("source"),
        coalesce("retweeted_user_id", "user_id").alias("target"),
    )
    components = graph.connected_components(
        latest_payloads(payloads, *edge_cols).filter(col("source").isNotNull())
    )
    author_components = components.withColumnsRenamed(
        {"node": "user_id", "component": "component_id"}
    )
    return _with_group_size(author_components, "component_id", "component_size")


def infer_author_country(posts: DataFrame, payloads: DataFrame) -> DataFrame:
    """Assign each author in the graph their latest profile country, or infer one by label propagation.

    The summary treats authors without a profile country as non-local. ``hops`` is the distance to the nearest authors
    with a profile country, from whom the label is inferred.
    """
    code = col("user_location.country_code")
    seeds = posts.filter(is_country_code(code)).groupBy(col("user_id").alias("node"))
    labelled = graph.propagate_labels(
        _build_author_edges(payloads), seeds.agg(max_by(code, "seq").alias("label"))
    )
    return labelled.withColumnsRenamed({"node": "user_id", "label": "country_code"})
