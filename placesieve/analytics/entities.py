"""Reports on the hashtags and links that cleaning removes. Both are extracted early to avoid shuffling full text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, explode

from placesieve.country import INDIA, Country
from placesieve.functions import text
from placesieve.operators.dedup import POST_KEY, latest_payloads
from placesieve.operators.joins import join_many_to_one
from placesieve.operators.pairs import count_cooccurrences
from placesieve.operators.payloads import rename_payload_key
from placesieve.operators.ranking import top_n_per_group
from placesieve.operators.refine import matching_posts


def get_top_hashtags(
    posts: DataFrame, payloads: DataFrame, country: Country = INDIA, top_n: int = 10
) -> DataFrame:
    """Return each batch's top hashtags by number of posts about the country, with distinct author counts."""
    hashtag = explode(text.hashtags(col("full_text"))).alias("hashtag")
    post_hashtags = rename_payload_key(payloads).select(*POST_KEY, hashtag).distinct()
    counts = (
        join_many_to_one(
            post_hashtags, matching_posts(posts, "user_id", country=country), POST_KEY
        )
        .groupBy("file_name", "hashtag")
        .agg(count("*").alias("post_count"), count_distinct("user_id").alias("authors"))
    )
    ranked = top_n_per_group(
        counts, ["file_name"], [desc("post_count"), "hashtag"], top_n, "tag_rank"
    )
    return ranked.select("file_name", "tag_rank", "hashtag", "post_count", "authors")


def count_hashtag_pairs(payloads: DataFrame, min_posts: int = 2) -> DataFrame:
    """Count co-occurring hashtag pairs and compute the Jaccard similarity of their post sets."""
    pairs = count_cooccurrences(
        latest_payloads(payloads, text.hashtags(col("full_text")).alias("items")),
        min_posts,
    )
    union_size = col("posts_a") + col("posts_b") - col("pair_posts")
    tag_pairs = pairs.withColumnsRenamed({"item_a": "tag_a", "item_b": "tag_b"})
    return tag_pairs.withColumn("jaccard", col("pair_posts") / union_size).drop(
        "posts_with_items"
    )


def summarize_link_hosts(payloads: DataFrame) -> DataFrame:
    """Return link, post and author counts and the first-seen timestamp for each linked host."""
    return (
        latest_payloads(
            payloads,
            "user_id",
            "created_at",
            text.link_hosts(col("full_text")).alias("hosts"),
        )
        .withColumn("host", explode("hosts"))
        .groupBy("id", "user_id", "host")
        .agg(count("*").alias("links"), F.min("created_at").alias("first_seen"))
        .groupBy("host")
        .agg(
            F.sum("links").alias("links"),
            count("*").alias("post_count"),
            count_distinct("user_id").alias("authors"),
            F.min("first_seen").alias("first_seen"),
        )
    )
