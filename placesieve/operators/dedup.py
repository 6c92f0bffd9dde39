"""Deduplication of posts and payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from placesieve.operators.ranking import first_per_group

# Composite key of a post in the pipeline. The id comes first because batch names share a long prefix and sort slowly.
POST_KEY = ["tweet_id", "file_name"]


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Keep the earliest row per id within each batch. Duplicates across batches are preserved."""
    return first_per_group(posts, POST_KEY, ["seq"])


def select_deduplicated_posts(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``file_name``, ``tweet_id`` and ``columns`` from the rows that :func:`deduplicate_posts` keeps.

    The columns are computed before the shuffle, so only a derived flag is shuffled rather than its source locations.
    """
    return deduplicate_posts(
        posts.select("seq", "file_name", "tweet_id", *columns)
    ).drop("seq")


def distinct_posts(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``tweet_id`` and ``columns`` from the earliest row per id across all batches."""
    return first_per_group(
        posts.select("seq", "tweet_id", *columns), ["tweet_id"], ["seq"]
    ).drop("seq")


def latest_payloads(payloads: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id``, ``fetched_at``, ``file_name`` and ``columns`` of each id's latest fetch (later batch on ties)."""
    projected = payloads.select("id", "fetched_at", "file_name", *columns)
    return first_per_group(projected, ["id"], [desc("fetched_at"), desc("file_name")])
