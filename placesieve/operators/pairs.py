"""Item co-occurrence counts within posts.

Pairs are generated from each post's item array, without a self-join. Posts with identical item sets are
aggregated first, so a set that occurs a million times is exploded only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    to_json,
)

from placesieve.operators.joins import join_many_to_one
from placesieve.workspace import materialize, get_parallelism

_ITEMS_PER_CHUNK = 32


def count_item_sets(item_sets: DataFrame) -> DataFrame:
    """Return each distinct non-empty set of ``items``, sorted, with the number of ``posts`` having exactly that set."""
    set_counts = item_sets.groupBy(sort_array("items").alias("items")).agg(
        count("*").alias("posts")
    )
    return materialize(set_counts).filter(size("items") > 0)


def count_items(set_counts: DataFrame) -> DataFrame:
    """Return the number of ``posts`` containing each ``item``, given item set counts."""
    return (
        set_counts.select(explode("items").alias("item"), "posts")
        .groupBy("item")
        .agg(F.sum("posts").alias("posts"))
    )


def generate_item_pairs(item_sets: DataFrame) -> DataFrame:
    """Generate all pairs ``item_a`` < ``item_b`` from each sorted ``items`` array, preserving the other columns.

    Long arrays are split into chunks to spread the work; each chunk pairs its items with all subsequent items.
    """
    length = size("items")
    chunks = (
        item_sets.filter(length > 1)
        .withColumn("start", explode(sequence(lit(1), length, lit(_ITEMS_PER_CHUNK))))
        .withColumn("items", F.slice("items", "start", length))
        .repartition(get_parallelism(item_sets.sparkSession), "items")
    )
    exploded = chunks.select(
        "*",
        posexplode(F.slice("items", 1, _ITEMS_PER_CHUNK)).alias("position", "item_a"),
    )
    later_items = F.slice("items", col("position") + 2, length)
    return exploded.withColumn("item_b", explode(later_items)).drop(
        "items", "start", "position"
    )


def _drop_rare_items(set_counts: DataFrame, min_posts: int) -> DataFrame:
    """Prune items below ``min_posts`` to shorten the arrays. Safe because no pair is more frequent than its items."""
    frequent_items = (
        count_items(set_counts).filter(col("posts") >= min_posts).select("item")
    )
    hashed = set_counts.filter(size("items") > 1).withColumn(
        "list", sha2(to_json("items"), 256)
    )
    members = join_many_to_one(
        hashed.select("list", "posts", explode("items").alias("item")),
        frequent_items,
        ["item"],
    )
    return members.groupBy("list", "posts").agg(
        sort_array(collect_list("item")).alias("items")
    )


def count_cooccurrences(item_sets: DataFrame, min_posts: int = 1) -> DataFrame:
    """Count the posts containing each pair of items, given one array of distinct ``items`` per post.

    Returns ``item_a`` < ``item_b`` with ``pair_posts`` (at least ``min_posts``), ``posts_a``, ``posts_b`` and
    ``posts_with_items``.
    """
    set_counts = count_item_sets(item_sets)
    pairs = (
        generate_item_pairs(
            _drop_rare_items(set_counts, min_posts) if min_posts > 1 else set_counts
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("posts").alias("pair_posts"))
        .filter(col("pair_posts") >= min_posts)
    )
    for side in "ab":
        pairs = join_many_to_one(
            pairs,
            count_items(set_counts).toDF(f"item_{side}", f"posts_{side}"),
            [f"item_{side}"],
        )
    total = set_counts.agg(F.sum("posts")).scalar().alias("posts_with_items")
    return pairs.select("item_a", "item_b", "pair_posts", "posts_a", "posts_b", total)
