"""Join posts to their payloads, the full post records fetched for them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from placesieve.functions.text import clean_text
from placesieve.functions.values import flag
from placesieve.operators.batch_join import COPARTITION_COLUMNS
from placesieve.operators.dedup import POST_KEY, latest_payloads
from placesieve.operators.joins import join_many_to_one, join_one_to_many
from placesieve.workspace import materialize


def rename_payload_key(payloads: DataFrame) -> DataFrame:
    """Rename the payload ``id`` to ``tweet_id`` to match the join key of posts."""
    return payloads.withColumnRenamed("id", "tweet_id")


def lookup_payloads(payloads: DataFrame, requested: DataFrame) -> DataFrame:
    """Return the payload rows, from any batch, whose id matches a ``tweet_id`` in ``requested``."""
    return join_many_to_one(
        payloads, requested.select(col("tweet_id").alias("id")), ["id"], "left_semi"
    )


def merge_payloads(
    posts: DataFrame,
    payloads: DataFrame,
    per_batch: bool = True,
    join: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = join_one_to_many,
) -> DataFrame:
    """Left-join deduplicated posts to their payloads: one row per payload, or one with nulls if there is no match.

    With ``per_batch`` the join key is batch and id; otherwise it is the id alone. Overlapping columns are suffixed
    with ``_x`` for the post and ``_y`` for the payload. For tables co-partitioned by batch, pass the
    co-partitioned join from :mod:`placesieve.operators.batch_join` as ``join``.
    """
    keys = POST_KEY if per_batch else ["tweet_id"]
    posts = posts.drop("seq")
    keyed_payloads = rename_payload_key(payloads).drop(
        "seq", *(set(POST_KEY) - set(keys))
    )
    shared_columns = (set(posts.columns) & set(keyed_payloads.columns)) - {
        *keys,
        *COPARTITION_COLUMNS,
    }
    posts = posts.withColumnsRenamed({name: f"{name}_x" for name in shared_columns})
    return join(
        posts,
        keyed_payloads.withColumnsRenamed(
            {name: f"{name}_y" for name in shared_columns}
        ),
        keys,
    )


def find_withdrawn_ids(payloads: DataFrame) -> DataFrame:
    """Return the ``tweet_id`` of each post whose latest payload has null text."""
    latest = latest_payloads(payloads, col("full_text").isNull().alias("withdrawn"))
    return rename_payload_key(latest.filter("withdrawn")).select("tweet_id")


def restore_repost_text(payloads: DataFrame) -> DataFrame:
    """Return the cleaned text of each repost, using the original post's text when it is available.

    The service truncates a repost's own text. ``restored`` is 1 where the original's text was used. Repost chains
    are followed for only one hop.
    """
    cleaned_text = clean_text(col("full_text")).alias("full_text")
    latest = materialize(
        latest_payloads(
            payloads, col("retweeted_status_id").alias("original_id"), cleaned_text
        )
    )
    originals = latest.select(
        col("id").alias("original_id"), col("full_text").alias("original_text")
    )
    reposts = latest.filter(col("original_id").isNotNull())
    return join_many_to_one(reposts, originals, ["original_id"], "left").select(
        "id",
        "original_id",
        flag(col("original_text").isNotNull()).alias("restored"),
        coalesce("original_text", "full_text").alias("full_text"),
    )
