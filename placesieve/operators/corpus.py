"""Build the corpus: one row of cleaned text per payload of each post that mentions the country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, nullif, struct

from placesieve.country import INDIA, Country
from placesieve.functions.text import clean_text
from placesieve.operators.columns import with_column_once
from placesieve.operators.dedup import POST_KEY, latest_payloads
from placesieve.operators.joins import join_many_to_one
from placesieve.operators.payloads import rename_payload_key
from placesieve.operators.refine import matching_posts


def corpus_columns(country: Country = INDIA) -> list[str]:
    """Return the corpus column names, starting with the batch column."""
    return ["file_name", "tweet_id", "full_text", country.author_flag]


def clean_texts(df: DataFrame) -> DataFrame:
    """Replace ``full_text`` with its cleaned form, without dropping any rows."""
    return with_column_once(df, "full_text", clean_text(col("full_text")))


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Convert empty ``full_text`` to null, for callers that want to keep those rows."""
    return df.withColumn("full_text", nullif(col("full_text"), lit("")))


def drop_missing_text(df: DataFrame) -> DataFrame:
    """Drop the rows whose text is null or empty."""
    return df.filter(col("full_text") != "")


def build_corpus_from_merged(merged: DataFrame, country: Country = INDIA) -> DataFrame:
    """Build the corpus from posts that are already joined to their raw text."""
    return drop_missing_text(clean_texts(merged.select(*corpus_columns(country))))


def usable_texts(payloads: DataFrame, *columns: str) -> DataFrame:
    """Return the post key, cleaned text and ``columns`` of payloads whose text is non-empty after cleaning.

    Cleaning is the most expensive step, so it runs before any join: it is parallelised by input split regardless
    of key skew, and the shorter text reduces the shuffle size.
    """
    return drop_missing_text(
        clean_texts(
            rename_payload_key(payloads).select(*POST_KEY, "full_text", *columns)
        )
    )


def build_corpus(
    posts: DataFrame,
    payloads: DataFrame,
    *post_columns: Column | str,
    country: Country = INDIA
) -> DataFrame:
    """Build the corpus for all batches, with any extra ``post_columns`` appended. Nothing is written."""
    joined = join_many_to_one(
        usable_texts(payloads),
        matching_posts(posts, *post_columns, country=country),
        POST_KEY,
    )
    leading_cols = corpus_columns(country)
    return joined.select(
        *leading_cols, *(name for name in joined.columns if name not in leading_cols)
    )


def build_corpus_from_store(
    posts: DataFrame, payloads: DataFrame, country: Country = INDIA
) -> DataFrame:
    """Build the corpus using each id's latest payload for all batches. ``fetched_for`` is the batch that fetched it."""
    latest = drop_missing_text(latest_payloads(clean_texts(payloads), "full_text"))
    store = rename_payload_key(latest).withColumnRenamed("file_name", "fetched_for")
    joined = matching_posts(posts, country=country).join(store, "tweet_id")
    return joined.select(*corpus_columns(country), "fetched_for")


def build_release_corpus(
    posts: DataFrame,
    payloads: DataFrame,
    *post_columns: Column | str,
    country: Country = INDIA
) -> DataFrame:
    """Build the corpus with one row per post, keeping the latest usable text from the first batch that has one.

    ``corpus_rows`` and ``batches`` count the post's rows and batches in the full corpus before deduplication.
    """
    latest_texts = (
        usable_texts(payloads, "fetched_at")
        .groupBy(*POST_KEY)
        .agg(
            max_by("full_text", "fetched_at").alias("full_text"),
            count("*").alias("copies"),
        )
    )
    per_batch = latest_texts.join(
        matching_posts(posts, *post_columns, country=country), POST_KEY
    )
    row_struct = struct(*per_batch.drop("tweet_id", "copies").columns)
    return (
        per_batch.groupBy("tweet_id")
        .agg(
            min_by(row_struct, "file_name").alias("first"),
            F.sum("copies").alias("corpus_rows"),
            count("*").alias("batches"),
        )
        .select("tweet_id", "first.*", "corpus_rows", "batches")
    )
