"""Curation pipeline that processes all mentioned countries in a single run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from placesieve import storage
from placesieve.functions.locations import is_country_code, mentioned_countries
from placesieve.functions.values import flag, zero_if_null
from placesieve.operators.corpus import usable_texts
from placesieve.operators.dedup import POST_KEY, select_deduplicated_posts
from placesieve.operators.joins import join_many_to_one
from placesieve.operators.summary import count_payload_texts
from placesieve.session import MANY_FILES_SETTINGS, default_settings
from placesieve.sinks.batch_table import CSV
from placesieve.workspace import cached


def _explode_by_country(df: DataFrame) -> DataFrame:
    exploded = df.withColumn("country_code", explode("countries"))
    return exploded.withColumn(
        "is_local_author", flag(col("author_country") == col("country_code"))
    )


def _summarize_by_country(
    deduplicated_posts: DataFrame, payloads: DataFrame
) -> DataFrame:
    usable_count = zero_if_null("usable_texts")
    is_local = col("is_local_author")
    country_counts = (
        _explode_by_country(
            deduplicated_posts.join(count_payload_texts(payloads), POST_KEY, "left")
        )
        .groupBy("file_name", "country_code")
        .agg(
            count("*").alias("country_posts"),
            F.sum(zero_if_null("texts")).alias("with_text"),
            F.sum(coalesce("null_texts", lit(1))).alias("without_text"),
            F.sum(usable_count * is_local).alias("local_rows"),
            F.sum(usable_count * (1 - is_local)).alias("other_rows"),
        )
    )
    return country_counts.join(
        deduplicated_posts.groupBy("file_name").count(), "file_name"
    ).select(
        "file_name",
        "country_code",
        "country_posts",
        (col("count") - col("country_posts")).alias("other_posts"),
        "with_text",
        "without_text",
        "local_rows",
        "other_rows",
    )


def curate_all_countries(posts: DataFrame, payloads: DataFrame, root: str) -> DataFrame:
    """Write a corpus partition per well-formed country code, plus a summary, to the new directory ``root``.

    Deduplication, text cleaning and the join run once for all countries, before rows are exploded by country.
    Returns the stored summary, with one row per batch and country.
    """
    countries = F.filter(mentioned_countries(), is_country_code).alias("countries")
    author_country = col("user_location.country_code").alias("author_country")
    with cached(
        select_deduplicated_posts(posts, countries, author_country)
    ) as deduplicated_posts:
        corpus = (
            _explode_by_country(
                join_many_to_one(usable_texts(payloads), deduplicated_posts, POST_KEY)
            )
            .select(
                "country_code", "file_name", "tweet_id", "full_text", "is_local_author"
            )
            .hint("rebalance", "country_code")
        )
        with default_settings(posts.sparkSession, MANY_FILES_SETTINGS):
            corpus.write.partitionBy("country_code").save(
                f"{root}/corpus", CSV.name, **CSV.options
            )
        summary = _summarize_by_country(deduplicated_posts, payloads)
        summary.write.save(f"{root}/summary", CSV.name, **CSV.options)
    return storage.read_or_empty(
        posts.sparkSession, f"{root}/summary", summary.schema, CSV.name, **CSV.options
    )
