"""Standalone queries that run each curation step on the tables in a data directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, to_json

from placesieve.country import INDIA
from placesieve.functions import text
from placesieve.functions.dates import UPDATE_BATCH, batch_date
from placesieve.functions.text import Entity
from placesieve.functions.values import zero_if_null
from placesieve.operators import batches, corpus, payloads, refine, summary
from placesieve.operators.batches import in_batches, outside_batches
from placesieve.operators.dedup import deduplicate_posts
from placesieve.sources.tables import InputTables

_POST_COLUMNS = ["seq", "file_name", "tweet_id"]
_FETCH_COLUMNS = ["id", "file_name", "fetched_at"]

_STRIPPED_COLUMN_BY_ENTITY = {
    Entity.URL: "no_urls",
    Entity.MENTION: "no_mentions",
    Entity.HASHTAG: "no_hashtags",
    Entity.EMOJI: "no_emojis",
    Entity.SMILEY: "no_smileys",
    Entity.RESERVED: "no_reserved",
}


def _mention_lists_as_text() -> list[Column]:
    return [
        array_join(name, "|", "~").alias(name)
        for name in refine.flattened_column_names("tweet_locations")
    ]


def _transform_payload_texts(
    spark: SparkSession, data_dir: str, transform: Callable[[Column], Column]
) -> DataFrame:
    return (
        InputTables(spark, data_dir)
        .payloads()
        .select(*_FETCH_COLUMNS, transform(col("full_text")).alias("full_text"))
    )


def _strip_entity(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return _transform_payload_texts(
        spark, data_dir, lambda raw_text: text.strip_entities(raw_text, [entity])
    )


def _build_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return payloads.merge_payloads(
        refine.matching_posts(tables.posts()), tables.payloads()
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts by batch and id, keeping the first row."""
    return deduplicate_posts(InputTables(spark, data_dir).posts()).select(
        *_POST_COLUMNS, "created_at", "user_id", "geo_source"
    )


def flatten_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the author's profile location of each raw post into four columns."""
    flattened = refine.flatten_locations(
        InputTables(spark, data_dir).posts(), "user_location"
    )
    return flattened.select(
        *_POST_COLUMNS, *refine.flattened_column_names("user_location")
    )


def flatten_all_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the profile, device and tagged locations of each raw post into twelve columns."""
    flattened = refine.flatten_locations(
        InputTables(spark, data_dir).posts(), *refine.SINGLE_LOCATION_COLUMNS
    )
    return flattened.select(
        *_POST_COLUMNS, *refine.flattened_column_names(*refine.SINGLE_LOCATION_COLUMNS)
    )


def project_location_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw post's mentioned locations as four parallel ``|``-delimited lists, with ``~`` for null."""
    flattened = refine.flatten_locations(
        InputTables(spark, data_dir).posts(), "tweet_locations"
    )
    return flattened.select(*_POST_COLUMNS, *_mention_lists_as_text())


def flag_user_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the author of each raw post is in the country."""
    return refine.flag_country(InputTables(spark, data_dir).posts()).select(
        *_POST_COLUMNS, INDIA.author_flag
    )


def flag_mentions_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw post mentions the country."""
    return refine.flag_country(InputTables(spark, data_dir).posts()).select(
        *_POST_COLUMNS, INDIA.mention_flag
    )


def rename_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw post's nested location columns with a ``_raw`` suffix, serialized as JSON."""
    renamed = refine.rename_raw_columns(InputTables(spark, data_dir).posts())
    raw_columns = [name for name in renamed.columns if name.endswith("_raw")]
    return renamed.select(
        *_POST_COLUMNS,
        *(
            to_json(name, {"ignoreNullFields": "false"}).alias(name)
            for name in raw_columns
        ),
    )


def filter_mentions_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated posts that mention the country."""
    return refine.matching_posts(InputTables(spark, data_dir).posts())


def refine_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, flatten and flag each batch's posts. Arrays are ``|``-delimited, with ``~`` for null."""
    return refine.refine(InputTables(spark, data_dir).posts()).select(
        "file_name",
        "tweet_id",
        "seq",
        *refine.flattened_column_names(*refine.SINGLE_LOCATION_COLUMNS),
        *_mention_lists_as_text(),
        INDIA.author_flag,
        INDIA.mention_flag,
    )


def lookup_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads whose id belongs to a matching post in any batch."""
    tables = InputTables(spark, data_dir)
    matched = payloads.lookup_payloads(
        tables.payloads(), refine.matching_posts(tables.posts())
    )
    return matched.select(*_FETCH_COLUMNS, "full_text")


def enrich_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the matching posts to payloads on id alone, regardless of which batch fetched them."""
    tables = InputTables(spark, data_dir)
    merged = payloads.merge_payloads(
        refine.matching_posts(tables.posts(), "user_id"), tables.payloads(), False
    )
    return merged.select(
        "file_name", "tweet_id", "user_id_x", "user_id_y", "fetched_at", "full_text"
    )


def select_corpus_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the corpus columns from the merged rows, without cleaning the text."""
    return _build_merged(spark, data_dir).select(*corpus.corpus_columns())


def empty_text_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each payload's text and replace empty results with null."""
    cleaned = corpus.clean_texts(InputTables(spark, data_dir).payloads())
    return corpus.empty_text_to_null(cleaned).select(*_FETCH_COLUMNS, "full_text")


def drop_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each payload's text and drop rows where the result is null or empty."""
    cleaned = corpus.clean_texts(InputTables(spark, data_dir).payloads())
    return corpus.drop_missing_text(cleaned).select(*_FETCH_COLUMNS, "full_text")


def restore_repost_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text of each repost, using the original post's full text when it is available."""
    return payloads.restore_repost_text(InputTables(spark, data_dir).payloads())


def count_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct posts in each batch."""
    counts = summary.count_posts(
        refine.select_flagged_posts(InputTables(spark, data_dir).posts())
    )
    return counts.select("file_name", INDIA.counts.total)


def count_by_mention_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's distinct posts by whether they mention the country."""
    return summary.count_posts(
        refine.select_flagged_posts(InputTables(spark, data_dir).posts())
    ).drop(INDIA.counts.total)


def count_text_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's merged rows with and without text."""
    tables = InputTables(spark, data_dir)
    counts = summary.summarize(tables.posts(), tables.payloads())
    return counts.select("file_name", INDIA.counts.with_text, INDIA.counts.without_text)


def count_by_user_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's corpus rows by whether the author is local."""
    tables = InputTables(spark, data_dir)
    counts = summary.summarize(tables.posts(), tables.payloads())
    return counts.select("file_name", INDIA.counts.local_rows, INDIA.counts.other_rows)


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the summary by week, by month and for the whole period."""
    tables = InputTables(spark, data_dir)
    return summary.roll_up_summary(summary.summarize(tables.posts(), tables.payloads()))


def batch_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw posts for each day from the first daily batch to the last, filling missing days with 0."""
    row_counts = InputTables(spark, data_dir).posts().groupBy("file_name").count()
    day = batch_date(col("file_name"))
    calendar = batches.build_batch_calendar(
        row_counts.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    )
    daily_counts = calendar.join(row_counts, "file_name", "left")
    return daily_counts.select(
        "batch_date", "file_name", zero_if_null("count").alias("post_rows")
    )


def union_update_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily batches with the update batch and deduplicate posts within each batch."""
    posts = InputTables(spark, data_dir).posts()
    combined = batches.union_batches(
        outside_batches(posts, [UPDATE_BATCH]), in_batches(posts, [UPDATE_BATCH])
    )
    return deduplicate_posts(combined).select(*_POST_COLUMNS)


def union_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily batches and the update batch separately, then union the results."""
    tables = InputTables(spark, data_dir)
    summaries = (
        summary.summarize(
            batch_filter(tables.posts(), [UPDATE_BATCH]),
            batch_filter(tables.payloads(), [UPDATE_BATCH]),
        )
        for batch_filter in (outside_batches, in_batches)
    )
    return batches.union_batches(*summaries)


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs from each payload's text."""
    return _strip_entity(spark, data_dir, Entity.URL)


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove user mentions from each payload's text."""
    return _strip_entity(spark, data_dir, Entity.MENTION)


def strip_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove hashtags from each payload's text."""
    return _strip_entity(spark, data_dir, Entity.HASHTAG)


def strip_emojis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove emoji from each payload's text."""
    return _strip_entity(spark, data_dir, Entity.EMOJI)


def strip_smileys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove smileys from each payload's text."""
    return _strip_entity(spark, data_dir, Entity.SMILEY)


def strip_reserved_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the reserved words RT and FAV from each payload's text."""
    return _strip_entity(spark, data_dir, Entity.RESERVED)


def strip_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six columns of each payload's text, each with a single entity type removed."""
    variants = [
        text.strip_entities(col("full_text"), [entity]).alias(name)
        for entity, name in _STRIPPED_COLUMN_BY_ENTITY.items()
    ]
    return InputTables(spark, data_dir).payloads().select(*_FETCH_COLUMNS, *variants)


def mask_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the entities in each payload's text with placeholders."""
    return _transform_payload_texts(
        spark, data_dir, text.mask_entities
    ).withColumnRenamed("full_text", "masked_text")


def punctuation_to_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the nine supported punctuation marks in each payload's text with spaces."""
    return _transform_payload_texts(spark, data_dir, text.punctuation_to_space)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse runs of whitespace in each payload's text to a single space."""
    return _transform_payload_texts(spark, data_dir, text.collapse_whitespace)


def lower_and_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each payload's text and trim leading and trailing spaces."""
    return _transform_payload_texts(spark, data_dir, text.lower_and_trim)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps to each payload's text."""
    return _transform_payload_texts(spark, data_dir, text.clean_text)
