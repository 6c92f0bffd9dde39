"""Entry points that run each analytics report on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from placesieve.analytics import (
    audits,
    authors,
    entities,
    networks,
    places,
    sketches,
    terms,
)
from placesieve.country import INDIA
from placesieve.functions.dates import STUDY_END, STUDY_START
from placesieve.functions.locations import mentioned_states
from placesieve.operators.corpus import build_corpus
from placesieve.sources.tables import InputTables
from placesieve.storage import write_and_read
from placesieve.workspace import new_temp_path


def _load_corpus(
    spark: SparkSession, data_dir: str, *post_columns: Column
) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return build_corpus(tables.posts(), tables.payloads(), *post_columns)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types observed in the raw JSON lines, and the batches they appear in."""
    tables = InputTables(spark, data_dir)
    posts = tables.post_lines().withColumn("feed", lit("posts"))
    return audits.detect_schema_drift(
        posts.unionByName(tables.payload_lines().withColumn("feed", lit("payloads")))
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ids within and across batches, and the matches lost by keeping only the first row."""
    return audits.audit_duplicates(InputTables(spark, data_dir).posts())


def late_post_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile post arrival lag in days, which shows when a day's data is complete."""
    return audits.profile_late_posts(InputTables(spark, data_dir).posts())


def location_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure field completeness per batch and location source."""
    return audits.measure_location_completeness(InputTables(spark, data_dir).posts())


def location_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often profile and mentioned locations match a post's geotag."""
    return audits.measure_location_agreement(InputTables(spark, data_dir).posts())


def missed_country_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the country-related posts per batch that the exact mention filter misses and a broader one would add."""
    return audits.count_missed_posts(InputTables(spark, data_dir).posts())


def fetch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's requested ids with its fetched payloads."""
    tables = InputTables(spark, data_dir)
    return audits.reconcile_fetches(tables.posts(), tables.payloads())


def text_loss_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the posts dropped from the corpus by author country and location source."""
    tables = InputTables(spark, data_dir)
    return audits.measure_text_loss_by_origin(tables.posts(), tables.payloads())


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what text cleaning removes from each batch."""
    return audits.build_cleaning_report(InputTables(spark, data_dir).payloads())


def place_mention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions, posts and authors for each place, from country down to city level."""
    return places.roll_up_place_mentions(InputTables(spark, data_dir).posts())


def place_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a place's counts, each with the canonical spelling to map it to."""
    return places.find_name_variants(InputTables(spark, data_dir).posts())


def top_cities_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country's ten most mentioned cities per batch."""
    return places.get_top_cities(InputTables(spark, data_dir).posts())


def country_attention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of posts that mention each country, by month and author country."""
    return places.compute_country_mention_shares(InputTables(spark, data_dir).posts())


def country_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs of countries mentioned in the same post."""
    return places.count_country_comentions(InputTables(spark, data_dir).posts())


def state_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily mentions of each of the country's states over the study period."""
    return places.compute_state_daily_trend(
        InputTables(spark, data_dir).posts(), STUDY_START, STUDY_END
    )


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a state's mentions spike above its trailing two-week baseline."""
    return places.detect_mention_spikes(InputTables(spark, data_dir).posts())


def resolve_post_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post's origin, forward-filling missing locations from the author's posts in the preceding week."""
    return authors.resolve_post_origin(InputTables(spark, data_dir).posts())


def author_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each author's profile country."""
    return authors.country_history(InputTables(spark, data_dir).posts())


def author_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly author moves between states."""
    return authors.weekly_moves(InputTables(spark, data_dir).posts())


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by post count to show how concentrated posts about the country are among a few accounts."""
    return authors.concentration(InputTables(spark, data_dir).posts())


def term_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare usage of each corpus term between local and non-local authors."""
    return terms.compare_term_usage(_load_corpus(spark, data_dir))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty trending terms per week."""
    return terms.find_trending_terms(_load_corpus(spark, data_dir))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigram collocations in the corpus."""
    return terms.find_collocations(_load_corpus(spark, data_dir))


def state_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten most distinctive terms from the posts about each of the country's states."""
    return terms.extract_state_keywords(
        _load_corpus(spark, data_dir, mentioned_states(INDIA)["state"].alias("states"))
    )


def top_hashtags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used hashtags in each batch's posts about the country."""
    tables = InputTables(spark, data_dir)
    return entities.get_top_hashtags(tables.posts(), tables.payloads())


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hashtag co-occurrence network."""
    return entities.count_hashtag_pairs(InputTables(spark, data_dir).payloads())


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the hosts that fetched posts link to."""
    return entities.summarize_link_hosts(InputTables(spark, data_dir).payloads())


def repost_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each original post spread through reposts."""
    tables = InputTables(spark, data_dir)
    return networks.measure_repost_spread(tables.posts(), tables.payloads())


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each fetched post to the root of its reply thread."""
    return networks.build_reply_threads(InputTables(spark, data_dir).payloads())


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author PageRank over the repost and reply graph."""
    return networks.compute_author_pagerank(InputTables(spark, data_dir).payloads())


def repost_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the author repost graph."""
    return networks.find_repost_components(InputTables(spark, data_dir).payloads())


def infer_author_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a country for authors without a profile location from the authors they interact with."""
    tables = InputTables(spark, data_dir)
    return networks.infer_author_country(tables.posts(), tables.payloads())


def approx_rolling_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct authors per country from persisted daily sketches."""
    daily_sketches = sketches.build_daily_author_sketches(
        InputTables(spark, data_dir).posts()
    )
    return sketches.estimate_rolling_authors(
        write_and_read(daily_sketches, new_temp_path(spark, "author-sketches"))
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each pair of countries, the number of authors who mention both."""
    return sketches.estimate_audience_overlap(InputTables(spark, data_dir).posts())


def approx_fetch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency between post creation and fetch for each batch."""
    return sketches.estimate_fetch_delay_quantiles(
        InputTables(spark, data_dir).payloads()
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent terms for local and non-local authors without counting the full vocabulary."""
    return sketches.find_frequent_terms(_load_corpus(spark, data_dir))
