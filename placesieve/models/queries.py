"""Entry points that fit each model on the input tables in a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from placesieve.functions.dates import STUDY_END, STUDY_START
from placesieve.models import (
    classifiers,
    communities,
    curves,
    forecast,
    similarity,
    topics,
)
from placesieve.operators.corpus import build_corpus
from placesieve.sources.tables import InputTables


def predict_author_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each released post has a local author, even if the profile doesn't specify."""
    tables = InputTables(spark, data_dir)
    return classifiers.predict_author_origin(tables.posts(), tables.payloads())


def predict_text_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each matching post yields no text, to prioritise fetches and weight the corpus."""
    tables = InputTables(spark, data_dir)
    return classifiers.predict_text_loss(tables.posts(), tables.payloads())


def cluster_state_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group states with at least ten posts in the first 13 weeks into four clusters by weekly mention curve."""
    weekly_curves = curves.build_weekly_curves(
        InputTables(spark, data_dir).posts(), STUDY_START, weeks=13, min_posts=10
    )
    return curves.cluster_curves(weekly_curves).drop("curve")


def forecast_country_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week of the study period from the preceding four weeks, alongside the actual counts."""
    return forecast.forecast_mentions(
        InputTables(spark, data_dir).posts(), STUDY_END - timedelta(days=6)
    )


def place_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into regions of discussion by co-mention frequency."""
    return communities.find_city_communities(InputTables(spark, data_dir).posts())


def corpus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus topics and their weekly shares among local and non-local authors."""
    tables = InputTables(spark, data_dir)
    return topics.compute_weekly_topics(build_corpus(tables.posts(), tables.payloads()))


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar terms for each term that occurs in at least five texts."""
    tables = InputTables(spark, data_dir)
    return similarity.find_related_terms(
        build_corpus(tables.posts(), tables.payloads())
    )
