"""Deduplicate raw posts, flatten their locations and add country flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from placesieve.country import INDIA, Country
from placesieve.functions.locations import author_is_local, mentions_country
from placesieve.operators.dedup import (
    POST_KEY,
    deduplicate_posts,
    select_deduplicated_posts,
)
from placesieve.schemas import LOCATION

SINGLE_LOCATION_COLUMNS = ("user_location", "geo", "place")
NESTED_COLUMNS = (*SINGLE_LOCATION_COLUMNS, "tweet_locations")


def flattened_column_names(*locations: str) -> list[str]:
    """Return the column names produced by flattening the given location columns."""
    return [f"{location}_{field}" for location in locations for field in LOCATION.names]


def flatten_locations(posts: DataFrame, *locations: str) -> DataFrame:
    """Add ``<location>_<field>`` for each field of the given location columns, keeping the originals.

    An array of locations produces parallel arrays that preserve its order, duplicates and nulls.
    """
    values = [
        col(location)[field] for location in locations for field in LOCATION.names
    ]
    return posts.withColumns(
        dict(zip(flattened_column_names(*locations), values, strict=True))
    )


def flag_country(posts: DataFrame, country: Country = INDIA) -> DataFrame:
    """Add 0/1 flags for whether the author is in the country and whether the text mentions it."""
    return posts.withColumns(
        {
            country.author_flag: author_is_local(country),
            country.mention_flag: mentions_country(country),
        }
    )


def rename_raw_columns(posts: DataFrame) -> DataFrame:
    """Suffix the nested location columns with ``_raw`` so ``geo`` and ``place`` don't collide with payload columns."""
    return posts.withColumnsRenamed({name: f"{name}_raw" for name in NESTED_COLUMNS})


def flatten_and_flag(posts: DataFrame, country: Country = INDIA) -> DataFrame:
    """Add the flattened location columns and both country flags, and rename the nested location columns."""
    return rename_raw_columns(
        flag_country(flatten_locations(posts, *NESTED_COLUMNS), country)
    )


def refine(posts: DataFrame, country: Country = INDIA) -> DataFrame:
    """Deduplicate by batch and id, then flatten and flag, without filtering by country. Other columns pass through."""
    return flatten_and_flag(deduplicate_posts(posts), country)


def filter_matching(flagged: DataFrame, country: Country = INDIA) -> DataFrame:
    """Keep the posts that mention the country. Deduplicate first, so a later duplicate can't make a post match."""
    return flagged.filter(col(country.mention_flag) == 1)


def nullify_non_matching(
    posts: DataFrame, country: Country = INDIA, keep: Sequence[str] = ()
) -> DataFrame:
    """Null out all columns except the post key, ``seq`` and ``keep`` in raw posts that don't mention the country.

    These rows make up most of the input and are needed only for counts and to take precedence over later
    duplicates, so their other columns don't need to be stored or shuffled.
    """
    masked_columns = {
        name: when(col("_matches"), col(name))
        for name in posts.drop("seq", *POST_KEY, *keep).columns
    }
    return (
        posts.withColumn("_matches", mentions_country(country) == 1)
        .withColumns(masked_columns)
        .drop("_matches")
    )


def refine_matching_posts(posts: DataFrame, country: Country = INDIA) -> DataFrame:
    """Return the refined posts that mention the country."""
    return filter_matching(
        refine(nullify_non_matching(posts, country), country), country
    )


def select_flagged_posts(
    posts: DataFrame, *columns: Column | str, country: Country = INDIA
) -> DataFrame:
    """Deduplicate and flag posts like :func:`refine`, selecting only batch, id, both flags and ``columns``."""
    return select_deduplicated_posts(
        flag_country(posts, country),
        country.author_flag,
        country.mention_flag,
        *columns,
    )


def matching_posts(
    posts: DataFrame, *columns: Column | str, country: Country = INDIA
) -> DataFrame:
    """Return batch, id, author flag and ``columns`` for the deduplicated posts that mention the country."""
    return filter_matching(
        select_flagged_posts(posts, *columns, country=country), country
    ).drop(country.mention_flag)
