"""Predicates and projections on a post's locations. Codes and names are matched exactly unless noted otherwise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    arrays_zip,
    col,
    lit,
)

from placesieve.country import INDIA, Country
from placesieve.functions.values import flag, is_non_empty


def is_country_code(code: Column) -> Column:
    """Check whether a code is well formed: exactly two lowercase ASCII letters."""
    return code.rlike(r"\A[a-z]{2}\z")


def matches_country_normalized(code: Column, country: Country = INDIA) -> Column:
    """Check whether a code matches the country, ignoring case and leading or trailing spaces."""
    return code.rlike(rf"(?i)\A *\Q{country.code}\E *\z")


def author_is_local(country: Country = INDIA) -> Column:
    """Return 1 if the author's profile location is in the country, or 0 if it is elsewhere or unknown."""
    return flag(col("user_location.country_code") == country.code)


def mentions_country(country: Country = INDIA) -> Column:
    """Return 1 if the text mentions a place in the country, else 0, regardless of where the post was sent from."""
    return flag(array_contains("tweet_locations.country_code", country.code))


def mentioned_countries() -> Column:
    """Return the distinct non-null country codes a post mentions."""
    return array_except("tweet_locations.country_code", array(lit(None).cast("string")))


def mentioned_places(
    *fields: str, filled: tuple[str, ...], country: Country | None = None
) -> Column:
    """Return the distinct places a post mentions, as structs of ``country_code`` and ``fields``.

    Keeps only places whose ``filled`` fields are neither null nor empty and that are in ``country``, if given.
    Zipping per-field arrays, instead of mapping over whole location structs, enables nested schema pruning
    in the scan.
    """
    selected_fields = dict.fromkeys(("country_code", *fields))
    places = arrays_zip(
        *(col("tweet_locations")[name].alias(name) for name in selected_fields)
    )

    def matches_filters(place: Column) -> Column:
        condition = (
            lit(True) if country is None else place["country_code"] == country.code
        )
        for name in filled:
            condition &= is_non_empty(place[name])
        return condition

    return array_distinct(F.filter(places, matches_filters))


def mentioned_states(country: Country | None = None) -> Column:
    """Return the distinct (``country_code``, ``state``) pairs a post mentions, optionally filtered to one country."""
    return mentioned_places("state", filled=("country_code", "state"), country=country)
