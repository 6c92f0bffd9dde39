"""Extract, strip and mask entities such as URLs, mentions, hashtags and emoji in post text."""

from collections.abc import Iterable
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    substr,
    transform,
    trim,
)

# Regex character class body for the 29 whitespace characters: Unicode White_Space plus the four ASCII separators.
WHITESPACE = r"\p{IsWhite_Space}\x1C-\x1F"

# Regex character class body for the nine punctuation marks that cleaning replaces with spaces.
PUNCTUATION_CHARS = r".,!?:;=*\-"

# One or more of the RT/FAV markers that the platform prepends to reposted and liked posts.
_MARKER_PATTERN = rf"(?:(?:RT|FAV)(?:[{WHITESPACE}:]+|\z))++"


class Entity(Enum):
    """Entity types and their regex patterns, in processing order.

    URLs come first because they can contain ``@``, ``#`` and ``:/``.
    """

    URL = rf"(?i)(?:https?://|www\.[a-z0-9])[^{WHITESPACE}]*"
    MENTION = r"@[A-Za-z0-9_]+"
    HASHTAG = r"#[\p{L}\p{M}\p{N}_]+"
    EMOJI = r"[\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}][\x{FE0F}\x{200D}]*"
    SMILEY = rf"[:;=]-?(?:[()]+|[DPpOo/](?:[{WHITESPACE}]|\z))"
    RESERVED = rf"(?:^|[{WHITESPACE}]){_MARKER_PATTERN}"


# Cleaning is the most expensive step in most jobs, so it uses faster patterns that produce the same output. Three
# non-overlapping entity types share one pass, lookaheads skip ordinary letters, and single spaces are not rewritten.
_INLINE_ENTITY_PATTERN = rf"(?=[@#\x{{2600}}-\x{{1FAFF}}])(?:{Entity.MENTION.value}|{Entity.HASHTAG.value}|{Entity.EMOJI.value})"
_STANDALONE_MARKER_PATTERN = rf"(?=[RF])(?<![^{WHITESPACE}]){_MARKER_PATTERN}"
_SEPARATOR_PATTERN = (
    rf"[{PUNCTUATION_CHARS}{WHITESPACE}](?:[{PUNCTUATION_CHARS}{WHITESPACE}]+|(?<! ))"
)


def _sort_entity_kinds(kinds: Iterable[Entity]) -> list[Entity]:
    selected = set(kinds)
    return [kind for kind in Entity if kind in selected]


def _placeholder(kind: Entity) -> str:
    return rf" \${kind.name}\$ "


def strip_entities(text: Column, kinds: Iterable[Entity] = Entity) -> Column:
    """Replace each entity of the given kinds with a single space."""
    for kind in _sort_entity_kinds(kinds):
        text = regexp_replace(text, kind.value, " ")
    return text


def mask_entities(text: Column, kinds: Iterable[Entity] = Entity) -> Column:
    """Replace each entity of the given kinds with a space-padded placeholder such as ``$URL$``."""
    for kind in _sort_entity_kinds(kinds):
        text = regexp_replace(text, kind.value, _placeholder(kind))
    return text


def punctuation_to_space(text: Column) -> Column:
    """Replace each of ``PUNCTUATION_CHARS`` with a space. Apostrophes, brackets and other symbols are preserved."""
    return regexp_replace(text, f"[{PUNCTUATION_CHARS}]", " ")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, f"[{WHITESPACE}]+", " ")


def lower_and_trim(text: Column) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return trim(lower(text))


def normalize_stripped_text(text: Column) -> Column:
    """Mask any entities exposed by stripping, then normalize punctuation, whitespace and case.

    Stripping only inserts spaces, so it can only expose the two whitespace-delimited kinds: smileys and markers.
    """
    masked = regexp_replace(
        mask_entities(text, [Entity.SMILEY]),
        _STANDALONE_MARKER_PATTERN,
        _placeholder(Entity.RESERVED),
    )
    return lower_and_trim(regexp_replace(masked, _SEPARATOR_PATTERN, " "))


def clean_text(text: Column) -> Column:
    """Normalize raw text to lowercase terms separated by single spaces. Nulls are preserved; the result may be empty.

    Equivalent to applying :func:`strip_entities`, :func:`mask_entities`, :func:`punctuation_to_space`,
    :func:`collapse_whitespace` and :func:`lower_and_trim` in that order.
    """
    for pattern in (
        Entity.URL.value,
        _INLINE_ENTITY_PATTERN,
        Entity.SMILEY.value,
        _STANDALONE_MARKER_PATTERN,
    ):
        text = regexp_replace(text, pattern, " ")
    return normalize_stripped_text(text)


def survives_cleaning(text: Column) -> Column:
    """Check whether :func:`clean_text` would return a non-empty string, short-circuiting for most rows.

    Fast path: a word starting with a lowercase letter other than ``h`` or ``w`` (URL prefixes) can't start an entity.
    """
    return text.rlike("(?:^| )[a-gi-vx-z]") | (clean_text(text) != "")


def terms(cleaned_text: Column) -> Column:
    """Tokenize non-empty cleaned text into an ordered array of terms."""
    return split(cleaned_text, " ")


def hashtags(text: Column) -> Column:
    """Extract distinct hashtags from raw text, lowercased and without ``#``. Matches inside URLs are ignored."""
    matches = regexp_extract_all(
        strip_entities(text, [Entity.URL]), lit(Entity.HASHTAG.value), 0
    )
    return array_distinct(transform(matches, lambda tag: lower(substr(tag, lit(2)))))


def link_hosts(text: Column) -> Column:
    """Extract the non-empty URL hostnames from raw text, lowercased and without a leading ``www.``."""

    def extract_host(url: Column) -> Column:
        hostname = regexp_extract(url, r"(?i)^(?:https?://)?(?:www\.)?([a-z0-9.-]*)", 1)
        return rtrim(lower(hostname), lit("."))

    urls = regexp_extract_all(text, lit(Entity.URL.value), 0)
    return array_remove(transform(urls, extract_host), "")
