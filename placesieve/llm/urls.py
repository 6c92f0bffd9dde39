"""Column expressions for parsing and normalizing URLs and extracting canonical links and redirects from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from placesieve.llm.arrays import bind_once

# Also match comments and scripts so that tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)

# Tracking parameters identify the traffic source, not the requested resource.
_TRACKING_PARAM_PATTERN = r"&(?:utm_[a-z]++|fbclid|gclid)=[^&]*+"


def extract_host(url: Column) -> Column:
    """Extract the host from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path from the end of the host up to ``?`` or ``#``; empty if the URL lacks ``://``."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*+([^?#]*)", 1)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, default port, tracking parameters and fragment from a URL; null if it has no host."""
    query = regexp_replace(
        concat(lit("&"), regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)),
        _TRACKING_PARAM_PATTERN,
        "",
    )
    return concat(
        lit("://"),
        nullif(regexp_replace(extract_host(url), r":(?:80|443)\z", ""), lit("")),
        regexp_replace(extract_path(url), r"\A\z", "/"),
        regexp_replace(regexp_replace(query, r"\A&\z", ""), r"\A&", "?"),
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*+\z", "")
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat_ws("/", acc, segment))
        )

    segments = regexp_extract_all(
        regexp_replace(path, r"/\.\.?\z", "$0/"), lit("/([^/]*)"), 1
    )
    return when(
        path.contains("/."), aggregate(segments, lit(""), apply_segment)
    ).otherwise(path)


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a possibly relative ``reference`` against the ``base`` URL."""
    origin = regexp_extract(base, r"\A[^/?#]*+//[^/?#]*", 0)
    prefix = (
        when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*+:"), "")
        .when(reference.startswith("//"), regexp_extract(base, r"\A[^/?#]*:", 0))
        .when(reference.startswith("/"), origin)
        .when(reference.startswith("?"), concat(origin, extract_path(base)))
        .when(reference.rlike(r"\A(?:#|\z)"), substring_index(base, "#", 1))
        .otherwise(
            concat(
                origin, regexp_replace(extract_path(base), r"/[^/]*+\z", ""), lit("/")
            )
        )
    )

    def normalize_path(url: Column) -> Column:
        url_origin, path, suffix = (
            regexp_extract(url, r"(?s)\A([^/?#]*+//[^/?#]*+)?([^?#]*+)(.*)", n)
            for n in (1, 2, 3)
        )
        return concat(url_origin, _remove_dot_segments(path), suffix)

    return bind_once(concat(prefix, reference), normalize_path)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*+=\s*+("[^"]*+|'[^']*+|\S++)""", 1)
    return trim(
        replace(regexp_replace(value, r"""\A["']""", ""), lit("&amp;"), lit("&"))
    )


def extract_declared_aliases(url: Column, html: Column) -> Column:
    """Extract the target URLs of a page's canonical links and meta refresh redirects, resolved against ``url``."""

    def extract_reference(tag: Column) -> Column:
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*+url\s*+=\s*+["']?([^"']*)""",
            1,
        )
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        is_refresh = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        return when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )

    tags = F.filter(
        regexp_extract_all(html, lit(_HTML_TAG_PATTERN), 1),
        lambda tag: tag.rlike("(?i)canonical|refresh"),
    )
    references = F.filter(
        transform(tags, extract_reference), lambda reference: reference != ""
    )
    return transform(references, lambda reference: resolve_url(url, reference))
