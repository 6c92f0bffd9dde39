"""Null-safe column helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, concat, lit, regexp_extract, when


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_non_empty(text: Column) -> Column:
    """Check whether a string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def zero_if_null(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return coalesce(count, lit(0))


def parse_id(text: Column) -> Column:
    """Parse a digits-only string as an exact ``bigint``; null on overflow, signs, spaces, exponents or other input."""
    return regexp_extract(text, r"\A[0-9]+\z", 0).try_cast("bigint")


def with_total_marker(values: Column) -> Column:
    """Prepend a null to a string array, so exploding and counting yields the total as the null group in one pass."""
    marker = array(lit(None).cast("string"))
    return coalesce(concat(marker, values), marker)
