"""Read merged tables that earlier runs exported as CSV.

Spark's CSV reader applies one file's header to all files and accepts records that end inside a quoted field.
The exported files have different columns and may be truncated, so they are parsed with regular expressions
instead, using each file's own header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    get,
    lit,
    ltrim,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    struct,
    substr,
    transform,
    when,
)

from placesieve.country import INDIA, Country
from placesieve.functions.values import parse_id
from placesieve.operators.columns import with_column_once

# Matches a quoted field up to its closing quote. Possessive quantifiers avoid backtracking and stack overflows.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"?)?+[^,\n]*+'
FIELDS_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_RECORD_PATTERN = rf"({FIELDS_PATTERN})(?:\n|\z)"


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(
        concat(lit(","), rtrim(record, lit("\r"))), lit(f",({_FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field, preserving any text after the closing quote."""
    quoted, suffix = (
        regexp_extract(field, rf'(?s)\A({_OPEN_QUOTED_FIELD_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    unquoted = concat(replace(substr(quoted, lit(2)), lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_csv_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``columns`` as strings from each record in ``csv_text``. Empty values and missing columns become null.

    Malformed records are rejected as ``unclosed_quote`` or ``field_count``; see :mod:`placesieve.sources.rejects`.
    """
    header = ltrim(
        regexp_extract("csv_text", _RECORD_PATTERN, 1), lit("\N{BYTE ORDER MARK}")
    )
    header_layout = struct(
        size("_header").alias("width"),
        array(
            *(array_position("_header", name).cast("int") - 1 for name in columns)
        ).alias("indexes"),
    )
    raw_records = regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 1)
    records_df = (
        files_df.withColumn("_header", transform(_split_fields(header), _unquote))
        .withColumn("_layout", header_layout)
        .select("*", posexplode(raw_records).alias("record_no", "raw_line"))
        .filter((col("record_no") > 0) & ~col("raw_line").isin("", "\r"))
        .transform(with_column_once, "_fields", _split_fields(col("raw_line")))
    )
    has_unclosed_quote = element_at("_fields", -1).rlike(
        rf"\A{_OPEN_QUOTED_FIELD_PATTERN}\z"
    )
    reject_reason = when(has_unclosed_quote, "unclosed_quote").when(
        size("_fields") != col("_layout.width"), "field_count"
    )
    value_cols = [
        nullif(_unquote(get("_fields", col("_layout.indexes")[index])), lit("")).alias(
            name
        )
        for index, name in enumerate(columns)
    ]
    return records_df.select(
        *files_df.drop("csv_text").columns,
        "record_no",
        *value_cols,
        reject_reason.alias("reason"),
        "raw_line",
    )


def parse_merged_files(
    files_df: DataFrame, country: Country = INDIA, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse the ID, flags and raw text of each record. Records without a valid ID are rejected as ``bad_id``.

    Strings such as ``NA`` or ``nan`` are treated as literal text, not as nulls.
    """
    flag_cols = [country.author_flag, country.mention_flag]
    return (
        parse_csv_files(files_df, ["tweet_id", *flag_cols, "full_text", *extra_columns])
        .withColumn("tweet_id", parse_id(col("tweet_id")))
        .withColumns(
            {
                name: when(col(name) == "0", 0).when(col(name) == "1", 1)
                for name in flag_cols
            }
        )
        .withColumn(
            "reason", coalesce("reason", when(col("tweet_id").isNull(), "bad_id"))
        )
        .withColumn("raw_line", when(col("reason").isNotNull(), col("raw_line")))
    )
