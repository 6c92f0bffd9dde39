"""Parse raw JSON lines into typed posts and payloads.

Spark's JSON reader is too permissive for these feeds: it accepts trailing text after the closing brace, drops
quoted IDs and coerces values of any type to strings. Lines are therefore parsed as variants, which preserve their
JSON types, and then cast to the declared schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    is_variant_null,
    json_array_length,
    lit,
    regexp_replace,
    regexp_substr,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from placesieve import schemas
from placesieve.functions.dates import parse_feed_time
from placesieve.functions.values import parse_id
from placesieve.operators.columns import with_column_once
from placesieve.session import forced_setting

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches from the end of the previous match through the next numeric -0 outside a string literal.
_NEGATIVE_ZERO_PATTERN = (
    r'\G(?:[^"-]++|"(?:[^"\\]++|\\.)*+"|(?<=[eE])-|-(?!0[^0-9.eE]))*+-0'
)


def _with_decoded_json(rows: DataFrame, name: str, decode_expr: Column) -> DataFrame:
    """Add a column in which ``from_json`` keeps the last value of duplicate keys, regardless of session config.

    Unlike ``parse_json``, ``from_json`` captures the setting when the expression is resolved.
    """
    with forced_setting(
        rows.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        return rows.withColumn(name, decode_expr)


def _parse_as_variant(json_array: Column) -> Column:
    """Parse a JSON array as a variant, or null if malformed. Only lines that fail ``try_parse_json`` are reparsed."""
    is_well_formed = array_size(
        from_json(json_array, "array<string>", _STRICT_JSON)
    ) == json_array_length(json_array)
    return coalesce(
        try_parse_json(json_array),
        when(is_well_formed, from_json(json_array, "variant")),
    )


def with_json_object(lines_df: DataFrame, name: str, schema_ddl: str) -> DataFrame:
    """Add column ``name`` with ``raw_line`` parsed as ``schema_ddl``; null unless the line is exactly one JSON object.

    The variant parser stops after the first value. To detect trailing content, the line is wrapped in an array with
    its own hash as a sentinel, which must parse as the second element. The third element is a non-ASCII probe:
    variants decode strings with the JVM's default charset, and ``_keeps_accents`` records whether that was UTF-8 on
    the executor that parsed the row. The parser would also read ``-0`` as the integer 0, so it is first rewritten
    as ``-0.0``.
    """
    line = col("raw_line")
    sentinel = xxhash64("raw_line")
    line = when(
        line.contains("-0"), regexp_replace(line, _NEGATIVE_ZERO_PATTERN, "$0.0")
    ).otherwise(line)
    is_single_value = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    return (
        lines_df.withColumn(
            "_sealed",
            concat(lit("["), line, lit(","), sentinel.cast("string"), lit(',"é"]')),
        )
        .transform(_with_decoded_json, "_sealed", _parse_as_variant(col("_sealed")))
        .withColumn(
            "_keeps_accents", try_variant_get("_sealed", "$[2]", "string") == "é"
        )
        .transform(
            with_column_once,
            name,
            when(is_single_value, try_variant_get("_sealed", "$[0]", schema_ddl)),
        )
        .drop("_sealed")
    )


def _with_variant_leaves(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields_ddl = ", ".join(
            f"`{field.name}`: {_with_variant_leaves(field.dataType)}"
            for field in data_type
        )
        return f"struct<{fields_ddl}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_with_variant_leaves(data_type.elementType)}>"
    return "variant"


def _extract_exact_string(value: Column, json_path: Column) -> Column:
    """Extract a string from a variant, falling back to a slower reparse of the line if the JVM mis-decoded it."""
    text = value.cast("string")
    safe_text = when(col("_keeps_accents"), text).otherwise(
        regexp_substr(text, lit(r"\A\p{ASCII}+\z"))
    )
    return coalesce(
        safe_text, call_function("get_json_object", col("raw_line"), json_path), text
    )


def _variant_to_integer(value: Column) -> Column:
    return when(
        schema_of_variant(value).isin("BIGINT", "STRING"),
        parse_id(value.cast("string")),
    )


def _cast_variant_fields(
    value: Column, schema: StructType, json_path: Column
) -> list[Column]:
    return [
        _cast_variant(
            value[f.name], f.dataType, concat(json_path, lit(f"['{f.name}']"))
        ).alias(f.name)
        for f in schema
    ]


def _cast_variant(value: Column, data_type: DataType, json_path: Column) -> Column:
    """Cast the variant leaves of ``value`` at ``json_path`` to their declared types. Type mismatches become null."""
    match data_type:
        case StructType():
            return when(
                value.isNotNull(),
                struct(*_cast_variant_fields(value, data_type, json_path)),
            )
        case ArrayType(elementType=element_type):
            return transform(
                value,
                lambda item, index: _cast_variant(
                    item, element_type, format_string("%s[%s]", json_path, index)
                ),
            )
        case LongType():
            return _variant_to_integer(value)
        case TimestampNTZType():
            return parse_feed_time(value.cast("string"))
        case StringType():
            return when(
                schema_of_variant(value) == "STRING",
                _extract_exact_string(value, json_path),
            )
        case BooleanType():
            return when(schema_of_variant(value) == "BOOLEAN", value.cast(data_type))
    return value.try_cast(data_type)


def parse_lines(lines_df: DataFrame, schema: StructType, id_field: str) -> DataFrame:
    """Parse ``raw_line`` into the fields of ``schema``, keeping the other columns. Blank lines are skipped.

    Invalid lines are rejected as ``not_object``, ``missing_id`` or ``bad_id``; see :mod:`placesieve.sources.rejects`.
    Integers may be quoted or unquoted, but must contain only digits.
    """
    non_blank_df = lines_df.filter(col("raw_line").rlike(r"[^ \t]"))
    json_object = col("_object")
    id_value = json_object[id_field]
    reject_reason = (
        when(json_object.isNull(), "not_object")
        .when(id_value.isNull() | is_variant_null(id_value), "missing_id")
        .when(_variant_to_integer(id_value).isNull(), "bad_id")
    )
    validated_df = with_json_object(
        non_blank_df, "_object", _with_variant_leaves(schema)
    ).withColumn("reason", reject_reason)
    return validated_df.select(
        *lines_df.drop("raw_line").columns,
        *_cast_variant_fields(json_object, schema, lit("$")),
        "reason",
        when(col("reason").isNotNull(), col("raw_line")).alias("raw_line"),
    )


def parse_post_lines(
    lines_df: DataFrame, schema: StructType = schemas.POST_JSON
) -> DataFrame:
    """Parse post dump lines. Extra fields in ``schema`` are propagated through the pipeline to the merged table."""
    return parse_lines(lines_df, schema, "tweet_id")


def parse_payload_lines(
    lines_df: DataFrame, schema: StructType = schemas.PAYLOAD_JSON
) -> DataFrame:
    """Parse payload lines and flatten the ``user`` and ``retweeted_status`` structs."""
    flattened_cols = {
        "user_id": col("user.id"),
        "screen_name": col("user.screen_name"),
        "followers_count": col("user.followers_count"),
        "retweeted_status_id": col("retweeted_status.id"),
        "retweeted_user_id": col("retweeted_status.user.id"),
        "retweeted_full_text": col("retweeted_status.full_text"),
    }
    return (
        parse_lines(lines_df, schema, "id")
        .withColumns(flattened_cols)
        .drop("user", "retweeted_status")
    )
