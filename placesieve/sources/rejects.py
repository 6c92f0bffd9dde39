"""Split parser output into valid and rejected rows.

Every parser returns both in one DataFrame, so the input is parsed only once. A rejected row has a ``reason`` and
its original ``raw_line``; both columns are null for valid rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, raise_error, struct, when

from placesieve.workspace import materialize

# Columns that locate a row in its input. Which ones are present depends on the source.
_POSITION_COLUMNS = ("seq", "archive_id", "line_no", "file_id", "record_no")


def is_archive_rejection() -> Column:
    """Return true if a rejection applies to a whole archive, false if to a single line, and null for valid rows."""
    return col("reason").isin("unreadable", "no_member")


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows without the rejection columns."""
    return parsed_df.filter(col("reason").isNull()).drop("reason", "raw_line")


def filter_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their position, batch, rejection reason and raw input."""
    position_columns = [name for name in _POSITION_COLUMNS if name in parsed_df.columns]
    return parsed_df.filter(col("reason").isNotNull()).select(
        *position_columns, "file_name", "reason", "raw_line"
    )


def fail_on_bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Apply strict mode: a bad line fails the job and is quoted in the error. Rejected archives are only reported."""
    reason = col("reason")
    message = format_string(
        "bad line in batch %s (%s): %s", "file_name", reason, "raw_line"
    )
    return parsed_df.withColumn(
        "reason", when(~is_archive_rejection(), raise_error(message)).otherwise(reason)
    )


def load(
    parsed_df: DataFrame,
    quarantine_path: str,
    *columns: Column | str,
    strict: bool = False
) -> DataFrame:
    """Parse once, write rejected rows to a new Parquet table at ``quarantine_path`` and return the valid rows.

    If ``columns`` are given, only those are converted and materialized.
    """
    checked_df = fail_on_bad_lines(parsed_df) if strict else parsed_df
    projection = struct(*(columns or filter_valid_rows(parsed_df).columns)).alias(
        "wanted"
    )
    materialized_df = materialize(
        checked_df.select(*filter_rejected_rows(parsed_df).columns, projection)
    )
    filter_rejected_rows(materialized_df).write.parquet(quarantine_path)
    return filter_valid_rows(materialized_df).select("wanted.*")
