"""Batch selection helpers. There is one batch per day, so lists of batch names stay small at any data volume."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    when,
)

from placesieve.functions.dates import (
    DATE_FORMAT,
    STUDY_END,
    STUDY_START,
    UPDATE_BATCH,
    batch_name,
)
from placesieve.functions.values import zero_if_null


def date_sequence(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or null if ``start`` is after ``end``."""
    return when(start <= end, sequence(start, end))


def build_batch_calendar(
    date_ranges: DataFrame, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Return ``batch_date`` and ``file_name`` for every day from ``first_day`` to ``last_day`` of each range."""
    days = date_ranges.select(
        explode(date_sequence(col("first_day"), col("last_day"))).alias("batch_date")
    )
    return days.withColumn("file_name", batch_name(col("batch_date"), date_format))


@dataclass(frozen=True)
class DateRange:
    """The batches a run covers. ``date_format`` is the Spark pattern used to parse the bounds and name the batches."""

    start: str
    end: str
    date_format: str = DATE_FORMAT
    with_update_batch: bool = False

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return ``batch_date`` and ``file_name`` for every day in the range."""
        bounds = spark.range(1, numPartitions=1).select(
            to_date(lit(self.start), self.date_format).alias("first_day"),
            to_date(lit(self.end), self.date_format).alias("last_day"),
        )
        return build_batch_calendar(bounds, self.date_format)

    def batches(self, spark: SparkSession) -> list[str]:
        """Return the daily batch names in date order, followed by the update batch if enabled."""
        daily_batches = [row.file_name for row in self.calendar(spark).collect()]
        return (
            [*daily_batches, UPDATE_BATCH] if self.with_update_batch else daily_batches
        )


STUDY_PERIOD = DateRange(STUDY_START.isoformat(), STUDY_END.isoformat())


def collect_batch_names(rows: DataFrame) -> set[str]:
    """Collect the distinct batch names in ``rows``."""
    return {row.file_name for row in rows.select("file_name").distinct().collect()}


def collect_batch_sizes(rows: DataFrame, size: Column, *group_cols: str) -> dict:
    """Collect the sum of ``size`` per non-empty batch, keyed by name or, if given, by ``(name, *group_cols)``."""
    totals = (
        rows.groupBy("file_name", *group_cols).agg(zero_if_null(F.sum(size))).collect()
    )
    return {row[:-1]: row[-1] for row in totals} if group_cols else dict(totals)


def chunk_batches_by_size(
    batches: Iterable[str], sizes: Mapping[str, int], limit: int
) -> Iterator[list[str]]:
    """Yield chunks of consecutive batches totalling at most ``limit``. An oversized batch gets its own chunk."""
    chunk, chunk_size = [], 0
    for batch in batches:
        if chunk and chunk_size + sizes[batch] > limit:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(batch)
        chunk_size += sizes[batch]
    if chunk:
        yield chunk


def _to_sql_literals(names: Iterable[str]) -> str:
    """Format names as SQL literals, which take one JVM call rather than several per name. Hex avoids escaping."""
    return ", ".join(
        f"CAST(X'{name.encode().hex()}' AS STRING)" for name in sorted(names)
    )


def _is_in_batches(names: Iterable[str]) -> Column:
    literals = _to_sql_literals(names)
    return expr(f"file_name IN ({literals})") if literals else lit(False)


def create_batch_names_df(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with one ``file_name`` row per name."""
    names_array = expr(f"array({_to_sql_literals(names)})").cast("array<string>")
    return spark.range(1, numPartitions=1).select(
        explode(names_array).alias("file_name")
    )


def in_batches(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Filter to the named batches, using a predicate that prunes partitions and Parquet row groups."""
    return rows.filter(_is_in_batches(names))


def outside_batches(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Exclude the rows of the named batches."""
    return rows.filter(~_is_in_batches(names))


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames of different batches by name, without upserting or deduplicating. Missing columns are null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_rows_per_batch(rows: DataFrame, output_col: str) -> DataFrame:
    """Count the rows per ``file_name`` into ``output_col``."""
    return rows.groupBy("file_name").agg(count("*").alias(output_col))


def combine_batch_counts(*counts: DataFrame) -> DataFrame:
    """Combine per-batch counts into one row for each batch in any input, filling missing counts with 0."""
    unioned = union_batches(*counts)
    totals = [
        zero_if_null(F.sum(name)).alias(name)
        for name in unioned.columns
        if name != "file_name"
    ]
    return unioned.groupBy("file_name").agg(*totals)
