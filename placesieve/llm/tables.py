"""Helpers for materializing intermediate results and creating literal DataFrames."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from placesieve.session import default_settings
from placesieve.workspace import create_scratch_folder

# Shuffle files are never reread once the result is materialized, and text shuffles are as large as the corpus.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as a new Parquet table, by default in shared scratch storage, and read it back."""
    spark = df.sparkSession
    path = path or f"{create_scratch_folder(spark, 'intermediate')}/rows"
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, records: Iterable[dict], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it starts no Python workers on the executors."""
    return spark.range(0, 1, 1, 1).select(
        inline(
            from_json(lit(json.dumps(list(records))), f"array<struct<{schema_ddl}>>")
        )
    )
