"""Output tables of the curation pipeline, stored under one root directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from placesieve import schemas, storage
from placesieve.country import INDIA, Country
from placesieve.operators.joins import join_many_to_one
from placesieve.session import MANY_FILES_SETTINGS, default_settings
from placesieve.sinks.batch_table import (
    CSV,
    MULTI_LINE_CSV,
    PARQUET,
    PLAIN_LIST,
    BatchTable,
)
from placesieve.sinks.summary_table import SummaryTable


def corpus_schema(country: Country = INDIA) -> StructType:
    """Return the schema of the corpus table for ``country``."""
    flag_field = {country.author_flag: schemas.INT}
    return schemas.record(
        file_name=schemas.STRING,
        tweet_id=schemas.LONG,
        full_text=schemas.STRING,
        **flag_field,
    )


@dataclass(frozen=True)
class CurationOutputs:
    """The curation output directory for one country. Concurrent writers are not supported."""

    spark: SparkSession
    root: str
    country: Country = INDIA

    @property
    def ids(self) -> BatchTable:
        """Table of post IDs to fetch, one per line."""
        schema = schemas.record(file_name=schemas.STRING, tweet_id=schemas.LONG)
        return BatchTable(self.spark, f"{self.root}/ids", PLAIN_LIST, schema)

    @property
    def merged(self) -> BatchTable:
        """Table of matching posts joined to their payloads, before text cleaning."""
        return BatchTable(
            self.spark, f"{self.root}/merged", PARQUET, corpus_schema(self.country)
        )

    @property
    def corpus(self) -> BatchTable:
        """Table of cleaned post text."""
        return BatchTable(
            self.spark, f"{self.root}/corpus", CSV, corpus_schema(self.country)
        )

    @property
    def summary(self) -> SummaryTable:
        """Table of counts for each completed batch."""
        return SummaryTable(self.spark, f"{self.root}/summary", self.country)

    def export_merged_csv(self, merged_df: DataFrame) -> BatchTable:
        """Export merged rows as CSV for tools that can't read Parquet. Empty strings are read back as null."""
        table = BatchTable(
            self.spark, f"{self.root}/merged_csv", MULTI_LINE_CSV, merged_df.schema
        )
        table.replace(merged_df)
        return table

    def quarantine_path(self, feed: str) -> str:
        """Return the path of a feed's quarantine table, stored as Parquet and partitioned by batch."""
        return f"{self.root}/quarantine/{feed}"

    def quarantine(self, feed: str, rejected_df: DataFrame) -> None:
        """Write a feed's rejected rows to quarantine, overwriting earlier rejects from the same batches."""
        with default_settings(self.spark, MANY_FILES_SETTINGS):
            storage.partition_overwrite_writer(
                rejected_df.hint("rebalance", "file_name"), "file_name"
            ).parquet(self.quarantine_path(feed))

    def withdrawn(self) -> DataFrame:
        """Return the ``tweet_id`` of every withdrawn post. The text of these posts must never be stored again."""
        return storage.read_or_empty(
            self.spark, self._withdrawn_path, schemas.record(tweet_id=schemas.LONG)
        )

    def withdraw(self, ids_df: DataFrame) -> None:
        """Append post IDs to :meth:`withdrawn`, skipping nulls and duplicates."""
        new_ids_df = (
            ids_df.select("tweet_id")
            .dropna()
            .distinct()
            .join(self.withdrawn(), "tweet_id", "left_anti")
        )
        new_ids_df.write.mode("append").parquet(self._withdrawn_path)

    def without_withdrawn_text(self, df: DataFrame) -> DataFrame:
        """Redact withdrawn posts by setting their text columns to null, as if the fetch had returned no text."""
        if not storage.exists(self.spark, self._withdrawn_path):
            return df
        flagged_df = join_many_to_one(
            df,
            self.withdrawn().withColumn("_withdrawn", lit(True)),
            ["tweet_id"],
            "left",
        )
        text_cols = [name for name in df.columns if name.endswith("full_text")]
        redacted_cols = {
            name: when(col("_withdrawn").isNull(), col(name)) for name in text_cols
        }
        return flagged_df.withColumns(redacted_cols).select(*df.columns)

    @property
    def _withdrawn_path(self) -> str:
        return f"{self.root}/withdrawn"
