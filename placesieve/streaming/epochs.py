"""Tables that give streaming jobs exactly-once writes per micro-batch."""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from placesieve import schemas, storage
from placesieve.session import MANY_FILES_SETTINGS, default_settings
from placesieve.sinks.atomic_table import AtomicTable


@dataclass(frozen=True)
class EpochTable:
    """A Parquet table with one partition per micro-batch (epoch).

    After a restart, Spark retries the last epoch with the same input, and the retry overwrites that partition
    instead of appending. With ``keep``, epochs rotate through that many partitions, so only the latest are retained.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keep: int | None = None

    def put(self, df: DataFrame, epoch: int) -> DataFrame:
        """Write the rows of an epoch and read them back."""
        epoch_columns = lit(epoch).cast("long").alias("epoch"), lit(
            self._slot(epoch)
        ).alias("slot")
        storage.partition_overwrite_writer(
            df.select(*self.schema.names, *epoch_columns), "slot"
        ).parquet(self.path)
        return self.at(epoch)

    def read(self) -> DataFrame:
        """Read all rows with their ``epoch``."""
        return self._stored().drop("slot")

    def at(self, epoch: int) -> DataFrame:
        """Read the rows of one epoch."""
        schema = schemas.record(self.schema, epoch=schemas.LONG)
        df = storage.read_or_empty(
            self.spark, f"{self.path}/slot={self._slot(epoch)}", schema
        )
        return df.filter(col("epoch") == epoch).drop("epoch")

    def apart_from(self, epoch: int) -> DataFrame:
        """Read all other epochs' rows with their ``epoch``, excluding output from a failed attempt at this one."""
        return self._stored().filter(col("slot") != self._slot(epoch)).drop("slot")

    def latest(self) -> DataFrame:
        """Read the rows of the latest non-empty epoch."""
        df = self.read()
        return df.filter(col("epoch") == df.agg(F.max("epoch")).scalar()).drop("epoch")

    def _slot(self, epoch: int) -> int:
        return epoch % self.keep if self.keep else epoch

    def _stored(self) -> DataFrame:
        schema = schemas.record(self.schema, epoch=schemas.LONG, slot=schemas.LONG)
        return storage.read_or_empty(self.spark, self.path, schema)


@dataclass(frozen=True)
class BucketedLog:
    """A log like :class:`EpochTable`, partitioned into buckets (the ``shelf`` column) such as days or ID ranges.

    A micro-batch reads only the buckets that its own rows belong to, so its cost doesn't grow with the history.
    Once a bucket has ``max_loose`` uncompacted epochs, they are compacted and the result is read in their place.
    """

    spark: SparkSession
    path: str
    schema: StructType
    max_loose: int = 32

    def put(self, df: DataFrame, bucket_expr: Column, epoch: int) -> None:
        """Write an epoch's rows, partitioned by ``bucket_expr``. Use ``explode`` to write a row to several buckets."""
        bucketed_df = df.select(
            *self.schema.names, bucket_expr.alias("shelf"), lit(epoch).alias("epoch")
        )
        with default_settings(df.sparkSession, MANY_FILES_SETTINGS):
            storage.partition_overwrite_writer(
                bucketed_df.hint("rebalance", "shelf"), "shelf", "epoch"
            ).parquet(self.path)

    def read(self) -> DataFrame:
        """Read all rows with their ``epoch``."""
        return self._open(self._loose_epochs()).drop("shelf")

    def before(self, epoch: int, df: DataFrame, bucket_expr: Column) -> DataFrame:
        """Read the rows that earlier epochs wrote to the buckets of ``df``, with their ``epoch``.

        Spark never retries those epochs, so this also compacts any of these buckets that have reached ``max_loose``.
        """
        uncompacted = self._loose_epochs(
            {str(bucket) for (bucket,) in df.select(bucket_expr).distinct().collect()},
            below=epoch,
        )
        to_compact = {
            bucket: folders
            for bucket, folders in uncompacted.items()
            if len(folders) >= self.max_loose
        }
        if to_compact:
            self._bundles.replace(to_compact, self._open(to_compact), version=epoch)
        return (
            self._open(uncompacted | dict.fromkeys(to_compact, ()))
            .filter(col("epoch") < epoch)
            .drop("shelf")
        )

    def _loose_epochs(
        self, buckets: Collection[str] | None = None, below: float = math.inf
    ) -> dict[str, list[str]]:
        """Map each of ``buckets`` (all by default) to the folders of its uncompacted epochs before ``below``."""
        first_uncompacted = self._bundles.versions()
        uncompacted = {}
        for bucket, bucket_path in storage.list_partition_folders(
            self.spark, self.path, "shelf"
        ).items():
            if buckets is None or bucket in buckets:
                epoch_folders = storage.list_partition_folders(
                    self.spark, bucket_path, "epoch"
                )
                uncompacted[bucket] = [
                    epoch_folders[epoch]
                    for epoch in epoch_folders
                    if first_uncompacted.get(bucket, 0) <= int(epoch) < below
                ]
        return uncompacted

    def _open(self, uncompacted: Mapping[str, Collection[str]]) -> DataFrame:
        folders = [
            folder for epoch_folders in uncompacted.values() for folder in epoch_folders
        ]
        uncompacted_df = storage.read_partitions(
            self.spark, self.path, folders, self._bundles.schema
        )
        return uncompacted_df.unionByName(self._bundles.read(uncompacted))

    @property
    def _bundles(self) -> AtomicTable:
        schema = schemas.record(self.schema, shelf=schemas.STRING, epoch=schemas.LONG)
        return AtomicTable(self.spark, f"{self.path}/bundles", schema, "shelf")
