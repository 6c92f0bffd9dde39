"""Shared support for streaming jobs: query startup, checkpoint recovery and stateful deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, min_by, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from placesieve.session import default_settings, get_local_settings
from placesieve.streaming.epochs import EpochTable, BucketedLog

# The state holds every ID seen, so use RocksDB to keep it on executor disks instead of the JVM heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def track_first_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """For each key in a micro-batch, return ``columns`` of its lowest-``seq`` row so far and running ``aggregates``.

    ``is_new`` is true if the key's first row arrived in the current micro-batch. It is based on the micro-batch
    timestamp, which Spark checkpoints with the offsets, so a retry after a restart gives the same result. Rows with
    a null ``seq`` contribute only to the aggregates.
    """
    timestamped_df = df.withColumn(
        "_arrived", when(col("seq").isNotNull(), current_timestamp())
    )
    first_values = [min_by(name, "seq").alias(name) for name in columns]
    state_df = timestamped_df.groupBy(*keys).agg(
        *first_values, *aggregates, F.min("_arrived").alias("_arrived")
    )
    return state_df.withColumn("is_new", col("_arrived") == current_timestamp()).drop(
        "_arrived"
    )


def deduplicate_stream(df: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Emit ``keys`` and ``columns`` of each key's first row once. The stream must arrive in ``seq`` order.

    ``dropDuplicates`` would keep an arbitrary row among duplicates in the same micro-batch.
    """
    return track_first_rows(df, keys, columns).filter("is_new").drop("is_new")


class StreamJob(ABC):
    """Base class for jobs that apply a stream of changes to tables in ``folder``, which also holds the checkpoint."""

    def __init__(self, changes_df: DataFrame, folder: str) -> None:
        self.spark = changes_df.sparkSession
        self.folder = folder
        self._changes = changes_df

    @abstractmethod
    def apply(self, micro_batch_df: DataFrame, epoch: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, or resume from its checkpoint, with a trigger such as ``processingTime="5 minutes"``."""
        writer = (
            self._changes.writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        with default_settings(
            self.spark, get_local_settings(self.spark) | _STATE_STORE_SETTINGS
        ):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _table(
        self, name: str, schema: StructType, keep: int | None = None
    ) -> EpochTable:
        return EpochTable(self.spark, f"{self.folder}/{name}", schema, keep)

    def _shelved(self, name: str, schema: StructType) -> BucketedLog:
        return BucketedLog(self.spark, f"{self.folder}/{name}", schema)

    def _receive(self, micro_batch_df: DataFrame, epoch: int) -> DataFrame:
        """Stage a micro-batch, so that state is updated only once and later steps use adaptive query execution."""
        return self._table("delivery", micro_batch_df.schema, keep=1).put(
            micro_batch_df, epoch
        )
