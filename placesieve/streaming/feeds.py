"""Streaming sources: landing folders, and replay of stored tables through a landing folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, xxhash64
from pyspark.sql.types import StructType

from placesieve import storage
from placesieve.functions.values import flag
from placesieve.sources.files import batch_name_from_path
from placesieve.streaming.job import StreamJob
from placesieve.workspace import create_scratch_folder


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream the rows of Parquet files that arrive in a folder or its subfolders."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def read_archive_stream(
    spark: SparkSession, folder: str, files_per_delivery: int = 64
) -> DataFrame:
    """Stream the ``path`` of each zip file that arrives in a folder or its subfolders, with the path's hash as its ID.

    Tasks open the files directly, so there is no file size limit.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    options = {
        "pathGlobFilter": "*.zip",
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_delivery,
    }
    path = col("_metadata.file_path")
    return spark.readStream.load(folder, "binaryFile", schema, **options).select(
        xxhash64(path).alias("archive_id"),
        batch_name_from_path(path).alias("file_name"),
        path.alias("path"),
    )


class StreamReplay:
    """Replays stored tables in ordered chunks, to run a streaming job over historical data."""

    def __init__(self, spark: SparkSession, deliveries: int = 3) -> None:
        self._spark = spark
        self._deliveries = deliveries
        self._folders: list[str] = []

    def stream(self, df: DataFrame, order_column: Column) -> DataFrame:
        """Return a stream that replays ``df`` in chunks of roughly equal size, by ascending integer ``order_column``."""
        quantiles = [
            (index + 1) / self._deliveries for index in range(self._deliveries)
        ]
        upper_bounds = (
            df.agg(percentile_approx(order_column, quantiles, 100)).first()[0] or []
        )
        chunk_index = sum(
            (flag(order_column > bound) for bound in upper_bounds[:-1]), lit(0)
        )
        folder = create_scratch_folder(self._spark, "replay")
        df.withColumn("delivery", chunk_index).write.partitionBy("delivery").parquet(
            f"{folder}/waiting"
        )
        storage.make_folder(self._spark, f"{folder}/landing")
        self._folders.append(folder)
        return read_parquet_stream(self._spark, f"{folder}/landing", df.schema)

    def deliver(self, chunk_index: int) -> None:
        """Move the given chunk of each stream into its landing folder."""
        for folder in self._folders:
            staging_path = f"{folder}/waiting/delivery={chunk_index}"
            if storage.exists(self._spark, staging_path):
                storage.move(
                    self._spark, staging_path, f"{folder}/landing/{chunk_index}"
                )

    def run(self, job: StreamJob) -> DataFrame:
        """Run the job over all chunks, resuming from its checkpoint for each one, and return its result."""
        for chunk_index in range(self._deliveries):
            self.deliver(chunk_index)
            job.catch_up()
        return job.read()
