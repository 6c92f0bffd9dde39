"""The input tables of a data folder, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placesieve import schemas


@dataclass(frozen=True)
class InputTables:
    """Reads the seven input tables with explicit schemas."""

    spark: SparkSession
    folder: str

    def posts(self) -> DataFrame:
        """Read the parsed dump lines, with their sequence number ``seq`` and their batch."""
        return self._read("posts", schemas.POSTS)

    def payloads(self) -> DataFrame:
        """Read the full posts returned by each fetch."""
        return self._read("payloads", schemas.PAYLOADS)

    def post_lines(self) -> DataFrame:
        """Read the raw lines of the extracted dumps."""
        return self._read("post_lines", schemas.RAW_LINES)

    def payload_lines(self) -> DataFrame:
        """Read the raw lines of the fetched payload files."""
        return self._read("payload_lines", schemas.RAW_LINES)

    def post_archives(self) -> DataFrame:
        """Read the downloaded zip files, one per row."""
        return self._read("post_archives", schemas.ARCHIVES)

    def merged_files(self) -> DataFrame:
        """Read the merged CSV files written by previous runs, one per row."""
        return self._read("merged_files", schemas.MERGED_FILES)

    def stage_files(self) -> DataFrame:
        """Read the listing of files that previous runs produced for each batch."""
        return self._read("stage_files", schemas.STAGE_FILES)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
