"""Read directories of raw files into DataFrames with the same layout as the raw tables.

A batch is either a single file ``<batch>.<extension>`` or a partition directory ``file_name=<batch>`` of part
files ordered by name. Only the files of the requested batches are opened, and missing batches are ignored.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    rtrim,
    struct,
    substring_index,
    url_decode,
)

from placesieve import storage
from placesieve.schemas import LONG, STRING, record
from placesieve.sources.unpacking import cut_csv, flat_map_files
from placesieve.workspace import get_parallelism


def batch_name_from_path(path: Column) -> Column:
    """Extract the batch name from a URL-encoded file path."""

    def percent_decode(encoded: Column) -> Column:
        return url_decode(replace(encoded, lit("+"), lit("%2B")))

    partition_value = nullif(
        regexp_extract(path, r"/file_name=([^/]+)/[^/]+$", 1), lit("")
    )
    return coalesce(
        percent_decode(percent_decode(partition_value)),
        percent_decode(regexp_extract(path, r"/([^/]+)\.[^./]+$", 1)),
    )


@dataclass(frozen=True)
class RawFolder:
    """A directory of raw files in a single format, such as ``zip``, ``json`` or ``csv``.

    Tasks stream zip and CSV files through PyArrow filesystems, so the files can be any size.
    """

    spark: SparkSession
    path: str
    extension: str

    def batch_paths(self, batches: Iterable[str] | None = None) -> dict[str, str]:
        """Map each existing batch in ``batches`` to its path. Defaults to all batches in the directory."""
        suffix = f".{self.extension}"
        file_names = [
            name
            for name in storage.list_names(self.spark, self.path)
            if name.endswith(suffix)
        ]
        path_by_batch = {
            name.removesuffix(suffix): f"{self.path}/{name}" for name in file_names
        }
        path_by_batch |= storage.list_partition_folders(
            self.spark, self.path, "file_name"
        )
        return (
            path_by_batch
            if batches is None
            else {
                batch: path_by_batch[batch]
                for batch in batches
                if batch in path_by_batch
            }
        )

    def lines(self, batches: Iterable[str] | None = None) -> DataFrame:
        """Read text files as ``seq``, ``file_name`` and ``raw_line``. Large files are split across tasks.

        ``seq`` orders a batch's lines by file, split offset and read order, and is computed without a shuffle.
        """
        sort_key = struct(
            col("_metadata.file_name").alias("part"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("row"),
        )
        text_df = self.spark.read.text(
            self._paths(batches), lineSep="\n", recursiveFileLookup=True
        )
        return text_df.select(
            sort_key.alias("seq"),
            batch_name_from_path(col("_metadata.file_path")).alias("file_name"),
            rtrim("value", lit("\r")).alias("raw_line"),
        )

    def csv_texts(self, batches: Iterable[str] | None = None) -> DataFrame:
        """Read multiline CSV files as ``file_id`` (parent directory and name), ``file_name`` and ``csv_text``.

        Large files are split into blocks, numbered by ``seq`` and distributed across tasks. Each includes the header.
        """
        blocks_df = flat_map_files(
            self._files(batches, "file_id"), cut_csv, record(seq=LONG, text=STRING)
        )
        return blocks_df.repartition(
            get_parallelism(self.spark), "file_id", "seq"
        ).withColumnRenamed("text", "csv_text")

    def archives(self, batches: Iterable[str] | None = None) -> DataFrame:
        """List zip files as ``archive_id`` (parent directory and name), ``file_name`` and ``path``."""
        return self._files(batches, "archive_id")

    def write_lines(self, lines_df: DataFrame) -> None:
        """Write raw lines as part files that :meth:`lines` reads back in order. The directory must not exist yet."""
        sorted_df = lines_df.repartitionByRange(
            "file_name", "seq"
        ).sortWithinPartitions("file_name", "seq")
        sorted_df.select("file_name", "raw_line").write.partitionBy("file_name").text(
            self.path
        )

    def _files(self, batches: Iterable[str] | None, id_column: str) -> DataFrame:
        """Return one row per file, built from the file listing because a scan would skip empty files."""
        file_paths = self.spark.read.load(
            self._paths(batches), "binaryFile", recursiveFileLookup=True
        ).inputFiles()
        files_df = self.spark.createDataFrame(
            pa.table({"path": pa.array(file_paths, pa.string())})
        )
        return files_df.repartition(get_parallelism(self.spark), "path").withColumns(
            {
                id_column: substring_index("path", "/", -2),
                "file_name": batch_name_from_path(col("path")),
            }
        )

    def _paths(self, batches: Iterable[str] | None) -> list[str]:
        return list(self.batch_paths(batches).values())
