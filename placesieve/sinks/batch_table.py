"""Output tables partitioned by batch."""

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, to_json
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from placesieve import schemas, storage
from placesieve.operators.batches import create_batch_names_df, outside_batches
from placesieve.session import MANY_FILES_SETTINGS, default_settings


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options shared by its reader and writer."""

    name: str
    options: dict[str, str] = field(default_factory=dict)


# Standard CSV for compatibility with other tools. By default, Spark escapes with backslashes and trims fields.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

PARQUET = FileFormat("parquet", {"compression": "zstd"})
CSV = FileFormat("csv", _CSV_OPTIONS)
MULTI_LINE_CSV = FileFormat("csv", _CSV_OPTIONS | {"multiLine": "true"})
PLAIN_LIST = FileFormat("csv", {"extension": "txt"})


@dataclass(frozen=True)
class BatchTable:
    """A table of posts, partitioned by ``file_name``.

    CSV tables serialize nested columns as JSON. Parquet tables may contain columns that are not in ``schema``.
    """

    spark: SparkSession
    path: str
    file_format: FileFormat
    schema: StructType

    def batches(self) -> set[str]:
        """Return the names of the batches that have a partition directory."""
        return set(self._folders())

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table using ``schema``, or with all stored columns by default."""
        read_schema = schema or self._stored_schema()
        physical_schema = schemas.record(
            **{
                f.name: schemas.STRING if self._as_json(f) else f.dataType
                for f in read_schema
            }
        )
        df = storage.read_or_empty(
            self.spark,
            self.path,
            physical_schema,
            self.file_format.name,
            **self.file_format.options
        )
        decoded_cols = {
            f.name: from_json(f.name, f.dataType)
            for f in read_schema
            if self._as_json(f)
        }
        return df.filter(col("tweet_id").isNotNull()).withColumns(decoded_cols)

    def replace(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the batch partitions present in ``df``. No file is written for a batch without rows.

        Rebalancing writes a small batch as one file and splits a large one across tasks. Pass ``rebalance=False`` to
        skip the shuffle if ``df`` is already clustered by batch, e.g. from another batch table or a join on batch.
        """
        encoded_df = df.withColumns(
            {f.name: to_json(f.name) for f in df.schema if self._as_json(f)}
        )
        self._write(
            encoded_df.hint("rebalance", "file_name") if rebalance else encoded_df,
            self.file_format.options,
        )

    def rewrite(
        self, batches: Iterable[str], df: DataFrame, rebalance: bool = True
    ) -> None:
        """Overwrite ``batches`` with ``df``, truncating any of them that exist but have no rows in ``df``."""
        partition_dirs = self._folders()
        old_files = {
            batch: storage.list_names(self.spark, partition_dirs[batch])
            for batch in partition_dirs.keys() & batches
        }
        self.replace(df, rebalance)
        # File names are unique per write, so an unchanged listing means the batch received no rows.
        stale_batches = [
            batch
            for batch, files in old_files.items()
            if storage.list_names(self.spark, partition_dirs[batch]) == files
        ]
        if stale_batches:
            self._empty_out(stale_batches)

    def add_missing(self, df: DataFrame) -> None:
        """Write only the batches that are not already in the table."""
        self.replace(outside_batches(df, self.batches()))

    def _empty_out(self, batches: Iterable[str]) -> None:
        """Truncate ``batches`` by overwriting each with a placeholder row that is skipped on read.

        Dynamic partition overwrite only replaces partitions that receive a row. The placeholder is the header line
        if the format has one, and otherwise a row with a null ID.
        """
        has_header = "header" in self.file_format.options
        data_fields = [f for f in self.schema if f.name != "file_name"]
        placeholder_cols = {
            f.name: lit(f.name) if has_header else lit(None).cast(f.dataType)
            for f in data_fields
        }
        placeholder_df = create_batch_names_df(self.spark, batches).withColumns(
            placeholder_cols
        )
        self._write(placeholder_df, self.file_format.options | {"header": "false"})

    def _folders(self) -> dict[str, str]:
        return storage.list_partition_folders(self.spark, self.path, "file_name")

    def _stored_schema(self) -> StructType:
        if self.file_format != PARQUET or not self.batches():
            return self.schema
        file_schema = (
            self.spark.read.parquet(self.path, mergeSchema=True)
            .drop("file_name")
            .schema
        )
        return schemas.record(schemas.record(file_name=schemas.STRING), file_schema)

    def _as_json(self, struct_field: StructField) -> bool:
        return self.file_format.name == "csv" and isinstance(
            struct_field.dataType, StructType | ArrayType | MapType
        )

    def _write(self, df: DataFrame, options: dict[str, str]) -> None:
        with default_settings(self.spark, MANY_FILES_SETTINGS):
            storage.partition_overwrite_writer(df, "file_name").save(
                self.path, self.file_format.name, **options
            )
