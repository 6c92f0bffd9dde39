"""File and table I/O for any Hadoop-compatible file system (HDFS, an object store or a local disk)."""

from collections.abc import Collection
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_partition_folders(
    spark: SparkSession, table_path: str, column: str
) -> dict[str, str]:
    """Map each value of a table's first partition column to its partition folder."""
    prefix = f"{column}="
    names = [name for name in list_names(spark, table_path) if name.startswith(prefix)]
    return {
        unquote(name.removeprefix(prefix)): f"{table_path}/{name}" for name in names
    }


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the recursive size of a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within a file system. The target must not already exist."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        source_path, resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def read_or_empty(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table with an explicit schema, or return an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.load(path, file_format, schema, **options).select(*schema.names)


def read_partitions(
    spark: SparkSession, table_path: str, folders: Collection[str], schema: StructType
) -> DataFrame:
    """Read the given partition folders of a Parquet table without listing the others."""
    if not folders:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", table_path)
        .parquet(*folders)
        .select(*schema.names)
    )


def write_and_read(
    df: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Write a new table and read it back."""
    df.write.save(path, file_format, **options)
    return read_or_empty(df.sparkSession, path, df.schema, file_format, **options)


def partition_overwrite_writer(
    df: DataFrame, *partition_columns: str
) -> DataFrameWriter:
    """Return a dynamic partition overwrite writer, which replaces only the partitions present in ``df``.

    The write is idempotent, which is what makes every job in this package safe to rerun. The old files stay
    readable until the write commits, so ``df`` may be derived from the target table.
    """
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
    )
