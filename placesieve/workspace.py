"""Helpers for storing intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession

from placesieve import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for expensive stages: the number of shuffle partitions, and at least one per core."""
    shuffle_partitions = spark.conf.get(
        "spark.sql.shuffle.partitions", "1" if is_local_mode(spark) else "200"
    )
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


@cache
def _local_fallback_folder() -> str:
    return tempfile.mkdtemp(prefix="placesieve-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster-wide folder for intermediate data. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local_mode(spark):
        return _local_fallback_folder()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/placesieve/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder under the shared folder that is deleted when the application exits."""
    path = new_temp_path(spark, prefix)
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table in the shared folder and read it back.

    Like a checkpoint, this truncates the lineage. Unlike a checkpoint, the result is compressed, supports column
    pruning, and gives the planner its actual size instead of an estimate that compounds with every loop iteration.
    """
    return storage.write_and_read(
        df, f"{create_scratch_folder(df.sparkSession, 'intermediate')}/rows"
    )


def materialize_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Materialize ``df`` (see :func:`materialize`) and also return ``metrics`` aggregated over the whole table."""
    materialized_df = materialize(df)
    return (
        materialized_df,
        materialized_df.agg(
            *(metric.alias(name) for name, metric in metrics.items())
        ).first(),
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like :func:`materialize` that accepts writer options. Its tables are deleted on block exit."""
    folder = create_scratch_folder(spark, "step")
    try:
        yield lambda df, **options: storage.write_and_read(
            df, f"{folder}/{uuid.uuid4().hex}", **options
        )
    finally:
        file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so stragglers don't leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
