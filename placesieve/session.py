"""Spark session setup and config helpers tuned for these jobs. The jobs also run in any user-provided session."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

from placesieve.workspace import is_local_mode

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # The jobs build wide plans and run many short queries, so skip call-site capture and cache and reuse codegen.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_SQL_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

# File creation has a fixed cost regardless of size, so writes of many small files should use all cores.
MANY_FILES_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

_CONF_OVERRIDE_LOCK = RLock()


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings (one task per core, driver-side file listing), or an empty dict on a cluster."""
    if not is_local_mode(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }


def _apply_default_settings(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. SQL settings passed here or to ``spark-submit`` override the library defaults."""
    builder = SparkSession.builder.appName("placesieve").config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_default_settings(spark, _SQL_SETTINGS | get_local_settings(spark))
    return spark


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, skipping any that are already set on the session."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Use concurrent file writers to skip the sort when writing to a small number of partition directories.

    This only applies when planned writes are disabled: a planned write started by another thread inside the
    context would lose its sort and then fail once the context exits.
    """
    planned_write_key = "spark.sql.optimizer.plannedWrite.enabled"
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": str(folders + 1)}
    with (
        default_settings(spark, {planned_write_key: "false"}),
        default_settings(
            spark,
            writer_settings if spark.conf.get(planned_write_key) == "false" else {},
        ),
    ):
        yield


@contextmanager
def forced_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a SQL setting, holding a lock so that only one thread does so at a time."""
    with _CONF_OVERRIDE_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)
