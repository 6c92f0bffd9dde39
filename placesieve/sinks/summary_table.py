"""The batch summary table, which also tracks which batches have completed."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placesieve import schemas, storage
from placesieve.country import INDIA, Country
from placesieve.operators.batches import (
    collect_batch_names,
    in_batches,
    outside_batches,
)
from placesieve.sinks.batch_table import CSV


@dataclass(frozen=True)
class SummaryTable:
    """A CSV table with one row per completed batch, and a ``run_no=<n>`` partition for each run that added rows."""

    spark: SparkSession
    path: str
    country: Country = INDIA

    def read(self) -> DataFrame:
        """Read ``file_name``, the seven count columns and ``run_no`` across all runs."""
        count_fields = dict.fromkeys(self.country.counts, schemas.LONG)
        schema = schemas.record(
            file_name=schemas.STRING, **count_fields, run_no=schemas.INT
        )
        return storage.read_or_empty(
            self.spark, self.path, schema, CSV.name, **CSV.options
        )

    def finished_batches(self) -> set[str]:
        """Return the names of the batches that have a summary row."""
        return (
            collect_batch_names(self.read())
            if storage.list_partition_folders(self.spark, self.path, "run_no")
            else set()
        )

    def begin_run(self) -> int:
        """Allocate the next run number. It is never reused, even if the run adds no rows."""
        runs_dir = f"{self.path}/_runs"
        run_no = (
            max(
                map(
                    int, storage.list_partition_folders(self.spark, runs_dir, "run_no")
                ),
                default=0,
            )
            + 1
        )
        storage.make_folder(self.spark, f"{runs_dir}/run_no={run_no}")
        return run_no

    def append(self, df: DataFrame, run_no: int | None = None) -> None:
        """Append rows to a run (a new one by default) as a single file, so they become visible atomically."""
        output_df = self._as_files(
            df.withColumn("run_no", lit(run_no or self.begin_run()))
        )
        output_df.write.mode("append").partitionBy("run_no").save(
            self.path, CSV.name, **CSV.options
        )

    def record(
        self, batches: Iterable[str], df: DataFrame, run_no: int | None = None
    ) -> None:
        """Upsert the summary rows of ``batches``: append new batches and update reprocessed ones."""
        batches = set(batches)
        reprocessed_batches = batches & self.finished_batches()
        if reprocessed_batches:
            self._correct(reprocessed_batches, df)
        if batches - reprocessed_batches:
            self.append(outside_batches(df, reprocessed_batches), run_no)

    def _correct(self, batches: set[str], df: DataFrame) -> None:
        """Rewrite only the run partitions that contain ``batches``. Each row keeps its original ``run_no``."""
        existing_df = self.read()
        batch_runs_df = in_batches(existing_df, batches).select("file_name", "run_no")
        unchanged_df = outside_batches(existing_df, batches).join(
            batch_runs_df, "run_no", "left_semi"
        )
        output_df = self._as_files(
            df.join(batch_runs_df, "file_name").unionByName(unchanged_df)
        )
        storage.partition_overwrite_writer(output_df, "run_no").save(
            self.path, CSV.name, **CSV.options
        )

    def _as_files(self, df: DataFrame) -> DataFrame:
        sorted_df = df.repartition("run_no").sortWithinPartitions("run_no", "file_name")
        return sorted_df.select("file_name", *self.country.counts, "run_no")
