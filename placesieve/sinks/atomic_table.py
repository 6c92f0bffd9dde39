"""Partitioned Parquet tables with atomic commits."""

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, raise_error, when
from pyspark.sql.types import StructType

from placesieve import schemas, storage


@dataclass(frozen=True)
class AtomicTable:
    """A double-buffered table partitioned by ``column``, with a manifest tracking each partition's active ``side``.

    New rows are staged in the inactive sides and committed together by publishing a new manifest. An interrupted
    write leaves the table unchanged, and readers are isolated from the next write. The trade-off is storage for a
    second copy of every partition that has been overwritten. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str

    def versions(self) -> dict[str, int]:
        """Return the writer-assigned version of each active partition."""
        return {
            partition: entry["version"]
            for partition, entry in self._manifest()[1].items()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all of them by default."""
        active = {
            partition: entry
            for partition, entry in self._manifest()[1].items()
            if partitions is None or partition in partitions
        }
        partition_dirs = self._folders()
        active_paths = [
            f"{partition_dirs[partition]}/side={entry['side']}"
            for partition, entry in active.items()
        ]
        stored_df = storage.read_partitions(
            self.spark,
            self.path,
            active_paths,
            schemas.record(self.schema, side=schemas.INT),
        )
        return stored_df.select(*self.schema.names)

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        version: int = 0,
        rebalance: bool = True,
    ) -> None:
        """Atomically overwrite ``partitions`` with ``df``, which may be derived from this table.

        Pass ``rebalance=False`` to skip the shuffle if ``df`` is already clustered by the partition column.
        """
        manifest_id, active = self._manifest()
        staging_sides = {
            partition: 1 - active[partition]["side"] if partition in active else 0
            for partition in partitions
        }
        stale_files = self._files(staging_sides)
        partition_col = col(self.column).cast("string")
        side_col = coalesce(
            *(
                when(
                    partition_col.isin(
                        [
                            partition
                            for partition in staging_sides
                            if staging_sides[partition] == side
                        ]
                    ),
                    side,
                )
                for side in (0, 1)
            ),
            raise_error(
                concat_ws(
                    " ",
                    lit("a row lies outside the partitions to replace:"),
                    partition_col,
                )
            ),
        )
        staged_df = df.select(*self.schema.names, side_col.alias("side"))
        staged_df = staged_df.hint("rebalance", self.column) if rebalance else staged_df
        storage.partition_overwrite_writer(staged_df, self.column, "side").parquet(
            self.path, compression="zstd"
        )
        # File names are unique per write, so an unchanged listing means the partition received no rows.
        written = [
            partition
            for partition, files in self._files(staging_sides).items()
            if files != stale_files[partition]
        ]
        unchanged = {
            partition: entry
            for partition, entry in active.items()
            if partition not in staging_sides
        }
        self._publish(
            manifest_id + 1,
            unchanged
            | {
                partition: {"side": staging_sides[partition], "version": version}
                for partition in written
            },
        )

    def _folders(self) -> dict[str, str]:
        return storage.list_partition_folders(self.spark, self.path, self.column)

    def _files(self, side_by_partition: dict[str, int]) -> dict[str, list[str]]:
        partition_dirs = self._folders()
        return {
            partition: (
                storage.list_names(
                    self.spark, f"{partition_dirs[partition]}/side={side}"
                )
                if partition in partition_dirs
                else []
            )
            for partition, side in side_by_partition.items()
        }

    def _manifest(self) -> tuple[int, dict[str, dict[str, int]]]:
        """Return the ID and contents of the latest manifest."""
        manifest_id = max(
            map(
                int,
                filter(str.isdigit, storage.list_names(self.spark, self._manifests)),
            ),
            default=0,
        )
        return manifest_id, (
            json.loads(
                storage.read_text(self.spark, f"{self._manifests}/{manifest_id}")
            )
            if manifest_id
            else {}
        )

    def _publish(self, manifest_id: int, manifest: dict[str, dict[str, int]]) -> None:
        temp_path = f"{self._manifests}/draft-{uuid.uuid4().hex}"
        storage.write_text(self.spark, temp_path, json.dumps(manifest))
        storage.move(self.spark, temp_path, f"{self._manifests}/{manifest_id}")

    @property
    def _manifests(self) -> str:
        return f"{self.path}/_manifests"
