"""A skew-aware join whose single shuffle also clusters rows by batch, so the result can be written without another."""

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from placesieve.operators.batches import collect_batch_sizes, in_batches

# Bounds on rows per task across both tables: enough to avoid small files, and few enough to sort in memory.
_FEWEST_ROWS, _MOST_ROWS = 1_000, 250_000

# Hash buckets per batch for skew detection. A bucket's row count is an upper bound for each key in it.
_NUM_BUCKETS = 64

# The salt and partition id columns that co-partitioning adds to both tables.
COPARTITION_COLUMNS = ("_part", "_task")


def _assign_batches_to_tasks(
    batch_sizes: Mapping[str, int], rows_per_task: int
) -> dict[str, list[int]]:
    """Map each batch to the task ids of its even slices of at most ``rows_per_task``. Small batches share a task."""
    task_ids, row_offset = {}, 0
    for batch, size in sorted(batch_sizes.items()):
        num_slices = math.ceil(size / rows_per_task)
        task_ids[batch] = [
            (row_offset + index * size // num_slices) // rows_per_task
            for index in range(num_slices)
        ]
        row_offset += size
    return task_ids


def _collect_batch_stats(
    one: DataFrame, many: DataFrame, keys: Sequence[str]
) -> tuple[Counter, Counter]:
    """Return each batch's row count across both tables, and an upper bound on its rows per key in ``many``."""
    bucketed = many.select(
        "file_name", pmod(F.hash(*keys), _NUM_BUCKETS).alias("bucket")
    )
    combined = bucketed.unionByName(
        one.select("file_name"), allowMissingColumns=True
    ).dropna(subset="file_name")
    batch_sizes, max_key_rows = Counter(), Counter()
    for (batch, bucket), row_count in collect_batch_sizes(
        combined, lit(1), "bucket"
    ).items():
        batch_sizes[batch] += row_count
        if bucket is not None:
            max_key_rows[batch] = max(max_key_rows[batch], row_count)
    return batch_sizes, max_key_rows


def copartition_by_batch(
    one: DataFrame, many: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Co-partition ``one`` (unique keys) and ``many`` (possibly skewed keys) for :func:`join_dealt`.

    ``keys`` must include ``file_name``. Batch sizes are computed eagerly; a small batch stays in one task and a large
    one is hash-partitioned by key across as many as it needs. A hot key, whose rows in ``many`` exceed the target task
    size, is salted by input split, and its row in ``one`` is replicated for each salt. There are fewer hot keys than
    tasks, and only batches whose bucket counts indicate possible skew are scanned for them.
    """
    spark = one.sparkSession
    batch_sizes, max_key_rows = _collect_batch_stats(one, many, keys)
    total_rows = sum(batch_sizes.values())
    rows_per_task = min(
        max(total_rows // spark.sparkContext.defaultParallelism + 1, _FEWEST_ROWS),
        _MOST_ROWS,
    )
    task_map = from_json(
        lit(json.dumps(_assign_batches_to_tasks(batch_sizes, rows_per_task))),
        "map<string, array<int>>",
    )
    task_lookup = spark.range(1, numPartitions=1).select(
        explode(task_map).alias("file_name", "_tasks")
    )
    skew_candidates = in_batches(
        many,
        [
            batch
            for batch, row_count in max_key_rows.items()
            if row_count > rows_per_task
        ],
    )
    hot_keys = (
        skew_candidates.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_task).alias("_parts"))
        .filter(col("_parts") > 1)
    )
    num_salts = coalesce("_parts", lit(1))

    def salt_and_repartition(
        df: DataFrame, salt: Column, *extra_cols: str
    ) -> DataFrame:
        task_id = get(
            "_tasks", pmod(F.hash(*keys) + col("_part"), F.size("_tasks")).cast("int")
        )
        assigned = df.join(broadcast(hot_keys), list(keys), "left").join(
            broadcast(task_lookup), "file_name", "left"
        )
        assigned = assigned.withColumn("_part", salt).select(
            *df.columns, *extra_cols, "_part", task_id.alias("_task")
        )
        return assigned.repartitionById(total_rows // rows_per_task + 1, "_task")

    return salt_and_repartition(
        one, explode(sequence(lit(0), num_salts - 1)), "_parts"
    ), salt_and_repartition(many, spark_partition_id() % num_salts)


def join_dealt(one: DataFrame, many: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join the outputs of :func:`copartition_by_batch`. Columns added after co-partitioning are never shuffled."""
    # With the batch as the first join key, the join produces the sort order that a partitioned write requires.
    join_keys = list(dict.fromkeys(["file_name", *keys, *COPARTITION_COLUMNS]))
    joined = one.join(many.withColumn("_found", lit(True)), join_keys, "left")
    # Drop unmatched replicas: a hot key always has matches, but not necessarily for every salt.
    filtered = joined.filter(col("_found") | col("_parts").isNull())
    return filtered.select(
        *one.drop("_parts", *COPARTITION_COLUMNS).columns,
        *many.drop(*keys, *COPARTITION_COLUMNS).columns,
    )
