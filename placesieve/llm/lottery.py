"""Rank the rows of each group by a random 64-bit ``draw``, even when group sizes are heavily skewed.

Each group is range-partitioned into slices by the leading bits of the draw. Slices are counted first, so each can be
ranked in a separate task. Duplicate rows share the same draw, so a *hot* draw value gets a dedicated slice, which is
salted into parts. The ranks are independent of both the number of slices and the skew threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    lit,
    shiftright,
    spark_partition_id,
)

from placesieve.llm.tables import store
from placesieve.workspace import materialize, get_parallelism


class GroupedSampler:
    """Ranks rows by ``draw`` within groups of non-null ``keys``. Rows with the same draw must be interchangeable.

    A draw is hot if its row count exceeds both ``min_crowd`` and the average number of rows per task, so there are
    fewer hot draws than tasks.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], min_crowd: int = 100_000):
        num_tasks = get_parallelism(df.sparkSession)
        self._keys = list(keys)
        self._part = [*keys, "slice", "part"]
        self._count(
            df.withColumns(
                {
                    "slice": shiftright("draw", 64 - num_tasks.bit_length()),
                    "part": lit(0),
                }
            )
        )
        threshold_expr = greatest(F.sum("count") / num_tasks, lit(min_crowd))
        threshold, is_skewed = self._slices.agg(
            threshold_expr, F.max("count") > threshold_expr
        ).first()
        if is_skewed and (
            hot_draws := df.groupBy("draw")
            .count()
            .filter(col("count") > threshold)
            .collect()
        ):
            self._count(self._with_crowds_apart([row["draw"] for row in hot_draws]))

    def _count(self, df: DataFrame) -> None:
        self._rows, self._slices = df, materialize(df.groupBy(self._part).count())

    def _with_crowds_apart(self, hot_draws: list[int]) -> DataFrame:
        """Isolate each hot draw in its own salted slice. The salt is persisted so that task retries see the same one."""
        draw = col("draw")
        slice_offset = aggregate(
            lit(hot_draws),
            lit(0),
            lambda acc, x: acc + (draw >= x).cast("int") + (draw > x).cast("int"),
        )
        resliced = self._rows.withColumn("slice", col("slice") + slice_offset)
        salted = store(
            resliced.filter(draw.isin(hot_draws)).withColumn(
                "part", spark_partition_id()
            )
        )
        return resliced.filter(~draw.isin(hot_draws)).union(salted)

    def group_sizes(self) -> DataFrame:
        """Return the keys and row ``count`` of each group."""
        return self._slices.groupBy(self._keys).agg(F.sum("count").alias("count"))

    def ranked(self, per_group_df: DataFrame | None = None) -> DataFrame:
        """Return the rows with a zero-based ``rank``, optionally joined to ``per_group_df`` (one row per group).

        The rows are shuffled only once.
        """
        running_total = F.sum("count").over(
            Window.partitionBy(self._keys).orderBy("slice", "part")
        )
        offsets = self._slices.select(
            *self._part, (running_total - col("count")).alias("ahead")
        )
        if per_group_df is not None:
            offsets = offsets.join(per_group_df, self._keys)
        row_number = F.row_number().over(Window.partitionBy(self._part).orderBy("draw"))
        joined = self._rows.withColumn("rank", row_number - 1).join(offsets, self._part)
        return joined.withColumn("rank", col("ahead") + col("rank")).drop(
            "slice", "part", "ahead"
        )
