"""Cumulative window computations over sequences too large for a single task.

A window partitioned by author sends all of that author's posts to one task, and an unpartitioned window does the
same with the whole table. Here rows are first range-partitioned on their full sort key into roughly equal
partitions. The window runs within each partition, and only one value per partition is carried over to the next.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from placesieve.functions.values import zero_if_null
from placesieve.workspace import materialize


def _partition_by_range(
    df: DataFrame, order: Sequence[Column | str], num_partitions: int | None
) -> DataFrame:
    partitioned = (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
    # Range boundaries are sampled. Materialize the result so they are the same for every consumer and retry.
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    totals: dict[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running integer sums over the whole table. ``order`` must have no ties. Summing 1 gives a rank."""
    partitioned = _partition_by_range(df, order, num_partitions)
    sums = partitioned.groupBy("_slice").agg(
        *(zero_if_null(F.sum(value)).alias(name) for name, value in totals.items())
    )
    # One row per partition, so the data collected and broadcast is bounded by the number of tasks.
    sums_pdf = sums.toArrow().to_pandas().set_index("_slice").sort_index()
    offsets_pdf = (sums_pdf.cumsum() - sums_pdf).add_prefix("_before_").reset_index()
    offsets = df.sparkSession.createDataFrame(pa.Table.from_pandas(offsets_pdf))

    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (col(f"_before_{name}") + zero_if_null(F.sum(value).over(window))).alias(name)
        for name, value in totals.items()
    ]
    return partitioned.join(broadcast(offsets), "_slice").select(
        *df.columns, *running_totals
    )


@dataclass(frozen=True)
class PartitionedTimelines:
    """One ordered sequence of rows per ``owner`` key, each of which may span multiple partitions.

    Only a partition's first and last keys, listed in ``outermost``, can also appear in other partitions. The
    carry-over state that is broadcast is therefore at most two rows per partition.
    """

    sliced: DataFrame
    outermost: DataFrame
    owner: str
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        owner: str,
        order: Sequence[str],
        num_partitions: int | None = None,
    ) -> Self:
        """Range-partition by a non-null ``owner`` key and ascending ``order`` columns, which must have no ties."""
        partitioned = _partition_by_range(df, [owner, *order], num_partitions)
        bounds = partitioned.groupBy("_slice").agg(
            array_distinct(array(F.min(owner), F.max(owner))).alias("owners")
        )
        return cls(
            partitioned,
            bounds.select(explode("owners").alias(owner), "_slice"),
            owner,
            tuple(order),
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added so far."""
        return self.sliced.drop("_slice")

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the last non-null ``value`` from the owner's preceding rows."""

        def last_non_null(column: Column | str) -> Column:
            return last(column, ignorenulls=True)

        last_in_partition = max_by(value, when(value.isNotNull(), struct(*self.order)))
        local_previous = last_non_null(value).over(self._slice_up_to(-1))
        return self._add(
            name, coalesce(local_previous, "_carried"), last_in_partition, last_non_null
        )

    def with_running_total(self, name: str, value: Column) -> Self:
        """Add the sum of ``value`` over the owner's rows up to and including the current row."""
        local_total = F.sum(value).over(self._slice_up_to(0))
        return self._add(
            name,
            zero_if_null(local_total) + zero_if_null("_carried"),
            F.sum(value),
            F.sum,
        )

    def _slice_up_to(self, end: int) -> WindowSpec:
        window = Window.partitionBy(self.owner, "_slice").orderBy(*self.order)
        return window.rowsBetween(Window.unboundedPreceding, end)

    def _add(
        self,
        name: str,
        result: Column,
        partition_agg: Column,
        combine: Callable[[str], Column],
    ) -> Self:
        keys = [self.owner, "_slice"]
        prior_partitions = (
            Window.partitionBy(self.owner)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_over = (
            self.sliced.join(broadcast(self.outermost), keys)
            .groupBy(keys)
            .agg(partition_agg.alias("_carried"))
            .withColumn("_carried", combine("_carried").over(prior_partitions))
        )
        joined = self.sliced.join(broadcast(carry_over), keys, "left")
        return replace(self, sliced=joined.withColumn(name, result).drop("_carried"))
