"""Parquet tables that support upserts and hold one current row per post."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from placesieve import schemas
from placesieve.functions.values import zero_if_null
from placesieve.sinks.atomic_table import AtomicTable

# Maximum number of 64-bit words in the Bloom filter of changed keys, which is broadcast to every executor.
_BITMAP_WORDS = 1 << 20


def _split_by_bloom_filter(
    df: DataFrame, changes_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``changes_df`` and definite non-matches.

    Each changed key sets one bit in a bounded bitmap. False positives in the first result increase as it fills up.
    """
    key_hash = xxhash64(col(key).cast("long"))
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap_df = changes_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(broadcast(bitmap_df), "_word", "left")
    might_match = zero_if_null("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.filter(might_match).select(*df.columns), joined_df.filter(
        ~might_match
    ).select(*df.columns)


@dataclass(frozen=True)
class KeyedTable:
    """A table range-partitioned on the post ID column ``key``.

    IDs increase over time (a range of 2**52 covers about twelve days), so updates to recent posts only rewrite
    recent partitions. Each write is atomic across all the partitions it affects.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    range_bits: int = 52

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._ranges.read().drop("id_range")

    def write(self, df: DataFrame) -> None:
        """Overwrite the ID range partitions present in ``df``."""
        if affected_ranges := self._touched_ranges(df):
            self._ranges.replace(affected_ranges, self._with_range(df))

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``changes_df`` by rewriting the affected ID ranges as ``merge_fn(existing_df, changes_df)``.

        ``merge_fn`` must handle each key independently and pass unchanged rows through. Most unchanged rows bypass
        it and are copied directly, so the shuffle size scales with the changes rather than with the table.
        """
        if affected_ranges := self._touched_ranges(changes_df):
            candidates_df, unchanged_df = _split_by_bloom_filter(
                self._ranges.read(affected_ranges), changes_df, self.key
            )
            merged_df = self._with_range(
                merge_fn(candidates_df.drop("id_range"), changes_df)
            ).hint("rebalance", "id_range")
            self._ranges.replace(
                affected_ranges, merged_df.unionByName(unchanged_df), rebalance=False
            )

    def _touched_ranges(self, df: DataFrame) -> set[str]:
        # The collect is bounded: a shifted 64-bit ID has at most 2 ** (64 - range_bits) distinct values.
        return {
            row.id_range for row in df.select(self._id_range()).distinct().collect()
        }

    def _with_range(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, self._id_range())

    def _id_range(self) -> Column:
        return coalesce(
            shiftright(self.key, self.range_bits).cast("string"), lit("none")
        ).alias("id_range")

    @property
    def _ranges(self) -> AtomicTable:
        return AtomicTable(
            self.spark,
            self.path,
            schemas.record(self.schema, id_range=schemas.STRING),
            "id_range",
        )
