"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame expressions.

Texts are duplicates if they are identical after removing whitespace. The first pass builds the directory
(:mod:`placesieve.llm.hash_directory`) without shuffling any text. The second partitions documents by key range.
Each task compares texts with the same key byte for byte, chains hash collisions, and writes one page. The hash is
only used for partitioning, so a collision never merges different texts.

Duplicates that do not fit on one page are salted across overflow pages. Each page is deduplicated locally, and only
the few surviving rows are compared again.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    first,
    length,
    lit,
    octet_length,
    pmod,
    replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from placesieve.llm.documents import WHITESPACE_CHARS, document_key, tie_breaker
from placesieve.llm.hash_directory import KEY_BITS, Directory
from placesieve.llm.tables import create_literal_df, store
from placesieve.operators.columns import with_column_once
from placesieve.operators.joins import join_many_to_one
from placesieve.workspace import create_scratch_folder

# Per-row overhead added to the text size, so that empty texts also count towards the page size.
_ROW_BYTES = 100


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``, treating null as empty."""
    text = coalesce(text, lit(""))
    for char in WHITESPACE_CHARS:
        text = replace(text, lit(char))
    return text


@dataclass(frozen=True)
class HashIndex:
    """A paged index with one entry per document, holding its hash ``key`` and collision chain position ``link``.

    The first entry for each chain position on a page also stores the full document in ``row``.
    """

    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        page_bytes: int = 32 << 20,
        max_depth: int = 18,
        hash_function: Callable[[Column], Column] = xxhash64,
    ) -> Self:
        """Build an index of ``docs`` in the new folder ``path``, or in a scratch folder by default.

        The directory is broadcast and has at most ``2 ** max_depth`` slots; beyond that, buckets use overflow pages.
        Null text is treated as empty, and every row is a separate document regardless of its id. Other columns pass
        through unchanged, whatever their names. Empty input produces an empty index.
        """
        spark = docs.sparkSession
        path = path or create_scratch_folder(spark, "hash-index")
        rank = struct(
            -coalesce(length("text"), lit(0)), document_key(), tie_breaker(docs)
        )
        rows = docs.select(rank.alias("rank"), struct("*").alias("row"))
        content = remove_whitespace(col("row.text"))
        rows = with_column_once(
            rows, "key", shiftrightunsigned(hash_function(content), 64 - KEY_BITS)
        )

        row_size = coalesce(octet_length("row.text"), lit(0)) + _ROW_BYTES
        directory = Directory.grow(
            rows.select("key", row_size.alias("bytes")), page_bytes, max_depth
        )
        records = directory.records()
        buckets = create_literal_df(
            spark, records, "first_slot long, slots long, first_page int, pages int"
        )
        slots = store(buckets, f"{path}/directory").selectExpr(
            "explode(sequence(first_slot, first_slot + slots - 1)) as slot",
            "first_page",
            "pages",
        )

        salt = pmod(F.hash("rank", spark_partition_id()), "pages")
        partitioned = (
            rows.withColumn("slot", shiftright("key", KEY_BITS - directory.depth))
            .join(broadcast(slots), "slot")
            .select(
                (col("first_page") + salt).alias("page"),
                (col("pages") > 1).alias("overflows"),
                *rows.columns,
            )
            .repartitionById(sum(record["pages"] for record in records), "page")
        )
        return cls(
            store(
                cls._chain(partitioned.withColumn("content", content)), f"{path}/pages"
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(f"{path}/pages"))

    @staticmethod
    def _chain(partitioned: DataFrame) -> DataFrame:
        """Flag duplicates and chain hash collisions within each page. Both windows share a single sort."""
        dedup_window = Window.partitionBy("page", "key", "content").orderBy("rank")
        group_window = dedup_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        flagged = partitioned.withColumns(
            {
                "kept": row_number().over(dedup_window) == 1,
                "keep_id": first("row.doc_id").over(group_window),
                "group_size": count("*").over(group_window),
            }
        )
        return flagged.withColumns(
            {
                "link": dense_rank().over(
                    Window.partitionBy("page", "key").orderBy("content")
                ),
                "doc_id": col("row.doc_id"),
                "text_sha256": sha2("content", 256),
                "row": when(col("kept"), col("row")),
            }
        ).drop("content")

    def _settled(self) -> DataFrame:
        """Return all entries, resolving duplicates across overflow pages by comparing the rows each page kept."""
        overflow = self.entries.filter("overflows")
        candidates = with_column_once(
            overflow.filter("kept"), "content", remove_whitespace(col("row.text"))
        )
        groups = candidates.groupBy("key", "content").agg(
            F.min(struct("rank", "page", "doc_id")).alias("winner"),
            F.sum("group_size").alias("total"),
        )
        join_keys = ["page", "key", "link"]
        winners = join_many_to_one(candidates, groups, ["key", "content"]).select(
            *join_keys, "winner", "total"
        )
        resolved = overflow.join(winners, join_keys).withColumns(
            {
                "kept": col("kept") & (col("page") == col("winner.page")),
                "keep_id": col("winner.doc_id"),
                "group_size": col("total"),
            }
        )
        return self.entries.filter("not overflows").unionByName(
            resolved.drop("winner", "total")
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every document.

        The hash excludes whitespace. Exactly one row is kept per duplicate group: the one with the most code points,
        with ties broken by smallest id, nulls last.
        """
        return self._settled().select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated documents with all their columns, read directly from the index pages."""
        return self._settled().filter("kept").select("row.*")
