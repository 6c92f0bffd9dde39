"""Near-duplicate detection by SimHash (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling").

Fingerprints are split into blocks. Two fingerprints that differ in at most ``d`` bits agree on all but at most ``d``
blocks, so using each combination of all but ``d`` blocks as a join key puts every near-duplicate pair in a common
bucket. Candidate pairs are then verified by Hamming distance.

Only distinct fingerprints are joined, and each bucket emits just enough edges to connect its near-duplicates.
Oversized buckets are neither truncated nor processed by a single task: their unused bits are recursively split into
blocks in the same way until every bucket is within the size limit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from placesieve.llm.documents import document_key, filter_documents_by_key, text_bytes
from placesieve.llm.tables import store
from placesieve.operators.graph import connected_components
from placesieve.operators.joins import join_many_to_one

_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def _compute_fingerprint(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(seed),
    )
    votes = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(0, np.uint16).astype(np.int64) - len(bits)
    return np.packbits(votes > 0).tobytes()


def _build_block_masks(base_mask: int, num_blocks: int, max_distance: int) -> list[int]:
    """Split the unused bits into blocks and extend ``base_mask`` with each combination of all but ``max_distance``."""
    bits = np.left_shift(1, np.arange(64))
    block_masks = [
        int(block.sum())
        for block in np.array_split(bits[bits & base_mask == 0], num_blocks)
    ]
    return [
        base_mask | sum(selected)
        for selected in combinations(block_masks, num_blocks - max_distance)
    ]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. On input and output, ``roots`` maps each element to its set's smallest member."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket, one index offset at a time, and yield edges connecting the near-duplicates."""
    for batch in batches:
        fingerprints = batch["bucket"].flatten().to_numpy()
        bucket_sizes = batch["bucket"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        roots = np.arange(len(fingerprints))
        left = np.arange(len(fingerprints))
        for offset in range(1, bucket_sizes.max(initial=0)):
            left = left[left + offset < bucket_ends[left]]
            matches = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            roots = _union_pairs(roots, matches, matches + offset)
        is_non_root = fingerprints[roots] != fingerprints
        yield pa.record_batch(
            [fingerprints[is_non_root], fingerprints[roots[is_non_root]]],
            ["source", "target"],
        )


@dataclass(frozen=True)
class SimHash:
    """Clusters documents whose 64-bit fingerprints are within a Hamming distance of ``max_distance``.

    ``extra_blocks`` and ``bucket_rows`` affect the execution plan but never the result. The defaults give 20 join keys
    of about 32 bits each, so unrelated fingerprints rarely collide, even among billions.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    extra_blocks: int = 3
    bucket_rows: int = 2048

    def __post_init__(self) -> None:
        # Ensures an oversized bucket has more than max_distance unused bits, so splitting it always makes progress.
        if self.bucket_rows < 2**self.max_distance:
            raise ValueError("bucket_rows must be at least 2 ** max_distance")

    def fingerprint(self) -> Column:
        """Return the fingerprint column: each bit is set if it is set in over half of the shingles' XXH64 hashes.

        Text is ASCII-lowercased and split into words on whitespace. A text with too few words for a full shingle is
        treated as a single shingle, and a text with no words has fingerprint 0.
        """
        shingle_words = self.shingle_words
        seed = self.seed

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            digests = b"".join(
                _compute_fingerprint(text.as_py(), shingle_words, seed)
                for text in texts
            )
            return pa.array(np.frombuffer(digests, ">i8").astype(np.int64))

        return arrow_udf(compute_fingerprints, "long")(text_bytes())

    def links(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return edges (``source``, ``target``) between distinct ``fingerprint`` values that give the same connected
        components as the full set of near-duplicate pairs.
        """
        pending_df = fingerprints_df.select(
            "fingerprint", lit(0).cast("long").alias("mask")
        )
        child_masks = {
            0: _build_block_masks(
                0, self.max_distance + self.extra_blocks, self.max_distance
            )
        }
        within_limit = col("count") <= self.bucket_rows
        bucket_dfs = []
        while child_masks:
            mask_lookup = map_from_arrays(
                lit(list(child_masks)).cast("array<long>"),
                lit(list(child_masks.values())),
            )
            keyed_df = pending_df.select(
                "fingerprint",
                explode(mask_lookup[col("mask")].cast("array<long>")).alias("mask"),
            )
            # Deduplicate after the first pass, since different parent buckets can produce the same child bucket.
            keyed_df = (keyed_df.distinct() if bucket_dfs else keyed_df).withColumn(
                "bits", expr("fingerprint & mask")
            )
            collisions_df = keyed_df.groupBy("mask", "bits").count().filter("count > 1")
            members_df = store(
                join_many_to_one(keyed_df, collisions_df, ["mask", "bits"])
            )
            bucket_dfs.append(
                members_df.filter(within_limit)
                .groupBy("mask", "bits")
                .agg(collect_list("fingerprint").alias("bucket"))
            )
            pending_df = members_df.filter(~within_limit)
            masks_to_split = [
                row["mask"] for row in pending_df.select("mask").distinct().collect()
            ]
            child_masks = {
                mask: _build_block_masks(mask, self.max_distance + 1, self.max_distance)
                for mask in masks_to_split
            }
        all_buckets_df = reduce(DataFrame.union, bucket_dfs).select("bucket")
        return all_buckets_df.mapInArrow(
            partial(_verify_candidate_pairs, self.max_distance),
            "source long, target long",
        )

    def groups(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (smallest id in its connected component).

        Null text is treated as empty, and texts without words are clustered like any others. Duplicate input rows each
        produce an output row. A component with only null ids has a null id. Other columns are dropped. Empty input
        produces empty output.
        """
        fingerprints_df, representatives_df = self._leaders(docs_df)
        joined_df = join_many_to_one(
            fingerprints_df, representatives_df, ["fingerprint"]
        )
        return joined_df.select(
            "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
        )

    def deduplicate(self, docs_df: DataFrame) -> DataFrame:
        """Keep exactly one row from each of the :meth:`groups`, the one with the smallest id, with all its columns."""
        _, representatives_df = self._leaders(docs_df)
        return filter_documents_by_key(
            docs_df,
            representatives_df.filter("leader = first").selectExpr("first as key"),
        )

    def _leaders(self, docs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return document fingerprints, and the smallest key per fingerprint (``first``) and component (``leader``)."""
        fingerprints_df = store(
            docs_df.select(
                document_key().alias("key"), self.fingerprint().alias("fingerprint")
            )
        )
        distinct_df = store(
            fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("first"))
        )
        components_df = connected_components(self.links(distinct_df)).withColumnRenamed(
            "node", "fingerprint"
        )
        members_df = store(distinct_df.join(components_df, "fingerprint"))
        representatives_df = members_df.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        assignments_df = join_many_to_one(
            members_df, representatives_df, ["component"]
        ).select("fingerprint", "leader")
        return fingerprints_df, distinct_df.join(
            assignments_df, "fingerprint", "left"
        ).withColumn("leader", coalesce("leader", "first"))
