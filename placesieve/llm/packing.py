"""Pack documents into training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split into multiple chunks. A single bin-packing plan for the whole corpus
(:mod:`placesieve.llm.bin_completion`) is computed from a histogram of chunk lengths, whose size is bounded by the
sequence length. The plan has a slot for every chunk, and chunks of equal length are assigned to slots at random.
"""

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from placesieve.llm.bin_completion import PackingPlan, solve_bin_packing
from placesieve.llm.documents import unwrap_row_struct, text_as_utf8
from placesieve.llm.lottery import GroupedSampler
from placesieve.llm.tables import create_literal_df, store
from placesieve.llm.token_ids import CachingEncoder
from placesieve.llm.tokens import iter_text_chunks

_CHUNK_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
_SLOT_SCHEMA = "length long, first_rank long, bins long, per_bin long, first_sequence long, first_offset long"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunk_counts = -(-np.diff(doc_offsets) // max_tokens)
    doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_idx]
    )
    chunk_offsets = np.append(
        0,
        doc_offsets[1:][doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * max_tokens,
    )
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": chunk_idx.astype(np.int32),
        "start": chunk_offsets[:-1] - doc_offsets[doc_idx],
        "length": np.diff(chunk_offsets),
        "ids_crc32": np.fromiter(
            map(zlib.crc32, np.split(token_ids, chunk_offsets[1:])),
            np.int64,
            len(doc_idx),
        ),
        "ids": pa.ListArray.from_arrays(chunk_offsets, token_ids.view("<i4")),
    }
    return pa.record_batch(columns)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize documents into chunks with ``doc_id``, 0-based ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.

    ``end_id`` is appended to each document's token ids, so null or empty text produces one token. Documents longer
    than ``max_tokens`` are split into chunks of that length, except that the first may be shorter. Each row is a
    separate document regardless of its id, and other columns are dropped. Only the driver needs the tokenizer file.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse the broadcast value across tasks, so storing the encoder in it preserves its word cache.
        encoder = tokenizer_broadcast.value["encoder"] = tokenizer_broadcast.value.get(
            "encoder"
        ) or CachingEncoder(tokenizer_broadcast.value["definition"])
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_chunks(batch["text"], 2 << 20):
                token_ids, offsets = encoder.encode(texts)
                yield _build_chunk_batch(
                    doc_ids,
                    np.insert(token_ids, offsets[1:], end_id),
                    offsets + np.arange(len(offsets)),
                    max_tokens,
                )
                doc_ids = doc_ids[len(texts) :]

    return docs.select(
        col("doc_id").cast("long"), text_as_utf8().alias("text")
    ).mapInArrow(tokenize, _CHUNK_SCHEMA)


def _slots(plan: PackingPlan) -> Iterator[dict]:
    """Yield the range of chunk ranks and their target position for each chunk length in each packing pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_bins in plan:
        offset = 0
        for length, per_bin in pattern:
            position = {"first_sequence": sequence_id, "first_offset": offset}
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "bins": num_bins,
                "per_bin": per_bin,
            } | position
            next_rank[length] += num_bins * per_bin
            offset += length * per_bin
        sequence_id += num_bins


def pack_chunks(chunks_df: DataFrame, max_tokens: int, seed: int = 0) -> DataFrame:
    """Assign each chunk from :func:`tokenize_and_chunk` a ``sequence_id`` and an ``offset`` in it, leaving no gaps.

    ``ids`` can be dropped beforehand if only the layout is needed. Duplicate rows each get their own slot, the layout
    is deterministic for a given ``seed``, and empty input produces empty output.
    """
    sample_key = xxhash64(lit(seed), "doc_id", "piece", "ids_crc32")
    sampler = GroupedSampler(
        store(chunks_df).select(
            "length", sample_key.alias("draw"), struct("*").alias("row")
        ),
        ["length"],
    )
    length_counts = np.zeros(max_tokens + 1, np.int64)
    for length, count in sampler.group_sizes().collect():
        length_counts[length] = count
    slots_df = create_literal_df(
        chunks_df.sparkSession, _slots(solve_bin_packing(length_counts)), _SLOT_SCHEMA
    )
    assigned_df = (
        sampler.ranked()
        .join(broadcast(slots_df), "length")
        .withColumn("turn", col("rank") - col("first_rank"))
        .filter("turn >= 0 and turn < bins * per_bin")
        .withColumn("sequence_id", expr("first_sequence + turn div per_bin"))
        .withColumn("offset", expr("first_offset + turn % per_bin * length"))
    )
    return unwrap_row_struct(assigned_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the ``offsets`` and ``doc_ids`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) as ids",
            "pieces.offset as offsets",
            "pieces.doc_id as doc_ids",
        )
    )
