"""Exact substring deduplication: use suffix arrays to remove every passage that occurs more than once in a corpus.

A single suffix array over the corpus would have to be built in one task, so the corpus is sharded in a way that
preserves every match:

1. Each byte window is assigned an anchor (:mod:`placesieve.llm.anchors`). Only the anchors are shuffled to find
   those that occur more than once; a window with a unique anchor cannot be repeated.
2. All windows with the same anchor go to one *group*, whose id is derived from one of the anchor's occurrences.
   Anchors along a shared passage pick the same occurrence, so the passage is shuffled as one text *segment*.
3. Groups are hash-partitioned into shards. A task sorts the suffixes of a shard's segments
   (:mod:`placesieve.llm.induced_sort`); adjacent suffixes with a common prefix of at least one window are repeats.

Identical segments are counted and sorted only once. A very frequent anchor would still cause shard skew, so the
distinct segments of such *hot* anchors (the ``crowded`` column) are reprocessed with a longer anchor, which spreads
them across new groups.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    length,
    lit,
    pmod,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from placesieve.llm.anchors import MAX_RUN_WINDOWS, AnchorFinder
from placesieve.llm.documents import document_key, text_bytes, unwrap_row_struct
from placesieve.llm.induced_sort import COMMON, POSITION, sort_suffixes
from placesieve.llm.spill import BucketQueue, SpillArea
from placesieve.llm.tables import store
from placesieve.llm.tokens import flat_bytes, iter_text_chunks
from placesieve.operators.joins import join_many_to_one
from placesieve.workspace import create_scratch_folder

# Symbol appended after each segment in a shard. Bytes are mapped to symbols 1 to 256.
_SEPARATOR = 257

# Anchor length for each pass, as a fraction of the window. The last pass sorts its segments regardless of skew.
_ANCHOR_LENGTH_RATIOS = (0.5, 0.96, 1, 1)

_SEGMENT_BATCH_SIZE = 4096
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _schema_with_key(df: DataFrame, columns_ddl: str) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}, {columns_ddl}"


def _iter_memoryviews(texts: pa.Array) -> Iterator[memoryview]:
    data, offsets = flat_bytes(texts)
    return (
        data[start:end].data
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    )


def _merge_adjacent_runs(runs: pa.ListArray, max_margin: int) -> tuple[np.ndarray, ...]:
    """Merge adjacent runs of a group into segments, as arrays of row, start window, exclusive end, group and hot flag.

    The part of a hot segment covered by its anchors is likely to be identical across many texts, so the margins,
    which extend up to ``max_margin`` bytes further, are split off.
    """
    row_indices = runs.value_parent_indices().to_numpy()
    flat_runs = runs.flatten()
    order = np.lexsort([flat_runs.field("first").to_numpy(), row_indices])
    starts, num_windows, anchor_offsets, groups, is_hot = (
        np.asarray(column)[order] for column in flat_runs.flatten()
    )
    ends = starts + num_windows
    is_segment_start = (np.diff(row_indices, prepend=-1) != 0) | (
        np.diff(starts // MAX_RUN_WINDOWS, prepend=-1) != 0
    )
    is_segment_start[1:] |= (
        (groups[1:] != groups[:-1])
        | (starts[1:] != ends[:-1])
        | (is_hot[1:] != is_hot[:-1])
    )
    first_runs = np.flatnonzero(is_segment_start)
    last_runs = np.append(first_runs[1:], len(row_indices)) - 1
    core_starts = (starts + anchor_offsets)[first_runs]
    core_ends = (starts + anchor_offsets)[last_runs] - max_margin + 1
    core_bounds = np.where(
        is_hot[first_runs] & (core_starts < core_ends),
        [core_starts, core_ends],
        starts[first_runs],
    )
    bounds = np.vstack([starts[first_runs], core_bounds, ends[last_runs]])
    parts, segments = np.nonzero(np.diff(bounds, axis=0))
    first_runs = first_runs[segments]
    return (
        row_indices[first_runs],
        bounds[parts, segments],
        bounds[parts + 1, segments],
        groups[first_runs],
        is_hot[first_runs],
    )


def _extract_segments(
    window_bytes: int, anchor_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, segments = list(_iter_memoryviews(batch["data"])), _merge_adjacent_runs(
            batch["runs"], window_bytes - anchor_bytes
        )
        for offset in range(0, len(segments[0]), _SEGMENT_BATCH_SIZE):
            row_indices, starts, ends, groups, is_hot = (
                column[offset : offset + _SEGMENT_BATCH_SIZE] for column in segments
            )
            bounds = zip(
                row_indices.tolist(),
                starts.tolist(),
                (ends + window_bytes - 1).tolist(),
                strict=True,
            )
            data = pa.array(
                [bytes(texts[row][start:end]) for row, start, end in bounds],
                pa.binary(),
            )
            columns = [
                batch["key"].take(row_indices),
                batch["start"].to_numpy()[row_indices] + starts,
                data,
                groups,
                is_hot,
            ]
            yield pa.record_batch(columns, ["key", "start", "data", "group", "crowded"])


def _search_shard(
    window_bytes: int, spill_area: SpillArea, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in a shard. Only the segment metadata has to fit in memory."""
    metadata_batches, lengths = [], []

    def iter_symbols() -> Iterator[np.ndarray]:
        for batch in batches:
            metadata_batches.append(
                batch.select(["key", "start"]).take(np.arange(len(batch)))
            )
            for data, offsets in map(
                flat_bytes, iter_text_chunks(batch["data"], spill_area.block_rows)
            ):
                lengths.append(np.diff(offsets) + 1)
                yield np.insert(data.astype(np.int32) + 1, offsets[1:], _SEPARATOR)

    match_queue = BucketQueue(spill_area)
    prev_position = 0
    prev_is_match = False
    for block in sort_suffixes(spill_area, iter_symbols(), _SEPARATOR):
        is_match = block[:, COMMON] >= window_bytes
        is_first_match = is_match & ~np.append(prev_is_match, is_match[:-1])
        positions = np.append(
            block[is_match, POSITION],
            np.append(prev_position, block[:-1, POSITION])[is_first_match],
        )
        match_queue.push(positions // spill_area.block_rows, positions)
        prev_position = block[-1, POSITION]
        prev_is_match = is_match[-1]

    metadata = pa.concat_batches(metadata_batches)
    bounds = np.cumsum(np.concatenate([[0], *lengths]))
    for positions in map(np.sort, match_queue.pop_all()):
        positions = positions[
            positions + window_bytes < bounds[bounds.searchsorted(positions, "right")]
        ]
        first_windows = positions[np.diff(positions, prepend=-2) > 1]
        last_windows = positions[np.diff(positions, append=bounds[-1] + 1) > 1]
        segment_indices = bounds.searchsorted(first_windows, "right") - 1
        shift = metadata["start"].to_numpy()[segment_indices] - bounds[segment_indices]
        columns = [
            metadata["key"].take(segment_indices),
            first_windows + shift,
            last_windows + shift + window_bytes,
        ]
        yield pa.record_batch(columns, ["key", "start", "end"])


@dataclass(frozen=True)
class RepeatedSpanFinder:
    """Finds the bytes covered by a substring of length ``window_bytes`` that also occurs at another position.

    The other settings affect the execution plan but never the result: ``shard_bytes`` is the target shard size,
    ``memory_bytes`` is the memory budget for sorting a shard before it spills to shared storage, and ``crowd`` is the
    number of runs above which an anchor is considered hot.
    """

    window_bytes: int = 400
    shard_bytes: int = 1 << 20
    memory_bytes: int = 160 << 20
    crowd: int = 4096

    def spans(self, docs_df: DataFrame) -> DataFrame:
        """Return repeated byte spans as document ``key``, ``start`` and ``end``. Spans may overlap or be duplicated."""
        data = text_bytes().alias("data")
        texts = docs_df.select(
            document_key().alias("key"), lit(0).cast("long").alias("start"), data
        )
        segment_dfs, duplicate_span_dfs = [], []
        for pass_number, anchor_ratio in enumerate(_ANCHOR_LENGTH_RATIOS, 1):
            hot_threshold = (
                self.crowd if pass_number < len(_ANCHOR_LENGTH_RATIOS) else math.inf
            )
            segments_df = store(
                self._shared_pieces(
                    texts, math.ceil(anchor_ratio * self.window_bytes), hot_threshold
                )
            )
            first_occurrence = F.min(struct("key", "start")).alias("first")
            num_copies = count("*").alias("copies")
            distinct_df = store(
                segments_df.groupBy("group", "crowded", "data").agg(
                    first_occurrence, num_copies
                )
            ).select("first.*", "*")
            duplicate_span_dfs.append(self._copies(segments_df, distinct_df))
            segment_dfs.append(
                distinct_df.filter("not crowded").select(
                    "key", "start", "data", "group", "copies"
                )
            )
            texts = distinct_df.filter("crowded").select("key", "start", "data")
            if texts.count() == 0:
                break
        return reduce(
            DataFrame.unionByName,
            duplicate_span_dfs,
            store(self._sort_shards(reduce(DataFrame.union, segment_dfs))),
        )

    def _shared_pieces(
        self, texts: DataFrame, anchor_bytes: int, hot_threshold: float
    ) -> DataFrame:
        """Return the segments of ``texts`` whose anchors occur more than once, each with its ``group``."""
        window_bytes = self.window_bytes

        def find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            anchor_finder = AnchorFinder(window_bytes, anchor_bytes)
            for batch in batches:
                run_iter = anchor_finder.runs(_iter_memoryviews(batch["data"]))
                while run_chunk := list(islice(run_iter, 128)):
                    row_indices, *columns = map(
                        np.concatenate, zip(*run_chunk, strict=True)
                    )
                    columns = [
                        batch["key"].take(row_indices),
                        batch["start"].take(row_indices),
                        *columns,
                    ]
                    yield pa.record_batch(
                        columns,
                        [
                            "key",
                            "start",
                            "first",
                            "windows",
                            "anchor",
                            "lead",
                            "places",
                        ],
                    )

        schema = _schema_with_key(
            texts,
            "start long, first long, windows long, anchor long, lead long, places long",
        )
        runs_df = store(texts.mapInArrow(find_runs, schema))
        location_id = shiftright(xxhash64("key", "start"), 1) + floor(
            col("first") / MAX_RUN_WINDOWS
        )
        is_hot = count("*") > hot_threshold
        anchors_df = runs_df.groupBy("anchor").agg(
            when(is_hot, 0).otherwise(F.min(location_id)).alias("group"),
            is_hot.alias("crowded"),
            F.sum("places").alias("total"),
        )
        candidate_runs_df = (
            join_many_to_one(runs_df, anchors_df.filter("total > 1"), ["anchor"])
            .groupBy("key", "start")
            .agg(
                collect_set(
                    struct("first", "windows", "lead", "group", "crowded")
                ).alias("runs")
            )
        )
        schema = _schema_with_key(
            texts, "start long, data binary, group long, crowded boolean"
        )
        extract_segments = partial(_extract_segments, window_bytes, anchor_bytes)
        return join_many_to_one(texts, candidate_runs_df, ["key", "start"]).mapInArrow(
            extract_segments, schema
        )

    @staticmethod
    def _copies(segments_df: DataFrame, distinct_df: DataFrame) -> DataFrame:
        """Return the spans of segments that have exact duplicates, since these are repeated in full."""
        digest = unhex(sha2("data", 256)).alias("digest")
        spans = segments_df.select(
            "key", "start", (col("start") + length("data")).alias("end"), digest
        )
        return join_many_to_one(
            spans, distinct_df.filter("copies > 1").select(digest), ["digest"]
        ).drop("digest")

    def _sort_shards(self, segments_df: DataFrame) -> DataFrame:
        spill_dir = create_scratch_folder(segments_df.sparkSession, "suffixes")
        window_bytes = self.window_bytes
        memory_bytes = self.memory_bytes
        num_shards = (
            segments_df.agg(F.sum(length("data"))).first()[0] or 0
        ) // self.shard_bytes + 1

        def process_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with SpillArea(spill_dir, memory_bytes) as spill_area:
                yield from _search_shard(window_bytes, spill_area, batches)

        # Each task processes several shards sequentially, which keeps both the sorts and the task count small.
        num_tasks = max(
            num_shards // 8,
            min(num_shards, segments_df.sparkSession.sparkContext.defaultParallelism),
        )
        sharded_df = segments_df.withColumn(
            "shard", pmod(xxhash64("group"), lit(num_shards))
        )
        partitioned_df = sharded_df.withColumn(
            "task", (col("shard") % num_tasks).cast("int")
        ).repartitionById(num_tasks, "task")
        # Skip groups in which every segment has a duplicate: they are already known to be repeated in full.
        min_copies = F.min("copies").over(Window.partitionBy("task", "shard", "group"))
        unresolved_df = partitioned_df.withColumn("copies", min_copies).filter(
            "copies = 1"
        )
        return unresolved_df.groupBy("task", "shard").applyInArrow(
            process_shard, _schema_with_key(segments_df, "start long, end long")
        )


def _remove_spans(data: bytes, spans: list[dict]) -> tuple[list[dict], bytes]:
    merged: list[dict] = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    kept_ranges = zip(
        [0, *(span["end"] for span in merged)],
        [*(span["start"] for span in merged), len(data)],
        strict=True,
    )
    return merged, b"".join(data[start:end] for start, end in kept_ranges)


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = [
        doc_spans and _remove_spans(data, doc_spans)
        for data, doc_spans in zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    ]
    return pa.array(results, pa.struct([("spans", _SPANS_TYPE), ("kept", pa.binary())]))


def remove_repeated_spans(
    docs_df: DataFrame, finder: RepeatedSpanFinder = RepeatedSpanFinder()
) -> DataFrame:
    """Add ``removed_spans`` (maximal spans of repeated UTF-8 bytes) and ``kept_bytes`` (the rest, concatenated).

    Every occurrence of a repeat is removed, including repeats within one document, and a span boundary may fall
    inside a multibyte character. Matches are computed on the original input and never cross document boundaries.
    Each row is a separate document regardless of its id, so duplicate rows remove each other's text. Null text is
    treated as empty, and texts shorter than a window are left intact. Existing columns with the output names are
    overwritten. Empty input produces empty output.
    """
    spans = (
        finder.spans(docs_df)
        .groupBy("key")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
    )
    keyed_df = docs_df.select(
        document_key().alias("key"),
        "text",
        struct("*").withField("text", lit("")).alias("row"),
    )
    data = text_bytes()
    remove_spans_udf = arrow_udf(
        _remove_spans_batch, "spans array<struct<start: long, end: long>>, kept binary"
    )
    joined_df = join_many_to_one(keyed_df, store(spans), ["key"], "left")
    deduped_df = joined_df.withColumn(
        "cut", remove_spans_udf(when(col("spans").isNotNull(), data), "spans")
    )
    output_cols = {
        "removed_spans": coalesce("cut.spans", array()),
        "kept_bytes": coalesce("cut.kept", data),
    }
    return unwrap_row_struct(deduped_df.withColumns(output_cols), "text", *output_cols)
