"""Mix sources to target weights, sampling whole documents to meet exact token budgets.

Documents are aggregated to counts by source and exact size. These counts determine each source's target, and a
subset-sum solver (:mod:`placesieve.llm.knapsack`) decides how many documents of each size to take. The documents
themselves are then selected by seeded random sampling.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from placesieve.llm.documents import (
    WHITESPACE_CHARS,
    document_key,
    tie_breaker,
    unwrap_row_struct,
    text_as_utf8,
)
from placesieve.llm.knapsack import sample_to_budget
from placesieve.llm.lottery import GroupedSampler
from placesieve.llm.tokens import flat_bytes, iter_text_chunks
from placesieve.operators.ordered import with_running_totals
from placesieve.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_IS_WHITESPACE = np.isin(np.arange(256), list(WHITESPACE_CHARS.encode()))


def weight_by_source(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default_weight``."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_cases = [
            when(col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ]
        return sources_df.withColumn(
            "weight", coalesce(*weight_cases, lit(default_weight))
        )

    return add_weights


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Return a weighting that cycles through ``weights``, with sources sorted by code point and nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_running_totals(
            sources_df, [asc_nulls_last("source")], {"place": lit(1)}
        )
        return ranked_df.withColumn(
            "weight", lit(list(weights))[(col("place") - 1) % len(weights)]
        ).drop("place")

    return add_weights


def _count_words(texts: pa.Array) -> pa.Array:
    counts = []
    for data, offsets in map(flat_bytes, iter_text_chunks(texts)):
        is_whitespace = _IS_WHITESPACE.take(data)
        is_boundary = np.append(True, is_whitespace)
        is_boundary[offsets] = True
        counts.append(
            np.diff(
                np.flatnonzero(is_boundary[:-1] & ~is_whitespace).searchsorted(offsets)
            )
        )
    return pa.array(np.concatenate(counts))


def word_count() -> Column:
    """Return the number of whitespace-delimited words in a document's text."""
    return arrow_udf(_count_words, "long")(text_as_utf8())


def _allocate_source_targets(
    sources_df: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its cap."""
    weight = col("weight")
    cap = max_repeats * col("source_size")
    scale, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = weight * scale <= cap
        remaining_budget = total_share * F.sum("source_size") - F.sum(
            when(is_uncapped, 0).otherwise(cap)
        )
        num_uncapped, next_scale = sources_df.agg(
            count_if(is_uncapped),
            try_divide(remaining_budget, F.sum(when(is_uncapped, weight))),
        ).first()
        if num_uncapped == prev_num_uncapped or next_scale is None:
            return sources_df.withColumn(
                "target", least(weight * scale, cap.cast("double"))
            )
        scale = max(scale, next_scale)
        prev_num_uncapped = num_uncapped


def _compute_quotas(size_counts: pa.Table) -> pa.Table:
    """Compute one source's number of full ``passes`` and the ``quota`` of extra documents to sample per size."""
    size_counts = size_counts.sort_by("size")
    lengths = size_counts["size"].to_numpy()
    counts = size_counts["count"].to_numpy()
    source = size_counts[:1].to_pylist()[0]
    passes, remainder = divmod(round(source["target"]), max(source["source_size"], 1))
    quotas = np.zeros_like(counts)
    is_nonempty = lengths > 0
    if remainder:
        quotas[is_nonempty] = sample_to_budget(
            lengths[is_nonempty],
            counts[is_nonempty],
            remainder,
            np.random.default_rng(abs(source["seed"])),
        )
    result = size_counts.select(["group", "size", "source_size", "target"])
    return result.append_column(
        "passes", pa.array(np.full_like(counts, passes))
    ).append_column("quota", pa.array(quotas))


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_repeats: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its ``repeats`` in the mix.

    A budget of ``total_share`` times the corpus size is allocated to sources by weight, with no source included more
    than ``max_repeats`` times. ``size`` defaults to :func:`word_count`. A source's sampled sizes sum to its rounded
    target if the knapsack solver can reach it, and otherwise differ by at most half its longest document. The result
    is deterministic for a given ``seed``, regardless of partitioning.

    A null source is treated as its own source. Null text has size 0, and documents of size 0 are only included in
    full passes. Rows are sampled individually, even if they share an id. Existing columns with the output names are
    overwritten, and empty input produces empty output.
    """
    keyed_df = docs.select(
        struct("source").alias("group"),
        greatest(word_count() if size is None else size.cast("long"), lit(0)).alias(
            "size"
        ),
        xxhash64(lit(seed), document_key(), tie_breaker(docs)).alias("draw"),
        struct("*").alias("row"),
    )
    sampler = GroupedSampler(keyed_df, ["group", "size"])
    size_counts_df = sampler.group_sizes()
    sources_df = materialize(
        size_counts_df.groupBy("group.source").agg(
            F.sum(col("size") * col("count")).alias("source_size")
        )
    )
    targets_df = _allocate_source_targets(
        materialize(weighting(sources_df)), total_share, max_repeats
    ).select(
        struct("source").alias("group"),
        "source_size",
        "target",
        xxhash64(lit(seed), "source").alias("seed"),
    )
    schema = f"group {keyed_df.schema['group'].dataType.simpleString()}, size long, source_size long, target double"
    quotas_df = (
        size_counts_df.join(targets_df, "group")
        .groupBy("group")
        .applyInArrow(_compute_quotas, f"{schema}, passes long, quota long")
    )
    repeats = col("passes") + (col("rank") < col("quota")).cast("long")
    return unwrap_row_struct(
        sampler.ranked(quotas_df).withColumn("repeats", repeats),
        "size",
        "source_size",
        "target",
        "repeats",
    )


def apply_mix(docs: DataFrame, planner: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Emit each document ``repeats`` times with its original columns. ``planner`` is a configured :func:`plan_mix`."""
    row_without_text = struct("*").withField("text", lit(""))
    plan_df = planner(docs.withColumn("row", row_without_text))
    return unwrap_row_struct(
        plan_df.withColumn(
            "repeats", explode(array_repeat("size", col("repeats").cast("int")))
        ),
        "text",
    )
