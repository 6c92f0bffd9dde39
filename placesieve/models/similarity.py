"""Find distributionally similar terms for query expansion.

Each term is represented by its positive pointwise mutual information (PPMI) with its context terms, reduced by
singular value decomposition (Levy, Goldberg and Dagan, "Improving Distributional Similarity with Lessons Learned from
Word Embeddings", 2015). Contexts are hashed to a fixed number of features, so the decomposition needs only a
fixed-size Gram matrix, summed across tasks. Nearest-neighbour search is exact: the vocabulary is split into blocks,
and each block pair is multiplied in a separate task that emits only the top matches per term.
"""

import math
import sys
from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
)

from placesieve.models.vocabulary import count_document_frequencies, with_content_terms
from placesieve.operators.ranking import top_n_per_group
from placesieve.workspace import materialize, get_parallelism

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_CONTEXT_FEATURES = 1_024
_EMBEDDING_DIM = 32
_CONTEXT_WINDOW_SIZE = 5

# Each task holds two blocks of up to roughly this many terms in memory, plus one tile of their similarity matrix.
_BLOCK_TERMS = 65_536
_TILE_ASKED = 1_024
_TILE_OFFERED = 64


def _count_term_contexts(texts: DataFrame, min_doc_freq: int) -> DataFrame:
    """Return the hashed ``contexts`` and their ``counts`` for each ``term`` in at least ``min_doc_freq`` texts."""
    position = col("position")
    left_context = F.slice(
        "terms",
        greatest(position - _CONTEXT_WINDOW_SIZE, lit(0)) + 1,
        least(position, lit(_CONTEXT_WINDOW_SIZE)),
    )
    right_context = F.slice("terms", position + 2, _CONTEXT_WINDOW_SIZE)
    return (
        texts.select("terms", posexplode("terms").alias("position", "term"))
        .select("term", explode(concat(left_context, right_context)).alias("neighbour"))
        .groupBy(
            "term",
            pmod(F.hash("neighbour"), lit(_NUM_CONTEXT_FEATURES)).alias("context"),
        )
        .count()
        .groupBy("term")
        .agg(collect_list(struct("context", "count")).alias("seen"))
        .join(
            count_document_frequencies(texts).where(col("texts") >= min_doc_freq),
            "term",
        )
        .select(
            "term",
            col("seen.context").alias("contexts"),
            col("seen.count").alias("counts"),
        )
    )


def _compute_context_distribution(term_contexts: DataFrame) -> np.ndarray:
    totals = np.ones(_NUM_CONTEXT_FEATURES)
    context_counts = term_contexts.select(inline(arrays_zip("contexts", "counts")))
    for context, count in context_counts.groupBy("contexts").sum("counts").collect():
        totals[context] += count
    return totals / totals.sum()


def _compute_smoothed_pmi(
    term_contexts: pd.DataFrame, context_probs: np.ndarray
) -> np.ndarray:
    """Compute PPMI with add-one smoothing of observed and expected counts, to down-weight chance co-occurrences."""
    counts = np.zeros((len(term_contexts), _NUM_CONTEXT_FEATURES))
    for row, contexts, values in zip(
        counts, term_contexts["contexts"], term_contexts["counts"], strict=True
    ):
        row[contexts] = values
    return np.log(
        (counts + 1) / (counts.sum(axis=1, keepdims=True) * context_probs + 1)
    ).clip(min=0)


def _compute_top_eigenvectors(
    term_contexts: DataFrame, context_probs: np.ndarray
) -> np.ndarray:
    """Return the leading eigenvectors of the PPMI Gram matrix, which is aggregated in row blocks."""

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((_NUM_CONTEXT_FEATURES, _NUM_CONTEXT_FEATURES))
        for batch in batches:
            ppmi = _compute_smoothed_pmi(batch, context_probs)
            gram += ppmi.T @ ppmi
        yield pd.DataFrame(enumerate(gram.reshape(32, -1)), columns=["strip", "cells"])

    def sum_partials(partials: pd.DataFrame) -> pd.DataFrame:
        return partials.head(1).assign(cells=[sum(partials["cells"])])

    schema = "strip long, cells array<double>"
    row_blocks = (
        term_contexts.mapInPandas(compute_partial_gram, schema)
        .groupBy("strip")
        .applyInPandas(sum_partials, schema)
    )
    gram = np.zeros((32, _NUM_CONTEXT_FEATURES**2 // 32))
    for block_index, values in row_blocks.toArrow().to_pandas().itertuples(index=False):
        gram[block_index] = values
    eigenvectors = np.linalg.eigh(gram.reshape(_NUM_CONTEXT_FEATURES, -1)).eigenvectors[
        :, -_EMBEDDING_DIM:
    ]
    return eigenvectors * np.where(eigenvectors.sum(axis=0) < 0, -1, 1)


def _embed_terms(
    context_probs: np.ndarray, eigenvectors: np.ndarray, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Compute the embedding ``vector`` of each term.

    Well-attested terms get vectors of nearly unit length. Rare terms, whose direction is mostly noise, get shorter
    vectors so that they don't outrank more reliable neighbours.
    """
    for batch in batches:
        vectors = _compute_smoothed_pmi(batch, context_probs) @ eigenvectors
        vectors /= np.hypot(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        yield pd.DataFrame({"term": batch["term"], "vector": list(vectors)})


def _top_k_dot_products(
    queries: np.ndarray, candidates: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``size`` positive dot products per query vector, zero-padded, and their candidate indices.

    Ties are broken by the lower candidate index.
    """
    top_scores = np.zeros((len(queries), size))
    top_indices = np.zeros((len(queries), size), int)
    for start in range(0, len(candidates), _TILE_OFFERED):
        tile = candidates[start : start + _TILE_OFFERED] @ queries.T
        improved = np.flatnonzero(tile.max(axis=0).round(9) > top_scores[:, -1])
        scores = np.hstack([top_scores[improved], tile.T[improved].round(9)])
        indices = np.hstack(
            [
                top_indices[improved],
                np.tile(start + np.arange(len(tile)), (len(improved), 1)),
            ]
        )
        top_positions = np.argsort(-scores, axis=1, kind="stable")[:, :size]
        top_scores[improved] = np.take_along_axis(scores, top_positions, axis=1)
        top_indices[improved] = np.take_along_axis(indices, top_positions, axis=1)
    return top_scores, top_indices


def _top_k_in_block_pair(size: int, block_pair: pd.DataFrame) -> pd.DataFrame:
    """Return the top ``size`` candidates for each query term (flagged ``asked``) in a block pair."""
    queries = block_pair[block_pair["asked"]]
    candidates = block_pair[~block_pair["asked"]].sort_values("term")
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    terms = candidates["term"].to_numpy()
    vectors = np.stack(candidates["vector"])
    matches = []
    for start in range(0, len(queries), _TILE_ASKED):
        chunk = queries.iloc[start : start + _TILE_ASKED]
        scores, indices = _top_k_dot_products(
            np.stack(chunk["vector"]), vectors, min(size, len(terms))
        )
        term_columns = {
            "term": chunk["term"].to_numpy().repeat(scores.shape[1]),
            "related_term": terms[indices].ravel(),
        }
        matches.append(pd.DataFrame(term_columns | {"similarity": scores.ravel()}))
    return pd.concat(matches)


def _build_block_pairs(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Split both sides into blocks, replicated so that each query-candidate combination is in exactly one ``pair``."""
    num_candidates = candidates.count()
    # Use smaller blocks for a small vocabulary so that every task gets a block pair.
    block_size = min(
        _BLOCK_TERMS,
        num_candidates / math.sqrt(get_parallelism(candidates.sparkSession)) + 1,
    )
    grid_rows, grid_cols = (
        max(math.ceil(num_terms / block_size), 1)
        for num_terms in (queries.count(), num_candidates)
    )
    row, column = (
        pmod(F.hash("term"), lit(num_blocks)) for num_blocks in (grid_rows, grid_cols)
    )
    query_pair_ids = sequence(row * grid_cols, row * grid_cols + grid_cols - 1)
    candidate_pair_ids = sequence(
        column, column + (grid_rows - 1) * grid_cols, lit(grid_cols)
    )
    return (
        queries.select(
            "term",
            "vector",
            lit(True).alias("asked"),
            explode(query_pair_ids).alias("pair"),
        )
        .unionByName(
            candidates.select(
                "term",
                "vector",
                lit(False).alias("asked"),
                explode(candidate_pair_ids).alias("pair"),
            )
        )
        .repartitionById(grid_rows * grid_cols, "pair")
    )


def _find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, size: int
) -> DataFrame:
    """Return the top ``size`` candidates by ``vector`` similarity for each query ``term``, excluding itself."""
    schema = "term string, related_term string, similarity double"
    matches = (
        _build_block_pairs(queries, candidates)
        .groupBy("pair")
        .applyInPandas(
            lambda block_pair: _top_k_in_block_pair(size + 1, block_pair), schema
        )
        .where((col("term") != col("related_term")) & (col("similarity") > 0))
    )
    ranked = top_n_per_group(
        matches, ["term"], [desc("similarity"), "related_term"], size, "term_rank"
    )
    return ranked.select("term", "term_rank", "related_term", "similarity")


def find_related_terms(
    corpus: DataFrame,
    keywords: Collection[str] | None = None,
    size: int = 10,
    min_doc_freq: int = 5,
) -> DataFrame:
    """Return the ``size`` most similar terms for each term in at least ``min_doc_freq`` texts.

    If ``keywords`` is given, only those terms are queried. Texts are deduplicated first. The search is exact, so its
    cost is proportional to the number of query terms times the vocabulary size.
    """
    texts = materialize(with_content_terms(corpus.select("full_text").distinct()))
    term_contexts = materialize(_count_term_contexts(texts, min_doc_freq))
    context_probs = _compute_context_distribution(term_contexts)
    embed = partial(
        _embed_terms,
        context_probs,
        _compute_top_eigenvectors(term_contexts, context_probs),
    )
    vectors = materialize(
        term_contexts.mapInPandas(embed, "term string, vector array<double>")
    )
    return _find_nearest_neighbours(
        (
            vectors
            if keywords is None
            else vectors.where(col("term").isin(list(keywords)))
        ),
        vectors,
        size,
    )
