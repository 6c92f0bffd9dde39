"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

The update rule is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). Shards of the
training set are trained in parallel, and their states are averaged after each epoch. Scoring is a map-side sparse
dot product and requires no shuffle.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod

from placesieve.llm.documents import sample_labelled_documents, text_as_utf8
from placesieve.llm.tables import store
from placesieve.llm.tokens import TokenBatch, iter_text_chunks, tokenize_texts

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_REPEATED, _NUMERIC, _UPPER, _TITLE, _PLAIN = np.arange(1, 6, dtype=np.uint32)

_EXAMPLES_PER_SHARD = 2_500
_MAX_SHARDS = 16


class CsrMatrix(NamedTuple):
    """A compressed sparse row matrix. Row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``indices`` and ``values``."""

    bounds: np.ndarray
    indices: np.ndarray
    values: np.ndarray


def _hash_tokens(tokens: TokenBatch, doc_idx: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of the lowercased tokens, then the hashes of their language-independent word shapes."""
    words = tokens.vocabulary
    hashes = np.fromiter(
        map(zlib.crc32, pc.utf8_lower(words).cast(pa.binary()).to_numpy(False)),
        np.uint32,
        len(words),
    )
    yield hashes.take(tokens.codes)
    shape_masks = [
        predicate(words).to_numpy(False)
        for predicate in (pc.utf8_is_digit, pc.utf8_is_title, pc.utf8_is_upper)
    ]
    shapes = np.select(
        [*shape_masks, pc.utf8_is_alnum(words).to_numpy(False)],
        [_NUMERIC, _TITLE, _UPPER, _PLAIN],
        hashes,
    )
    shapes = shapes.take(tokens.codes)
    shapes[1:][
        (tokens.codes[1:] == tokens.codes[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    ] = _REPEATED
    yield ~shapes


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of up to ``longest`` word or punctuation tokens to ``bits`` bits. The last index is the intercept."""

    bits: int = 18
    longest: int = 2

    @property
    def width(self) -> int:
        """The number of features, including the intercept."""
        return (1 << self.bits) + 1

    def of(self, texts: pa.Array) -> CsrMatrix:
        """Vectorize ``texts``, using the square root of each n-gram's relative frequency to normalise for length."""
        tokens = tokenize_texts(texts)
        doc_idx = tokens.owners
        row_keys = np.arange(len(texts) + 1) * self.width
        row_keys = row_keys.astype(
            np.promote_types(np.min_scalar_type(row_keys[-1]), np.uint32)
        )
        token_keys = row_keys.take(doc_idx)
        keys = [row_keys[1:] - 1]
        for hashes in _hash_tokens(tokens, doc_idx):
            ngram_hashes = hashes * _HASH_MULTIPLIER
            for shift in range(self.longest):
                is_same_doc = token_keys[: len(ngram_hashes)] == token_keys[shift:]
                keys.append(
                    (token_keys[shift:] + (ngram_hashes >> 32 - self.bits))[is_same_doc]
                )
                ngram_hashes = (
                    (ngram_hashes ^ ngram_hashes >> 15)[:-1] + hashes[shift + 1 :]
                ) * _HASH_MULTIPLIER
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        row_offsets = keys.searchsorted(row_keys)
        values = np.sqrt(
            counts
            / np.add.reduceat(counts, row_offsets[:-1]).repeat(np.diff(row_offsets)),
            dtype=np.float32,
        )
        values[row_offsets[1:] - 1] = 1
        return CsrMatrix(
            row_offsets,
            (keys - row_keys[:-1].repeat(np.diff(row_offsets))).astype(np.int32),
            values,
        )


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal optimiser. Its state has two rows: each feature's adjusted gradient sum and squared gradient sum."""

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far. L1 sets weak features to exactly 0."""
        grad_sums, squared_grad_sums = state
        return (np.clip(grad_sums, -self.l1, self.l1) - grad_sums) / (
            (self.smoothing + np.sqrt(squared_grad_sums)) / self.rate + self.l2
        )

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one training example."""
        active_state = state.take(indices, 1)
        weights = self.weights(active_state)
        gradient = (0.5 + math.tanh(weights @ values / 2) / 2 - label) * values
        squared_grad_sums = active_state[1] + gradient**2
        state[0, indices] = (
            active_state[0]
            + gradient
            - weights
            * (np.sqrt(squared_grad_sums) - np.sqrt(active_state[1]))
            / self.rate
        )
        state[1, indices] = squared_grad_sums


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature."""

    features: NgramHasher
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``quality_score``, the predicted probability of label 1, based only on each document's full text.

        Null or empty text is scored by the intercept alone. All rows are kept, and an existing ``quality_score``
        column is overwritten.
        """
        hasher = self.features
        weights_broadcast = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_proba(texts: pa.Array) -> pa.Array:
            logits = [
                np.add.reduceat(
                    weights_broadcast.value.take(matrix.indices) * matrix.values,
                    matrix.bounds[:-1],
                )
                for matrix in map(hasher.of, iter_text_chunks(texts))
            ]
            return pa.array(0.5 + np.tanh(np.concatenate(logits) / 2) / 2)

        return docs.withColumn(
            "quality_score", arrow_udf(predict_proba, "double")(text_as_utf8())
        )


def _with_features(sample_df: DataFrame, hasher: NgramHasher) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.select(["draw", "label"])
            for texts in iter_text_chunks(batch["text"]):
                row_offsets, *columns = hasher.of(texts)
                list_arrays = [
                    pa.ListArray.from_arrays(row_offsets, column) for column in columns
                ]
                yield pa.record_batch(
                    [*passthrough[: len(texts)].columns, *list_arrays],
                    ["draw", "label", "indices", "values"],
                )
                passthrough = passthrough[len(texts) :]

    return sample_df.mapInArrow(
        featurize, "draw long, label int, indices array<int>, values array<float>"
    )


def _train_epoch(
    examples_df: DataFrame,
    num_shards: int,
    passes: int,
    optimiser: FtrlOptimiser,
    initial_state: np.ndarray,
) -> np.ndarray:
    """Train each shard from ``initial_state`` and return the mean of the resulting states."""
    state_broadcast = examples_df.sparkSession.sparkContext.broadcast(initial_state)

    def train_shard(shard: pa.Table) -> pa.Table:
        state = state_broadcast.value.copy()
        examples = [
            (indices.values.to_numpy(), values.values.to_numpy(), label.as_py())
            for indices, values, label in zip(
                shard["indices"], shard["values"], shard["label"], strict=True
            )
        ]
        for example_idx in np.tile(np.argsort(shard["draw"].to_numpy()), passes):
            optimiser.update(state, *examples[example_idx])
        return pa.table(
            {"shard": shard["shard"][:1], "state": [state.astype(np.float32).tobytes()]}
        )

    sharded_df = examples_df.withColumn(
        "shard", pmod("draw", lit(num_shards)).cast("int")
    ).repartitionById(num_shards, "shard")
    shard_states = sorted(
        sharded_df.groupBy("shard")
        .applyInArrow(train_shard, "shard int, state binary")
        .collect()
    )
    return np.mean(
        [
            np.frombuffer(row["state"], np.float32).reshape(2, -1)
            for row in shard_states
        ],
        0,
        float,
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 20_000,
    epochs: int = 3,
    passes: int = 2,
    hasher: NgramHasher = NgramHasher(),
    optimiser: FtrlOptimiser = FtrlOptimiser(),
    seed: int = 0,
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``label``), using a seeded sample of at most ``max_training_docs`` documents.

    In each epoch, every shard iterates over its examples ``passes`` times. Labels other than 0 and 1 and labels with
    no matching document are ignored; if none remain, every text scores 0.5. Training is deterministic.
    """
    examples_df = store(
        _with_features(
            sample_labelled_documents(docs, labels, max_training_docs, seed), hasher
        )
    )
    num_shards = min(math.ceil(examples_df.count() / _EXAMPLES_PER_SHARD), _MAX_SHARDS)
    state = np.zeros((2, hasher.width))
    for _ in range(epochs if num_shards else 0):
        state = _train_epoch(examples_df, num_shards, passes, optimiser, state)
    return QualityModel(hasher, optimiser.weights(state))
