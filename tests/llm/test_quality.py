import numpy as np
import pyarrow as pa
import pytest

from placesieve.llm.quality import FtrlOptimiser, NgramHasher, train_quality_model
from placesieve.llm.tokens import iter_text_chunks, tokenize_texts
from tests.llm.corpus import (
    documents,
    preserves_columns,
    labels,
    create_edge_case_documents,
    generate_text,
)


def test_word_and_punctuation_tokens_respect_document_boundaries():
    texts = pa.array(["skipped", "Don’t  stop—now!!", "", "it'", "s 'ok' größe😀x"])[1:]
    tokens = tokenize_texts(texts)
    words = tokens.vocabulary.take(tokens.codes).to_pylist()
    assert words == [
        "Don't",
        "stop",
        "—",
        "now",
        "!",
        "!",
        "it",
        "'",
        "s",
        "'",
        "ok",
        "'",
        "größe",
        "😀",
        "x",
    ]
    assert tokens.bounds.tolist() == [0, 6, 6, 8, 15]
    assert pa.concat_arrays(list(iter_text_chunks(texts, 8))) == texts


def test_features_are_independent_of_batching_and_sensitive_to_word_order():
    texts = ["one two three", "", "three two one", generate_text(1, 50)]
    batched = NgramHasher().of(pa.array(texts))
    per_text = [NgramHasher().of(pa.array([text])) for text in texts]
    assert batched.indices.tolist() == [
        index for features in per_text for index in features.indices
    ]
    assert batched.values.tolist() == [
        value for features in per_text for value in features.values
    ]
    assert len(set(per_text[0].indices) - set(per_text[2].indices)) == 2
    assert per_text[1].indices.tolist() == [NgramHasher().width - 1]


def test_ftrl_update_matches_manual_calculation():
    optimiser = FtrlOptimiser(rate=1, smoothing=1, l1=0.1, l2=0)
    state = np.zeros((2, 3))
    optimiser.update(state, np.array([0, 2]), np.array([1.0, 0.1]), label=1)
    assert state == pytest.approx(np.array([[-0.5, 0, -0.05], [0.25, 0, 0.0025]]))
    assert optimiser.weights(state) == pytest.approx([0.4 / 1.5, 0, 0])


def test_sharded_training_learns_word_order(spark):
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(n, 8)} {'well made' if n % 2 else 'made well'}")
            for n in range(6000)
        ],
    )
    labels_df = labels(spark, [(n, n % 2) for n in range(5500)])
    model = train_quality_model(
        docs_df, labels_df, max_training_docs=5100, epochs=2, passes=1
    )
    held_out = model.score(docs_df.filter("doc_id >= 5500")).collect()
    assert (
        np.mean([(row["quality_score"] > 0.5) == row["doc_id"] % 2 for row in held_out])
        > 0.99
    )
    retrained_model = train_quality_model(
        docs_df.repartition(3), labels_df, max_training_docs=5100, epochs=2, passes=1
    )
    assert np.array_equal(model.weights, retrained_model.weights)


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = create_edge_case_documents(spark)
    labels_df = labels(
        spark, [(1, 1), (1, 0), (3, 0), (4, None), (None, 1), (5, 7), (7, 1), (99, 0)]
    )
    result_df = train_quality_model(docs_df, labels_df).score(docs_df)
    rows = result_df.collect()
    scores = {row["text"]: row["quality_score"] for row in rows}
    assert 0 < scores[None] == scores[""] < 0.5 < scores[generate_text(1, 120)] < 1
    assert len(rows) == 11 and preserves_columns(result_df, rows, "quality_score")


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_model(documents(spark, []), labels(spark, []))
    assert (
        model.score(documents(spark, [(1, "anything")])).first()["quality_score"] == 0.5
    )
    assert model.score(documents(spark, [])).collect() == []
