import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from placesieve.definitions import get_sql_definition
from placesieve.llm import queries
from placesieve.llm.tables import store
from tests.llm.corpus import (
    documents,
    preserves_columns,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_df_rows, read_table


@pytest.fixture
def unlabelled_dir(tmp_path) -> str:
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(schema.empty_table(), tmp_path / "labels.parquet")
    return str(tmp_path)


def test_exact_duplicates_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = connection.sql(get_sql_definition("exact_duplicates")).fetchall()
    assert_df_rows(queries.exact_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.97),
        (queries.toxicity_scores, "toxic", 4, 2, 0.92),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, folds, fold, accuracy
):
    predictions = {row["doc_id"]: row for row in query(spark, sample_dir).collect()}
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % folds == fold)
        for doc_id, row in predictions.items()
    )
    label_rows = read_table(sample_dir, "labels")
    held_out = [row for row in label_rows if predictions[row["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["predicted"] == row[label] for row in held_out]
        )
        >= accuracy
    )

    for row in held_out:
        row[label] = 1 - row[label]
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert_df_rows(query(spark, str(tmp_path)), predictions.values())


def test_each_pipeline_stage_takes_effect(spark, unlabelled_dir):
    # The insult is synthetic test data.
    long_text = generate_text(9, 3000)
    extra_rows = [
        (20, "you idiot", "a"),
        (21, long_text, "b"),
        (22, f"{long_text} more", "b"),
        (23, "x y", "c"),
        (24, "x  y", "c"),
    ]
    docs_df = create_edge_case_documents(spark, extra_rows)
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, unlabelled_dir))
        rows = docs_df.collect()
        assert name == "packing" or preserves_columns(docs_df, rows)
        id_counts[name] = Counter(
            row["doc_id"] for row in rows if name != "packing" or row["piece"] == 0
        )
    assert id_counts["toxicity"].total() == 15 and 20 not in id_counts["toxicity"]
    assert id_counts["exact_dedup"] == Counter([1, 2, 5, None, -6, 7, 21, 22, 24])
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == {22: 1}
    assert id_counts["mixing"][21] == 2 and id_counts["mixing"][7] == 1
    assert id_counts["packing"] == id_counts["mixing"]


def test_pipeline_handles_empty_input(spark, unlabelled_dir):
    documents(spark, []).write.parquet(f"{unlabelled_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, unlabelled_dir).collect() == []
