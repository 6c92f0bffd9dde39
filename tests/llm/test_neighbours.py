import math

import numpy as np
import pyarrow as pa
import pytest

from placesieve.llm.hnsw import HnswGraph
from placesieve.llm.neighbours import NeighbourIndex
from tests.support import assert_df_rows, sql_settings


def embeddings(spark, rows):
    """Create an embeddings DataFrame whose column names deliberately collide with those of the search result."""
    schema = pa.schema(
        {
            "vec_id": pa.int64(),
            "embedding": pa.list_(pa.float64()),
            "score": pa.string(),
        }
    )
    records = [
        {"vec_id": vec_id, "embedding": vector, "score": "mine"}
        for vec_id, vector in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def test_hnsw_builds_layers_and_finds_top_inner_products_for_unnormalized_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 24)) * rng.uniform(0.3, 3, (2000, 1))
    graph = HnswGraph.build(vectors, degree=12, beam=60)
    assert np.bincount(np.diff(graph.offsets) // 12 - 2).tolist() == [1834, 153, 12, 1]
    for node in range(0, 2000, 50):
        base_layer_links = graph.links[graph.offsets[node] :][:24]
        assert node not in base_layer_links and len(set(base_layer_links)) == 24
    approximate = graph.search(vectors[:100], 100)
    exact = np.argsort(-vectors[:100] @ vectors.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(exact, approximate, strict=True)
            ]
        )
        > 0.95
    )


def test_recall_across_shards_with_duplicates_and_dense_cluster(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32))
    vectors[1::3] = vectors[1]
    vectors[2::6] = vectors[2] + rng.normal(size=(500, 32)) / 50
    df = embeddings(spark, enumerate(vectors.tolist()))
    NeighbourIndex.build(df, str(tmp_path / "index"), shard_rows=700)
    index = NeighbourIndex.open(spark, str(tmp_path / "index"))
    queries = df.filter("vec_id % 20 = 0")

    results = {
        (row["query_id"], row["vec_id"]): row
        for row in index.search(queries, block_bytes=80 * 256).collect()
    }
    hits = 0
    for query_id in range(0, 3000, 20):
        scores = (vectors * vectors[query_id]).sum(1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:21]
            if vec_id != query_id
        ][:20]
        hits += sum(
            results[query_id, vec_id]["score"] == scores[vec_id]
            for vec_id in expected_ids
            if (query_id, vec_id) in results
        )
    assert len(results) == 3000 and hits / 3000 >= 0.97
    assert index.recall(queries) == pytest.approx(hits / 3000)
    with pytest.raises(ValueError, match="at most 20"):
        index.search(queries, count=21)


def test_merging_shards_within_a_task_returns_same_neighbours(spark):
    vectors = np.random.default_rng(2).integers(-3, 4, (1200, 6)).astype(float)
    df = embeddings(
        spark, [(i % 1100, vector) for i, vector in enumerate(vectors.tolist())]
    )
    index = NeighbourIndex.build(df, shard_rows=20)
    queries = df.filter("vec_id % 4 = 0")
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        one_shard_per_task = index.search(queries).collect()
    assert len(one_shard_per_task) == 275 * 20
    assert_df_rows(index.search(queries, block_bytes=10_000), one_shard_per_task)


def test_search_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [2.0, 5.0]),
        (4, [-1e100, 0.0]),
    ]
    rows += [
        (5, [1.0, 0.0]),
        (5, [0.5, 0.0]),
        (6, [1.0, 1.0, 1.0]),
        (None, [9.0, 0.0]),
        *enumerate(invalid_vectors, 7),
    ]
    df = embeddings(spark, rows)
    result_df = NeighbourIndex.build(df, shard_rows=3).search(
        df.filter("vec_id = 0 or vec_id > 5")
    )
    assert_df_rows(
        result_df,
        [
            (0, 1, 1, 2.0),
            (0, 2, 2, 2.0),
            (0, 3, 3, 2.0),
            (0, 4, 5, 1.0),
            (0, 5, 4, -1e100),
        ],
    )


def test_empty_index_returns_no_neighbours(spark):
    assert (
        NeighbourIndex.build(embeddings(spark, []))
        .search(embeddings(spark, [(1, [1.0])]))
        .collect()
        == []
    )
