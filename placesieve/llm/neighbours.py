"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results.

Vectors (``vec_id``, ``embedding``) are hash-partitioned into shards, so clusters of similar vectors cannot cause skew.
Queries are split into blocks, and shards are combined into shard groups (the ``rack`` column). Each task searches one
shard group for one query block and merges the results locally, so a query and its results are shuffled once per
shard group rather than once per shard.

Rows are dropped if the id is null, or if the vector is null, zero or contains a null or non-finite component.
Only vectors of the same dimension are compared. A query never matches its own id. Rows that share an id count as a
single query or neighbour, using their best score. Other columns are ignored.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from placesieve.llm.hnsw import HnswGraph
from placesieve.llm.tables import store
from placesieve.workspace import get_parallelism

_NODE_SCHEMA = "shard int, dimension int, node int, vec_ids array<long>, vector array<double>, links array<int>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 256

# Takes a shard's nodes and vectors, and returns a function that maps query vectors to candidate node indices.
CandidateGenerator = Callable[
    [pa.Table, np.ndarray], Callable[[np.ndarray], np.ndarray]
]


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return valid_df.withColumn("dimension", size("vector"))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _estimate_num_blocks(df: DataFrame, block_bytes: int) -> int:
    return 8 * (df.agg(F.sum("dimension")).first()[0] or 0) // block_bytes + 1


def _score_candidates(
    nodes: pa.Table, vectors: np.ndarray, queries: pa.Table, candidates: np.ndarray
) -> pa.Table:
    """Compute exact scores for each query's candidate nodes and expand each node into its vector ids."""
    scores = np.stack(
        [
            (vectors[node_idx] * query).sum(1)
            for node_idx, query in zip(candidates, _to_matrix(queries), strict=True)
        ]
    )
    query_idx, candidate_idx = np.nonzero(candidates >= 0)
    id_lists = (
        nodes["vec_ids"].take(candidates[query_idx, candidate_idx]).combine_chunks()
    )
    pair_idx = id_lists.value_parent_indices().to_numpy()
    columns = [
        queries["vec_id"].take(query_idx[pair_idx]),
        id_lists.flatten(),
        scores[query_idx, candidate_idx][pair_idx],
    ]
    return pa.table(columns, schema=_RESULT_SCHEMA)


def _select_top_k(candidates: pa.Table, count: int) -> pa.Table:
    """Return the top ``count`` ids per query, excluding self-matches and deduplicating ids by best score."""
    query_ids, vec_ids, scores = (column.to_numpy() for column in candidates.columns)
    order = np.lexsort([-scores, vec_ids, query_ids])
    is_first = np.append(
        True, (np.diff(query_ids[order]) != 0) | (np.diff(vec_ids[order]) != 0)
    )
    order = order[is_first & (vec_ids != query_ids)[order]]
    order = order[np.lexsort([-scores[order], query_ids[order]])]
    return candidates.take(
        order[
            np.arange(len(order)) - query_ids[order].searchsorted(query_ids[order])
            < count
        ]
    )


def _search_shard_group(
    shard_group: pa.Table,
    query_block: pa.Table,
    count: int,
    candidate_generator: CandidateGenerator,
) -> pa.Table:
    """Search the shards of a group sequentially and return the overall top ``count`` ids per query."""
    batches = [
        query_block[start : start + _QUERY_BATCH_SIZE]
        for start in range(0, len(query_block), _QUERY_BATCH_SIZE)
    ]
    top_k = [_RESULT_SCHEMA.empty_table()] * max(len(batches), 1)
    for shard in shard_group["shard"].unique():
        nodes = shard_group.filter(pc.equal(shard_group["shard"], shard)).sort_by(
            "node"
        )
        vectors = _to_matrix(nodes)
        find_candidates = candidate_generator(nodes, vectors)
        for batch_idx, queries in enumerate(batches):
            scored = _score_candidates(
                nodes, vectors, queries, find_candidates(_to_matrix(queries))
            )
            top_k[batch_idx] = _select_top_k(
                pa.concat_tables([top_k[batch_idx], scored]), count
            )
    return pa.concat_tables(top_k)


@dataclass(frozen=True)
class NeighbourIndex:
    """A sharded HNSW index with one row per node, holding its shard, ids, vector and flattened adjacency lists."""

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str | None = None,
        max_neighbours: int = 20,
        shard_rows: int = 10_000,
        degree: int = 16,
        beam: int = 80,
    ) -> Self:
        """Index ``vectors`` for searches of up to ``max_neighbours``, writing a new table at ``path`` or a temporary one.

        Duplicate vectors share a node, since they would otherwise fill each other's adjacency lists. Ties are broken
        by the smaller id, so each node stores only as many of its smallest ids as a search can need.
        """
        id_rank = row_number().over(
            Window.partitionBy("dimension", "vector").orderBy("vec_id")
        )
        capped_df = (
            _filter_valid_vectors(vectors)
            .distinct()
            .withColumn("turn", id_rank)
            .where(col("turn") <= max_neighbours + 1)
        )
        distinct_df = store(
            capped_df.groupBy("dimension", "vector").agg(
                collect_list("vec_id").alias("vec_ids")
            )
        )
        num_shards = distinct_df.count() // shard_rows + 1

        def build_shard_graph(table: pa.Table) -> pa.Table:
            table = table.sort_by("draw").drop_columns("draw")
            graph = HnswGraph.build(_to_matrix(table), degree, beam)
            table = table.append_column(
                "node", pa.array(np.arange(len(table), dtype=np.int32))
            )
            return table.append_column(
                "links", pa.ListArray.from_arrays(graph.offsets, graph.links)
            )

        hashed_df = distinct_df.withColumn("draw", xxhash64("vector"))
        sharded_df = hashed_df.withColumn(
            "shard", pmod("draw", lit(num_shards)).cast("int")
        ).repartitionById(num_shards, "shard")
        nodes_df = sharded_df.groupBy("shard", "dimension").applyInArrow(
            build_shard_graph, _NODE_SCHEMA
        )
        settings = {
            "shards": num_shards,
            "degree": degree,
            "max_neighbours": max_neighbours,
        }
        return cls(
            store(
                nodes_df.withColumns(
                    {name: lit(value) for name, value in settings.items()}
                ),
                path,
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(path))

    def search(
        self,
        queries: DataFrame,
        count: int = 20,
        beam: int = 128,
        block_bytes: int = 64 << 20,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``count`` matches.

        The score is the exact inner product in double precision, and ties are broken by the smaller id. A wider
        ``beam`` improves recall. Each task holds about ``block_bytes`` of queries and the same amount of indexed
        vectors (at least one shard); this never affects the result. An empty index or query set returns no rows.
        """

        def make_hnsw_searcher(
            nodes: pa.Table, vectors: np.ndarray
        ) -> Callable[[np.ndarray], np.ndarray]:
            links = nodes["links"].combine_chunks()
            graph = HnswGraph.load(
                vectors,
                links.offsets.to_numpy(),
                links.values.to_numpy(),
                nodes["degree"][0].as_py(),
            )
            return lambda query_vectors: graph.search(
                query_vectors, max(beam, count + 1)
            )

        return self._merge_shards(queries, count, block_bytes, make_hnsw_searcher)

    def recall(
        self,
        queries: DataFrame,
        count: int = 20,
        beam: int = 128,
        block_bytes: int = 64 << 20,
    ) -> float:
        """Return the recall of :meth:`search` against brute-force search, or 1 if there are no true neighbours."""

        def make_brute_force_searcher(
            _: pa.Table, vectors: np.ndarray
        ) -> Callable[[np.ndarray], np.ndarray]:
            return lambda query_vectors: np.argsort(-query_vectors @ vectors.T)[
                :, : max(beam, count + 1)
            ]

        exact_df = self._merge_shards(
            queries, count, block_bytes, make_brute_force_searcher
        ).select("query_id", "vec_id")
        joined_df = exact_df.join(
            self.search(queries, count, beam, block_bytes),
            ["query_id", "vec_id"],
            "left",
        )
        return joined_df.agg(
            coalesce(try_divide(F.count("rank"), F.count("*")), lit(1.0))
        ).first()[0]

    def _merge_shards(
        self,
        queries_df: DataFrame,
        count: int,
        block_bytes: int,
        candidate_generator: CandidateGenerator,
    ) -> DataFrame:
        num_shards, max_neighbours = self.nodes.select(
            "shards", "max_neighbours"
        ).first() or (1, count)
        if count > max_neighbours:
            raise ValueError(
                f"this index was built for at most {max_neighbours} neighbours"
            )
        queries_df = store(_filter_valid_vectors(queries_df).distinct())
        num_blocks = _estimate_num_blocks(queries_df, block_bytes)
        min_groups_for_parallelism = math.ceil(
            get_parallelism(queries_df.sparkSession) / num_blocks
        )
        num_shard_groups = min(
            num_shards,
            max(
                _estimate_num_blocks(self.nodes, block_bytes),
                min_groups_for_parallelism,
            ),
        )

        def search_block(shard_group: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard_group(
                shard_group, query_block, count, candidate_generator
            )

        def group_by_task(df: DataFrame) -> GroupedData:
            tasks_df = df.withColumn(
                "task", (col("rack") * num_blocks + col("block")).cast("int")
            )
            return tasks_df.repartitionById(
                num_shard_groups * num_blocks, "task"
            ).groupBy("task", "dimension")

        nodes_df = self.nodes.withColumn("rack", col("shard") % num_shard_groups)
        nodes_df = nodes_df.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        queries_df = queries_df.withColumn(
            "block", pmod(xxhash64("vec_id", "vector"), lit(num_blocks))
        )
        queries_df = queries_df.withColumn(
            "rack", explode(sequence(lit(0), lit(num_shard_groups - 1)))
        )
        candidates_df = (
            group_by_task(nodes_df)
            .cogroup(group_by_task(queries_df))
            .applyInArrow(search_block, from_arrow_schema(_RESULT_SCHEMA))
        )
        pairs_df = (
            candidates_df.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return pairs_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= count
        )
