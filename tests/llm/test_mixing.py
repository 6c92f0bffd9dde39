from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from placesieve.llm.knapsack import sample_to_budget, solve_subset_sum
from placesieve.llm.mixing import (
    apply_mix,
    weight_round_robin,
    weight_by_source,
    plan_mix,
)
from tests.llm.by_hand import split_words
from tests.llm.corpus import documents, preserves_columns, create_edge_case_documents
from tests.support import sql_settings


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 200),
)
def test_subset_sum_finds_total_closest_to_budget(counts_by_length, budget):
    lengths = np.array(list(counts_by_length))
    counts = np.array(list(counts_by_length.values()))
    selected_counts = solve_subset_sum(lengths, counts, budget)
    feasible_sums = sorted(
        lengths @ choice for choice in product(*(range(count + 1) for count in counts))
    )
    assert lengths @ selected_counts == min(
        feasible_sums, key=lambda total: abs(total - budget)
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()


def test_meets_large_budget_exactly_and_samples_lengths_proportionally():
    lengths = np.arange(1, 5001)
    counts = np.full(5000, 10**6)
    budget = lengths @ counts // 3 + 1
    selected_counts = sample_to_budget(
        lengths, counts, budget, np.random.default_rng(0)
    )
    assert (
        lengths @ selected_counts == budget
        and selected_counts / counts == pytest.approx(1 / 3, rel=1e-3)
    )


def test_plan_redistributes_excess_budget_and_is_deterministic(spark):
    sources = ["B"] * 100 + ["a"] * 200 + ["é"] * 700 + [None] * 1000
    docs = documents(
        spark, [(n, "w " * (1 + n % 20), source) for n, source in enumerate(sources)]
    )

    def collect_plan(df, seed=0):
        return sorted(
            plan_mix(df, weight_round_robin([5, 2, 1]), 1.5, 2, seed=seed).collect()
        )

    rows = collect_plan(docs)
    words_by_source = Counter()
    for row in rows:
        words_by_source[row["source"]] += row["size"] * row["repeats"]
    # Of the 31,500-word budget, three sources are capped at twice their size, leaving 4,200 for the lowest-weighted one.
    assert words_by_source == {"B": 2100, "a": 4200, "é": 4200, None: 21_000}
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(
        words_by_source
    )
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert collect_plan(docs.repartition(5)) == rows
    assert collect_plan(docs, seed=1) != rows


def test_mixes_with_per_source_weights_and_custom_size_column(spark):
    docs = documents(
        spark, [(n, None, ["web", "books", "spam"][n % 3]) for n in range(300)]
    )
    docs = docs.withColumn("size", lit(7))
    weights = weight_by_source({"web": 1, "books": 4})
    mixed_df = apply_mix(
        docs, lambda df: plan_mix(df, weights, max_repeats=3, size=col("size"))
    )
    assert Counter(row["source"] for row in mixed_df.collect()) == {
        "web": 60,
        "books": 240,
    }
    assert mixed_df.columns == docs.columns


def test_partially_samples_large_group_of_identical_rows(spark):
    duplicates_df = spark.range(150_000).selectExpr(
        "cast(null as long) as doc_id", "'a b' as text", "'web' as source"
    )
    docs = duplicates_df.union(
        documents(spark, [(n, "a b", "web") for n in range(1000)])
    )
    plan = plan_mix(docs, weight_round_robin([1]), total_share=1.25, max_repeats=2)
    assert dict(plan.groupBy("repeats").count().collect()) == {1: 113_250, 2: 37_750}


def test_plan_handles_edge_case_rows(spark):
    plan = plan_mix(
        create_edge_case_documents(spark), weight_round_robin([5, 2, 1]), 1.5, 2
    )
    rows = plan.collect()
    assert len(rows) == 11 and preserves_columns(
        plan, rows, "size", "source_size", "target", "repeats"
    )
    for row in rows:
        source_rows = [other for other in rows if other["source"] == row["source"]]
        assert row["size"] == len(split_words(row["text"])) and row["repeats"] in (
            0,
            1,
            2,
        )
        assert row["source_size"] == sum(other["size"] for other in source_rows)
        deviation = (
            sum(other["size"] * other["repeats"] for other in source_rows)
            - row["target"]
        )
        assert abs(deviation) <= max(other["size"] for other in source_rows) / 2 + 0.5


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), weight_round_robin([1])).collect() == []
