import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from placesieve.llm.simhash import SimHash
from placesieve.operators.graph import connected_components
from tests.llm.by_hand import find_near_duplicate_groups, fingerprint
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_columns,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, sql_settings


@pytest.mark.parametrize(
    "settings", [SimHash(), SimHash(extra_blocks=1, bucket_rows=60)]
)
def test_blocking_finds_all_near_duplicates_even_in_oversized_buckets(spark, settings):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(40)] + [0, 2**63, 2**64 - 1]
    for step in range(700):
        base = rng.choice(fingerprints) if step % 3 else fingerprints[0]
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    signed_fingerprints = np.array(list(set(fingerprints)), np.uint64).view(np.int64)
    edges_df = settings.links(
        spark.createDataFrame(pa.table({"fingerprint": signed_fingerprints}))
    )
    groups = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        groups[component].add(node % 2**64)
    assert set(map(frozenset, groups.values())) == {
        group
        for group in find_near_duplicate_groups(set(fingerprints))
        if len(group) > 1
    }


def test_handles_edge_case_rows_and_near_duplicates(spark):
    long_text = generate_text(9, 900)
    extra_rows = [(20 + n, f"{long_text} {'extra ' * n}") for n in range(6)]
    extra_rows += [
        (30, "One TWO"),
        (31, "one\ttwo"),
        (32, "É"),
        (33, "é"),
        (34, "a b c d"),
        (35, "la " * 70_000),
    ]
    rows = [
        (doc_id, fingerprint(text)) for doc_id, text, *_ in EDGE_CASE_ROWS + extra_rows
    ]
    groups = find_near_duplicate_groups({value for _, value in rows})
    canonical_ids = {
        group: min(
            (doc_id for doc_id, value in rows if value in group and doc_id is not None),
            default=None,
        )
        for group in groups
    }
    expected = [
        (doc_id, value, canonical_ids[group])
        for doc_id, value in rows
        for group in groups
        if value in group
    ]
    assert any(len(group) > 1 for group in groups)

    docs_df = create_edge_case_documents(spark, extra_rows)
    assert_same_rows(
        [
            (row[0], row[1] % 2**64, row[2])
            for row in SimHash().groups(docs_df).collect()
        ],
        expected,
    )
    deduped_df = SimHash().deduplicate(docs_df)
    deduped_rows = deduped_df.collect()
    assert_same_rows(
        [row[:1] for row in deduped_rows],
        [(doc_id,) for doc_id in canonical_ids.values()],
    )
    assert preserves_columns(deduped_df, deduped_rows)


def test_deduplicate_shuffles_texts_once(spark, capsys):
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        SimHash().deduplicate(documents(spark, [(1, "a")])).explain("formatted")
    assert len(re.findall(r"Exchange\nInput.*row#", capsys.readouterr().out)) == 1


def test_handles_empty_input(spark):
    assert SimHash().groups(documents(spark, [])).collect() == []
