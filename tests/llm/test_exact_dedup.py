import pytest
from pyspark.sql.functions import shiftleft, xxhash64

from placesieve.llm.exact_dedup import HashIndex
from placesieve.llm.hash_directory import Bucket, Directory
from tests.llm.by_hand import find_exact_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_columns,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_df_rows, assert_same_rows


def test_directory_doubles_only_when_local_depth_equals_global_depth():
    directory = Directory()
    for bucket, expected_depth in [
        (Bucket(0, 0), 1),
        (Bucket(1, 1), 2),
        (Bucket(2, 2), 3),
        (Bucket(1, 0), 3),
    ]:
        directory.split(bucket)
        assert directory.depth == expected_depth
    assert directory.slots == [
        (2, 0),
        (2, 0),
        (2, 1),
        (2, 1),
        (3, 4),
        (3, 5),
        (2, 3),
        (2, 3),
    ]


def test_deduplicates_edge_case_rows(spark):
    extra_rows = [
        (20, "a b"),
        (21, "a  b"),
        (22, "ab\n\n"),
        (23, "a b"),
        (24, "A b"),
        (None, "a  b"),
    ]
    index = HashIndex.build(create_edge_case_documents(spark, extra_rows))
    expected = find_exact_duplicate_groups(EDGE_CASE_ROWS + extra_rows)
    assert_df_rows(index.groups(), expected)
    deduplicated_rows = index.kept_documents().collect()
    assert_same_rows(
        [row[:1] for row in deduplicated_rows], [row[:1] for row in expected if row[3]]
    )
    assert preserves_columns(index.kept_documents(), deduplicated_rows)


@pytest.mark.parametrize("collides", [False, True])
def test_page_overflow_and_hash_collisions_do_not_affect_groups(
    spark, tmp_path, collides
):
    rows = [
        (n, generate_text(n % 170 if n % 3 else 0, 12) + " " * (n % 5))
        for n in range(600)
    ] + [(0, generate_text(0, 12))] * 40
    hash_function = (
        (lambda content: shiftleft(xxhash64(content), 61)) if collides else xxhash64
    )
    HashIndex.build(
        documents(spark, rows), str(tmp_path / "index"), 8000, 8, hash_function
    )
    index = HashIndex.open(spark, str(tmp_path / "index"))
    assert_df_rows(index.groups(), find_exact_duplicate_groups(rows))

    entries = index.entries.drop("row", "rank").toPandas()
    assert (entries["link"].max() > 1) == collides
    assert entries["overflows"].any() and entries.groupby("page").size().max() < 110
    key_ranges = (
        entries[~entries["overflows"]].groupby("page")["key"].agg(["min", "max"])
    )
    assert (key_ranges["min"].to_numpy()[1:] > key_ranges["max"].to_numpy()[:-1]).all()


def test_empty_input_returns_no_groups(spark):
    assert HashIndex.build(documents(spark, [])).groups().collect() == []
