from datetime import datetime

import pytest

from placesieve import schemas, storage
from placesieve.functions.dates import UPDATE_BATCH
from placesieve.plans import stores
from placesieve.sinks import keyed_table
from placesieve.sinks.atomic_table import AtomicTable
from tests.support import (
    DAY_1,
    DAY_2,
    assert_df_rows,
    get_file_mtimes,
    create_df,
    make_payload,
    make_post,
)

LARGE_ID = 1 << 60
MARCH = datetime(2020, 3, 1)
APRIL = datetime(2020, 4, 1)


def test_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    older = create_df(spark, schemas.PAYLOADS, [make_payload(DAY_2, 1, "old", MARCH)])
    newer = [
        make_payload(DAY_1, 1, "tie", APRIL),
        make_payload(DAY_2, 1, None, APRIL),
        make_payload(DAY_1, LARGE_ID, "far", APRIL),
    ]
    store = stores.payload_store(spark, str(tmp_path / "store"))
    stores.upsert_payloads(store, create_df(spark, schemas.PAYLOADS, newer))
    untouched_mtimes = get_file_mtimes(
        f"{store.path}/id_range={LARGE_ID >> store.range_bits}"
    )
    for _ in range(2):
        stores.upsert_payloads(store, older)
    current = store.read().select("id", "file_name", "full_text", "first_fetched_at")
    assert_df_rows(current, [(1, DAY_2, None, MARCH), (LARGE_ID, DAY_1, "far", APRIL)])
    assert (
        untouched_mtimes
        and untouched_mtimes.items() < get_file_mtimes(store.path).items()
    )


def test_merge_passes_only_candidate_rows_to_callback(spark, tmp_path):
    def replace_rows(stored, changes):
        assert_df_rows(stored, [(7, "old")])
        return changes

    df = spark.range(500).selectExpr("id", "'old' AS text")
    store = keyed_table.KeyedTable(spark, str(tmp_path), df.schema, "id")
    store.write(df)
    store.merge(
        spark.createDataFrame([(7, "new"), (500, "new")], df.schema), replace_rows
    )
    assert_df_rows(
        store.read(), [(key, "new" if key in (7, 500) else "old") for key in range(501)]
    )
    store.write(df.filter("id = 3"))
    assert_df_rows(store.read(), [(3, "old")])


def test_key_bitmap_collisions_do_not_drop_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_BITMAP_WORDS", 1)
    existing_ids = [None, *range(-100, 100)]
    refetched_ids = [None, *range(-100, 100, 4)]
    store = stores.payload_store(spark, str(tmp_path))
    for ids, fetched_at in [(existing_ids, MARCH), (refetched_ids, APRIL)]:
        stores.upsert_payloads(
            store,
            create_df(
                spark,
                schemas.PAYLOADS,
                [make_payload(DAY_1, n, "text", fetched_at) for n in ids],
            ),
        )
    current = store.read().select("id", "fetched_at", "first_fetched_at")
    assert_df_rows(
        current,
        [
            (key, APRIL if key in refetched_ids else MARCH, MARCH)
            for key in existing_ids
        ],
    )


def test_place_updates_replace_entire_location_structs_and_are_idempotent(
    spark, tmp_path
):
    old = {"country_code": "in", "city": "Old"}
    new = {"state": "New"}
    existing_posts = [make_post(n, DAY_1, n, geo=old, place=old) for n in (1, 2, 3)]
    updates = [
        make_post(10, UPDATE_BATCH, 1, geo=new, place={}),
        make_post(11, UPDATE_BATCH, 1, geo=old, place=new),
        make_post(12, UPDATE_BATCH, 2, geo=old),
        make_post(13, UPDATE_BATCH, LARGE_ID, place=new),
    ]
    store = stores.post_store(spark, str(tmp_path / "store"))
    stores.initialize_post_store(store, create_df(spark, schemas.POSTS, existing_posts))
    expected = [
        (1, DAY_1, "New", None, "Old", "updated"),
        (2, DAY_1, None, "Old", "Old", "unchanged"),
        (3, DAY_1, None, "Old", "Old", "unchanged"),
        (LARGE_ID, UPDATE_BATCH, None, None, None, "inserted"),
    ]
    for _ in range(2):
        stores.apply_place_updates(store, create_df(spark, schemas.POSTS, updates))
        stored = store.read().select(
            "tweet_id", "file_name", "geo.state", "geo.city", "place.city", "outcome"
        )
        assert_df_rows(stored, expected)


def test_upsert_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def make_payloads_df(text, fetched_at):
        return create_df(
            spark,
            schemas.PAYLOADS,
            [make_payload(DAY_1, n, text, fetched_at) for n in (1, LARGE_ID)],
        )

    def failing_move(*_):
        raise OSError("stopped")

    store = stores.payload_store(spark, str(tmp_path / "store"))
    stores.upsert_payloads(store, make_payloads_df("old", MARCH))
    old_snapshot = store.read().select("id", "full_text")
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(storage, "move", failing_move)
        stores.upsert_payloads(store, make_payloads_df("lost", APRIL))
    assert_df_rows(
        store.read().select("id", "full_text"), [(1, "old"), (LARGE_ID, "old")]
    )
    stores.upsert_payloads(store, make_payloads_df("new", APRIL))
    assert_df_rows(
        store.read().select("id", "full_text"), [(1, "new"), (LARGE_ID, "new")]
    )
    assert_df_rows(old_snapshot, [(1, "old"), (LARGE_ID, "old")])


def test_replace_clears_partition_on_empty_input_and_rejects_rows_outside_target_partitions(
    spark, tmp_path
):
    df = spark.createDataFrame([(1, "a/b"), (2, "c")], "id long, part string")
    table = AtomicTable(spark, str(tmp_path), df.schema, "part")
    for _ in range(2):
        table.replace(["a/b", "c"], df)
    table.replace(["c"], df.limit(0))
    with pytest.raises(Exception, match="outside the partitions"):
        table.replace(["c"], df)
    assert_df_rows(table.read(), [(1, "a/b")])
