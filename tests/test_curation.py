"""Tests for the curation pipeline, using a small synthetic dataset that can be verified by hand."""

from datetime import datetime

import pytest

from placesieve import schemas
from placesieve.country import Country
from placesieve.functions.dates import UPDATE_BATCH
from placesieve.operators.batches import DateRange
from placesieve.operators.corpus import build_corpus
from placesieve.operators.payloads import find_withdrawn_ids
from placesieve.operators.summary import summarize
from placesieve.plans import queries, resume, upkeep
from placesieve.plans.curation import RunReport, curate
from placesieve.sinks.batch_table import BatchTable
from placesieve.sinks.outputs import CurationOutputs
from placesieve.sinks.summary_table import SummaryTable
from placesieve.sources.tables import InputTables
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    assert_df_rows,
    get_file_mtimes,
    create_df,
    make_payload,
    make_post,
    count_rows_read,
    write_tables,
)

POSTS = [
    make_post(1, DAY_1, 1, "in", ["in", "us"]),
    make_post(2, DAY_1, 2, "us", [None, "in"]),
    make_post(4, DAY_1, 3, "in", ["in"]),
    make_post(3, DAY_1, 3, "in", ["us", None], geo={"country_code": "in"}),
    make_post(5, DAY_1, 4, None, ["in"]),
    make_post(6, DAY_1, 5, "in", ["in"]),
    make_post(7, DAY_1, 6, "in", []),
    make_post(8, DAY_1, 7, "us", ["IN"]),
    make_post(9, DAY_2, 1, "in", ["in"]),
    make_post(10, DAY_2, 8, "in", ["in"]),
    make_post(11, DAY_3, 9, mentions=None, user_location=None),
]
PAYLOADS = [
    make_payload(DAY_1, 1, "RT @desk: Lockdown in Delhi!"),
    make_payload(DAY_1, 2, "Mumbai, day-2"),
    make_payload(DAY_1, 3, "only a later copy matches"),
    make_payload(DAY_1, 4, "#india @pm"),
    make_payload(DAY_2, 1, "RT @desk: Lockdown in Delhi!"),
    make_payload(DAY_2, 8, "One"),
    make_payload(DAY_2, 8, "Two", datetime(2020, 2, 6)),
    make_payload(DAY_2, 99, "orphan"),
]
EXPECTED_CORPUS = [
    (DAY_1, 1, "lockdown in delhi", 1),
    (DAY_1, 2, "mumbai day 2", 0),
    (DAY_2, 1, "lockdown in delhi", 1),
    (DAY_2, 8, "one", 1),
    (DAY_2, 8, "two", 1),
]
EXPECTED_SUMMARY = [
    (DAY_1, 7, 4, 3, 3, 1, 1, 1),
    (DAY_2, 2, 2, 0, 3, 0, 3, 0),
    (DAY_3, 1, 0, 1, 0, 0, 0, 0),
]


@pytest.fixture
def posts(spark):
    return create_df(spark, schemas.POSTS, POSTS)


@pytest.fixture
def payloads(spark):
    return create_df(spark, schemas.PAYLOADS, PAYLOADS)


@pytest.fixture
def outputs(spark, tmp_path):
    return CurationOutputs(spark, str(tmp_path))


def assert_outputs_complete(outputs):
    assert_df_rows(
        outputs.ids.read(),
        [(DAY_1, 1), (DAY_1, 2), (DAY_1, 4), (DAY_1, 5), (DAY_2, 1), (DAY_2, 8)],
    )
    assert outputs.merged.read().count() == 7
    assert_df_rows(outputs.corpus.read(), EXPECTED_CORPUS)
    assert_df_rows(outputs.summary.read().drop("run_no"), EXPECTED_SUMMARY)


def test_builds_corpus_and_summary_without_writing(posts, payloads):
    assert_df_rows(build_corpus(posts, payloads), EXPECTED_CORPUS)
    assert_df_rows(summarize(posts, payloads), EXPECTED_SUMMARY)


def test_curate_writes_all_outputs(spark, posts, payloads, outputs):
    curate(posts, payloads, outputs)
    assert_outputs_complete(outputs)
    assert (
        outputs.ids.batches()
        == outputs.merged.batches()
        == outputs.corpus.batches()
        == {DAY_1, DAY_2}
    )
    merged_row = spark.read.parquet(outputs.merged.path).filter("tweet_id = 2").first()
    assert (merged_row.full_text, merged_row.user_location_raw.country_code) == (
        "Mumbai, day-2",
        "us",
    )
    assert (
        merged_row.user_location_country_code,
        merged_row.tweet_locations_country_code,
    ) == ("us", [None, "in"])
    assert {
        "created_at_x",
        "created_at_y",
        "user_id_x",
        "user_id_y",
        "geo_source",
        "lang",
    } <= set(merged_row.asDict())


def test_target_country_determines_rows_and_column_names(
    spark, posts, payloads, tmp_path
):
    outputs = CurationOutputs(spark, str(tmp_path), Country("us", "usa"))
    curate(posts, payloads, outputs)
    assert_df_rows(
        outputs.corpus.read().select("tweet_id", "is_user_usa_based"), [(1, 0), (3, 0)]
    )
    assert_df_rows(
        outputs.summary.read().select("usa_specific_tweets"), [(2,), (0,), (0,)]
    )


def test_payloads_join_across_batches_when_per_batch_is_false(spark, posts, outputs):
    curate(
        posts,
        create_df(spark, schemas.PAYLOADS, [make_payload("elsewhere", 1, "Hi")]),
        outputs,
        per_batch=False,
    )
    assert_df_rows(outputs.corpus.read(), [(DAY_1, 1, "hi", 1), (DAY_2, 1, "hi", 1)])


def test_incremental_runs_process_only_new_batches(posts, payloads, outputs):
    assert curate(posts, payloads, outputs, [DAY_1]) == RunReport([DAY_1], [], {})
    first_run_mtimes = get_file_mtimes(outputs.root)
    all_days = [DAY_1, DAY_2, DAY_3, DAY_4]
    assert curate(posts, payloads, outputs, all_days) == RunReport(
        [DAY_2, DAY_3], [DAY_1], {DAY_4: "no_input"}
    )
    second_run_mtimes = get_file_mtimes(outputs.root)
    assert first_run_mtimes.items() < second_run_mtimes.items()
    assert curate(posts, payloads, outputs, all_days).processed == []
    assert get_file_mtimes(outputs.root) == second_run_mtimes
    assert_outputs_complete(outputs)


@pytest.mark.parametrize(
    ("owner", "step"), [(BatchTable, "read"), (SummaryTable, "append")]
)
def test_rerun_recovers_from_interrupted_run_with_bad_input(
    spark, posts, payloads, outputs, owner, step
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    bad_posts_df = create_df(spark, schemas.POSTS, [*POSTS, make_post(0, DAY_3, 9)])
    bad_payloads_df = create_df(
        spark, schemas.PAYLOADS, [*PAYLOADS, make_payload(DAY_3, 9, "stray")]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(owner, step, raise_interrupt)
        curate(bad_posts_df, bad_payloads_df, outputs)
    assert DAY_3 in outputs.merged.batches()
    curate(posts, payloads, outputs)
    assert_outputs_complete(outputs)


def test_non_matching_posts_are_read_back_once_and_completed_batches_are_skipped(
    spark, outputs, tmp_path
):
    non_matching_posts = [
        make_post(i, DAY_1, i, mentions=["us"]) for i in range(100, 5100)
    ]
    tables = InputTables(
        spark,
        write_tables(tmp_path, posts=POSTS + non_matching_posts, payloads=PAYLOADS),
    )

    def run_curation():
        curate(tables.posts(), tables.payloads(), outputs, [DAY_1, DAY_2, DAY_3])

    # Non-matching posts are scanned three times: for batch sizing, deduplication and counting.
    assert count_rows_read(spark, run_curation) // len(non_matching_posts) == 3
    assert count_rows_read(spark, run_curation) == len(EXPECTED_SUMMARY)
    assert_df_rows(outputs.corpus.read(), EXPECTED_CORPUS)


@pytest.mark.parametrize(
    ("mentions", "counts"),
    [(["in"], (3, 3, 0, 3, 1, 0, 2)), (None, (3, 0, 3, 0, 0, 0, 0))],
    ids=["all posts match", "none does"],
)
def test_summary_counts_with_null_keys_missing_text_and_duplicates(
    spark, outputs, mentions, counts
):
    keys = [(DAY_1, 1), (DAY_1, 1), (DAY_1, 2), (DAY_1, None), (DAY_1, None), (None, 1)]
    posts = create_df(
        spark,
        schemas.POSTS,
        [make_post(seq, *key, mentions=mentions) for seq, key in enumerate(keys)],
    )
    payload_rows = [make_payload(*key, "text") for key in keys if key[1] != 2] + [
        make_payload(DAY_1, 2, None),
        make_payload(DAY_1, 2, ""),
    ]
    curate(
        posts, create_df(spark, schemas.PAYLOADS, payload_rows), outputs, [DAY_1, DAY_2]
    )
    assert_df_rows(outputs.summary.read().drop("run_no"), [(DAY_1, *counts)])


def test_reclean_rebuilds_identical_corpus(posts, payloads, outputs):
    curate(posts, payloads, outputs)
    outputs.corpus.rewrite([DAY_1, DAY_2], outputs.corpus.read().limit(0))
    assert outputs.corpus.read().isEmpty()
    resume.reclean(outputs)
    assert_outputs_complete(outputs)


def test_backfill_reprocesses_only_affected_batches_and_is_idempotent(
    spark, posts, payloads, outputs
):
    curate(posts, payloads.filter("id NOT IN (2, 99)"), outputs)
    day_2_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(outputs.root).items()
        if DAY_2 in path
    }
    report_df = upkeep.backfill(
        posts, payloads, payloads.filter("id IN (2, 99)"), outputs
    )
    assert_df_rows(
        report_df,
        [(DAY_1, 1, 1, 2, 2, 1), (DAY_2, 0, 3, 3, 0, 0), (DAY_3, 0, 0, 0, 0, 0)],
    )
    upkeep.backfill(posts, payloads, payloads.filter("id IN (2, 99)"), outputs)
    assert day_2_mtimes.items() < get_file_mtimes(outputs.root).items()
    assert_outputs_complete(outputs)


def test_purge_empties_affected_batch_without_rewriting_others(
    spark, posts, payloads, outputs
):
    outputs.corpus.replace(build_corpus(posts, payloads).filter("tweet_id <> 1"))
    day_1_mtimes = get_file_mtimes(f"{outputs.corpus.path}/file_name={DAY_1}")
    refetched_payloads = [
        make_payload(DAY_3, 8, None, datetime(2020, 3, 1)),
        make_payload(DAY_1, 2, "", datetime(2020, 3, 1)),
    ]
    withdrawn_ids_df = find_withdrawn_ids(
        create_df(spark, schemas.PAYLOADS, PAYLOADS + refetched_payloads)
    )
    assert_df_rows(
        upkeep.purge_posts(outputs, withdrawn_ids_df),
        [(DAY_1, 1, 0, 0, 1), (DAY_2, 2, 2, 1, 0)],
    )
    assert_df_rows(upkeep.purge_posts(outputs, withdrawn_ids_df), [(DAY_1, 1, 0, 0, 1)])
    assert get_file_mtimes(f"{outputs.corpus.path}/file_name={DAY_1}") == day_1_mtimes


def test_reclean_does_not_restore_purged_text(posts, payloads, outputs):
    curate(posts, payloads, outputs)
    original_columns = outputs.merged.read().columns
    upkeep.purge_posts(outputs, posts.filter("tweet_id IN (1, 8)"))
    resume.reclean(outputs)
    assert_df_rows(outputs.corpus.read(), [(DAY_1, 2, "mumbai day 2", 0)])
    assert sorted(outputs.merged.read().columns) == sorted(original_columns)


def test_purge_updates_summary_and_persists_after_backfill_and_csv_reclean(
    spark, posts, payloads, outputs
):
    def assert_purged():
        assert_df_rows(
            outputs.corpus.read(), [row for row in EXPECTED_CORPUS if row[1] != 1]
        )
        assert outputs.merged.read().filter("full_text LIKE '%Delhi%'").isEmpty()
        expected_summary = [
            (DAY_1, 7, 4, 3, 2, 2, 0, 1),
            (DAY_2, 2, 2, 0, 2, 1, 2, 0),
            EXPECTED_SUMMARY[2],
        ]
        assert_df_rows(outputs.summary.read().drop("run_no"), expected_summary)

    curate(posts, payloads, outputs, commit_rows=8)
    assert_outputs_complete(outputs)
    upkeep.purge_posts(outputs, posts.filter("tweet_id = 1"))
    assert_purged()
    upkeep.backfill(posts, payloads, payloads.filter("id = 2"), outputs)
    assert_purged()
    saved_file = {
        "file_name": DAY_1,
        "csv_text": "tweet_id,full_text,is_user_india_based\n1,Delhi,1\n2,Mumbai day 2,0",
    }
    resume.reclean_saved_files(
        create_df(spark, schemas.MERGED_FILES, [saved_file]), outputs
    )
    assert_purged()


def test_no_op_run_still_increments_run_number(spark, tmp_path):
    input_dir = write_tables(tmp_path, posts=[make_post(1, "en_geo_2020-04-02", 1)])
    assert queries.curate_incremental(spark, input_dir).first().run_no == 2
    assert queries.curate_restart_after_stop(spark, input_dir).first().finished_in == 2


def test_date_range_generates_batch_names(spark):
    assert len(DateRange("2020-02-01", "2020-04-30").batches(spark)) == 90
    assert DateRange("2020-02-01", "2020-02-01", with_update_batch=True).batches(
        spark
    ) == [DAY_1, UPDATE_BATCH]
    assert DateRange("2020-02-02", "2020-02-01").batches(spark) == []
    assert DateRange("29.2.2020", "1.3.2020", "d.M.yyyy").batches(spark) == [
        "en_geo_29.2.2020",
        "en_geo_1.3.2020",
    ]
