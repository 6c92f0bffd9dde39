"""Tests for streaming jobs with failures before commit and varying micro-batch boundaries."""

from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, lit

from placesieve import schemas
from placesieve.definitions import get_sql_definition
from placesieve.sources.tables import InputTables
from placesieve.streaming import queries
from placesieve.streaming.epochs import BucketedLog
from placesieve.streaming.feeds import (
    StreamReplay,
    read_archive_stream,
    read_parquet_stream,
)
from placesieve.streaming.fetching import FetchDeadlineStream
from placesieve.streaming.ingest import ArchiveStream
from placesieve.streaming.monitoring import CountryWindowStream, SessionStream
from tests import by_hand
from tests.support import (
    DAY_1,
    DAY_2,
    assert_df_rows,
    get_file_mtimes,
    create_df,
    make_payload,
    make_post,
    count_rows_read,
    run_sql,
    write_tables,
    make_zip_archive,
)


def run_and_fail_before_commit(job):
    """Run a job and inject a failure after a micro-batch is fully written but before it is committed."""
    original_apply = job.apply

    def apply_then_fail(batch_df, epoch):
        original_apply(batch_df, epoch)
        raise RuntimeError("stopped on purpose")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up()


def test_late_row_reads_only_one_extra_bucket_after_twenty_micro_batches(
    spark, tmp_path
):
    log = BucketedLog(spark, str(tmp_path), spark.range(1).schema)
    bucket = expr("id div 10")
    for epoch in range(20):
        log.put(spark.range(10 * epoch, 10 * epoch + 2, numPartitions=1), bucket, epoch)
    history = log.before(20, spark.range(5, 200, 190), bucket)
    assert_df_rows(history, [(0, 0), (1, 0), (190, 19), (191, 19)])
    assert len(history.inputFiles()) == 2 and log.read().count() == 40


def test_bucket_is_compacted_and_retried_epochs_are_idempotent(spark, tmp_path):
    log = BucketedLog(spark, str(tmp_path), spark.range(1).schema, max_loose=3)
    bucket = lit("today")
    for epoch in [0, 1, 2, 3, 3, 4, 5, 6, 6, 7]:
        batch_df = spark.range(epoch, epoch + 1, numPartitions=1)
        log.put(batch_df, bucket, epoch)
        history = log.before(epoch, batch_df, bucket)
        assert_df_rows(history, [(i, i) for i in range(epoch)])
        assert len(history.inputFiles()) <= 3
    assert_df_rows(log.read(), [(i, i) for i in range(8)])


def test_late_post_merges_sessions_at_exact_gap_without_reading_unrelated_days(
    spark, tmp_path
):
    midnight = datetime(2020, 2, 2)
    gap = timedelta(minutes=30)
    times = [
        midnight - gap,
        midnight + gap,
        midnight + 2 * gap + timedelta(microseconds=1),
    ]
    times += [midnight + timedelta(days=day, hours=12) for day in range(1, 20)] + [
        midnight
    ]
    input_dir = write_tables(
        tmp_path,
        posts=[
            make_post(n, DAY_1, n, user_id=1, created_at=ts)
            for n, ts in enumerate(times)
        ],
    )
    replay = StreamReplay(spark, deliveries=2)
    job = SessionStream(
        replay.stream(InputTables(spark, input_dir).posts(), expr("int(seq > 20)")),
        f"{tmp_path}/out",
    )
    replay.deliver(0)
    job.catch_up()
    unrelated_files = {
        Path(file): Path(file).read_bytes()
        for file in sorted(get_file_mtimes(tmp_path / "out/sessions"))[2:]
    }
    assert len(unrelated_files) == 18
    for file in unrelated_files:
        file.write_bytes(b"unreadable on purpose")
    replay.deliver(1)
    job.catch_up()
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    expected = [
        (1, times[0], times[1], 3, 3),
        *((1, ts, ts, 1, 1) for ts in times[2:-1]),
    ]
    assert_df_rows(job.read(), expected)


def test_72_hour_fetch_deadline_is_inclusive(spark, tmp_path):
    created_at = datetime(2020, 3, 7)
    epsilon = timedelta(microseconds=1)
    deadline = created_at + timedelta(hours=72)
    payloads = [
        make_payload(DAY_1, n, "text", ts)
        for n, ts in enumerate(
            [created_at - epsilon, created_at, deadline, deadline + epsilon]
        )
    ]
    input_dir = write_tables(
        tmp_path,
        posts=[make_post(n, DAY_1, n, created_at=created_at) for n in range(4)],
        payloads=payloads,
    )
    statuses = queries.stream_join_payloads(spark, input_dir).select(
        "tweet_id", "status"
    )
    assert_df_rows(statuses, enumerate(["overdue", "fetched", "fetched", "overdue"]))


def test_micro_batch_is_joined_once_and_close_does_not_scan_log(spark, tmp_path):
    def make_micro_batch(batch):
        ts = lit("2020-02-01").cast("timestamp_ntz")
        keys = spark.range(1000, numPartitions=1).select(
            lit(batch).alias("file_name"), col("id").alias("tweet_id")
        )
        payloads = keys.withColumns(
            {"fetched_at": ts, "full_text": lit("text")}
        ).repartition(2)
        return keys.withColumn("created_at", ts).unionByName(
            payloads, allowMissingColumns=True
        )

    job = FetchDeadlineStream(
        create_df(spark, schemas.POSTS, []),
        create_df(spark, schemas.PAYLOADS, []),
        str(tmp_path),
    )
    for epoch, batch in enumerate([DAY_1, DAY_2]):
        # All 2,000 rows are ingested, counted by batch, logged and joined; posts are read again to track pending ones.
        assert (
            2000
            <= count_rows_read(
                spark, partial(job.apply, make_micro_batch(batch), epoch)
            )
            < 4 * 2000 + 1000 + 100
        )
    assert count_rows_read(spark, job.close) <= 2000
    assert_df_rows(job.read().groupBy("status").count(), [("fetched", 2000)])


@pytest.mark.parametrize("odd", [False, True], ids=["none left waiting", "odd rows"])
def test_posts_and_payloads_join_exactly_once_across_micro_batches(
    spark, tmp_path, odd
):
    start = datetime(2020, 2, 1)
    deadline = datetime(2020, 2, 4)
    hour = timedelta(hours=1)
    posts = [
        [
            make_post(1, DAY_1, 1, created_at=start),
            make_post(2, DAY_1, 2, created_at=start),
        ],
        [make_post(9, DAY_1, 3, created_at=start)],
    ]
    posts[1] += [
        make_post(10, DAY_2, 4, created_at=start),
        make_post(11, DAY_1, 1, created_at=deadline),
    ]
    payloads = [
        [make_payload(DAY_1, 1, "a", start), make_payload(DAY_2, 4, None, start)],
        [make_payload(DAY_1, 2, "", deadline)] * 2,
    ]
    payloads[1] += [
        make_payload(DAY_1, 3, "b", deadline),
        make_payload(DAY_1, 1, "too late", deadline + hour),
    ]
    matches = [
        (DAY_1, 1, start, start, "a"),
        (DAY_2, 4, start, start, None),
        (DAY_1, 3, start, deadline, "b"),
    ]
    expected = [
        (*row, "fetched") for row in matches + [(DAY_1, 2, start, deadline, "")] * 2
    ]
    if odd:
        posts[0] += [
            make_post(3, None, 5, created_at=start),
            make_post(4, DAY_1, None, created_at=start),
            make_post(5, DAY_1, 6),
        ]
        posts[0] += [
            make_post(6, DAY_1, 7, created_at=start),
            make_post(7, DAY_1, 8, created_at=deadline),
        ]
        payloads[1] += [
            make_payload(None, 5, "c", deadline),
            make_payload(DAY_1, None, "d", deadline),
            make_payload(DAY_1, 1, "e", None),
        ]
        expected += [
            (DAY_1, 7, start, None, None, "overdue"),
            (DAY_1, 8, deadline, None, None, "overdue"),
        ]
    sources = {
        f"{tmp_path}/posts": (schemas.POSTS, posts),
        f"{tmp_path}/payloads": (schemas.PAYLOADS, payloads),
    }
    for batch_id in range(2):
        for source_dir, (schema, batches) in sources.items():
            create_df(spark, schema, batches[batch_id]).write.parquet(
                f"{source_dir}/{batch_id}"
            )
        streams = [
            read_parquet_stream(spark, source_dir, schema)
            for source_dir, (schema, _) in sources.items()
        ]
        job = FetchDeadlineStream(*streams, f"{tmp_path}/out")
        job.catch_up()
    job.close()
    assert_df_rows(job.read(), expected)


def test_redelivered_rows_are_deduplicated(spark, awkward_dir, tmp_path):
    posts = InputTables(spark, awkward_dir).posts()
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = CountryWindowStream(
        read_parquet_stream(spark, str(landing_dir), posts.schema), f"{tmp_path}/out"
    )
    for attempt in range(2):
        posts.write.parquet(f"{landing_dir}/{attempt}")
        job.catch_up()
    assert_df_rows(
        job.read(), run_sql(get_sql_definition("stream_country_windows"), awkward_dir)
    )


def test_zip_files_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job_args = read_archive_stream(spark, str(landing_dir)), f"{tmp_path}/out"
    # The malformed line and the corrupt archive are synthetic.
    (landing_dir / f"{DAY_1}.zip").write_bytes(
        make_zip_archive({f"{DAY_1}.json": '{"tweet_id": 1}\n\nbad\n{"tweet_id": 1}'})
    )
    run_and_fail_before_commit(ArchiveStream(*job_args))
    (landing_dir / f"{DAY_2}.zip").write_bytes(b"no zip")
    job = ArchiveStream(*job_args)
    job.catch_up()
    assert_df_rows(job.read(), [(DAY_1, 1, 0, 2, 1, 1), (DAY_2, 1, 1, 0, 0, 0)])
    assert_df_rows(job.posts.read().select("line_no", "tweet_id"), [(1, 1), (4, 1)])


def test_stream_ingest_archives(spark, data_dir):
    archives_by_batch = defaultdict(list)
    for archive in by_hand.unpack_archives(data_dir):
        archives_by_batch[archive["file_name"]].append(archive)
    expected = []
    for batch, archives in archives_by_batch.items():
        records = [
            by_hand.parse_post(line)
            for archive in archives
            for line in archive["lines"]
            if line.strip(" \t")
        ]
        ids = [record["tweet_id"] for record in records if record]
        rejected_count = sum(archive["content"] is None for archive in archives)
        expected.append(
            (
                batch,
                len(archives),
                rejected_count,
                len(ids),
                len(set(ids)),
                len(records) - len(ids),
            )
        )
    assert_df_rows(queries.stream_ingest_archives(spark, data_dir), expected)
