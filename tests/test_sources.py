"""Tests for the source readers. All malformed lines, files and archives are synthetic."""

import json
import zipfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, count_distinct, lit

from placesieve import schemas
from placesieve.analytics.audits import detect_schema_drift
from placesieve.operators.dedup import deduplicate_posts
from placesieve.sources import queries, rejects
from placesieve.sources.archives import audit_archives, parse_archives
from placesieve.sources.files import RawFolder
from placesieve.sources.json_lines import parse_payload_lines, parse_post_lines
from placesieve.sources.merged_csv import parse_merged_files
from placesieve.sources.unpacking import StorageError, examine_archive
from placesieve.task_storage import to_arrow_uri
from tests import by_hand
from tests.support import (
    DAY_1,
    DAY_2,
    assert_df_rows,
    create_df,
    read_table,
    sql_settings,
    make_zip_archive,
)

BIG_ID = 1_220_000_000_000_000_001


def lines(spark, *raw_lines):
    rows = (
        {"seq": seq, "file_name": DAY_1, "raw_line": line}
        for seq, line in enumerate(raw_lines)
    )
    return create_df(spark, schemas.RAW_LINES, rows)


def archives(spark, *contents):
    rows = (
        {"archive_id": i, "file_name": DAY_1, "zip_bytes": data}
        for i, data in enumerate(contents)
    )
    return create_df(spark, schemas.ARCHIVES, rows)


def test_string_and_numeric_ids_parse_without_precision_loss(spark):
    parsed = parse_post_lines(
        lines(spark, f'{{"tweet_id": {BIG_ID}}}', f'{{"tweet_id": "{BIG_ID}"}}')
    )
    assert_df_rows(parsed.select("tweet_id", "reason"), [(BIG_ID, None)] * 2)


def test_invalid_lines_get_first_matching_reject_reason(spark):
    reasons = {
        '{"tweet_id": 1': "not_object",
        '{"tweet_id": 1} tail': "not_object",
        '{"tweet_id": 1}] tail': "not_object",
        '{"tweet_id": 1}, {"tweet_id": 2}': "not_object",
        "{'tweet_id': 1}": "not_object",
        '[{"tweet_id": 1}]': "not_object",
        '"{\\"tweet_id\\": 1}"': "not_object",
        "null": "not_object",
        "{}": "missing_id",
        '{"tweet_id": null, "geo": {"tweet_id": 1}}': "missing_id",
        '{"Tweet_ID": 1}': "missing_id",
        '{"tweet_id": 1.0}': "bad_id",
        '{"tweet_id": -1}': "bad_id",
        '{"tweet_id": "1\\n"}': "bad_id",
        '{"tweet_id": "9223372036854775808"}': "bad_id",
    }
    parsed = parse_post_lines(lines(spark, "", " \t", *reasons))
    assert_df_rows(parsed.select("raw_line", "reason"), reasons.items())


def test_type_mismatch_nulls_only_the_affected_value(spark):
    mistyped = {
        "tweet_id": 1,
        "geo": [],
        "place": {"country_code": 5, "city": "A"},
        "tweet_locations": [3, {"city": "B"}],
    }
    parsed = parse_post_lines(lines(spark, json.dumps(mistyped)))
    assert_df_rows(
        parsed.select("geo", "place.*", "tweet_locations.city"),
        [(None, None, None, None, "A", [None, "B"])],
    )


@pytest.mark.parametrize("escaped", [True, False])
def test_unicode_is_preserved_regardless_of_jvm_charset(spark, escaped):
    texts = ["", "plain", 'é "घर"\n\\', "a😷" * 20_000]
    raw = [
        json.dumps(
            {"tweet_id": 1, "tweet_locations": [None, {"city": t}]},
            ensure_ascii=escaped,
        )
        for t in texts
    ]
    assert_df_rows(
        parse_post_lines(lines(spark, *raw)).select("tweet_locations.city"),
        [([None, t],) for t in texts],
    )


def test_timestamps_convert_to_utc_during_session_time_zone_dst_gap(spark):
    timestamps = [
        "Sun Mar 08 02:30:00 +0000 2020",
        "Sun Mar 08 08:00:00 +0530 2020",
        "Sun Mar 08 25:00:00 +0000 2020",
    ]
    parsed = parse_payload_lines(
        lines(spark, *(f'{{"id": 1, "created_at": "{ts}"}}' for ts in timestamps))
    )
    assert_df_rows(
        parsed.select("created_at"), [(datetime(2020, 3, 8, 2, 30),)] * 2 + [(None,)]
    )


def test_fields_added_to_schema_are_parsed(spark):
    schema = schemas.record(schemas.POST_JSON, lang=schemas.STRING)
    assert (
        parse_post_lines(lines(spark, '{"lang": "hi", "tweet_id": 1}'), schema)
        .first()
        .lang
        == "hi"
    )


def test_load_quarantines_invalid_lines_or_raises_in_strict_mode(spark, tmp_path):
    parsed = parse_post_lines(lines(spark, '{"tweet_id": 1}', "oops"))
    assert rejects.load(parsed, f"{tmp_path}/bad").count() == 1
    assert_df_rows(
        spark.read.parquet(f"{tmp_path}/bad"), [(1, DAY_1, "not_object", "oops")]
    )
    with pytest.raises(PySparkException, match=f"bad line in batch {DAY_1}"):
        rejects.load(parsed, f"{tmp_path}/strict", strict=True)


def test_missing_files_return_empty_dataframes_with_same_schema(spark, tmp_path):
    missing_dir = f"{tmp_path}/nowhere"
    posts = rejects.filter_valid_rows(
        parse_post_lines(RawFolder(spark, missing_dir, "json").lines([DAY_1]))
    )
    assert (
        posts.drop("seq").dtypes
        == create_df(spark, schemas.POSTS, []).drop("seq").dtypes
    )
    assert posts.isEmpty()
    assert parse_archives(RawFolder(spark, missing_dir, "zip").archives()).isEmpty()
    assert parse_merged_files(
        RawFolder(spark, missing_dir, "csv").csv_texts()
    ).isEmpty()


def test_deduplication_keeps_first_line_across_file_splits(spark, tmp_path):
    jsonl = "".join(
        f'{{"tweet_id": {line % 500}, "user_id": {line}}}\r\n' for line in range(3_000)
    )
    (tmp_path / f"{DAY_1}.json").write_text(jsonl, newline="")
    (tmp_path / f"{DAY_2}.json").write_text("never read")
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "6k"}):
        raw = RawFolder(spark, str(tmp_path), "json").lines([DAY_1])
        assert raw.rdd.getNumPartitions() > 10
        deduplicated = deduplicate_posts(parse_post_lines(raw)).select(
            "file_name", "tweet_id", "user_id"
        )
        assert_df_rows(deduplicated, [(DAY_1, i, i) for i in range(500)])


def test_archive_with_corrupt_last_block_yields_no_lines(spark):
    valid_zip = make_zip_archive(
        {f"{DAY_1}.json": '{"tweet_id": 1}\n' * 150_000 + "last"}, zipfile.ZIP_STORED
    )
    corrupted = archives(spark, valid_zip.replace(b"last", b"lost"))
    assert_df_rows(
        parse_archives(corrupted).select("line_no", "reason"), [(None, "unreadable")]
    )


def test_archive_audit_tolerates_any_single_byte_corruption(spark):
    methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    valid_zips = [
        make_zip_archive({f"{DAY_1}.json": '{"tweet_id": 1}\n' * 3}, method)
        for method in methods
    ]
    corrupted = [
        data[:i] + bytes([data[i] ^ 0xFF]) + data[i + 1 :]
        for data in valid_zips
        for i in range(len(data))
    ]
    outcomes = {
        (row.status, row.line_count)
        for row in audit_archives(archives(spark, *corrupted)).collect()
    }
    assert outcomes == {("ok", 3), ("unreadable", None), ("no_member", None)}


def test_large_zip_file_preserves_line_numbers(spark, tmp_path):
    batch = "a b+c%20"
    jsonl = "\n".join(
        f'{{"tweet_id": {line}, "filler": "{"é" * 100}"}}' for line in range(1, 12_001)
    )
    (tmp_path / f"{batch}.zip").write_bytes(
        make_zip_archive({"other.json": "ignored", f"{batch}.json": jsonl})
    )
    parsed = parse_archives(RawFolder(spark, str(tmp_path), "zip").archives())
    assert_df_rows(
        parsed.groupBy("file_name", col("line_no") == col("tweet_id")).count(),
        [(batch, True, 12_000)],
    )


def test_csv_records_are_parsed_with_per_file_headers(spark, tmp_path):
    long_text = 'a ""b"", \\\n' * 30_000
    csv_text = (
        f'tweet_id,full_text\n1,NA\n2," x\ny "\n3,""\n4,"{long_text}"\n5\nx,y\n6,"cut'
    )
    (tmp_path / f"{DAY_1}.csv").write_text(csv_text)
    (tmp_path / f"{DAY_2}.csv").write_bytes(
        '"full_text",tweet_id\r\n5" wide,7\r\n'.encode("utf-8-sig")
    )
    parsed = parse_merged_files(RawFolder(spark, str(tmp_path), "csv").csv_texts())
    expected_valid = [
        (1, "NA"),
        (2, " x\ny "),
        (3, None),
        (4, long_text.replace('""', '"')),
        (7, '5" wide'),
    ]
    assert_df_rows(
        rejects.filter_valid_rows(parsed).select("tweet_id", "full_text"),
        expected_valid,
    )
    expected_rejected = [
        ("field_count", "5"),
        ("bad_id", "x,y"),
        ("unclosed_quote", '6,"cut'),
    ]
    assert_df_rows(
        rejects.filter_rejected_rows(parsed).select("reason", "raw_line"),
        expected_rejected,
    )


def test_large_csv_is_split_on_record_boundaries(spark, tmp_path):
    text = '1,""é""\n' * 100
    csv_text = "tweet_id,full_text\n" + "".join(f'{n},"{text}"\n' for n in range(4_000))
    (tmp_path / f"{DAY_1}.csv").write_text(csv_text, encoding="utf-8")
    blocks = RawFolder(spark, str(tmp_path), "csv").csv_texts()
    assert blocks.count() > 2
    counts = (
        parse_merged_files(blocks)
        .groupBy("reason", "full_text")
        .agg(count("*"), count_distinct("tweet_id"))
    )
    assert_df_rows(counts, [(None, text.replace('""', '"'), 4_000, 4_000)])


def test_unescaped_quote_in_large_csv_drops_no_records(spark, tmp_path):
    text = "a line\n" * 30
    csv_text = 'tweet_id,full_text\n0,5" wide\n1,"ab"cd\n' + "".join(
        f'{n},"{text}"\n' for n in range(2, 20_000)
    )
    (tmp_path / f"{DAY_1}.csv").write_text(csv_text)
    blocks = RawFolder(spark, str(tmp_path), "csv").csv_texts()
    assert blocks.count() > 3
    counts = parse_merged_files(blocks).groupBy("reason", "full_text").count()
    assert_df_rows(
        counts, [(None, '5" wide', 1), (None, "abcd", 1), (None, text, 19_998)]
    )


def test_archive_path_and_bytes_give_same_result_and_storage_errors_propagate(tmp_path):
    valid_zip = make_zip_archive(
        {f"{DAY_1}.json": '{"tweet_id": 1}\n' * 3}, zipfile.ZIP_BZIP2
    )
    path = tmp_path / "dump.zip"
    corrupted = [
        valid_zip[:i] + bytes([valid_zip[i] ^ 0xFF]) + valid_zip[i + 1 :]
        for i in range(len(valid_zip))
    ]
    for content in [valid_zip, b"", valid_zip[:10], *corrupted]:
        path.write_bytes(content)
        from_storage = list(
            examine_archive({"file_name": DAY_1, "path": path.as_uri()})
        )
        assert from_storage == list(
            examine_archive({"file_name": DAY_1, "content": content})
        )
    for unreachable_uri in (
        "unknown://bucket/dump.zip",
        (tmp_path / "gone.zip").as_uri(),
    ):
        with pytest.raises(StorageError):
            list(examine_archive({"file_name": DAY_1, "path": unreachable_uri}))
    assert to_arrow_uri("s3a://bucket/dump.zip") == "s3://bucket/dump.zip"


@pytest.mark.parametrize("allowed", [None, "true", "false"])
def test_duplicate_keys_and_negative_zero_parse_consistently_across_session_configs(
    spark, allowed
):
    session = spark.newSession()
    if allowed:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", allowed)
    expected = {
        '{"tweet_id":2,"extra":{"a":1,"a":2}}': (2, None, None),
        '{"tweet_id":"x","tweet_id":3}': (3, None, None),
        '{"tweet_id":4,"tweet_id":4} tail': (None, None, "not_object"),
        '{"tweet_id":4,"a":NaN}': (None, None, "not_object"),
        '{"tweet_id":4,"a":"\\q"}': (None, None, "not_object"),
        '{"tweet_id":-0}': (None, None, "bad_id"),
        '{"geo_source":"\\":-0,","tweet_id":0,"extra":{"a":[-0,1e-0]}}': (
            0,
            '":-0,',
            None,
        ),
    }
    raw = lines(session, *expected)
    assert_df_rows(
        parse_post_lines(raw).select("tweet_id", "geo_source", "reason"),
        expected.values(),
    )
    drift = detect_schema_drift(raw.withColumn("feed", lit("posts"))).select(
        "json_key", "json_type", "share"
    )
    assert_df_rows(
        drift,
        [
            ("tweet_id", "number", 1.0),
            ("extra", "object", 0.5),
            ("geo_source", "string", 0.25),
        ],
    )


def test_load_materializes_only_requested_columns(spark, tmp_path):
    loaded = rejects.load(
        parse_post_lines(lines(spark, '{"tweet_id": 1}')), f"{tmp_path}/bad", "tweet_id"
    )
    assert_df_rows(loaded, [(1,)])
    assert "city" not in spark.read.parquet(*loaded.inputFiles()).schema.simpleString()


def test_scan_zipped_json(spark, data_dir):
    expected = [
        (
            *(row[name] for name in ("archive_id", "line_no", "file_name", "tweet_id")),
            row["user_location"]["country_code"],
            row["user_location"]["city"],
            None if row["tweet_locations"] is None else len(row["tweet_locations"]),
        )
        for row in by_hand.read_archived_posts(data_dir)
    ]
    assert_df_rows(queries.scan_zipped_json(spark, data_dir), expected)


def test_archive_audit(spark, data_dir):
    expected, first_ids = [], {}
    for archive in by_hand.unpack_archives(data_dir):
        dedup_key = archive["file_name"], archive["zip_bytes"]
        sizes = (
            (None, None)
            if archive["content"] is None
            else (len(archive["content"]), len(archive["lines"]))
        )
        duplicate_of = first_ids.get(dedup_key)
        expected.append(
            (
                archive["archive_id"],
                archive["file_name"],
                archive["status"],
                *sizes,
                duplicate_of,
            )
        )
        first_ids.setdefault(dedup_key, archive["archive_id"])
    assert_df_rows(queries.archive_audit(spark, data_dir), expected)


def test_scan_merged_csv(spark, data_dir):
    assert_df_rows(
        queries.scan_merged_csv(spark, data_dir), by_hand.read_merged_records(data_dir)
    )


def test_profile_merged(spark, data_dir):
    counts = Counter()
    for _, batch, _, author, mention, text in by_hand.read_merged_records(data_dir):
        counts.update(
            (batch, metric)
            for metric in (
                "row",
                f"mention {mention}",
                f"author {author}",
                text and "text",
            )
        )
    metrics = "row", "mention 1", "mention 0", "author 1", "author 0", None
    batches = {file["file_name"] for file in read_table(data_dir, "merged_files")}
    expected = [
        (batch, *(counts[batch, metric] for metric in metrics)) for batch in batches
    ]
    assert_df_rows(queries.profile_merged(spark, data_dir), expected)
