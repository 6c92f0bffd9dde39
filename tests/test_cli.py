"""End-to-end CLI tests on real files. The malformed line and corrupt archive are synthetic test data."""

import json
import shlex

import pytest
from pyspark.errors import PySparkException

from placesieve.cli import main
from placesieve.sinks.outputs import CurationOutputs
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    assert_df_rows,
    get_file_mtimes,
    make_zip_archive,
)

DUMP_JSONL = """{"tweet_id": "1", "user_location": {"country_code": "in"}, "tweet_locations": [{"country_code": "in"}]}
{"tweet_id": 2, "user_location": {}, "tweet_locations": []}
{"tweet_id": 2, "user_location": {}, "tweet_locations": [{"country_code": "in"}]}
cut off
"""


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that parses stdout as JSON. Inputs cover a readable, an empty, a corrupt and a missing day."""
    for name in ("dumps", "payloads"):
        (tmp_path / name).mkdir()
    (tmp_path / "dumps" / f"{DAY_1}.zip").write_bytes(
        make_zip_archive({f"{DAY_1}.json": DUMP_JSONL})
    )
    (tmp_path / "dumps" / f"{DAY_2}.zip").write_bytes(
        make_zip_archive({f"{DAY_2}.json": ""})
    )
    (tmp_path / "dumps" / f"{DAY_3}.zip").write_bytes(b"")
    (tmp_path / "payloads" / f"{DAY_1}.json").write_text(
        '{"id": 1, "full_text": "Stay home! #now"}\n'
    )

    def run_command(command: str) -> list[dict]:
        main(shlex.split(command.format(tmp_path)), spark)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


COMMON_ARGS = "--dumps {0}/dumps --output {0}/out --start 2020-02-01 --end 2020-02-04"
CURATE_COMMAND = f"curate {COMMON_ARGS} --payloads {{0}}/payloads"
PENDING_BATCHES = {DAY_3: "unreadable", DAY_4: "no_input"}


def test_builds_corpus_from_zip_files(spark, tmp_path, run):
    outputs = CurationOutputs(spark, f"{tmp_path}/out")
    assert run(f"export-ids {COMMON_ARGS}")[0]["pending"] == PENDING_BATCHES
    assert_df_rows(outputs.ids.read(), [(DAY_1, 1)])
    assert spark.read.parquet(outputs.quarantine_path("posts")).count() == 2
    assert run(CURATE_COMMAND) == [
        {"processed": [DAY_1, DAY_2], "skipped": [], "pending": PENDING_BATCHES}
    ]
    assert_df_rows(outputs.corpus.read(), [(DAY_1, 1, "stay home", 1)])
    quarantine_df = spark.read.parquet(outputs.quarantine_path("posts")).select(
        "file_name", "reason"
    )
    assert_df_rows(quarantine_df, [(DAY_1, "not_object"), (DAY_3, "unreadable")])

    (tmp_path / "dumps" / f"{DAY_3}.zip").write_bytes(
        make_zip_archive({f"{DAY_3}.json": DUMP_JSONL})
    )
    assert run(CURATE_COMMAND)[0]["pending"] == {
        DAY_3: "not_fetched",
        DAY_4: "no_input",
    }
    assert_df_rows(outputs.ids.read(), [(DAY_1, 1), (DAY_3, 1)])
    (tmp_path / "payloads" / f"{DAY_3}.json").write_text("")
    assert run(CURATE_COMMAND) == [
        {
            "processed": [DAY_3],
            "skipped": [DAY_1, DAY_2],
            "pending": {DAY_4: "no_input"},
        }
    ]
    expected_summary = [
        (DAY_1, 2, 1, 1, 1, 0, 1, 0, 1),
        (DAY_2, 0, 0, 0, 0, 0, 0, 0, 1),
        (DAY_3, 2, 1, 1, 0, 1, 0, 0, 3),
    ]
    assert_df_rows(outputs.summary.read(), expected_summary)
    assert [batch["corpus_rows"] for batch in run("status --output {0}/out")] == [
        1,
        0,
        0,
    ]

    run("export-merged --output {0}/out")
    run("reclean --saved-csv {0}/out/merged_csv --output {0}/again")
    assert_df_rows(
        CurationOutputs(spark, f"{tmp_path}/again").corpus.read(),
        [(DAY_1, 1, "stay home", 1)],
    )


def test_empty_json_dump_completes_its_batch(tmp_path, run):
    (tmp_path / "dumps" / f"{DAY_1}.json").write_text(DUMP_JSONL)
    (tmp_path / "dumps" / f"{DAY_2}.json").write_text("")
    assert run(f"{CURATE_COMMAND} --dump-type json")[0]["processed"] == [DAY_1, DAY_2]


def test_redo_reprocesses_completed_batches_along_with_new_ones(spark, tmp_path, run):
    run(CURATE_COMMAND)
    (tmp_path / "payloads" / f"{DAY_1}.json").write_text(
        '{"id": 1, "full_text": "Again"}\n' * 2
    )
    (tmp_path / "dumps" / f"{DAY_3}.zip").write_bytes(
        make_zip_archive({f"{DAY_3}.json": DUMP_JSONL})
    )
    (tmp_path / "payloads" / f"{DAY_3}.json").write_text("")
    assert run(f"{CURATE_COMMAND} --redo")[0]["processed"] == [DAY_1, DAY_2, DAY_3]
    expected_summary = [
        (DAY_1, 2, 1, 1, 2, 0, 2, 0, 1),
        (DAY_2, 0, 0, 0, 0, 0, 0, 0, 1),
        (DAY_3, 2, 1, 1, 0, 1, 0, 0, 2),
    ]
    assert_df_rows(
        CurationOutputs(spark, f"{tmp_path}/out").summary.read(), expected_summary
    )


def test_batches_with_existing_csv_output_are_skipped_or_only_recleaned(
    spark, tmp_path, run
):
    for subdir, day in [("cleaned", DAY_1), ("saved", DAY_1), ("saved", DAY_3)]:
        (tmp_path / subdir).mkdir(exist_ok=True)
        (tmp_path / subdir / f"{day}.csv").write_text(
            "tweet_id,full_text,is_user_india_based\n7,Saved!,0\n"
        )
    (report,) = run(
        f"{CURATE_COMMAND} --cleaned-csv {{0}}/cleaned --saved-csv {{0}}/saved"
    )
    assert report == {
        "processed": [DAY_2],
        "skipped": [DAY_1, DAY_3],
        "pending": {DAY_4: "no_input"},
    }
    assert_df_rows(
        CurationOutputs(spark, f"{tmp_path}/out").corpus.read(),
        [(DAY_3, 7, "saved", 0)],
    )


def test_extra_fields_are_written_to_merged_table(spark, tmp_path, run):
    (tmp_path / "dumps" / f"{DAY_1}.json").write_text(
        DUMP_JSONL.replace('"1",', '"1", "lang": "hi",')
    )
    (tmp_path / "payloads" / f"{DAY_1}.json").write_text(
        '{"id": 1, "lang": "en", "place": {"name": "A"}}'
    )
    run(
        f"{CURATE_COMMAND} --dump-type json --post-fields 'lang string' --payload-fields 'place struct<name: string>'"
    )
    merged_df = CurationOutputs(spark, f"{tmp_path}/out").merged.read()
    assert_df_rows(
        merged_df.select("lang_x", "lang_y", "place.name", "place_raw"),
        [("hi", "en", "A", None)],
    )


def test_failed_run_keeps_committed_batches(spark, tmp_path, run):
    (tmp_path / "dumps" / f"{DAY_1}.json").write_text(
        DUMP_JSONL.removesuffix("cut off\n")
    )
    (tmp_path / "dumps" / f"{DAY_2}.json").write_text("cut off")
    payload = {
        "id": 1,
        "id_str": "1",
        "geo": {"coordinates": [28.6, 77]},
        "place": {"country_code": "IN"},
    }
    (tmp_path / "payloads" / f"{DAY_1}.json").write_text(json.dumps(payload))
    per_batch_command = f"{CURATE_COMMAND} --dump-type json --strict --commit-gib 0"
    with pytest.raises(PySparkException, match="cut off"):
        run(per_batch_command)
    (tmp_path / "dumps" / f"{DAY_1}.json").write_text(
        "would stop the run if it were parsed again"
    )
    (tmp_path / "dumps" / f"{DAY_2}.json").write_text("")
    assert run(per_batch_command)[0]["processed"] == [DAY_2]
    merged_df = CurationOutputs(spark, f"{tmp_path}/out").merged.read()
    assert_df_rows(
        merged_df.select("id_str", "geo.coordinates", "place.country_code"),
        [("1", [28.6, 77.0], "IN")],
    )


def test_reclean_by_date_preserves_quarantined_rows_of_other_batches(
    spark, tmp_path, run
):
    outputs = CurationOutputs(spark, f"{tmp_path}/out")
    for day in (DAY_1, DAY_2, DAY_3):
        (tmp_path / f"{day}.csv").write_text(
            "tweet_id,full_text,is_user_india_based\n7,Saved!,0\nbroken\n"
        )
    for date in ("2020-02-01", "2020-02-02"):
        run(f"reclean --saved-csv {{0}} --output {{0}}/out --start {date} --end {date}")
    assert outputs.corpus.batches() == {DAY_1, DAY_2}
    assert_df_rows(
        spark.read.parquet(outputs.quarantine_path("merged")).select("file_name"),
        [(DAY_1,), (DAY_2,)],
    )


def test_incomplete_batch_resumes_from_merged_table(spark, tmp_path, run):
    outputs = CurationOutputs(spark, f"{tmp_path}/out")
    outputs.merged.replace(
        spark.createDataFrame([(DAY_4, 7, "Merged!", 0)], outputs.merged.schema)
    )
    assert run(f"{CURATE_COMMAND} --start 2020-02-04 --reuse-merged")[0]["skipped"] == [
        DAY_4
    ]
    assert_df_rows(outputs.corpus.read(), [(DAY_4, 7, "merged", 0)])


def test_missing_payload_directory_raises(run):
    with pytest.raises(FileNotFoundError):
        run(f"{CURATE_COMMAND}-mistyped")


def test_strict_mode_fails_before_writing_output(tmp_path, run):
    with pytest.raises(PySparkException, match="cut off"):
        run(f"{CURATE_COMMAND} --strict")
    assert not get_file_mtimes(tmp_path / "out")


def test_queries_can_be_listed_and_run(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert "pending_batches" in capsys.readouterr().out
    main(
        [
            "query",
            "pending_batches",
            "--data",
            sample_dir,
            "--output",
            f"{tmp_path}/plan",
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/plan").count() == 90
