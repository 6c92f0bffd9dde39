import csv
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from placesieve import schemas
from placesieve.sinks.outputs import CurationOutputs, corpus_schema
from tests.support import (
    DAY_1,
    DAY_2,
    assert_df_rows,
    get_file_mtimes,
    create_df,
    make_post,
)

EDGE_CASE_TEXTS = [
    'a, "b"',
    '"',
    '""',
    "back\\",
    '\\"',
    " edge ",
    "NA",
    "null",
    "#x",
    "\0",
    '\0"\0',
    "é😷",
    "'",
]


@pytest.fixture
def outputs(spark, tmp_path):
    return CurationOutputs(spark, str(tmp_path))


def corpus_rows(spark, *rows):
    return create_df(
        spark, corpus_schema(), (dict(zip(corpus_schema().names, row)) for row in rows)
    )


def test_corpus_csv_round_trips_in_spark_and_python_csv_reader(spark, outputs):
    rows = [(DAY_1, tweet_id, text, 1) for tweet_id, text in enumerate(EDGE_CASE_TEXTS)]
    outputs.corpus.replace(corpus_rows(spark, *rows))
    assert_df_rows(outputs.corpus.read(), rows)
    (path,) = get_file_mtimes(outputs.corpus.path)
    with open(path, newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == ["tweet_id", "full_text", "is_user_india_based"]
    assert sorted(record[1] for record in records) == sorted(EDGE_CASE_TEXTS)


def test_merged_csv_preserves_line_breaks_timestamps_and_nested_values(spark, outputs):
    texts = [*EDGE_CASE_TEXTS, "a\nb", "a\r\nb", "a\rb", "\n", None]
    timestamp = datetime(2020, 3, 8, 2, 30, 0, 1)
    rows = [
        make_post(
            n, DAY_1, n, mentions=["in", None], created_at=timestamp, full_text=text
        )
        for n, text in enumerate(texts)
    ]
    merged_df = create_df(
        spark, schemas.record(schemas.POSTS, full_text=schemas.STRING), rows
    )
    assert_df_rows(outputs.export_merged_csv(merged_df).read(), merged_df.collect())


def test_merged_tables_are_compressed_with_zstd(spark, outputs):
    outputs.merged.replace(corpus_rows(spark, (DAY_1, 1, "a", 1)))
    (path,) = get_file_mtimes(outputs.merged.path)
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"


def test_add_missing_does_not_overwrite_existing_id_list(spark, outputs):
    outputs.ids.add_missing(
        corpus_rows(spark, (DAY_1, 1)).select("file_name", "tweet_id")
    )
    outputs.ids.add_missing(
        corpus_rows(spark, (DAY_1, 2), (DAY_2, 3)).select("file_name", "tweet_id")
    )
    assert [
        Path(path).read_text() for path in sorted(get_file_mtimes(outputs.ids.path))
    ] == ["1\n", "3\n"]


@pytest.mark.parametrize("name", ["ids", "merged", "corpus"])
def test_rewrite_clears_batch_with_no_remaining_rows(spark, outputs, name):
    table = getattr(outputs, name)
    df = corpus_rows(
        spark, (DAY_1, 1, "a", 1), (DAY_2, 2, "b", 0), ("a/b", 3, "c", 0)
    ).select(*table.schema.names)
    table.replace(df)
    table.rewrite([DAY_1, "a/b", "never stored"], df.filter("tweet_id = 1"))
    assert_df_rows(
        table.read().select("file_name", "tweet_id"), [(DAY_1, 1), (DAY_2, 2)]
    )
    assert "never stored" not in table.batches()
