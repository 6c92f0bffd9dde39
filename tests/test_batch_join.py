"""Tests for the join that co-partitions its inputs by batch."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, spark_partition_id, when

from placesieve.operators import batch_join
from placesieve.operators.batch_join import copartition_by_batch, join_dealt
from placesieve.operators.dedup import POST_KEY
from placesieve.plans import queries
from tests.support import (
    assert_df_rows,
    assert_same_rows,
    count_rows_read,
    sql_settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_splits_large_batches_and_hot_keys_without_changing_results(spark, monkeypatch):
    monkeypatch.setattr(batch_join, "_MOST_ROWS", 1000)
    keys = [(tweet_id, "large") for tweet_id in range(6000)] + [
        (0, "é's"),
        (1, "é's"),
        (None, "é's"),
        (1, None),
    ]
    left_df = spark.createDataFrame(
        [(*key, repr(key)) for key in keys],
        "tweet_id long, file_name string, post string",
    )
    # ID 0 is a hot key in every input partition. ID 1 fills a single one, so some of its salt buckets stay empty.
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    right_df = (
        spark.range(8000, numPartitions=8)
        .select(skewed_key.alias("tweet_id"), lit("large").alias("file_name"), "id")
        .union(spark.range(2500, numPartitions=1).select(lit(1), lit("large"), "id"))
        .union(
            spark.createDataFrame(
                [(1, "é's", 1), (None, "é's", 2), (1, None, 3), (1, "stray", 4)]
            )
        )
    )
    with sql_settings(spark, NO_BROADCAST_CONF):
        joined_df = join_dealt(
            *copartition_by_batch(left_df, right_df, POST_KEY), POST_KEY
        )
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in rows], left_df.join(right_df, POST_KEY, "left").collect()
    )
    partition_ids = [row.task for row in rows]
    assert len({row.task for row in rows if row[:2] == (0, "large")}) >= 3
    assert len({row.task for row in rows if row.file_name == "é's"}) == 1
    assert max(map(partition_ids.count, set(partition_ids))) < 4500


@pytest.mark.parametrize(
    ("repeated", "repeats", "searched"),
    [(0, 1000, 0), (0, 1001, 1001), (None, 1001, 1001)],
)
def test_hot_key_detection_scans_only_candidate_batches(
    spark, tmp_path, monkeypatch, repeated, repeats, searched
):
    monkeypatch.setattr(batch_join, "_MOST_ROWS", 1000)
    keys = (
        [(tweet_id, "large") for tweet_id in range(8000)]
        + [(repeated, "crowded")] * repeats
        + [(0, None)]
    )
    schema = "tweet_id long, file_name string"
    path = f"{tmp_path}/many"
    spark.createDataFrame(keys, schema).withColumn("text", lit("x")).write.partitionBy(
        "file_name"
    ).parquet(path)
    left_df = spark.createDataFrame(
        [(0, "large"), (repeated, "crowded"), (0, None), (0, "unfetched")], schema
    )
    right_df, rows = spark.read.parquet(path), []

    def run_join():
        rows.extend(
            join_dealt(
                *copartition_by_batch(left_df, right_df, POST_KEY), POST_KEY
            ).collect()
        )

    with sql_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.parquet.filterPushdown": "false"}
    ):
        rows_read = count_rows_read(spark, run_join)
    assert_same_rows(rows, left_df.join(right_df, POST_KEY, "left").collect())
    # Every row is read once for the count and once for the join.
    assert rows_read == pytest.approx(2 * len(keys) + searched, abs=10)


def test_handles_empty_inputs(spark):
    left_df = spark.createDataFrame([(1, "a")], POST_KEY)
    right_df = left_df.withColumn("text", lit("x"))
    for left_count, right_count, expected in [
        (1, 0, [(1, "a", None)]),
        (0, 1, []),
        (0, 0, []),
    ]:
        assert_df_rows(
            join_dealt(
                *copartition_by_batch(
                    left_df.limit(left_count), right_df.limit(right_count), POST_KEY
                ),
                POST_KEY,
            ),
            expected,
        )


@pytest.mark.parametrize(
    "query", [queries.backfill_late_payloads, queries.curate_restart_after_stop]
)
def test_merge_shuffles_posts_and_texts_once_and_never_flattened_locations(
    spark, awkward_dir, query, monkeypatch, capsys
):
    shuffle_counts = []
    original_save = DataFrameWriter.save

    def explain_and_save(writer, path, *args, **options):
        if path.endswith("/merged"):
            writer._df.explain("formatted")
            exchange_inputs = re.findall(
                r"\) Exchange\nInput.*", capsys.readouterr().out
            )
            shuffle_counts.append(
                [
                    sum(column in line for line in exchange_inputs)
                    for column in ("geo_source", "full_text", "geo_city")
                ]
            )
        original_save(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    with sql_settings(spark, NO_BROADCAST_CONF):
        query(spark, awkward_dir)
    assert shuffle_counts == [[1, 1, 0], [1, 1, 0]]
