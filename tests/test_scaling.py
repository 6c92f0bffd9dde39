"""Use small datasets to test query plan properties that only matter at scale."""

import itertools
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    raise_error,
    sha2,
    spark_partition_id,
    when,
)

from placesieve import workspace
from placesieve.analytics import authors
from placesieve.definitions import get_sql_definition
from placesieve.operators.batches import (
    create_batch_names_df,
    in_batches,
    outside_batches,
)
from placesieve.operators.corpus import build_corpus
from placesieve.operators.joins import join_many_to_one
from placesieve.operators.pairs import generate_item_pairs
from placesieve.operators.payloads import merge_payloads
from placesieve.plans.curation import curate
from placesieve.session import unsorted_writes
from placesieve.sinks.outputs import CurationOutputs
from placesieve.sources import queries as sources
from placesieve.sources.archives import parse_archives
from placesieve.sources.json_lines import parse_post_lines
from placesieve.sources.rejects import filter_valid_rows
from placesieve.sources.tables import InputTables
from tests.support import assert_df_rows, run_sql, sql_settings

# Lower the thresholds so that Spark treats a few thousand rows as a large dataset.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_corpus_query_plan_is_optimized(spark, sample_dir, plan_of):
    tables = InputTables(spark, sample_dir)
    plan = plan_of(build_corpus(tables.posts(), tables.payloads()))
    assert (
        "row_number(), 1, Partial" in plan
    ), "copies must be dropped before the shuffle"
    assert plan.count("https?://") == 1, "texts must be cleaned once"
    assert "city" not in "".join(
        re.findall("ReadSchema.*", plan)
    ), "unused location fields must not be read"
    assert "Python" not in plan


def test_json_lines_are_parsed_once(spark, sample_dir, plan_of):
    plan = plan_of(
        filter_valid_rows(
            parse_post_lines(InputTables(spark, sample_dir).post_lines())
        ).where("user_id > 0")
    )
    assert plan.count("parseJson") == 1


def test_batch_filters_handle_special_characters(spark):
    names = ["it's", "a\\b", "${x}", "é漢", ""]
    batches_df = create_batch_names_df(spark, [*names, "other"])
    assert_df_rows(in_batches(batches_df, names), [(name,) for name in names])
    assert_df_rows(outside_batches(batches_df, names), [("other",)])
    assert (
        in_batches(batches_df, []).count(),
        outside_batches(batches_df, []).count(),
    ) == (0, 6)


def test_date_range_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert "PushedFilters: [In(file_name" in plan_of(
        sources.scan_date_range(spark, sample_dir)
    )


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one id."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    text = sha2(col("id").cast("string"), 256).alias("text")
    return spark.range(30_000, numPartitions=8).select(
        key.alias("id"), lit("a").alias("file_name"), text
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, hot_rows, plan_of):
    with sql_settings(spark, LARGE_SCALE_CONF):
        joined_df = join_many_to_one(hot_rows, hot_rows.groupBy("id").count(), ["id"])
        result_df = (
            joined_df.groupBy("id")
            .agg(F.max("text"), F.sum("count").alias("pairs"))
            .where("pairs > 1")
        )
        assert [row.pairs for row in result_df.collect()] == [10_000**2]
        assert "skew=true" in plan_of(result_df)


def test_merge_spreads_skewed_payload_key_across_partitions(spark, hot_rows):
    posts = (
        spark.range(30_000)
        .select(col("id").alias("tweet_id"), lit("a").alias("file_name"))
        .distinct()
    )
    with sql_settings(spark, LARGE_SCALE_CONF):
        merged_pdf = (
            merge_payloads(posts, hot_rows)
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert (len(merged_pdf), merged_pdf["text"].count()) == (39_999, 30_000)
    assert (
        merged_pdf[merged_pdf["tweet_id"] == 0]["task"].value_counts().max()
        == 10_000 / 8
    )


def test_merge_keeps_post_with_skewed_id_in_batch_without_payloads(spark, hot_rows):
    posts = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "a"), (3, "a")], ["tweet_id", "file_name"]
    )
    counts_df = (
        merge_payloads(posts, hot_rows)
        .groupBy("tweet_id", "file_name")
        .agg(count("*"), count("text"))
    )
    assert_df_rows(
        counts_df,
        [(0, "a", 10_000, 10_000), (0, "b", 1, 0), (1, "a", 1, 1), (3, "a", 1, 0)],
    )


def test_merge_payloads_is_lazy(spark):
    failing_key = (
        when(col("id") >= 0, raise_error("was read")).otherwise(col("id")).alias("id")
    )
    unreadable_df = spark.range(3).select(failing_key, lit("a").alias("file_name"))
    assert merge_payloads(
        unreadable_df.withColumnRenamed("id", "tweet_id"), unreadable_df
    ).columns


def test_curate_deduplicates_and_cleans_once_without_caching(
    spark, awkward_dir, tmp_path, monkeypatch
):
    plans, original_save = [], DataFrameWriter.save

    def explain_and_save(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    tables = InputTables(spark, awkward_dir)
    curate(tables.posts(), tables.payloads(), CurationOutputs(spark, str(tmp_path)))
    assert [
        sum(marker in plan for plan in plans)
        for marker in ("row_number()", "https?://", "InMemoryTable")
    ] == [1, 1, 0]
    assert not any(
        "Exchange" in plan for plan in plans if "https?://" in plan
    ), "the corpus needs no shuffle"


@pytest.mark.parametrize(
    ("chosen", "limit"),
    [({}, "3"), ({"spark.sql.optimizer.plannedWrite.enabled": "true"}, "0")],
)
def test_write_sort_is_skipped_only_when_planned_write_is_disabled(
    spark, chosen, limit
):
    with sql_settings(spark, chosen):
        original_conf = spark.conf.getAll
        with unsorted_writes(spark, folders=2):
            assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == limit
        assert spark.conf.getAll == original_conf


def test_archives_are_decompressed_once(spark, awkward_dir, plan_of):
    parsed_df = parse_archives(InputTables(spark, awkward_dir).post_archives()).select(
        "tweet_id"
    )
    parsed_df.collect()
    assert "ReusedExchange" in plan_of(parsed_df)


@pytest.mark.parametrize(
    ("name", "report"),
    [
        ("resolve_post_origin", authors.resolve_post_origin),
        ("author_country_history", authors.country_history),
        ("author_moves", authors.weekly_moves),
        ("author_concentration", authors.concentration),
    ],
)
def test_author_reports_match_sql_with_many_slices(spark, awkward_dir, name, report):
    assert_df_rows(
        report(InputTables(spark, awkward_dir).posts(), slices=120),
        run_sql(get_sql_definition(name), awkward_dir),
    )


def test_long_array_generates_all_pairs_across_multiple_partitions(spark):
    items_df = spark.createDataFrame(
        [(list(range(100)),), ([7],), ([],)], "items array<int>"
    )
    pairs = (
        generate_item_pairs(items_df).withColumn("task", spark_partition_id()).collect()
    )
    assert sorted(row[:2] for row in pairs) == list(
        itertools.combinations(range(100), 2)
    )
    assert len({row.task for row in pairs}) > 1


def test_materialize_writes_to_shared_folder(spark):
    (file,) = workspace.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert workspace.get_shared_folder(spark).removeprefix("file:") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
