"""Queries that build each output from the input tables, write it to the shared workspace and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from placesieve.country import INDIA
from placesieve.operators import corpus, payloads, refine
from placesieve.operators.batches import STUDY_PERIOD, in_batches, outside_batches
from placesieve.operators.summary import summarize
from placesieve.schemas import STRING, record
from placesieve.sinks.batch_table import CSV
from placesieve.sinks.outputs import CurationOutputs
from placesieve.sources.tables import InputTables
from placesieve.storage import write_and_read
from placesieve.workspace import new_temp_path


def _build_wide_merged(tables: InputTables) -> DataFrame:
    return payloads.merge_payloads(
        refine.refine_matching_posts(tables.posts()), tables.payloads()
    )


def export_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each batch's post IDs for an external fetcher and read them back."""
    ids_table = CurationOutputs(spark, new_temp_path(spark, "id-lists")).ids
    ids_table.add_missing(
        refine.matching_posts(InputTables(spark, data_dir).posts()).select(
            "file_name", "tweet_id"
        )
    )
    return ids_table.read()


def sink_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ID lists and read them back as a fetcher would, as plain text lines without a header."""
    ids_table = CurationOutputs(spark, new_temp_path(spark, "id-lists")).ids
    ids_table.replace(
        refine.matching_posts(InputTables(spark, data_dir).posts()).select(
            "file_name", "tweet_id"
        )
    )
    return ids_table.read(record(file_name=STRING, tweet_id=STRING)).withColumnRenamed(
        "tweet_id", "line"
    )


def merge_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged table and return its main columns. Matching posts without a payload are retained."""
    merged_df = _build_wide_merged(InputTables(spark, data_dir))
    table = CurationOutputs(spark, new_temp_path(spark, "merged")).merged
    table.replace(merged_df)
    return table.read(merged_df.schema).select(
        "file_name",
        "tweet_id",
        "created_at_x",
        "user_id_x",
        INDIA.author_flag,
        INDIA.mention_flag,
        "fetched_at",
        "created_at_y",
        "user_id_y",
        "full_text",
        "lang",
    )


def sink_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested, timestamp and text values from the merged table after a CSV round trip."""
    table = CurationOutputs(spark, new_temp_path(spark, "merged")).export_merged_csv(
        _build_wide_merged(InputTables(spark, data_dir))
    )
    return table.read().select(
        "file_name",
        "tweet_id",
        col("user_location_raw.city").alias("user_city"),
        array_size("tweet_locations_raw").alias("mention_count"),
        INDIA.author_flag,
        "fetched_at",
        "full_text",
    )


def sink_corpus_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as CSV partitioned by batch, without intermediate outputs, and read it back."""
    tables = InputTables(spark, data_dir)
    table = CurationOutputs(spark, new_temp_path(spark, "corpus")).corpus
    table.replace(corpus.build_corpus(tables.posts(), tables.payloads()))
    return table.read()


def curate_from_shared_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the corpus, reusing text fetched for any batch across all batches."""
    tables = InputTables(spark, data_dir)
    corpus_df = corpus.build_corpus_from_store(tables.posts(), tables.payloads())
    table = CurationOutputs(spark, new_temp_path(spark, "corpus")).corpus
    table.replace(corpus_df)
    return table.read(corpus_df.schema)


def publish_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all batches as one CSV release dataset, deduplicated by post, and read it back."""
    tables = InputTables(spark, data_dir)
    release_df = corpus.build_release_corpus(tables.posts(), tables.payloads())
    return write_and_read(
        release_df, new_temp_path(spark, "release"), CSV.name, **CSV.options
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the summary CSV, which counts the posts remaining after each step per batch."""
    tables = InputTables(spark, data_dir)
    table = CurationOutputs(spark, new_temp_path(spark, "summary")).summary
    table.append(summarize(tables.posts(), tables.payloads()))
    return table.read().drop("run_no")


def sink_summary_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary after appending two runs: the study period first, then all remaining batches."""
    tables = InputTables(spark, data_dir)
    table = CurationOutputs(spark, new_temp_path(spark, "summary")).summary
    study_batches = STUDY_PERIOD.batches(spark)
    for batch_filter in (in_batches, outside_batches):
        table.append(
            summarize(
                batch_filter(tables.posts(), study_batches),
                batch_filter(tables.payloads(), study_batches),
            )
        )
    return table.read().drop("run_no")
