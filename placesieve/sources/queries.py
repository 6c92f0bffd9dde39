"""Queries that run the readers on a data folder's raw tables. Rejected rows are quarantined in the shared folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from placesieve.operators import summary
from placesieve.operators.batches import STUDY_PERIOD, combine_batch_counts, in_batches
from placesieve.sources import rejects
from placesieve.sources.archives import audit_archives, parse_archives
from placesieve.sources.json_lines import parse_payload_lines, parse_post_lines
from placesieve.sources.merged_csv import parse_merged_files
from placesieve.sources.tables import InputTables
from placesieve.storage import write_and_read
from placesieve.workspace import new_temp_path


def _load_with_quarantine(parsed_df: DataFrame, *columns: Column | str) -> DataFrame:
    return rejects.load(
        parsed_df, new_temp_path(parsed_df.sparkSession, "quarantine"), *columns
    )


def _mention_count() -> Column:
    return array_size("tweet_locations").alias("mention_count")


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extracted dumps and return the valid lines as typed posts."""
    return _load_with_quarantine(
        parse_post_lines(InputTables(spark, data_dir).post_lines()),
        "seq",
        "file_name",
        "tweet_id",
        "created_at",
        "user_id",
        col("user_location.country_code").alias("user_country"),
        col("geo.country_code").alias("geo_country"),
        col("place.country_code").alias("place_country"),
        _mention_count(),
    )


def scan_payload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fetched payload files and return the valid lines as typed rows."""
    parsed_df = parse_payload_lines(InputTables(spark, data_dir).payload_lines())
    return _load_with_quarantine(
        parsed_df,
        "seq",
        "file_name",
        "id",
        "created_at",
        "user_id",
        "retweeted_status_id",
        "full_text",
        "lang",
    )


def scan_zipped_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the zipped dumps and return the valid lines with their archive ID and line number."""
    return _load_with_quarantine(
        parse_archives(InputTables(spark, data_dir).post_archives()),
        "archive_id",
        "line_no",
        "file_name",
        "tweet_id",
        col("user_location.country_code").alias("user_country"),
        col("user_location.city").alias("user_city"),
        _mention_count(),
    )


def scan_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the posts of the study period's daily batches in a single pruned scan."""
    posts_df = in_batches(
        InputTables(spark, data_dir).posts(), STUDY_PERIOD.batches(spark)
    )
    return posts_df.select(
        "seq", "file_name", "tweet_id", "created_at", "user_id", _mention_count()
    )


def scan_merged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, flags and raw text of each valid record in the merged CSV files."""
    return _load_with_quarantine(
        parse_merged_files(InputTables(spark, data_dir).merged_files())
    ).drop("record_no")


def profile_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts, flag frequencies and missing-text counts for each batch that has merged CSV files."""
    files_df = InputTables(spark, data_dir).merged_files()
    profile_df = summary.profile_merged(
        rejects.filter_valid_rows(parse_merged_files(files_df))
    )
    return combine_batch_counts(files_df.select("file_name"), profile_df)


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archives are valid, corrupt, missing their dump file, empty or duplicates."""
    return audit_archives(InputTables(spark, data_dir).post_archives())


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the post and payload lines that would fail strict mode and return them with the rejection reason."""
    tables = InputTables(spark, data_dir)
    bad_posts_df = rejects.filter_rejected_rows(
        parse_post_lines(tables.post_lines())
    ).select(lit("posts").alias("feed"), "*")
    bad_payloads_df = rejects.filter_rejected_rows(
        parse_payload_lines(tables.payload_lines())
    ).withColumn("feed", lit("payloads"))
    return write_and_read(
        bad_posts_df.unionByName(bad_payloads_df), new_temp_path(spark, "quarantine")
    )
