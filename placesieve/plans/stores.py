"""Current-state tables of posts and payloads, maintained by upserts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from placesieve import schemas
from placesieve.operators.ranking import first_per_group
from placesieve.sinks.keyed_table import KeyedTable

# Location columns that a correction may overwrite.
UPDATABLE_COLUMNS = ("geo", "place")


def payload_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores the latest payload and first fetch time for each ID."""
    return KeyedTable(
        spark,
        path,
        schemas.record(schemas.PAYLOADS, first_fetched_at=schemas.UTC_TIMESTAMP),
        "id",
    )


def upsert_payloads(store: KeyedTable, payloads: DataFrame) -> None:
    """Upsert fetched payloads into the store. The operation is idempotent and independent of load order."""

    def keep_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        combined = existing.unionByName(
            incoming.withColumn("first_fetched_at", col("fetched_at"))
        )
        latest = max_by(
            struct(*incoming.drop("id").columns), struct("fetched_at", "file_name")
        )
        merged = combined.groupBy("id").agg(
            latest.alias("latest"), F.min("first_fetched_at").alias("first_fetched_at")
        )
        return merged.select("id", "latest.*", "first_fetched_at")

    store.merge(payloads, keep_latest)


def post_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores each post's current row and the ``outcome`` of applying corrections to it."""
    return KeyedTable(
        spark, path, schemas.record(schemas.POSTS, outcome=schemas.STRING), "tweet_id"
    )


def _get_earliest_posts(posts: DataFrame, outcome: str) -> DataFrame:
    return first_per_group(posts, ["tweet_id"], ["seq"]).withColumn(
        "outcome", lit(outcome)
    )


def initialize_post_store(store: KeyedTable, posts: DataFrame) -> None:
    """Initialize the store with the earliest row of each post."""
    store.write(_get_earliest_posts(posts, "unchanged"))


def apply_place_updates(store: KeyedTable, corrections: DataFrame) -> None:
    """Insert new posts, and update existing ones with each corrected location that has any non-null field.

    Reapplying the same corrections is idempotent: posts keep their ``inserted`` or ``updated`` outcome.
    """

    def to_field_array(location: Column) -> Column:
        return array(*(location[name] for name in schemas.LOCATION.names))

    def merge_corrections(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        old, new = col("old"), col("new")
        joined = existing.select("tweet_id", struct("*").alias("old")).join(
            incoming.select("tweet_id", struct(*existing.columns).alias("new")),
            "tweet_id",
            "full",
        )
        row, is_changed = old, lit(False)
        for name in UPDATABLE_COLUMNS:
            should_update = exists(to_field_array(new[name]), isnotnull) & (
                to_field_array(new[name]) != to_field_array(old[name])
            )
            row = row.withField(
                name, when(should_update, new[name]).otherwise(old[name])
            )
            is_changed |= should_update
        row = row.withField(
            "outcome", when(is_changed, "updated").otherwise(old["outcome"])
        )
        return joined.select(coalesce(row, new).alias("row")).select("row.*")

    store.merge(_get_earliest_posts(corrections, "inserted"), merge_corrections)
