"""Shared helpers for document tables. Ids may be duplicated or null; null text is treated as empty."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    xxhash64,
)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def text_as_utf8() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def text_bytes() -> Column:
    """Return the raw bytes of the ``text`` column, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def document_key() -> Column:
    """Return a non-null key that distinguishes documents with duplicate ids and sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def tie_breaker(docs: DataFrame) -> Column:
    """Hash the non-text columns to deterministically order rows with the same id and text."""
    non_text_cols = [
        col("`" + name.replace("`", "``") + "`") for name in docs.drop("text").columns
    ]
    return xxhash64(to_json(struct(*non_text_cols)))


def unwrap_row_struct(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_cols``, overwriting any fields of the same name.

    Operators wrap their input in this struct to avoid name collisions with their own intermediate columns.
    """
    row = col("row")
    for name in extra_cols:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


def filter_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per :func:`document_key` in ``keys_df``, whose ``key`` column must be unique."""
    # Match the join key types exactly so that the join reuses the window's shuffle.
    key = document_key().cast(keys_df.schema["key"].dataType)
    keyed = docs.select(
        key.alias("key"), tie_breaker(docs).alias("tie"), struct("*").alias("row")
    )
    deduped = keyed.withColumn(
        "turn", row_number().over(Window.partitionBy("key").orderBy("tie"))
    ).filter("turn = 1")
    return deduped.join(keys_df.select("key"), "key").select("row.*")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int, seed: int
) -> DataFrame:
    """Sample up to ``max_docs`` documents labelled 0 or 1, returning ``text``, ``label`` and a seeded random ``draw``.

    An id with both labels resolves to 1, and an id with several texts resolves to the first in sort order. Only
    the sampled ids are broadcast, so the text of unsampled documents is never shuffled.
    """
    valid = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched = valid.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled = (
        matched.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_docs)
    )
    texts = docs.select("doc_id", text_as_utf8().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return texts.groupBy("draw", "label").agg(F.min("text").alias("text"))
