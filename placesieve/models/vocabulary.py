"""Tokenisation and document frequencies for the text models."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    count,
    explode,
    lit,
    regexp_extract_all,
)

from placesieve.workspace import get_parallelism

# Matches a whole token that starts with a letter and was not truncated by the ellipsis at the end of a repost.
_CONTENT_TERM_PATTERN = r"(?<![^ ])\p{L}[^ …]*+(?!…)"


def with_content_terms(texts: DataFrame) -> DataFrame:
    """Replace cleaned ``full_text`` with its ``terms``, excluding numbers, truncated tokens and English stop words.

    Rows are repartitioned and sorted within partitions by text. This spreads expensive downstream work across all
    cores and makes models that sample by row position reproducible.
    """
    sorted_texts = texts.repartition(
        get_parallelism(texts.sparkSession), "full_text"
    ).sortWithinPartitions("full_text")
    tokenised = sorted_texts.withColumn(
        "words", regexp_extract_all("full_text", lit(_CONTENT_TERM_PATTERN), 0)
    )
    remover = StopWordsRemover(inputCol="words", outputCol="terms", caseSensitive=True)
    return remover.transform(tokenised).drop("full_text", "words")


def count_document_frequencies(texts: DataFrame) -> DataFrame:
    """Return each ``term`` with the number of ``texts`` that contain it."""
    occurrences = texts.select(explode(array_distinct("terms")).alias("term"))
    return occurrences.groupBy("term").agg(count("*").alias("texts"))
