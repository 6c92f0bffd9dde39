"""Counts of the posts remaining after each curation step."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from placesieve.country import INDIA, Country
from placesieve.functions.dates import batch_date, week_start
from placesieve.functions.text import survives_cleaning
from placesieve.functions.values import flag, zero_if_null
from placesieve.operators.dedup import POST_KEY
from placesieve.operators.payloads import rename_payload_key
from placesieve.operators.refine import select_flagged_posts

TEXT_COUNT_COLUMNS = ("texts", "null_texts", "usable_texts")


def flag_text_status(df: DataFrame) -> DataFrame:
    """Replace the raw ``full_text`` with the 0/1 columns in ``TEXT_COUNT_COLUMNS``.

    Text that is empty after cleaning counts towards ``texts`` but not ``usable_texts``.
    """
    text = col("full_text")
    flags = [flag(text.isNotNull()), flag(text.isNull()), flag(survives_cleaning(text))]
    return df.withColumns(dict(zip(TEXT_COUNT_COLUMNS, flags, strict=True))).drop(
        "full_text"
    )


def sum_text_counts(text_flags: DataFrame) -> DataFrame:
    """Sum ``TEXT_COUNT_COLUMNS`` per batch and id."""
    return text_flags.groupBy(*POST_KEY).agg(
        *(F.sum(name).alias(name) for name in TEXT_COUNT_COLUMNS)
    )


def count_payload_texts(payloads: DataFrame) -> DataFrame:
    """Pre-aggregate payloads to ``TEXT_COUNT_COLUMNS`` per batch and id, to avoid shuffling text or duplicate rows."""
    return sum_text_counts(flag_text_status(rename_payload_key(payloads)))


def _post_count_aggs(country: Country) -> list[Column]:
    is_match = col(country.mention_flag) == 1
    return [
        count("*").alias(country.counts.total),
        count_if(is_match).alias(country.counts.matching),
        count_if(~is_match).alias(country.counts.outside),
    ]


def _text_count_aggs(country: Country) -> list[Column]:
    def sum_matching(value: Column) -> Column:
        return zero_if_null(F.sum(when(col(country.mention_flag) == 1, value)))

    local_flag = col(country.author_flag)
    return [
        sum_matching(col("texts")).alias(country.counts.with_text),
        sum_matching(coalesce("null_texts", lit(1))).alias(country.counts.without_text),
        sum_matching(col("usable_texts") * local_flag).alias(country.counts.local_rows),
        sum_matching(col("usable_texts") * (1 - local_flag)).alias(
            country.counts.other_rows
        ),
    ]


def count_posts(flagged: DataFrame, country: Country = INDIA) -> DataFrame:
    """Count each batch's deduplicated posts, in total and by whether they mention the country."""
    return flagged.groupBy("file_name").agg(*_post_count_aggs(country))


def count_texts(merged: DataFrame, country: Country = INDIA) -> DataFrame:
    """Count each batch's merged rows with and without text."""
    names = country.counts
    is_missing = col("full_text").isNull()
    counts = count_if(~is_missing).alias(names.with_text), count_if(is_missing).alias(
        names.without_text
    )
    return merged.groupBy("file_name").agg(*counts)


def count_authors(corpus: DataFrame, country: Country = INDIA) -> DataFrame:
    """Count each batch's corpus rows by whether the author is local."""
    names = country.counts
    is_local = col(country.author_flag) == 1
    counts = count_if(is_local).alias(names.local_rows), count_if(~is_local).alias(
        names.other_rows
    )
    return corpus.groupBy("file_name").agg(*counts)


def summarize_counts(
    posts_with_counts: DataFrame, country: Country = INDIA
) -> DataFrame:
    """Summarize deduplicated posts that have both country flags and their payloads' ``TEXT_COUNT_COLUMNS``.

    The counts are null for a post with no payload; if it mentions the country, it counts as one row without text.
    """
    return posts_with_counts.groupBy("file_name").agg(
        *_post_count_aggs(country), *_text_count_aggs(country)
    )


def summarize(
    posts: DataFrame, payloads: DataFrame, country: Country = INDIA
) -> DataFrame:
    """Compute the seven summary counts for each batch without building the merged table or the corpus."""
    flagged = select_flagged_posts(posts, country=country)
    return summarize_counts(
        flagged.join(count_payload_texts(payloads), POST_KEY, "left"), country
    )


def roll_up_summary(summary: DataFrame, country: Country = INDIA) -> DataFrame:
    """Roll up the daily summary rows by week, by month and overall, adding the match rate and text rate."""
    names = country.counts
    day = col("day")
    periods = {
        "week": week_start(day),
        "month": trunc(day, "month"),
        "all": lit(None).cast("date"),
    }
    levels = [
        struct(lit(level).alias("level"), start.alias("period"))
        for level, start in periods.items()
    ]
    return (
        summary.withColumn("day", batch_date(col("file_name")))
        .filter(day.isNotNull())
        .select("*", inline(array(*levels)))
        .groupBy("level", "period")
        .agg(
            coalesce("period", F.min(day)).alias("period_start"),
            count("*").alias("batches"),
            F.sum(names.total).alias("total_posts"),
            F.sum(names.matching).alias("matching_posts"),
            F.sum(names.with_text).alias("with_text"),
            F.sum(names.without_text).alias("without_text"),
            F.sum(col(names.local_rows) + col(names.other_rows)).alias("corpus_rows"),
        )
        .drop("period")
        .withColumn("match_rate", try_divide("matching_posts", "total_posts"))
        .withColumn(
            "text_rate", try_divide("with_text", col("with_text") + col("without_text"))
        )
    )


def profile_merged(merged: DataFrame, country: Country = INDIA) -> DataFrame:
    """Profile each batch of a merged table: row count, 1/0 counts for each flag, and null text count."""
    mention_flag = col(country.mention_flag)
    author_flag = col(country.author_flag)
    return merged.groupBy("file_name").agg(
        count("*").alias("merged_rows"),
        count_if(mention_flag == 1).alias("mention_rows"),
        count_if(mention_flag == 0).alias("no_mention_rows"),
        count_if(author_flag == 1).alias("local_author_rows"),
        count_if(author_flag == 0).alias("other_author_rows"),
        count_if(col("full_text").isNull()).alias("null_text_rows"),
    )
