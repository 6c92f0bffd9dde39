"""Approximate aggregations using mergeable sketches: one scan, with a shuffle size independent of data volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sort_array,
    unix_date,
)

from placesieve.country import INDIA, Country
from placesieve.functions.dates import epoch_micros, floor_divide, post_day
from placesieve.functions.locations import is_country_code
from placesieve.functions.text import terms
from placesieve.operators.pairs import generate_item_pairs
from placesieve.workspace import materialize

# HyperLogLog sketches with 2**15 registers: at most 32 KiB each, with a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def _get_author_mentions(posts: DataFrame) -> DataFrame:
    mentions = posts.select(
        "user_id",
        post_day(),
        explode("tweet_locations.country_code").alias("country_code"),
    )
    return mentions.dropna(subset=["user_id", "country_code"])


def build_daily_author_sketches(posts: DataFrame) -> DataFrame:
    """Build an HLL sketch of ``authors`` per day and mentioned country. Duplicate posts don't affect the result."""
    grouped = (
        _get_author_mentions(posts)
        .dropna(subset="post_day")
        .groupBy("post_day", "country_code")
    )
    return grouped.agg(hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("authors"))


def estimate_rolling_authors(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct authors per country from daily sketches."""
    country_window = Window.partitionBy("country_code").orderBy(unix_date("post_day"))
    merged_sketch = hll_union_agg("authors")
    return sketches.select(
        "post_day",
        "country_code",
        hll_sketch_estimate("authors").alias("authors_day"),
        hll_sketch_estimate(
            merged_sketch.over(country_window.rangeBetween(-6, 0))
        ).alias("authors_7d"),
        hll_sketch_estimate(merged_sketch.over(country_window)).alias(
            "authors_to_date"
        ),
    )


def estimate_audience_overlap(posts: DataFrame) -> DataFrame:
    """For each pair of countries, estimate how many distinct authors mention either one and how many mention both."""
    sketches = materialize(
        _get_author_mentions(posts)
        .filter(is_country_code(col("country_code")))
        .groupBy("country_code")
        .agg(hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("authors"))
    )
    # There are at most 676 two-letter codes, which bounds the collected list, the pairs and the broadcast size.
    codes = sketches.agg(sort_array(collect_list("country_code")).alias("items"))
    pairs = generate_item_pairs(codes).toDF("country_a", "country_b")
    estimates = sketches.withColumn("size", hll_sketch_estimate("authors"))
    for side in "ab":
        renamed = estimates.toDF(f"country_{side}", f"authors_{side}", f"size_{side}")
        pairs = pairs.join(broadcast(renamed), f"country_{side}")
    size_a = col("size_a")
    size_b = col("size_b")
    union_size = col("either_authors")
    overlap = greatest(
        lit(0), least(size_a + size_b - union_size, size_a, size_b, union_size)
    )
    with_union = pairs.withColumn(
        "either_authors", hll_sketch_estimate(hll_union("authors_a", "authors_b"))
    )
    return with_union.select(
        "country_a", "country_b", union_size, overlap.alias("shared_authors")
    )


def estimate_fetch_delay_quantiles(
    payloads: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate per-batch quantiles of the creation-to-fetch delay in seconds, with rank error ``1 / accuracy``."""
    percentiles = (50, 90, 99)
    delay = floor_divide(
        epoch_micros(col("fetched_at")) - epoch_micros(col("created_at")), 1_000_000
    )
    batch_stats = (
        payloads.filter(col("created_at").isNotNull())
        .groupBy("file_name")
        .agg(
            count("*").alias("payload_rows"),
            percentile_approx(
                delay, [percent / 100 for percent in percentiles], accuracy
            ).alias("quantiles"),
            F.max(delay).alias("max_seconds"),
        )
    )
    quantiles = [
        col("quantiles")[index].alias(f"p{percent}_seconds")
        for index, percent in enumerate(percentiles)
    ]
    return batch_stats.select("file_name", "payload_rows", *quantiles, "max_seconds")


def find_frequent_terms(
    corpus: DataFrame, country: Country = INDIA, support: float = 0.002
) -> DataFrame:
    """Find the frequent terms of local and non-local authors separately.

    The result includes every term with a relative frequency of at least ``support`` and none below ``support / 2``.
    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total. With m = 16 / support that
    is less than a quarter of ``support``, so a threshold of ``0.75 * support`` satisfies both guarantees.
    """
    top_k = call_function(
        "approx_top_k", col("term"), lit(int(2 / support)), lit(int(16 / support))
    )
    return (
        corpus.select(
            country.author_flag, explode(terms(col("full_text"))).alias("term")
        )
        .groupBy(country.author_flag)
        .agg(top_k.alias("top"), count("*").alias("total_terms"))
        .select(
            country.author_flag,
            inline("top").alias("term", "estimated_count"),
            "total_terms",
        )
        .filter(col("estimated_count") >= 0.75 * support * col("total_terms"))
    )
