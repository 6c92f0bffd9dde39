"""Author location and activity reports. The feed can be skewed, so an author's posts may be split across tasks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    struct,
    when,
)

from placesieve.country import INDIA, Country
from placesieve.functions.dates import post_day, week_start
from placesieve.functions.locations import mentions_country
from placesieve.functions.values import flag, is_non_empty, zero_if_null
from placesieve.operators.dedup import distinct_posts
from placesieve.operators.ordered import PartitionedTimelines, with_running_totals
from placesieve.workspace import materialize_with_metrics

# Maps each geo_source value to its location column.
_LOCATION_COLUMN_BY_SOURCE = {
    "coordinates": "geo",
    "place": "place",
    "user_location": "user_location",
}


def _build_author_timelines(
    posts: DataFrame, name: str, value: Column, slices: int | None
) -> PartitionedTimelines:
    non_null_posts = distinct_posts(
        posts, "user_id", "created_at", value.alias(name)
    ).dropna()
    return PartitionedTimelines.of(
        non_null_posts, "user_id", ["created_at", "tweet_id"], slices
    )


def resolve_post_origin(
    posts: DataFrame,
    max_age: timedelta = timedelta(hours=168),
    slices: int | None = None,
) -> DataFrame:
    """Resolve each post's origin from its ``geo_source``, forward-filling from the author's latest geolocated post.

    ``origin_tweet_id`` identifies the post that supplied the location. Locations are filled for up to ``max_age``.
    """
    origin_cases = [
        when(
            (col("geo_source") == source) & is_non_empty(col(location)["country_code"]),
            struct(col("tweet_id").alias("origin_tweet_id"), f"{location}.*"),
        )
        for source, location in _LOCATION_COLUMN_BY_SOURCE.items()
    ]
    origin = col("origin")
    created_at = col("created_at")
    origins = distinct_posts(
        posts, "user_id", "created_at", coalesce(*origin_cases).alias("origin")
    )
    # Sort geolocated posts first on timestamp ties, so they can fill other posts with the same timestamp.
    timelines = PartitionedTimelines.of(
        origins.withColumn("borrows", origin.isNull()),
        "user_id",
        ["created_at", "borrows", "tweet_id"],
        slices,
    )
    is_fill_source = origin.isNotNull() & col("user_id").isNotNull()
    candidates = timelines.with_previous(
        "offer", when(is_fill_source, struct(created_at, origin))
    ).rows
    fallback_origin = when(
        col("offer.created_at") >= created_at - lit(max_age), col("offer.origin")
    )
    return candidates.withColumn("origin", coalesce(origin, fallback_origin)).select(
        "tweet_id", "origin.*"
    )


def country_history(posts: DataFrame, slices: int | None = None) -> DataFrame:
    """Build an SCD Type 2 history of each author's profile country, as numbered periods valid until the next starts.

    The local-author flag is evaluated per post, so this shows whose flag changes and when.
    """
    code = col("country_code")
    is_new_period = ~code.eqNullSafe(col("code_before"))
    posts_with_period = (
        _build_author_timelines(
            posts, "country_code", col("user_location.country_code"), slices
        )
        .with_previous("code_before", code)
        .with_running_total("period_no", flag(is_new_period))
        .rows
    )
    periods = posts_with_period.groupBy(
        "user_id", col("period_no").cast("int").alias("period_no"), code
    ).agg(F.min("created_at").alias("valid_from"), count("*").alias("post_count"))
    # Emit each period under its own number and the previous one, so its valid_from becomes that period's valid_to.
    is_same_period = col("filed_under") == col("period_no")
    return (
        periods.withColumn(
            "filed_under", explode(array("period_no", col("period_no") - 1))
        )
        .filter(col("filed_under") > 0)
        .groupBy("user_id", "filed_under")
        .agg(
            F.max(when(is_same_period, code)).alias("country_code"),
            F.min("valid_from").alias("valid_from"),
            F.max(when(~is_same_period, col("valid_from"))).alias("valid_to"),
            F.max(when(is_same_period, col("post_count"))).alias("post_count"),
        )
        .withColumnRenamed("filed_under", "period_no")
    )


def weekly_moves(posts: DataFrame, slices: int | None = None) -> DataFrame:
    """Count weekly moves between states, based on each author's consecutive geotagged posts.

    A post's location comes from its device coordinates, falling back to its tagged place. A move is attributed to the
    week of the later post.
    """

    def get_state(location: str) -> Column:
        code = col(f"{location}.country_code")
        state = col(f"{location}.state")
        return when(is_non_empty(code) & is_non_empty(state), struct(code, state))

    return (
        _build_author_timelines(
            posts, "here", coalesce(get_state("geo"), get_state("place")), slices
        )
        .with_previous("before", col("here"))
        .rows.filter(col("before") != col("here"))
        .groupBy(
            week_start(post_day()).alias("week_start"),
            col("before.country_code").alias("from_country"),
            col("before.state").alias("from_state"),
            col("here.country_code").alias("to_country"),
            col("here.state").alias("to_state"),
        )
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("authors"))
    )


def concentration(
    posts: DataFrame, country: Country = INDIA, slices: int | None = None
) -> DataFrame:
    """Rank authors by their number of posts mentioning the country, with the cumulative share of posts at each rank."""
    dated_post_count = when(col("post_day").isNotNull(), col("count"))
    authors, metrics = materialize_with_metrics(
        distinct_posts(
            posts, "user_id", post_day(), mentions_country(country).alias("matches")
        )
        .filter((col("matches") == 1) & col("user_id").isNotNull())
        .groupBy("user_id", "post_day")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("post_count"),
            count("post_day").alias("active_days"),
            zero_if_null(F.max(dated_post_count)).alias("busiest_day_posts"),
        ),
        posts=F.sum("post_count"),
    )
    running_totals = {"author_rank": lit(1), "posts_so_far": col("post_count")}
    ranked = with_running_totals(
        authors, [desc("post_count"), "user_id"], running_totals, slices
    )
    share = col("posts_so_far") / lit(metrics["posts"]).cast("long")
    return ranked.withColumn("cumulative_share", share).drop("posts_so_far")
