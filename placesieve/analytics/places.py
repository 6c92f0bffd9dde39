"""Reports on place mentions and their trends over time.

Window partitions and arrays don't grow with post volume: each holds one post's places, or counts by day or place.
"""

from datetime import date
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count_distinct,
    date_add,
    desc,
    explode,
    inline,
    inline_outer,
    lag,
    lit,
    map_from_entries,
    posexplode,
    sqrt,
    struct,
    trunc,
    try_element_at,
    unix_date,
    when,
)

from placesieve.country import INDIA, Country
from placesieve.functions.dates import post_day
from placesieve.functions.locations import (
    author_is_local,
    mentioned_countries,
    mentioned_places,
    mentioned_states,
)
from placesieve.functions.text import collapse_whitespace, lower_and_trim
from placesieve.functions.values import flag, zero_if_null, with_total_marker
from placesieve.operators.batches import date_sequence
from placesieve.operators.dedup import distinct_posts, select_deduplicated_posts
from placesieve.operators.joins import join_many_to_one
from placesieve.operators.pairs import count_cooccurrences
from placesieve.operators.ranking import first_per_group, top_n_per_group
from placesieve.schemas import LOCATION
from placesieve.workspace import materialize

_PLACE_LEVELS = ("country", "state", "county", "city")


def _flag_first_per_level(*partition_cols: str) -> Column:
    """Return a 0/1 flag per level, marking the first row of each distinct place within a window partition."""
    window = Window.partitionBy(*partition_cols).orderBy(*LOCATION.names)
    changes = [~col(name).eqNullSafe(lag(name).over(window)) for name in LOCATION.names]
    return array(*map(flag, accumulate(changes, or_)))


def _sum_by_level(name: str) -> Column:
    return array(
        *(F.sum(col(name)[depth]) for depth in range(len(_PLACE_LEVELS)))
    ).alias(name)


def roll_up_place_mentions(posts: DataFrame) -> DataFrame:
    """Count mentions, posts and authors for each mentioned country, state, county and city.

    A rollup with two distinct counts would expand every mention into twelve rows. Flagging the first row per post and
    per author at each level turns the distinct counts into sums, so only city-level totals are expanded. Each author
    window partition holds one row per distinct place the author mentions in a country.
    """
    mentions = F.sum("mentions").alias("mentions")
    city_totals = (
        distinct_posts(posts, "user_id", "tweet_locations")
        .select("tweet_id", "user_id", inline("tweet_locations"))
        .filter(col("country_code").isNotNull())
        .withColumn("posts", _flag_first_per_level("tweet_id"))
        .groupBy("user_id", *LOCATION.names)
        .agg(F.count("*").alias("mentions"), _sum_by_level("posts"))
        .withColumn(
            "authors",
            when(
                col("user_id").isNotNull(),
                _flag_first_per_level("user_id", "country_code"),
            ),
        )
        .groupBy(*LOCATION.names)
        .agg(mentions, _sum_by_level("posts"), _sum_by_level("authors"))
    )
    depth = col("depth")
    place_cols = [
        when(depth >= index, col(name)).alias(name)
        for index, name in enumerate(LOCATION.names)
    ]
    return (
        city_totals.select(
            "*", posexplode(lit(list(_PLACE_LEVELS))).alias("depth", "level")
        )
        .groupBy("level", *place_cols)
        .agg(
            mentions,
            F.sum(col("posts")[depth]).alias("post_count"),
            zero_if_null(F.sum(col("authors")[depth])).alias("authors"),
        )
    )


def find_name_variants(posts: DataFrame) -> DataFrame:
    """Find state, county and city names that differ from their most frequent spelling only in case or whitespace.

    Reports compare names without normalizing them, so a variant's ``mentions`` are not counted under ``usual_name``.
    """
    place = col("mention")
    names = [
        struct(lit(level).alias("level"), place[level].alias("name"))
        for level in _PLACE_LEVELS[1:]
    ]
    key = ["country_code", "level", "plain_name"]
    spellings = materialize(
        distinct_posts(posts, "tweet_locations")
        .select(explode("tweet_locations").alias("mention"))
        .select("mention.country_code", inline(array(*names)))
        .dropna()
        .groupBy("country_code", "level", "name")
        .agg(F.count("*").alias("mentions"))
        .withColumn("plain_name", lower_and_trim(collapse_whitespace(col("name"))))
    )
    canonical = first_per_group(spellings, key, [desc("mentions"), "name"])
    canonical = canonical.withColumnsRenamed(
        {"name": "usual_name", "mentions": "usual_mentions"}
    )
    return (
        join_many_to_one(spellings, canonical, key)
        .filter(col("name") != col("usual_name"))
        .drop("plain_name")
    )


def get_top_cities(
    posts: DataFrame, country: Country = INDIA, top_n: int = 10
) -> DataFrame:
    """Return the country's most mentioned cities per batch, with total and local-author post counts."""
    cities = mentioned_places("state", "city", filled=("city",), country=country)
    counts = (
        select_deduplicated_posts(
            posts, cities.alias("cities"), author_is_local(country).alias("local")
        )
        .select("file_name", "local", inline("cities"))
        .groupBy("file_name", "state", "city")
        .agg(F.count("*").alias("post_count"), F.sum("local").alias("local_posts"))
    )
    order_by = [desc("post_count"), "city", asc_nulls_last("state")]
    ranked = top_n_per_group(counts, ["file_name"], order_by, top_n, "city_rank")
    return ranked.select(
        "file_name", "city_rank", "state", "city", "post_count", "local_posts"
    )


def compute_country_mention_shares(posts: DataFrame) -> DataFrame:
    """Compute the share of posts that mention each country, by month and author country."""
    group_cols = ["month_start", "author_country"]
    counts = (
        distinct_posts(
            posts,
            "user_id",
            trunc(post_day(), "month").alias("month_start"),
            col("user_location.country_code").alias("author_country"),
            mentioned_countries().alias("countries"),
        )
        .dropna(subset=group_cols)
        .withColumn("mentioned_country", explode(with_total_marker(col("countries"))))
        .groupBy(*group_cols, "mentioned_country")
        .agg(
            F.count("*").alias("post_count"), count_distinct("user_id").alias("authors")
        )
    )
    total_posts = F.max("post_count").over(Window.partitionBy(*group_cols))
    return counts.withColumn("share", col("post_count") / total_posts).filter(
        col("mentioned_country").isNotNull()
    )


def count_country_comentions(posts: DataFrame) -> DataFrame:
    """Count pairs of countries mentioned in the same post and compute their lift."""
    pairs = count_cooccurrences(
        distinct_posts(posts, mentioned_countries().alias("items"))
    )
    lift = col("pair_posts") / col("posts_a") * col("posts_with_items") / col("posts_b")
    country_pairs = pairs.withColumnsRenamed(
        {"item_a": "country_a", "item_b": "country_b"}
    )
    return country_pairs.withColumn("lift", lift).drop("posts_with_items")


def compute_state_daily_trend(
    posts: DataFrame, first_day: date, last_day: date, country: Country = INDIA
) -> DataFrame:
    """Compute zero-filled daily post counts for the country's states, with a 7-day moving average and running total."""
    series = (
        distinct_posts(
            posts, post_day(), mentioned_states(country)["state"].alias("states")
        )
        .filter(col("post_day").between(first_day, last_day))
        .select(explode("states").alias("state"), "post_day")
        .groupBy("state", "post_day")
        .count()
        .groupBy("state")
        .agg(
            map_from_entries(collect_list(struct("post_day", "count"))).alias("by_day")
        )
        .withColumn("post_day", explode(date_sequence(lit(first_day), lit(last_day))))
        .select(
            "state",
            "post_day",
            zero_if_null(try_element_at("by_day", "post_day")).alias("post_count"),
        )
    )
    w = Window.partitionBy("state").orderBy("post_day")
    return series.withColumns(
        {
            "avg_7d": avg("post_count").over(w.rowsBetween(-6, 0)),
            "running_total": F.sum("post_count").over(w),
        }
    )


def detect_mention_spikes(
    posts: DataFrame, baseline_days: int = 14, z_threshold: int = 3, min_posts: int = 5
) -> DataFrame:
    """Find days when a state's post count is more than ``z_threshold`` standard deviations above its trailing mean.

    The comparison is rearranged to use exact integer arithmetic, so rounding can't turn a tie into a spike.
    """
    daily_counts = materialize(
        distinct_posts(posts, post_day(), mentioned_states().alias("states"))
        .filter(col("post_day").isNotNull())
        .select(inline_outer("states"), "post_day")
        .groupBy("country_code", "state", "post_day")
        .agg(F.count("*").alias("post_count"))
    )
    first_eligible_day = date_add(
        daily_counts.agg(F.min("post_day")).scalar(), baseline_days
    )
    count = col("post_count").cast("decimal(14)")
    state_window = Window.partitionBy("country_code", "state").orderBy(
        unix_date("post_day")
    )
    baseline_window = state_window.rangeBetween(-baseline_days, -1)
    total = col("total")
    sum_squares = col("squares")
    scaled_diff = baseline_days * count - total
    scaled_variance = baseline_days * sum_squares - total * total
    return (
        daily_counts.filter(col("state").isNotNull())
        .withColumn("total", zero_if_null(F.sum(count).over(baseline_window)))
        .withColumn("squares", zero_if_null(F.sum(count * count).over(baseline_window)))
        .filter((col("post_day") >= first_eligible_day) & (count >= min_posts))
        .filter(
            (scaled_diff > 0)
            & (scaled_diff * scaled_diff > z_threshold**2 * scaled_variance)
        )
        .select(
            *daily_counts.columns,
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        )
    )
