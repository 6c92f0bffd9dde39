"""Data quality audits that measure input problems and the data loss they cause during curation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    exists,
    from_json,
    inline,
    json_object_keys,
    length,
    lit,
    map_entries,
    min_by,
    posexplode_outer,
    regexp_count,
    schema_of_variant,
    size,
    struct,
    try_divide,
    when,
)

from placesieve.country import INDIA, Country
from placesieve.functions.dates import batch_date
from placesieve.functions.locations import (
    author_is_local,
    is_country_code,
    mentions_country,
    matches_country_normalized,
)
from placesieve.functions.text import Entity, normalize_stripped_text, strip_entities
from placesieve.functions.values import flag, is_non_empty, zero_if_null
from placesieve.operators.batches import combine_batch_counts
from placesieve.operators.columns import with_column_once
from placesieve.operators.dedup import (
    POST_KEY,
    distinct_posts,
    select_deduplicated_posts,
)
from placesieve.operators.joins import join_many_to_one
from placesieve.operators.payloads import rename_payload_key
from placesieve.operators.ranking import first_per_group
from placesieve.operators.refine import (
    NESTED_COLUMNS,
    SINGLE_LOCATION_COLUMNS,
    matching_posts,
)
from placesieve.operators.summary import count_payload_texts
from placesieve.sources.json_lines import with_json_object
from placesieve.workspace import materialize

_ENTITY_COUNT_COLUMNS = {
    Entity.URL: "urls",
    Entity.MENTION: "mentions",
    Entity.HASHTAG: "hashtags",
    Entity.EMOJI: "emojis",
    Entity.SMILEY: "smileys",
    Entity.RESERVED: "reserved_words",
}

# Maps a variant schema prefix to its JSON type. Any other prefix is a number.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report each top-level key and JSON type per ``feed``, with its frequency and the batches it appears in.

    This surfaces keys missing from the declared schemas, which are otherwise silently dropped. ``share`` is relative
    to the feed's lines that are JSON objects. If a line has duplicate keys, the last value is used.
    """
    schema = "map<string, variant>"
    # from_json decodes keys correctly on any JVM, but rejects lines with duplicate keys in nested objects.
    members = map_entries(from_json("raw_line", schema))
    has_all_keys = size(members) == size(json_object_keys("raw_line"))
    keys = col("members.key")
    deduped = F.filter(
        "members",
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    entries = (
        with_json_object(lines, "object", schema)
        .filter(col("object").isNotNull())
        .withColumn(
            "members", when(has_all_keys, members).otherwise(map_entries("object"))
        )
        .select(
            "feed", "file_name", posexplode_outer(deduped).alias("position", "member")
        )
        .withColumns({"json_key": col("member.key"), "value": col("member.value")})
    )
    type_cases = [
        when(col("schema").startswith(prefix), name)
        for prefix, name in _JSON_TYPES.items()
    ]
    per_batch = (
        entries.withColumn("schema", schema_of_variant("value"))
        .groupBy(
            "feed",
            "json_key",
            coalesce(*type_cases, lit("number")).alias("json_type"),
            "file_name",
        )
        .agg(
            count("*").alias("line_count"),
            count_if(zero_if_null("position") == 0).alias("lines_begun"),
        )
    )
    keys = materialize(
        per_batch.groupBy("feed", "json_key", "json_type").agg(
            F.sum("line_count").alias("line_count"),
            F.sum("lines_begun").alias("lines_begun"),
            count("*").alias("batches"),
            F.min("file_name").alias("first_batch"),
            F.max("file_name").alias("last_batch"),
        )
    )
    feed_totals = keys.groupBy("feed").agg(F.sum("lines_begun").alias("object_lines"))
    share = (col("line_count") / col("object_lines")).alias("share")
    return join_many_to_one(
        keys.filter(col("json_key").isNotNull()), feed_totals, ["feed"]
    ).select(
        "feed",
        "json_key",
        "json_type",
        "line_count",
        share,
        "batches",
        "first_batch",
        "last_batch",
    )


def audit_duplicates(posts: DataFrame, country: Country = INDIA) -> DataFrame:
    """Count duplicate ids, conflicting duplicates, lost matches and previously seen ids per batch.

    Duplicates conflict if they differ in author country or in the list of mentioned countries. Deduplication keeps
    the first row, so a match is lost if only a later duplicate mentions the country.
    """
    mentioned_codes = coalesce(
        "tweet_locations.country_code", array().cast("array<string>")
    )
    countries = concat(array("user_location.country_code"), mentioned_codes)
    per_id = (
        posts.select(
            *POST_KEY,
            "seq",
            countries.alias("countries"),
            mentions_country(country).alias("matches"),
        )
        .groupBy(*POST_KEY)
        .agg(
            count("*").alias("copies"),
            (F.min("countries") != F.max("countries")).alias("conflicting"),
            (min_by("matches", "seq") < F.max("matches")).alias("lost"),
        )
        .withColumn(
            "first_batch", F.min("file_name").over(Window.partitionBy("tweet_id"))
        )
    )
    return per_id.groupBy("file_name").agg(
        F.sum("copies").alias("post_rows"),
        count("*").alias("distinct_ids"),
        count_if(col("copies") > 1).alias("repeated_ids"),
        count_if("conflicting").alias("conflicting_ids"),
        count_if("lost").alias("lost_matches"),
        count_if(col("first_batch") < col("file_name")).alias("seen_earlier"),
    )


def profile_late_posts(posts: DataFrame) -> DataFrame:
    """Count posts by creation date and arrival lag in days, with the cumulative share that had arrived by each lag."""
    days = batch_date(col("file_name")).alias("batch_day"), col("created_at").cast(
        "date"
    ).alias("created_day")
    arrivals = posts.select("tweet_id", "seq", *days).filter(
        col("batch_day").isNotNull()
    )
    lag_counts = (
        first_per_group(arrivals, ["tweet_id"], ["batch_day", "seq"])
        .filter(col("created_day").isNotNull())
        .groupBy("created_day", datediff("batch_day", "created_day").alias("lag_days"))
        .agg(count("*").alias("post_count"))
    )
    day_window = Window.partitionBy("created_day")
    cumulative_posts = F.sum("post_count").over(day_window.orderBy("lag_days"))
    return lag_counts.withColumn(
        "arrived_share", cumulative_posts / F.sum("post_count").over(day_window)
    )


def measure_location_completeness(
    posts: DataFrame, country: Country = INDIA
) -> DataFrame:
    """Count populated location fields and malformed country codes per batch and location source.

    ``odd_codes`` counts codes that aren't two lowercase letters. ``near_misses`` counts codes that match the country
    only after normalizing case and whitespace, so an exact match would miss them.
    """
    arrays = {
        name: array(name) if name in SINGLE_LOCATION_COLUMNS else col(name)
        for name in NESTED_COLUMNS
    }
    sources = [
        struct(lit(name).alias("source"), places.alias("places"))
        for name, places in arrays.items()
    ]
    code = col("location.country_code")
    return (
        select_deduplicated_posts(posts, *NESTED_COLUMNS)
        .select("file_name", inline(array(*sources)))
        .select(
            "file_name",
            "source",
            posexplode_outer("places").alias("position", "location"),
        )
        .groupBy("file_name", "source")
        .agg(
            count("position").alias("locations"),
            count_if(is_non_empty(code)).alias("with_country"),
            *(
                count_if(is_non_empty(col("location")[f])).alias(f"with_{f}")
                for f in ("state", "county", "city")
            ),
            count_if(~is_country_code(code)).alias("odd_codes"),
            count_if(
                (code != country.code) & matches_country_normalized(code, country)
            ).alias("near_misses"),
        )
    )


def measure_location_agreement(posts: DataFrame) -> DataFrame:
    """Measure how often the profile and mentioned locations of geotagged posts match the geotag's country.

    Device coordinates take precedence over the tagged place. ``agreement`` is the match rate among posts with a
    profile country, and indicates how reliable the local-author flag is.
    """
    has_geo = col("geo.country_code").isNotNull()
    code, state = (
        when(has_geo, col("geo")[f]).otherwise(col("place")[f])
        for f in ("country_code", "state")
    )
    same_country = col("user_location.country_code") == code
    checks = {
        "with_profile": col("user_location.country_code").isNotNull(),
        "same_country": same_country,
        "same_state": same_country & (col("user_location.state") == state),
        "mentions_country": array_contains("tweet_locations.country_code", code),
    }
    return (
        distinct_posts(
            posts,
            code.alias("country_code"),
            *(check.alias(name) for name, check in checks.items()),
        )
        .filter(col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(
            count("*").alias("tagged_posts"),
            *(count_if(name).alias(name) for name in checks),
        )
        .withColumn("agreement", try_divide("same_country", "with_profile"))
    )


def count_missed_posts(posts: DataFrame, country: Country = INDIA) -> DataFrame:
    """Count the posts per batch that are associated with the country but excluded by the mention filter.

    Each post is counted once, under its highest-priority signal: a mention with an unnormalized country code, a device
    or tagged location in the country, or the author's profile alone.
    """
    codes = col("tweet_locations.country_code")
    signals = {
        "selected": mentions_country(country) == 1,
        "sloppy_mention": exists(
            codes, lambda code: matches_country_normalized(code, country)
        ),
        "sent_from_country": array_contains(
            array("geo.country_code", "place.country_code"), country.code
        ),
        "local_author": author_is_local(country) == 1,
    }
    top_signal = coalesce(
        *(when(condition, name) for name, condition in signals.items())
    ).alias("tie")
    return (
        select_deduplicated_posts(posts, top_signal)
        .groupBy("file_name")
        .agg(
            *(count_if(col("tie") == name).alias(name) for name in signals),
            count("tie").alias("tied_posts"),
        )
        .withColumn("selected_share", try_divide("selected", "tied_posts"))
    )


def reconcile_fetches(
    posts: DataFrame, payloads: DataFrame, country: Country = INDIA
) -> DataFrame:
    """Reconcile each batch's requested ids with its fetched payloads, and flag fetches that returned none of them.

    ``found_elsewhere`` counts missing ids that another batch fetched, ``unrequested`` counts fetched ids that this
    batch did not request, and ``extra_rows`` counts duplicate payloads.
    """
    requests = matching_posts(posts, country=country).select(
        *POST_KEY, lit(True).alias("is_request")
    )
    responses = rename_payload_key(payloads).select(
        *POST_KEY, lit(False).alias("is_request")
    )
    per_id = (
        requests.unionByName(responses)
        .groupBy(*POST_KEY)
        .agg(
            bool_or("is_request").alias("asked"),
            count_if(~col("is_request")).alias("answers"),
        )
        .withColumn(
            "answers_anywhere", F.sum("answers").over(Window.partitionBy("tweet_id"))
        )
    )
    is_requested = col("asked")
    is_fetched = col("answers") > 0
    counts = per_id.groupBy("file_name").agg(
        count_if(is_requested).alias("requested"),
        count_if(is_requested & is_fetched).alias("returned"),
        count_if(is_requested & ~is_fetched).alias("missing"),
        count_if(is_requested & ~is_fetched & (col("answers_anywhere") > 0)).alias(
            "found_elsewhere"
        ),
        count_if(~is_requested).alias("unrequested"),
        (F.sum("answers") - count_if(is_fetched)).alias("extra_rows"),
    )
    fetch_failed = flag((col("requested") > 0) & (col("returned") == 0))
    return combine_batch_counts(posts.select("file_name"), counts).withColumn(
        "fetch_failed", fetch_failed
    )


def measure_text_loss_by_origin(
    posts: DataFrame, payloads: DataFrame, country: Country = INDIA
) -> DataFrame:
    """Count matching posts retained in the corpus or dropped, by reason, per author country and location source."""
    author_country = col("user_location.country_code").alias("author_country")
    text_count = col("texts")
    usable_count = col("usable_texts")
    return (
        matching_posts(posts, author_country, "geo_source", country=country)
        .join(count_payload_texts(payloads), POST_KEY, "left")
        .groupBy("author_country", "geo_source")
        .agg(
            count("*").alias("post_count"),
            count_if(text_count.isNull()).alias("no_payload"),
            count_if(text_count == 0).alias("null_text"),
            count_if((text_count > 0) & (usable_count == 0)).alias("cleaned_empty"),
            count_if(usable_count > 0).alias("in_corpus"),
        )
        .withColumn(
            "loss_rate", (col("post_count") - col("in_corpus")) / col("post_count")
        )
    )


def build_cleaning_report(payloads: DataFrame) -> DataFrame:
    """Summarize what text cleaning removes per batch: entities by type, characters and entire texts.

    Each entity type is counted after the preceding types are stripped, so a ``#`` inside a URL is not a hashtag.
    """
    remaining = col("rest")
    df = payloads.select(
        "file_name",
        length("full_text").alias("chars_before"),
        col("full_text").alias("rest"),
    )
    for entity in Entity:
        match_count = regexp_count(remaining, lit(entity.value))
        df = df.withColumns(
            {
                _ENTITY_COUNT_COLUMNS[entity]: match_count,
                "rest": strip_entities(remaining, [entity]),
            }
        )
    sum_columns = [*_ENTITY_COUNT_COLUMNS.values(), "chars_before", "chars_after"]
    return (
        df.transform(
            with_column_once, "chars_after", length(normalize_stripped_text(remaining))
        )
        .groupBy("file_name")
        .agg(
            count("chars_before").alias("texts"),
            *(zero_if_null(F.sum(name)).alias(name) for name in sum_columns),
            count_if((col("chars_before") > 0) & (col("chars_after") == 0)).alias(
                "emptied"
            ),
        )
    )
