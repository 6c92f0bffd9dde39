"""Term statistics for a corpus. Each report aggregates once, materializes the counts and derives totals from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    posexplode,
    size,
    unix_date,
)

from placesieve.country import INDIA, Country
from placesieve.functions.dates import batch_date, week_start
from placesieve.functions.text import terms
from placesieve.functions.values import zero_if_null, with_total_marker
from placesieve.operators.joins import join_many_to_one
from placesieve.operators.ranking import top_n_per_group
from placesieve.workspace import materialize


def _explode_distinct_terms(corpus: DataFrame, *columns: str) -> DataFrame:
    """Explode each text into one row per distinct term, plus a null ``term`` row used to count the texts."""
    distinct_terms = array_distinct(terms(col("full_text")))
    return corpus.select(
        *columns, explode(with_total_marker(distinct_terms)).alias("term")
    )


def compare_term_usage(corpus: DataFrame, country: Country = INDIA) -> DataFrame:
    """Compute each term's counts for local and non-local authors, document frequency and smoothed usage ratio.

    ``usage_ratio`` is the term's relative frequency among local authors divided by that among non-local authors,
    with add-one smoothing. A value above 1 means local authors use the term more often.
    """
    # Append the distinct terms to the full list so one explode yields both term frequency and document frequency.
    is_occurrence = col("position") < col("length")
    is_local = col(country.author_flag) == 1
    counts = materialize(
        corpus.withColumn("terms", terms(col("full_text")))
        .withColumn("length", size("terms"))
        .select(
            "*",
            posexplode(concat("terms", array_distinct("terms"))).alias(
                "position", "term"
            ),
        )
        .groupBy("term")
        .agg(
            count_if(is_occurrence & is_local).alias("local_count"),
            count_if(is_occurrence & ~is_local).alias("other_count"),
            count_if(~is_occurrence).alias("corpus_rows"),
        )
    )
    local_rate, other_rate = (
        (col(name) + 1) / counts.agg(F.sum(col(name) + 1)).scalar()
        for name in ("local_count", "other_count")
    )
    return counts.withColumn("usage_ratio", local_rate / other_rate)


def find_trending_terms(
    corpus: DataFrame, top_n: int = 20, min_rows: int = 5
) -> DataFrame:
    """Return each week's top terms by week-over-week ``growth``, normalized by the weekly row counts.

    A term is counted once per row. Weeks with no rows in the previous week are excluded.
    """
    weekly = corpus.withColumn(
        "week_start", week_start(batch_date(col("file_name")))
    ).dropna(subset="week_start")
    prev_week_window = (
        Window.partitionBy("term").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    counts = materialize(
        _explode_distinct_terms(weekly, "week_start")
        .groupBy("week_start", "term")
        .agg(count("*").alias("week_rows"))
        .withColumn(
            "previous_rows", zero_if_null(F.sum("week_rows").over(prev_week_window))
        )
    )
    size_ratios = counts.filter(
        col("term").isNull() & (col("previous_rows") > 0)
    ).select(
        "week_start", (col("previous_rows") / col("week_rows")).alias("size_ratio")
    )
    raw_growth = col("week_rows") / (col("previous_rows") + 1)
    candidates = counts.filter(col("term").isNotNull() & (col("week_rows") >= min_rows))
    ranked = top_n_per_group(
        candidates, ["week_start"], [raw_growth.desc(), "term"], top_n, "term_rank"
    )
    return ranked.join(size_ratios, "week_start").select(
        "week_start",
        "term_rank",
        "term",
        "week_rows",
        "previous_rows",
        (raw_growth * col("size_ratio")).alias("growth"),
    )


def find_collocations(corpus: DataFrame, min_count: int = 5) -> DataFrame:
    """Return frequent bigrams with their lift: the observed count over the count expected under independence."""
    num_bigrams = size("terms") - 1
    bigrams = arrays_zip(
        F.slice("terms", 1, num_bigrams).alias("first_term"),
        F.slice("terms", 2, num_bigrams).alias("second_term"),
    )
    pair_counts = materialize(
        corpus.select(terms(col("full_text")).alias("terms"))
        .select(inline(bigrams))
        .groupBy("first_term", "second_term")
        .agg(count("*").alias("pair_count"))
    )
    frequent = pair_counts.filter(col("pair_count") >= min_count)
    for side in ("first", "second"):
        totals = pair_counts.groupBy(f"{side}_term").agg(
            F.sum("pair_count").alias(f"{side}_total")
        )
        frequent = join_many_to_one(frequent, totals, [f"{side}_term"])
    total_pairs = pair_counts.agg(F.sum("pair_count")).scalar()
    lift = col("pair_count") / col("first_total") * total_pairs / col("second_total")
    return frequent.select(
        "first_term", "second_term", "pair_count", lift.alias("lift")
    )


def extract_state_keywords(
    corpus: DataFrame, top_n: int = 10, min_rows: int = 3
) -> DataFrame:
    """Return the most distinctive terms for each state in the ``states`` column.

    ``lift`` is the term's rate in the state's rows divided by its rate in the whole corpus.
    """
    counts = materialize(
        _explode_distinct_terms(
            corpus.withColumn("state", explode(with_total_marker(col("states")))),
            "state",
        )
        .groupBy("state", "term")
        .agg(count("*").alias("state_rows"))
    )
    is_all_states = col("state").isNull()
    is_all_terms = col("term").isNull()
    term_totals = counts.filter(is_all_states & ~is_all_terms).select(
        "term", col("state_rows").alias("corpus_rows")
    )
    state_totals = counts.filter(~is_all_states & is_all_terms).select(
        "state", col("state_rows").alias("state_size")
    )
    corpus_size = (
        counts.filter(is_all_states & is_all_terms).select("state_rows").scalar()
    )

    frequent = counts.filter(~is_all_states & (col("state_rows") >= min_rows))
    state_share = col("state_rows") / col("corpus_rows")
    order = [state_share.desc(), desc("state_rows"), "term"]
    ranked = top_n_per_group(
        join_many_to_one(frequent, term_totals, ["term"]),
        ["state"],
        order,
        top_n,
        "term_rank",
    )
    lift = (state_share * corpus_size / col("state_size")).alias("lift")
    return ranked.join(state_totals, "state").select(
        "state", "term_rank", "term", "state_rows", "corpus_rows", lift
    )
