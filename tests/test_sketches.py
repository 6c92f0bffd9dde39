"""Compare sketch estimates with exact results, on the input tables and on data that exceeds sketch capacity."""

import itertools
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    array,
    col,
    floor,
    format_string,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from placesieve.analytics import queries, sketches
from tests.support import read_table, run_sql

MENTIONS_SQL = """
    SELECT * FROM (SELECT unnest(tweet_locations).country_code AS code, created_at::DATE, user_id FROM posts)
    WHERE code IS NOT NULL AND user_id IS NOT NULL"""


def test_approx_rolling_authors(spark, data_dir):
    authors = defaultdict(lambda: defaultdict(set))
    for code, day, author in run_sql(MENTIONS_SQL, data_dir):
        if day:
            authors[code][day].add(author)
    rows = queries.approx_rolling_authors(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (day, code) for code in authors for day in authors[code]
    )
    for day, code, *estimates in rows:
        for estimate, window_days in zip(estimates, (1, 7, 10_000), strict=True):
            exact = set().union(
                *(
                    ids
                    for date, ids in authors[code].items()
                    if 0 <= (day - date).days < window_days
                )
            )
            assert estimate == pytest.approx(len(exact), rel=0.05, abs=1)


def test_approx_audience_overlap(spark, data_dir):
    authors = defaultdict(set)
    for code, _, author in run_sql(
        f"{MENTIONS_SQL} AND regexp_full_match(code, '[a-z]{{2}}')", data_dir
    ):
        authors[code].add(author)
    rows = queries.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(
        itertools.combinations(sorted(authors), 2)
    )
    for left, right, approx_union, approx_overlap in rows:
        union = len(authors[left] | authors[right])
        assert (approx_union, approx_overlap) == pytest.approx(
            (union, len(authors[left] & authors[right])), abs=max(2, union / 20)
        )
        assert 0 <= approx_overlap <= approx_union


def test_overlap_of_large_audiences(spark):
    codes = array(when(col("id") < 400_000, "in"), when(col("id") >= 300_000, "us"))
    posts = spark.range(600_000).select(
        col("id").alias("user_id"),
        lit(None).cast("timestamp_ntz").alias("created_at"),
        transform(codes, lambda code: struct(code.alias("country_code"))).alias(
            "tweet_locations"
        ),
    )
    assert sketches.estimate_audience_overlap(posts).first()[2:] == pytest.approx(
        (600_000, 100_000), abs=15_000
    )


def assert_quantiles(row, delays):
    assert (row.payload_rows, row.max_seconds) == (len(delays), max(delays))
    for quantile, estimate in {
        0.5: row.p50_seconds,
        0.9: row.p90_seconds,
        0.99: row.p99_seconds,
    }.items():
        ranks = [
            rank
            for rank, delay in enumerate(sorted(delays), start=1)
            if delay == estimate
        ]
        assert (
            min(abs(rank - quantile * len(delays)) for rank in ranks)
            <= 0.005 * len(delays) + 1
        )


def test_approx_fetch_delay(spark, data_dir):
    delays = defaultdict(list)
    for row in read_table(data_dir, "payloads"):
        if row["created_at"]:
            delays[row["file_name"]].append(
                (row["fetched_at"] - row["created_at"]) // timedelta(seconds=1)
            )
    rows = queries.approx_fetch_delay(spark, data_dir).collect()
    assert sorted(row.file_name for row in rows) == sorted(delays)
    for row in rows:
        assert_quantiles(row, delays[row.file_name])


def assert_frequent_terms(result, texts):
    counts = defaultdict(Counter)
    for text, is_india_based in texts:
        counts[is_india_based].update(text.split(" "))
    rows = result.collect()
    for is_india_based, term, estimate, total in rows:
        assert total == counts[is_india_based].total()
        assert (
            counts[is_india_based][term]
            >= 0.001 * total
            >= abs(estimate - counts[is_india_based][term])
        )
    for is_india_based, term_counts in counts.items():
        threshold = 0.002 * term_counts.total()
        frequent = {
            (is_india_based, term)
            for term, count in term_counts.items()
            if count >= threshold
        }
        assert frequent and frequent <= {row[:2] for row in rows}


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    text = format_string("once%d often%d", "id", floor(sqrt(col("id") % 50_000)))
    corpus = spark.range(200_000).select(
        text.alias("full_text"), lit(1).alias("is_user_india_based")
    )
    assert_frequent_terms(sketches.find_frequent_terms(corpus), corpus.collect())
