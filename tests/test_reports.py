"""Boundary-condition tests for the reports, using datasets small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest

from placesieve import schemas
from placesieve.analytics import authors, places, queries
from placesieve.plans.queries import curate_all_countries
from placesieve.plans.upkeep import build_refetch_backlog
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_df_rows,
    create_df,
    make_payload,
    make_post,
    write_tables,
)

START = datetime(2020, 2, 1)


def test_count_exactly_three_stddevs_above_mean_is_not_a_spike(spark):
    # Four posts on every other day give a mean of 2 and a standard deviation of 2.
    counts = {(state, day): 4 for state in ("Tie", "Spike") for day in range(0, 14, 2)}
    counts |= {
        ("Tie", 14): 8,
        ("Spike", 14): 9,
        ("Too early", 13): 9,
        ("Too few", 14): 4,
    }
    mentions = [mention for mention, count in counts.items() for _ in range(count)]
    rows = [
        make_post(
            n,
            DAY_1,
            n,
            created_at=START + timedelta(day),
            tweet_locations=[{"country_code": "in", "state": state}],
        )
        for n, (state, day) in enumerate(mentions)
    ]
    spikes_df = places.detect_mention_spikes(create_df(spark, schemas.POSTS, rows))
    assert_df_rows(spikes_df, [("in", "Spike", date(2020, 2, 15), 9, 2.0, 2.0)])


def test_origin_is_forward_filled_within_inclusive_seven_day_window(spark):
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    origin_fields = {"geo_source": "user_location", "user_id": 1, "created_at": START}
    rows = [
        make_post(8, DAY_1, 8, "us", **origin_fields),
        make_post(9, DAY_1, 9, "in", **origin_fields),
    ]
    offsets = [-microsecond, timedelta(0), week, week + microsecond]
    rows += [
        make_post(n, DAY_1, n, user_id=1, created_at=START + offset)
        for n, offset in enumerate(offsets)
    ]
    origins_df = authors.resolve_post_origin(
        create_df(spark, schemas.POSTS, rows)
    ).select("tweet_id", "origin_tweet_id")
    assert_df_rows(origins_df, [(0, None), (1, 9), (2, 9), (3, None), (8, 8), (9, 9)])


def test_returning_to_a_country_starts_a_new_period(spark):
    days = [START + timedelta(day) for day in range(5)]
    country_codes = ["in", "in", None, "us", "in"]
    rows = [
        make_post(n, DAY_1, n, code, user_id=1, created_at=days[n])
        for n, code in enumerate(country_codes)
    ]
    expected = [
        (1, 1, "in", days[0], days[3], 2),
        (1, 2, "us", days[3], days[4], 1),
        (1, 3, "in", days[4], None, 1),
    ]
    assert_df_rows(
        authors.country_history(create_df(spark, schemas.POSTS, rows)), expected
    )


def test_refetch_backlog_contains_posts_without_text_in_any_batch(spark):
    posts = create_df(
        spark, schemas.POSTS, [make_post(n, DAY_1, n) for n in range(1, 6)]
    )
    payloads = create_df(
        spark,
        schemas.PAYLOADS,
        [
            make_payload(DAY_2, 1, "a"),
            make_payload(DAY_1, 2, ""),
            make_payload(DAY_1, 4, None),
        ],
    )
    expected = [
        (3, DAY_1, "not_returned", 1),
        (4, DAY_1, "no_text", 1),
        (5, DAY_1, "not_returned", 2),
    ]
    assert_df_rows(build_refetch_backlog(posts, payloads, ids_per_request=2), expected)


@pytest.fixture
def two_weeks(tmp_path):
    """Write three posts by local authors about Goa in week 1 and five by non-locals in week 2, two about Assam."""
    rows = [(DAY_1, "in", "Goa", text) for text in ("a b", "a b", "a a")]
    rows += [
        (DAY_3, "us", state, "b c") for state in ("Assam", "Assam", "", None, None)
    ]
    posts = [
        make_post(
            n,
            batch,
            n,
            author_country,
            tweet_locations=[{"country_code": "in", "state": state}] * 2,
        )
        for n, (batch, author_country, state, _) in enumerate(rows)
    ]
    return write_tables(
        tmp_path,
        posts=posts,
        payloads=[make_payload(row[0], n, row[3]) for n, row in enumerate(rows)],
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            queries.trending_terms,
            [
                (date(2020, 2, 3), 1, "c", 5, 0, 3.0),
                (date(2020, 2, 3), 2, "b", 5, 2, 1.0),
            ],
        ),
        (queries.state_keywords, [("Goa", 1, "a", 3, 3, 8 / 3)]),
        (queries.corpus_phrases, [("b", "c", 5, 1.6)]),
        (
            queries.term_contrast,
            [("a", 4, 0, 3, 65 / 9), ("b", 2, 5, 7, 13 / 18), ("c", 0, 5, 5, 13 / 54)],
        ),
    ],
)
def test_term_reports_at_threshold_boundaries(spark, two_weeks, report, expected):
    assert_df_rows(report(spark, two_weeks), expected)


@pytest.fixture
def resent_posts(tmp_path):
    """Write input tables containing duplicate posts.

    Post 1 has an exact duplicate and is redelivered the next day. Only the second copy of post 2 matches the country.
    """
    posts = [make_post(seq, DAY_1, 1, "in", ["in", "us", "us"]) for seq in (1, 2)]
    posts += [
        make_post(3, DAY_1, 2, mentions=["IN"]),
        make_post(4, DAY_1, 2),
        make_post(5, DAY_2, 1),
    ]
    posts += [
        make_post(6, DAY_2, 3, mentions=None),
        make_post(7, DAY_2, 3, mentions=[]),
    ]
    payloads = [
        make_payload(DAY_1, 1, "word"),
        make_payload(DAY_1, 1, "#tag", datetime(2020, 2, 6)),
        make_payload(DAY_1, 9, "stray"),
    ]
    return write_tables(tmp_path, posts=posts, payloads=payloads)


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            queries.duplicate_audit,
            [(DAY_1, 4, 2, 2, 1, 1, 0), (DAY_2, 3, 2, 1, 0, 0, 1)],
        ),
        (
            queries.fetch_reconciliation,
            [(DAY_1, 1, 1, 0, 0, 1, 1, 0), (DAY_2, 1, 0, 1, 1, 0, 0, 1)],
        ),
        (
            curate_all_countries,
            [
                (DAY_1, "in", 1, 1, 2, 0, 1, 0),
                (DAY_1, "us", 1, 1, 2, 0, 0, 1),
                (DAY_2, "in", 1, 1, 0, 1, 0, 0),
            ],
        ),
    ],
)
def test_audit_reports_with_duplicate_posts(spark, resent_posts, report, expected):
    assert_df_rows(report(spark, resent_posts), expected)
