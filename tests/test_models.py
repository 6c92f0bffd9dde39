"""Test the models using holdout metrics, brute-force references and synthetic data with known structure."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from placesieve import schemas
from placesieve.definitions import get_sql_definition
from placesieve.models import (
    classifiers,
    communities,
    curves,
    forecast,
    queries,
    similarity,
    topics,
    vocabulary,
)
from placesieve.sinks.outputs import corpus_schema
from placesieve.workspace import materialize
from tests.support import (
    DAY_1,
    DAY_3,
    assert_df_rows,
    create_df,
    make_payload,
    make_post,
    run_sql,
)

TOPIC_VOCABULARIES = [
    [f"{topic}{i}" for i in range(30)] for topic in ("ward", "train", "match")
]


def compute_holdout_auc(predictions_df, label_col, score_col):
    test_pdf = predictions_df.where("role = 'test'").toPandas()
    n_pos = test_pdf[label_col].sum()
    return (
        test_pdf[score_col].rank()[test_pdf[label_col] == 1].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * (len(test_pdf) - n_pos))


def test_predict_text_loss(spark, sample_dir):
    predictions_df = queries.predict_text_loss(spark, sample_dir)
    labels_sql = f"""
        SELECT tweet_id, if(file_name < 'en_geo_2020-04-01', 'train', 'test'),
            (tweet_id NOT IN (SELECT id FROM payloads WHERE full_text IS NOT NULL))::INT
        FROM ({get_sql_definition("distinct_posts")}) WHERE is_tweet_locations_inc_india = 1"""
    assert_df_rows(predictions_df.drop("p_missing"), run_sql(labels_sql, sample_dir))
    assert compute_holdout_auc(predictions_df, "text_missing", "p_missing") > 0.68


def test_scoring_works_after_session_uses_observation(spark, awkward_dir):
    spark.range(1).observe(Observation(), count("*")).collect()
    scores = [
        row.p_local
        for row in queries.predict_author_origin(spark, awkward_dir).collect()
    ]
    assert 0 < min(scores) < max(scores) < 1


def test_labels_outside_training_set_do_not_leak(spark):
    holdout_batch = "en_geo_2020-04-01"
    posts = create_df(
        spark,
        schemas.POSTS,
        [
            make_post(1, DAY_1, 1, "in"),
            make_post(2, DAY_1, 2, None),
            make_post(3, holdout_batch, 3, "us"),
        ],
    )
    payloads = create_df(
        spark,
        schemas.PAYLOADS,
        [
            make_payload(DAY_1, 1, "a"),
            make_payload(DAY_1, 2, "b"),
            make_payload(holdout_batch, 3, "c"),
        ],
    )
    expected = [(1, "train", 1, 0.5), (2, "unknown", 0, 0.5), (3, "test", 0, 0.5)]
    assert_df_rows(classifiers.predict_author_origin(posts, payloads), expected)


def assert_kmeans_converged(points, rows):
    """Assert that each point is assigned to its nearest centroid and reports the squared distance to it."""
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == set(range(min(4, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert [row.distance for row in rows] == pytest.approx(
        distances[np.arange(len(rows)), labels], abs=1e-9
    )
    assert [row.distance for row in rows] == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )


def test_cluster_state_curves(spark, data_dir):
    weekly_counts = defaultdict(lambda: np.zeros(13))
    for _, day, *state in run_sql(get_sql_definition("state_mentions"), data_dir):
        if 0 <= (week := (day - date(2020, 2, 1)).days // 7) < 13:
            weekly_counts[tuple(state)][week] += 1
    rows = queries.cluster_state_curves(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*state, n.sum()) for state, n in weekly_counts.items() if n.sum() >= 10
    )
    assert_kmeans_converged(
        np.array([weekly_counts[row[:2]] / row.post_count for row in rows]), rows
    )


def compute_clustering_cost(spark, points, **options):
    rows = curves.cluster_curves(
        spark.createDataFrame([(p,) for p in points.tolist()], ["curve"]), **options
    ).collect()
    assert_kmeans_converged(np.array([row.curve for row in rows]), rows)
    return sum(row.distance for row in rows)


def test_clustering_matches_brute_force_optimum(spark):
    points = np.random.default_rng(0).random((7, 3))
    assignments = map(np.array, itertools.product(range(4), repeat=7))
    min_cost = min(
        sum(
            points[labels == n].var(axis=0).sum() * (labels == n).sum()
            for n in set(labels)
        )
        for labels in assignments
    )
    assert compute_clustering_cost(spark, points) == pytest.approx(min_cost)


def test_clustering_converges_on_all_curves_with_single_initialization(spark):
    rng = np.random.default_rng(0)
    blobs = np.vstack(
        [
            np.zeros((300, 3)),
            *(corner + rng.random((3, 3)) / 10 for corner in np.eye(3)),
        ]
    )
    assert compute_clustering_cost(spark, blobs, starts=1) < 0.1
    assert compute_clustering_cost(
        spark, np.array([[0.1, 0.9]] * 3 + [[0.7, 0.3]])
    ) == pytest.approx(0)


def test_forecast_country_mentions(spark, data_dir):
    forecast_start = date(2020, 4, 24)
    forecast_days = [forecast_start + timedelta(days=offset) for offset in range(7)]
    days = run_sql(
        f"SELECT DISTINCT created_at::DATE FROM ({get_sql_definition('distinct_posts')})",
        data_dir,
    )
    training_days = [
        day for (day,) in days if day and date(2020, 3, 27) <= day < forecast_start
    ]
    counts = Counter(
        run_sql(
            f"SELECT code, created_at::DATE FROM ({get_sql_definition('country_mentions')})",
            data_dir,
        )
    )

    def build_design_matrix(days):
        return np.array(
            [
                [1, (day - forecast_start).days, day.isoweekday() in (6, 7)]
                for day in days
            ]
        )

    expected = []
    for code in {code for code, day in counts if day in training_days}:
        coefficients = np.linalg.lstsq(
            build_design_matrix(training_days),
            np.log1p([counts[code, day] for day in training_days]),
        )[0]
        for day, prediction in zip(
            forecast_days,
            np.expm1(build_design_matrix(forecast_days) @ coefficients),
            strict=True,
        ):
            expected.append(
                (
                    code,
                    day,
                    counts[code, day],
                    prediction if prediction >= 0.001 else 0.0,
                )
            )
    assert_df_rows(queries.forecast_country_mentions(spark, data_dir), expected)


def test_forecast_is_null_without_weekend_training_data(spark):
    weekday_posts = [
        make_post(day, DAY_1, day, created_at=datetime(2020, 4, day))
        for day in (20, 21, 22, 23, 24)
    ]
    forecast_df = forecast.forecast_mentions(
        create_df(spark, schemas.POSTS, weekday_posts), date(2020, 4, 24), horizon=2
    )
    assert_df_rows(
        forecast_df,
        [("in", date(2020, 4, 24), 1, None), ("in", date(2020, 4, 25), 0, None)],
    )


def test_recovers_synthetic_communities_despite_hub_city(spark):
    rng = random.Random(0)
    regions = [[f"{region}{i}" for i in range(8)] for region in "abcde"]
    city_lists = [rng.sample(region, 3) for region in regions for _ in range(60)]
    city_lists += [["capital", city] for region in regions for city in region] + [
        ["alone"],
        sum(regions, []),
    ]
    location_lists = [
        [{"country_code": "in", "city": city} for city in cities]
        for cities in city_lists
    ]
    posts = create_df(
        spark,
        schemas.POSTS,
        (
            make_post(n, DAY_1, n, tweet_locations=locations)
            for n, locations in enumerate(location_lists)
        ),
    )
    cities_by_region = defaultdict(list)
    for row in (
        communities.find_city_communities(posts).where("city <> 'capital'").collect()
    ):
        cities_by_region[row.region_id].append(row.city)
    assert sorted(map(sorted, cities_by_region.values())) == sorted(
        [*regions, ["alone"]]
    )


def test_place_communities_have_higher_modularity_than_administrative_regions(
    spark, sample_dir
):
    rows = queries.place_communities(spark, sample_dir).collect()
    mentioned_cities_sql = f"""
        SELECT list_distinct([[l.country_code, l.state, l.city] FOR l IN tweet_locations
            IF l.country_code <> '' AND l.city <> '']) FROM ({get_sql_definition("distinct_posts")})"""
    city_lists = [
        list(map(tuple, cities))
        for (cities,) in run_sql(mentioned_cities_sql, sample_dir)
        if cities
    ]
    assert {row[:3]: row.post_count for row in rows} == Counter(
        itertools.chain(*city_lists)
    )
    edges = [
        (*pair, 1 / (len(cities) - 1))
        for cities in city_lists
        for pair in itertools.permutations(cities, 2)
    ]

    def compute_modularity(membership):
        volumes = Counter()
        for city, _, weight in edges:
            volumes[membership[city]] += weight
        total_weight = volumes.total()
        internal_weight = sum(
            weight for a, b, weight in edges if membership[a] == membership[b]
        )
        return internal_weight / total_weight - sum(
            (volume / total_weight) ** 2 for volume in volumes.values()
        )

    baseline_modularity = max(
        compute_modularity({row[:3]: row[:depth] for row in rows}) for depth in (1, 2)
    )
    assert (
        compute_modularity({row[:3]: row.region_id for row in rows})
        > baseline_modularity + 0.2
    )


@pytest.fixture
def themed_corpus(spark):
    """Build a corpus with the first topic from local authors in week 1 and the other two from non-locals in week 2."""
    rng = random.Random(0)
    rows = [
        {
            "file_name": DAY_3 if n else DAY_1,
            "is_user_india_based": int(n == 0),
            "full_text": " ".join(words),
        }
        for n, topic_terms in enumerate(TOPIC_VOCABULARIES)
        for words in (["the", *rng.sample(topic_terms, 8)] for _ in range(300))
    ]
    return create_df(spark, corpus_schema(), rows)


def test_recovers_synthetic_topics_by_week(themed_corpus):
    shares = Counter()
    for row in (
        topics.compute_weekly_topics(themed_corpus, topics=6)
        .where("share > 0.05")
        .collect()
    ):
        (topic_index,) = (
            i
            for i, words in enumerate(TOPIC_VOCABULARIES)
            if set(row.top_terms.split()) <= set(words)
        )
        shares[row.week_start, row.is_user_india_based, topic_index] += row.share
    week_1 = date(2020, 1, 27)
    week_2 = date(2020, 2, 3)
    assert shares == pytest.approx(
        {(week_1, 1, 0): 1, (week_2, 0, 1): 0.5, (week_2, 0, 2): 0.5}, abs=0.1
    )


def test_keywords_expand_to_terms_from_same_topic(themed_corpus):
    rows = similarity.find_related_terms(
        themed_corpus, ["ward1", "match2", "unheard"], size=29
    ).collect()
    for keyword, topic_terms in {
        "ward1": TOPIC_VOCABULARIES[0],
        "match2": TOPIC_VOCABULARIES[2],
    }.items():
        assert {row.related_term for row in rows if row.term == keyword} == set(
            topic_terms
        ) - {keyword}
    assert len(rows) == 58


def test_related_terms_on_sample_corpus(spark, sample_dir):
    rows = sorted(
        queries.related_terms(spark, sample_dir).where("term = 'exams'").collect()
    )
    assert [row.term_rank for row in rows] == list(range(1, 11))
    assert (
        len(
            {row.related_term for row in rows}
            & {"school", "classes", "teachers", "lessons", "students"}
        )
        >= 3
    )


def test_finds_neighbours_for_every_term_in_large_vocabulary(spark):
    rng = random.Random(0)
    vocabularies = [[f"t{topic}x{i}" for i in range(50)] for topic in range(30)]
    documents = [
        {"full_text": " ".join(rng.sample(topic_terms, 10))}
        for topic_terms in vocabularies
        for _ in range(120)
    ]
    rows = similarity.find_related_terms(
        create_df(spark, corpus_schema(), documents)
    ).collect()
    assert Counter(row.term for row in rows) == dict.fromkeys(
        itertools.chain(*vocabularies), 10
    )
    assert all(row.term.split("x")[0] == row.related_term.split("x")[0] for row in rows)


def brute_force_nearest_neighbours(terms, vectors, k):
    terms, neighbours = np.array(terms), set()
    for term, scores in zip(terms, (vectors @ vectors.T).round(9), strict=True):
        order = np.lexsort((terms, -scores))
        top_k = order[(scores[order] > 0) & (terms[order] != term)][:k]
        neighbours |= {
            (term, rank, neighbour) for rank, neighbour in enumerate(terms[top_k], 1)
        }
    return neighbours


def test_weakly_related_terms_match_brute_force_search(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(2_500)]
    corpus_df = create_df(
        spark,
        corpus_schema(),
        [{"full_text": " ".join(rng.sample(words, 10))} for _ in range(4_000)],
    )
    contexts_df = materialize(
        similarity._count_term_contexts(vocabulary.with_content_terms(corpus_df), 5)
    )
    context_probs = similarity._compute_context_distribution(contexts_df)
    contexts_pdf = contexts_df.toPandas()
    vectors = similarity._compute_smoothed_pmi(
        contexts_pdf, context_probs
    ) @ similarity._compute_top_eigenvectors(contexts_df, context_probs)
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True) + 1)
    expected = brute_force_nearest_neighbours(list(contexts_pdf["term"]), vectors, 10)
    actual = [row[:3] for row in similarity.find_related_terms(corpus_df).collect()]
    assert len(expected.intersection(actual)) == len(actual) == len(expected) > 24_000


def test_ties_across_blocks_and_tiles_break_lexicographically(spark, monkeypatch):
    for name, value in {
        "_BLOCK_TERMS": 70,
        "_TILE_ASKED": 16,
        "_TILE_OFFERED": 8,
    }.items():
        monkeypatch.setattr(similarity, name, value)
    terms = [f"{'zéa'[i % 3]}{i}" for i in range(400)]
    vectors = np.random.default_rng(0).integers(-1, 2, (len(terms), 3)) / 2
    vectors_df = spark.createDataFrame(
        zip(terms, vectors.tolist(), strict=True), "term string, vector array<double>"
    )
    actual = (
        similarity._find_nearest_neighbours(vectors_df, vectors_df, 10)
        .drop("similarity")
        .collect()
    )
    assert sorted(actual) == sorted(brute_force_nearest_neighbours(terms, vectors, 10))
    assert similarity._find_nearest_neighbours(
        vectors_df.limit(0), vectors_df, 10
    ).isEmpty()


def test_rare_term_documents_get_topics_and_documents_without_terms_are_counted(spark):
    documents = [
        {"file_name": DAY_1, "full_text": text}
        for text in ("lone rarity", "unique", "the 19", "the 19", "7")
    ]
    topics_df = topics.compute_weekly_topics(
        create_df(spark, corpus_schema(), documents), topics=2, iterations=2
    )
    assert_df_rows(
        topics_df.select("topic_id", "text_rows"), [(0, 2), (1, 2), (None, 3)]
    )


def test_topic_distributions_are_inferred_once(themed_corpus, monkeypatch, capsys):
    monkeypatch.setattr(topics, "materialize", lambda df: df.explain())
    topics.compute_weekly_topics(themed_corpus, topics=2, iterations=1)
    udf_nodes = [
        node for node in capsys.readouterr().out.splitlines() if "UDF(" in node
    ]
    assert udf_nodes and not any("Filter" in node for node in udf_nodes)
