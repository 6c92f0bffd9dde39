"""Check that jobs process their full input and behave consistently at any data size."""

import numpy as np
import pyarrow as pa
import pytest

from placesieve import schemas
from placesieve.functions.dates import UPDATE_BATCH
from placesieve.models import classifiers, communities, curves
from placesieve.operators import queries
from placesieve.sources.tables import InputTables
from placesieve.streaming.feeds import read_archive_stream
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    create_df,
    make_payload,
    make_post,
    write_tables,
    make_zip_archive,
)


@pytest.mark.parametrize("union", [queries.union_update_batch, queries.union_summaries])
def test_unions_include_days_outside_study_period(spark, tmp_path, union):
    batches = ["en_geo_2020-01-29", DAY_1, "en_geo_2020-05-03", UPDATE_BATCH]
    input_dir = write_tables(
        tmp_path,
        posts=[make_post(seq, batch, 7) for seq, batch in enumerate(batches * 2)],
    )
    assert sorted(row.file_name for row in union(spark, input_dir).collect()) == batches


def test_small_table_is_read_without_shuffle(spark, sample_dir, capsys):
    InputTables(spark, sample_dir).payloads().explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan


def test_each_city_list_forms_one_community_regardless_of_length(spark):
    city_lists = [
        [f"{prefix}{i:02}" for i in range(size)]
        for prefix, size in [("a", 2), ("b", 8), ("c", 30)]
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
    actual = {
        row.city: (row.region_hub, row.region_cities)
        for row in communities.find_city_communities(posts).collect()
    }
    assert actual == {
        city: (cities[0], len(cities)) for cities in city_lists for city in cities
    }


def test_clustering_collects_at_most_one_row_per_centroid(spark, monkeypatch):
    points = (
        np.eye(4).repeat(1500, axis=0)
        + np.random.default_rng(0).random((6000, 4)) / 100
    )
    curves_df = spark.createDataFrame(pa.table({"curve": points.tolist()}))
    original_collect = type(curves_df).collect
    collected = []

    def spy_collect(df):
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(type(curves_df), "collect", spy_collect)
    sizes = (
        curves.cluster_curves(curves_df, clusters=4, starts=3)
        .groupBy("cluster_id")
        .count()
        .collect()
    )
    assert dict(sizes) == dict.fromkeys(range(4), 1500)
    assert max(map(len, collected)) == 4 * 3


def test_classifier_distinguishes_long_from_very_long_mention_lists(spark):
    lengths = enumerate([10, 80] * 200)
    posts = create_df(
        spark,
        schemas.POSTS,
        (make_post(n, DAY_1, n, mentions=["in"] * length) for n, length in lengths),
    )
    payloads = create_df(
        spark,
        schemas.PAYLOADS,
        (make_payload(DAY_1, n, "text") for n in range(0, 400, 2)),
    )
    rows = classifiers.predict_text_loss(posts, payloads).collect()
    assert len(rows) == 400 and all(
        abs(row.p_missing - row.text_missing) < 0.2 for row in rows
    )


def test_archive_stream_emits_paths_in_bounded_micro_batches(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    micro_batches = []
    landing_dir.mkdir()
    for day in (DAY_1, DAY_2, DAY_3):
        (landing_dir / f"{day}.zip").write_bytes(make_zip_archive({f"{day}.json": ""}))
    archives = read_archive_stream(spark, str(landing_dir), files_per_delivery=2)
    writer = archives.writeStream.foreachBatch(
        lambda batch_df, _: micro_batches.append(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert "binary" not in dict(archives.dtypes).values()
    assert [len(rows) for rows in micro_batches] == [2, 1]
    assert sorted(row.file_name for rows in micro_batches for row in rows) == [
        DAY_1,
        DAY_2,
        DAY_3,
    ]
