from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from placesieve.llm.lottery import GroupedSampler
from tests.support import sql_settings


@pytest.mark.parametrize("repeated_draw", [-(2**63), 0, 2**63 - 1])
def test_ranking_spreads_skewed_draws_across_tasks(spark, repeated_draw):
    row_id = col("id")
    draw = (
        when(row_id % 3 == 0, repeated_draw)
        .when(row_id % 4 == 0, 1)
        .otherwise(xxhash64(row_id % 2000))
    )
    df = spark.range(0, 6000, 1, 12).select(
        (row_id % 50 == 0).alias("rare"), draw.alias("draw")
    )
    settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with sql_settings(spark, settings):
        sampler = GroupedSampler(df, ["rare"], min_crowd=10)
        ranked_rows = (
            sampler.ranked().withColumn("task", spark_partition_id()).collect()
        )

    assert dict(sampler.group_sizes().collect()) == {False: 5880, True: 120}
    assert max(Counter(row["task"] for row in ranked_rows).values()) < 1000
    for is_rare in (False, True):
        draws = sorted(row["draw"] for row in df.collect() if row["rare"] == is_rare)
        assert sorted(
            (row["rank"], row["draw"]) for row in ranked_rows if row["rare"] == is_rare
        ) == list(enumerate(draws))
