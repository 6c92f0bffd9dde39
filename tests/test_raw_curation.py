"""Test the pipelines that read zip archives and saved CSV files against a pure-Python reference parser."""

from placesieve.plans import queries
from tests import by_hand
from tests.support import assert_df_rows, read_table


def compute_expected_recleaned_rows(data_dir):
    records = by_hand.read_merged_records(data_dir)
    rows = [
        (batch, tweet_id, by_hand.clean(text), is_local)
        for _, batch, tweet_id, is_local, _, text in records
    ]
    return [row for row in rows if row[2]]


def test_reclean_from_merged(spark, data_dir):
    assert_df_rows(
        queries.reclean_from_merged(spark, data_dir),
        compute_expected_recleaned_rows(data_dir),
    )
