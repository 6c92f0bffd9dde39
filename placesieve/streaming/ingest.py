"""Streaming ingestion of zipped dumps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if

from placesieve.operators.batches import combine_batch_counts, count_rows_per_batch
from placesieve.schemas import LONG, POST_JSON, STRING, record
from placesieve.sources.archives import parse_archives
from placesieve.sources.rejects import (
    filter_rejected_rows,
    is_archive_rejection,
    filter_valid_rows,
)
from placesieve.streaming.job import StreamJob

_ARCHIVE_SCHEMA = record(archive_id=LONG, file_name=STRING)
_LINE_SCHEMA = record(_ARCHIVE_SCHEMA, line_no=LONG)


class ArchiveStream(StreamJob):
    """Ingests each archive once, writing valid rows to ``posts`` and rejected lines and archives to ``quarantine``."""

    def __init__(self, archives_df: DataFrame, folder: str) -> None:
        super().__init__(archives_df, folder)
        self.posts = self._table("posts", record(_LINE_SCHEMA, POST_JSON))
        self.quarantine = self._table(
            "quarantine", record(_LINE_SCHEMA, reason=STRING, raw_line=STRING)
        )
        self._seen = self._table("archives", _ARCHIVE_SCHEMA)

    def apply(self, micro_batch_df: DataFrame, epoch: int) -> None:
        parsed_df = self._receive(parse_archives(micro_batch_df), epoch)
        self.posts.put(filter_valid_rows(parsed_df), epoch)
        self.quarantine.put(filter_rejected_rows(parsed_df), epoch)
        self._seen.put(micro_batch_df, epoch)

    def read(self) -> DataFrame:
        """Return per-batch counts of processed and rejected archives, loaded posts, distinct IDs and bad lines."""
        post_aggs = count("*").alias("post_rows"), count_distinct("tweet_id").alias(
            "distinct_ids"
        )
        rejection_aggs = (
            count_if(is_archive_rejection()).alias("rejected_archives"),
            count_if(~is_archive_rejection()).alias("bad_lines"),
        )
        counts_df = combine_batch_counts(
            count_rows_per_batch(self._seen.read(), "archives"),
            self.posts.read().groupBy("file_name").agg(*post_aggs),
            self.quarantine.read().groupBy("file_name").agg(*rejection_aggs),
        )
        return counts_df.select(
            "file_name",
            "archives",
            "rejected_archives",
            "post_rows",
            "distinct_ids",
            "bad_lines",
        )
