"""Streaming jobs that populate the fetch queue and monitor fetch deadlines."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright
from pyspark.sql.types import BooleanType

from placesieve.country import INDIA, Country
from placesieve.functions.dates import epoch_micros
from placesieve.operators.batches import create_batch_names_df, union_batches
from placesieve.operators.dedup import POST_KEY
from placesieve.operators.joins import join_many_to_one
from placesieve.operators.payloads import rename_payload_key
from placesieve.operators.ranking import first_per_group
from placesieve.operators.refine import filter_matching
from placesieve.schemas import LONG, STRING, UTC_TIMESTAMP, record
from placesieve.streaming.curation import deduplicate_and_flag
from placesieve.streaming.job import StreamJob
from placesieve.workspace import cached

_POST_SCHEMA = record(file_name=STRING, tweet_id=LONG, created_at=UTC_TIMESTAMP)
_PAYLOAD_COLUMNS = [*POST_KEY, "fetched_at", "full_text"]
_OUTCOME_SCHEMA = record(
    _POST_SCHEMA, fetched_at=UTC_TIMESTAMP, full_text=STRING, status=STRING
)

# An ID's high bits are a timestamp, so IDs that differ only in this many low bits share a three-day window.
_ID_RANGE_BITS = 50

# Sentinel epoch for the posts that are still pending when the job is closed. No micro-batch uses it.
_CLOSING_EPOCH = -1


class FetchQueueStream(StreamJob):
    """Appends each matching ID to the fetch queue once, deduplicating across batches."""

    def __init__(self, posts: DataFrame, folder: str, country: Country = INDIA) -> None:
        super().__init__(
            filter_matching(deduplicate_and_flag(posts, country, "seq"), country),
            folder,
        )
        self._queue = self._shelved(
            "queue", record(tweet_id=LONG, file_name=STRING, seq=LONG)
        )

    def apply(self, micro_batch_df: DataFrame, epoch: int) -> None:
        posts_df = self._receive(micro_batch_df, epoch)
        id_bucket = shiftright("tweet_id", _ID_RANGE_BITS)
        queued_df = self._queue.before(epoch, posts_df, id_bucket)
        new_posts_df = first_per_group(posts_df, ["tweet_id"], ["seq"]).join(
            queued_df, "tweet_id", "left_anti"
        )
        self._queue.put(new_posts_df, id_bucket, epoch)

    def read(self) -> DataFrame:
        return self._queue.read().drop("epoch")


class FetchDeadlineStream(StreamJob):
    """Joins matching posts to the payloads fetched within ``deadline`` of their creation.

    Payloads must arrive in ``fetched_at`` order. An unmatched post is appended as overdue as soon as a later payload
    shows that its deadline has passed, or otherwise by :meth:`close`. A watermarked join would drop late posts, so
    both sides are logged, and new rows are joined to the other side's rows from the same batches.
    """

    def __init__(
        self,
        posts: DataFrame,
        payloads: DataFrame,
        folder: str,
        country: Country = INDIA,
        deadline: timedelta = timedelta(hours=72),
    ) -> None:
        dated_posts_df = (
            filter_matching(deduplicate_and_flag(posts, country, "created_at"), country)
            .select(*_POST_SCHEMA.names)
            .dropna()
        )
        changes_df = union_batches(
            dated_posts_df, rename_payload_key(payloads).select(*_PAYLOAD_COLUMNS)
        )
        super().__init__(changes_df, folder)
        self._log = self._shelved("arrivals", changes_df.schema)
        self._waiting = self._table(
            "waiting", record(_POST_SCHEMA, overdue=BooleanType()), keep=2
        )
        self._outcomes = self._table("outcomes", _OUTCOME_SCHEMA)
        self._due = col("created_at") + lit(deadline)
        self._clock: int | None = None

    def apply(self, micro_batch_df: DataFrame, epoch: int) -> None:
        # Posts and payloads end up in separate files, so storing is_post lets a scan of one skip the other's files.
        staged_df = self._receive(self._marked(micro_batch_df), epoch)
        post_batches, payload_batches = self._batches(staged_df)
        max_fetch_time = self._advance_clock(payload_batches)
        self._log.put(staged_df, col("file_name"), epoch)
        new_posts, new_payloads = self._split(staged_df)
        old_posts, _ = self._split(self._logged_before(epoch, payload_batches))
        _, old_payloads = self._split(self._logged_before(epoch, post_batches))
        min_fetch_time = min(
            (batch.first_fetch for batch in payload_batches), default=None
        )
        unexpired_posts = old_posts.filter(epoch_micros(self._due) >= min_fetch_time)
        with cached(
            self._pairs(unexpired_posts, new_posts, old_payloads, new_payloads)
        ) as matched_df:
            pending_df = self._waiting.put(
                union_batches(
                    self._waiting.at(epoch - 1).filter("NOT overdue"), new_posts
                )
                .join(matched_df.select(*POST_KEY).distinct(), POST_KEY, "left_anti")
                .withColumn(
                    "overdue",
                    coalesce(epoch_micros(self._due) < max_fetch_time, lit(False)),
                ),
                epoch,
            )
            self._outcomes.put(
                matched_df.unionByName(self._as_overdue(pending_df.filter("overdue"))),
                epoch,
            )

    def close(self) -> None:
        """Append every post without an outcome as overdue. Call only after both streams have ended permanently."""
        pending_df = self._waiting.latest().filter("NOT overdue")
        # An epoch that resolves every post writes no pending rows, so the latest snapshot may be stale.
        resolved_keys_df = (
            self._outcomes.apart_from(_CLOSING_EPOCH).select(*POST_KEY).distinct()
        )
        self._outcomes.put(
            self._as_overdue(pending_df.join(resolved_keys_df, POST_KEY, "left_anti")),
            _CLOSING_EPOCH,
        )

    def read(self) -> DataFrame:
        return self._outcomes.read().drop("epoch")

    @staticmethod
    def _marked(df: DataFrame) -> DataFrame:
        return df.withColumn("is_post", col("fetched_at").isNull())

    @staticmethod
    def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into posts and payloads using the ``is_post`` flag."""
        is_post = col("is_post")
        return df.filter(is_post).select(*_POST_SCHEMA.names), df.filter(
            ~is_post
        ).select(*_PAYLOAD_COLUMNS)

    @staticmethod
    def _batches(df: DataFrame) -> tuple[list[Row], list[Row]]:
        """Collect the batches with posts and those with payloads, including ``first_fetch`` and ``last_fetch``."""
        first_fetch = epoch_micros(F.min("fetched_at"))
        last_fetch = epoch_micros(F.max("fetched_at"))
        batch_stats = (
            df.groupBy("file_name", "is_post")
            .agg(first_fetch.alias("first_fetch"), last_fetch.alias("last_fetch"))
            .collect()
        )
        return [batch for batch in batch_stats if batch.is_post], [
            batch for batch in batch_stats if not batch.is_post
        ]

    def _logged_before(self, epoch: int, batches: Sequence[Row]) -> DataFrame:
        batch_names_df = create_batch_names_df(
            self.spark, {batch.file_name for batch in batches} - {None}
        )
        return self._marked(self._log.before(epoch, batch_names_df, col("file_name")))

    def _pairs(
        self,
        old_posts: DataFrame,
        new_posts: DataFrame,
        old_payloads: DataFrame,
        new_payloads: DataFrame,
    ) -> DataFrame:
        """Join posts to payloads fetched within the deadline, keeping pairs where at least one side is new."""

        def union_with_flag(
            old_df: DataFrame, new_df: DataFrame, flag_column: str
        ) -> DataFrame:
            return old_df.withColumn(flag_column, lit(False)).union(
                new_df.withColumn(flag_column, lit(True))
            )

        posts = union_with_flag(old_posts, new_posts, "new_post")
        payloads = union_with_flag(old_payloads, new_payloads, "new_payload")
        within_deadline = col("fetched_at").between(col("created_at"), self._due)
        matched_df = (
            join_many_to_one(payloads, posts, POST_KEY)
            .filter(within_deadline)
            .filter("new_post OR new_payload")
        )
        return matched_df.withColumn("status", lit("fetched")).select(
            *_OUTCOME_SCHEMA.names
        )

    def _advance_clock(self, payload_batches: Sequence[Row]) -> int | None:
        """Update and return the latest fetch time seen. The full log is scanned only if none is cached (on restart)."""
        if self._clock is None:
            self._clock = (
                self._log.read().agg(epoch_micros(F.max("fetched_at"))).first()[0]
            )
        self._clock = max(
            {self._clock, *(batch.last_fetch for batch in payload_batches)} - {None},
            default=None,
        )
        return self._clock

    @staticmethod
    def _as_overdue(posts: DataFrame) -> DataFrame:
        return posts.select(*_POST_SCHEMA.names, lit("overdue").alias("status")).to(
            _OUTCOME_SCHEMA
        )
