"""Streaming aggregations over posts: windowed country mention counts and author sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    lit,
    sequence,
    unix_date,
    window,
)

from placesieve.country import INDIA, Country
from placesieve.functions.locations import mentioned_countries, mentions_country
from placesieve.functions.values import flag
from placesieve.operators.ranking import first_per_group
from placesieve.operators.sessions import (
    SESSION_GAP,
    build_activity_spans,
    with_session_start,
)
from placesieve.schemas import LONG, STRING, UTC_TIMESTAMP, record
from placesieve.streaming.job import StreamJob, deduplicate_stream

_WINDOW_SCHEMA = record(
    window_start=UTC_TIMESTAMP, country_code=STRING, post_count=LONG, local_posts=LONG
)
_SESSION_SCHEMA = record(
    user_id=LONG,
    session_start=UTC_TIMESTAMP,
    session_end=UTC_TIMESTAMP,
    post_count=LONG,
    matching_posts=LONG,
)


def _explode_session_days(margin: timedelta = timedelta()) -> Column:
    """Explode a session into one row per day it overlaps, after padding both ends by ``margin``."""
    start = col("session_start") - lit(margin)
    end = col("session_end") + lit(margin)
    return explode(sequence(unix_date(start.cast("date")), unix_date(end.cast("date"))))


class CountryWindowStream(StreamJob):
    """Counts the posts that mention each country in sliding event-time windows. Late posts are never dropped."""

    def __init__(
        self,
        posts: DataFrame,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        country_columns = {
            "countries": mentioned_countries(),
            "author_country": col("user_location.country_code"),
        }
        super().__init__(
            deduplicate_stream(
                posts.withColumns(country_columns),
                ["tweet_id"],
                "created_at",
                *country_columns
            ),
            folder,
        )
        self._windows = self._table("windows", _WINDOW_SCHEMA, keep=2)
        self._window = window("created_at", length, slide)

    def apply(self, micro_batch: DataFrame, epoch: int) -> None:
        mentions = micro_batch.withColumn("country_code", explode("countries")).select(
            self._window["start"].alias("window_start"),
            "country_code",
            lit(1).alias("post_count"),
            flag(col("author_country") == col("country_code")).alias("local_posts"),
        )
        totals = (
            mentions.unionByName(self._windows.at(epoch - 1))
            .groupBy("window_start", "country_code")
            .agg(
                F.sum("post_count").alias("post_count"),
                F.sum("local_posts").alias("local_posts"),
            )
        )
        self._windows.put(totals, epoch)

    def read(self) -> DataFrame:
        return self._windows.latest()


class SessionStream(StreamJob):
    """Incrementally sessionizes each author's posts. A late post may extend a session or merge two sessions.

    There are about as many sessions as posts, so the table is append-only. Each micro-batch appends new versions of
    the sessions near its posts, plus a tombstone (a version with zero posts) for each session merged into another.
    Versions are partitioned by the days they span, so a very late post only requires reading one extra day.
    """

    def __init__(
        self,
        posts: DataFrame,
        folder: str,
        country: Country = INDIA,
        gap: timedelta = SESSION_GAP,
    ) -> None:
        flagged_posts = posts.withColumn("matches", mentions_country(country))
        super().__init__(
            deduplicate_stream(
                flagged_posts, ["tweet_id"], "user_id", "created_at", "matches"
            ).dropna(),
            folder,
        )
        self._versions = self._shelved("sessions", _SESSION_SCHEMA)
        self._gap = gap

    def apply(self, micro_batch: DataFrame, epoch: int) -> None:
        spans = self._receive(build_activity_spans(micro_batch, self._gap), epoch)
        gap = lit(self._gap)
        user_time_bounds = spans.groupBy("user_id").agg(
            (F.min("session_start") - gap).alias("earliest"),
            (F.max("session_end") + gap).alias("latest"),
        )
        # session_end never decreases, so if any version of a session matches this filter, its latest version does too.
        candidate_versions = (
            self._versions.before(epoch, spans, _explode_session_days(self._gap))
            .join(user_time_bounds, "user_id")
            .filter(
                (col("session_end") >= col("earliest"))
                & (col("session_start") <= col("latest"))
            )
        )
        stored_sessions = self._current(candidate_versions).withColumn(
            "stored_start", col("session_start")
        )
        sessionized_spans = with_session_start(
            stored_sessions.unionByName(spans, allowMissingColumns=True), self._gap
        )
        is_merge_target = flag(col("start") == col("joined_start"))
        new_versions = (
            sessionized_spans.withColumn(
                "start", explode(array_distinct(array("joined_start", "stored_start")))
            )
            .dropna(subset="start")
            .groupBy("user_id", "start")
            .agg(
                F.max("session_end").alias("session_end"),
                F.sum(col("post_count") * is_merge_target).alias("post_count"),
                F.sum(col("matching_posts") * is_merge_target).alias("matching_posts"),
            )
        )
        self._versions.put(
            new_versions.withColumnRenamed("start", "session_start"),
            _explode_session_days(),
            epoch,
        )

    def read(self) -> DataFrame:
        return self._current(self._versions.read())

    @staticmethod
    def _current(versions: DataFrame) -> DataFrame:
        latest_versions = first_per_group(
            versions, ["user_id", "session_start"], [desc("epoch")]
        )
        return latest_versions.filter(col("post_count") > 0).select(
            *_SESSION_SCHEMA.names
        )
