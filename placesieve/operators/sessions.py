"""Sessionization: group each author's posts into sessions separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from placesieve.functions.dates import epoch_micros, floor_divide

SESSION_GAP = timedelta(minutes=30)


def build_activity_spans(posts: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate posts with ``user_id``, ``created_at`` and a 0/1 ``matches`` into partial sessions.

    An author's posts in the same time bucket of length ``gap`` always share a session. With the default gap,
    aggregating them first leaves at most 48 rows per author per day for the downstream window.
    """
    time_bucket = floor_divide(
        epoch_micros(col("created_at")), gap // timedelta(microseconds=1)
    )
    spans = posts.groupBy("user_id", time_bucket.alias("stretch")).agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        count("*").alias("post_count"),
        F.sum("matches").alias("matching_posts"),
    )
    return spans.drop("stretch")


def with_session_start(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add ``joined_start``, the start time of the session each span belongs to. Spans may overlap."""
    window = Window.partitionBy("user_id").orderBy("session_start")
    timeout_at = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    new_session_start = when(
        timeout_at.isNull() | (col("session_start") > timeout_at), col("session_start")
    )
    return spans.withColumn("joined_start", new_session_start).withColumn(
        "joined_start", F.max("joined_start").over(window)
    )
