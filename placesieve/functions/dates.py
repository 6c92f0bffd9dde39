"""Batch name, date and timestamp expressions. All results are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    lit,
    pmod,
    regexp_extract,
    trunc,
    try_to_timestamp,
    unix_seconds,
)

# Daily batch names are this prefix followed by the date. The single batch of corrections has no batch date.
DAILY_PREFIX = "en_geo_"
DATE_FORMAT = "yyyy-MM-dd"
UPDATE_BATCH = "geo_place_update_11_6_2020"

# Date range covered by the dumps.
STUDY_START = date(2020, 2, 1)
STUDY_END = date(2020, 4, 30)

# Feed timestamps look like "Sat Feb 01 06:14:26 +0000 2020". Spark can't parse the weekday, so it is stripped first.
_FEED_TIME_PATTERN = r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})\z"
_FEED_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def _unix_epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch microseconds. ``timestamp_diff`` would use the session time zone."""
    return call_function(
        "div", timestamp - _unix_epoch(), lit(timedelta(microseconds=1))
    )


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def parse_feed_time(text: Column) -> Column:
    """Parse a feed timestamp into a UTC ``timestamp_ntz``, or null if it is malformed."""
    timestamp = try_to_timestamp(
        regexp_extract(text, _FEED_TIME_PATTERN, 1), lit(_FEED_TIME_FORMAT)
    )
    return _unix_epoch() + lit(timedelta(seconds=1)) * unix_seconds(timestamp)


def batch_name(day: Column, date_format: str = DATE_FORMAT) -> Column:
    """Return the daily batch name for a date."""
    return concat(lit(DAILY_PREFIX), F.date_format(day, date_format))


def batch_date(file_name: Column) -> Column:
    """Extract the date from a daily batch name, or null for any other name."""
    return regexp_extract(
        file_name, rf"\A{DAILY_PREFIX}(\d{{4}}-\d\d-\d\d)\z", 1
    ).try_cast("date")


def post_day() -> Column:
    """Return the post's creation date."""
    return col("created_at").cast("date").alias("post_day")


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")
