"""Explicit schemas for all inputs. Schema inference is avoided because it drops keys missing from the sample."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
STRING = StringType()
UTC_TIMESTAMP = TimestampNTZType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from ``base_schemas`` followed by nullable ``fields``. Later fields override same-named ones."""
    base_fields = {field.name: field for schema in base_schemas for field in schema}
    return StructType(
        list(
            (
                base_fields
                | {
                    name: StructField(name, data_type)
                    for name, data_type in fields.items()
                }
            ).values()
        )
    )


LOCATION = record(country_code=STRING, state=STRING, county=STRING, city=STRING)

# Schema of one JSON line in a dump.
POST_JSON = record(
    tweet_id=LONG,
    created_at=UTC_TIMESTAMP,
    user_id=LONG,
    geo_source=STRING,
    user_location=LOCATION,
    geo=LOCATION,
    place=LOCATION,
    tweet_locations=ArrayType(LOCATION),
)

_AUTHOR_JSON = record(id=LONG, screen_name=STRING, followers_count=LONG)

# Schema of one JSON line in a fetched payload file.
PAYLOAD_JSON = record(
    id=LONG,
    id_str=STRING,
    created_at=UTC_TIMESTAMP,
    user=_AUTHOR_JSON,
    full_text=STRING,
    lang=STRING,
    retweeted_status=record(id=LONG, full_text=STRING, user=record(id=LONG)),
    in_reply_to_status_id=LONG,
    in_reply_to_user_id=LONG,
    retweet_count=LONG,
    favorite_count=LONG,
    geo=record(type=STRING, coordinates=ArrayType(DoubleType())),
    place=record(
        id=STRING, place_type=STRING, name=STRING, full_name=STRING, country_code=STRING
    ),
    possibly_sensitive=BooleanType(),
)

POSTS = record(record(seq=LONG, file_name=STRING), POST_JSON)

PAYLOADS = record(
    id=LONG,
    file_name=STRING,
    fetched_at=UTC_TIMESTAMP,
    created_at=UTC_TIMESTAMP,
    user_id=LONG,
    screen_name=STRING,
    followers_count=LONG,
    full_text=STRING,
    lang=STRING,
    retweeted_status_id=LONG,
    retweeted_user_id=LONG,
    in_reply_to_status_id=LONG,
    in_reply_to_user_id=LONG,
    retweet_count=LONG,
    favorite_count=LONG,
)

RAW_LINES = record(seq=LONG, file_name=STRING, raw_line=STRING)
ARCHIVES = record(archive_id=LONG, file_name=STRING, zip_bytes=BinaryType())
MERGED_FILES = record(file_id=LONG, file_name=STRING, csv_text=STRING)
STAGE_FILES = record(
    file_name=STRING, stage=STRING, size_bytes=LONG, written_at=UTC_TIMESTAMP
)
