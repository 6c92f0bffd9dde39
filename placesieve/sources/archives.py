"""Read posts directly from zip archives. An archive's dump is the member named exactly ``<file_name>.json``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    nullif,
    posexplode,
    split,
    struct,
)
from pyspark.sql.types import StructType

from placesieve.operators.columns import with_column_once
from placesieve.operators.joins import join_many_to_one
from placesieve.schemas import LONG, POST_JSON, STRING, record
from placesieve.sources.json_lines import parse_post_lines
from placesieve.sources.unpacking import examine_archive, flat_map_files, unpack_archive
from placesieve.workspace import materialize, get_parallelism


def _as_files(archives_df: DataFrame) -> DataFrame:
    return archives_df.withColumnRenamed("zip_bytes", "content")


def _drop_rejected_archive_blocks(blocks_df: DataFrame) -> DataFrame:
    """Drop the data blocks of rejected archives, keeping the rejection rows. Broadcasts at most one row per archive.

    Neither side of the join gets column pruning or filter pushdown, so both reuse the same shuffle and no archive
    is decompressed twice.
    """
    blocks_df = with_column_once(blocks_df, "rejection", col("rejection"))
    rejections_df = blocks_df.filter(col("rejection").isNotNull()).select(
        struct("*").alias("closing")
    )
    join_condition = struct("archive_id", "file_name").eqNullSafe(
        struct("closing.archive_id", "closing.file_name")
    )
    joined_df = blocks_df.join(broadcast(rejections_df), join_condition, "left")
    return joined_df.filter(
        col("closing").isNull() | col("rejection").isNotNull()
    ).drop("closing")


def parse_archives(archives_df: DataFrame, schema: StructType = POST_JSON) -> DataFrame:
    """Parse the lines of each archive's dump, including ``archive_id`` and ``line_no`` in the result.

    An invalid archive yields a single rejected row with a null line number and the reason ``unreadable`` or
    ``no_member``. Python only handles decompression. The text is repartitioned in blocks so that splitting and
    parsing, which dominate the cost, run in the JVM on all cores, even for a single large archive.
    """
    blocks_df = flat_map_files(
        _as_files(archives_df),
        unpack_archive,
        record(rejection=STRING, first_line_no=LONG, text=STRING),
    )
    lines_df = (
        _drop_rejected_archive_blocks(
            blocks_df.repartition(
                get_parallelism(archives_df.sparkSession), "archive_id", "first_line_no"
            )
        )
        .select("*", posexplode(split("text", r"\r?\n")).alias("offset", "raw_line"))
        .withColumn("line_no", col("first_line_no") + col("offset"))
        .select("archive_id", "line_no", "file_name", "rejection", "raw_line")
    )
    return (
        parse_post_lines(lines_df, schema)
        .withColumn("reason", coalesce("rejection", "reason"))
        .drop("rejection")
    )


def with_arrival_seq(posts_df: DataFrame) -> DataFrame:
    """Combine ``archive_id`` and ``line_no`` into ``seq``, the ordering column used for deduplication."""
    return posts_df.withColumn("seq", struct("archive_id", "line_no")).drop(
        "archive_id", "line_no"
    )


def audit_archives(archives_df: DataFrame) -> DataFrame:
    """Return each archive's status, dump size and line count, and the earlier archive it duplicates, if any.

    Duplicates are detected by SHA-256 digest, so archive contents are never shuffled.
    """
    stats_schema = record(
        digest=STRING, status=STRING, member_bytes=LONG, line_count=LONG
    )
    stats_df = materialize(
        flat_map_files(_as_files(archives_df), examine_archive, stats_schema)
    )
    originals_df = stats_df.groupBy("digest", "file_name").agg(
        F.min("archive_id").alias("original")
    )
    copy_of = nullif(col("original"), col("archive_id")).alias("copy_of")
    audit_df = join_many_to_one(stats_df, originals_df, ["digest", "file_name"])
    return audit_df.select(*stats_df.drop("digest").columns, copy_of)
