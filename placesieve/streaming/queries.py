"""Entry points that run the streaming jobs by replaying a data directory's tables as micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placesieve.functions.dates import epoch_micros
from placesieve.sources.tables import InputTables
from placesieve.streaming.curation import CorpusStream, SummaryStream
from placesieve.streaming.feeds import StreamReplay
from placesieve.streaming.fetching import FetchDeadlineStream, FetchQueueStream
from placesieve.streaming.ingest import ArchiveStream
from placesieve.streaming.monitoring import CountryWindowStream, SessionStream
from placesieve.workspace import new_temp_path


def _stream_posts(replay: StreamReplay, tables: InputTables) -> DataFrame:
    return replay.stream(tables.posts().drop("geo_source", "geo", "place"), col("seq"))


def _stream_payloads(replay: StreamReplay, tables: InputTables) -> DataFrame:
    payloads = tables.payloads().select("id", "file_name", "fetched_at", "full_text")
    return replay.stream(payloads, epoch_micros(col("fetched_at")))


def stream_curate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus incrementally from the post stream."""
    tables = InputTables(spark, data_dir)
    replay = StreamReplay(spark)
    return replay.run(
        CorpusStream(
            _stream_posts(replay, tables),
            tables.payloads(),
            new_temp_path(spark, "corpus-stream"),
        )
    )


def stream_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the per-batch summary incrementally from the post and payload streams."""
    tables = InputTables(spark, data_dir)
    replay = StreamReplay(spark)
    job = SummaryStream(
        _stream_posts(replay, tables),
        _stream_payloads(replay, tables),
        new_temp_path(spark, "summary-stream"),
    )
    return replay.run(job)


def stream_fetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated queue of post IDs to fetch."""
    replay = StreamReplay(spark)
    return replay.run(
        FetchQueueStream(
            _stream_posts(replay, InputTables(spark, data_dir)),
            new_temp_path(spark, "fetch-queue"),
        )
    )


def stream_join_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join posts to the payloads fetched within three days, and include the posts whose fetch is overdue."""
    tables = InputTables(spark, data_dir)
    replay = StreamReplay(spark)
    job = FetchDeadlineStream(
        _stream_posts(replay, tables),
        _stream_payloads(replay, tables),
        new_temp_path(spark, "fetch-deadlines"),
    )
    replay.run(job)
    job.close()
    return job.read()


def stream_country_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of each country in 24-hour windows that slide every six hours."""
    replay = StreamReplay(spark)
    return replay.run(
        CountryWindowStream(
            _stream_posts(replay, InputTables(spark, data_dir)),
            new_temp_path(spark, "windows"),
        )
    )


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each author's posts into activity sessions, which help detect automated accounts."""
    replay = StreamReplay(spark)
    return replay.run(
        SessionStream(
            _stream_posts(replay, InputTables(spark, data_dir)),
            new_temp_path(spark, "sessions"),
        )
    )


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ZIP archives as they arrive and report what was loaded and rejected for each batch."""
    replay = StreamReplay(spark)
    archives = replay.stream(
        InputTables(spark, data_dir).post_archives(), col("archive_id")
    )
    return replay.run(ArchiveStream(archives, new_temp_path(spark, "ingest")))
