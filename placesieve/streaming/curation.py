"""Streaming jobs that incrementally maintain the corpus and its summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from placesieve import schemas, storage
from placesieve.country import INDIA, Country
from placesieve.functions.values import zero_if_null
from placesieve.operators.batches import (
    collect_batch_names,
    combine_batch_counts,
    in_batches,
    union_batches,
)
from placesieve.operators.corpus import build_corpus_from_merged
from placesieve.operators.dedup import POST_KEY
from placesieve.operators.joins import join_many_to_one
from placesieve.operators.payloads import rename_payload_key
from placesieve.operators.refine import flag_country, filter_matching
from placesieve.operators.summary import (
    TEXT_COUNT_COLUMNS,
    summarize_counts,
    flag_text_status,
    sum_text_counts,
)
from placesieve.session import MANY_FILES_SETTINGS, default_settings
from placesieve.sinks.batch_table import CSV
from placesieve.sinks.outputs import corpus_schema
from placesieve.streaming.job import StreamJob, deduplicate_stream, track_first_rows


def deduplicate_and_flag(
    posts: DataFrame, country: Country, *columns: str
) -> DataFrame:
    """Return the batch, ID, both country flags and ``columns`` of each post's first occurrence in each batch."""
    return deduplicate_stream(
        flag_country(posts, country),
        POST_KEY,
        country.author_flag,
        country.mention_flag,
        *columns,
    )


class CorpusStream(StreamJob):
    """Appends incoming posts that match the country to a CSV corpus, with cleaned text from a static payload table."""

    def __init__(
        self,
        posts: DataFrame,
        payloads: DataFrame,
        folder: str,
        country: Country = INDIA,
    ) -> None:
        super().__init__(
            filter_matching(deduplicate_and_flag(posts, country), country), folder
        )
        self._texts = rename_payload_key(payloads).select(*POST_KEY, "full_text")
        self._country = country

    def apply(self, micro_batch_df: DataFrame, epoch: int) -> None:
        posts_df = self._receive(micro_batch_df, epoch)
        merged_df = join_many_to_one(
            in_batches(self._texts, collect_batch_names(posts_df)), posts_df, POST_KEY
        )
        corpus_df = build_corpus_from_merged(merged_df, self._country).withColumn(
            "epoch", lit(epoch)
        )
        writer = storage.partition_overwrite_writer(
            corpus_df.hint("rebalance", "file_name"), "file_name", "epoch"
        )
        with default_settings(self.spark, MANY_FILES_SETTINGS):
            writer.save(f"{self.folder}/corpus", CSV.name, **CSV.options)

    def read(self) -> DataFrame:
        schema = corpus_schema(self._country)
        return storage.read_or_empty(
            self.spark, f"{self.folder}/corpus", schema, CSV.name, **CSV.options
        )


class SummaryStream(StreamJob):
    """Maintains one summary row per batch while posts and payloads arrive in any interleaving.

    The state holds each post's flags and payload counts. A micro-batch retracts the previous contribution of the
    posts it updates and adds their current one, so its cost is independent of the size of the history.
    """

    def __init__(
        self,
        posts: DataFrame,
        payloads: DataFrame,
        folder: str,
        country: Country = INDIA,
    ) -> None:
        flag_columns = [country.author_flag, country.mention_flag]
        text_status_df = flag_text_status(
            rename_payload_key(payloads).select(*POST_KEY, "full_text")
        )
        combined_df = union_batches(
            flag_country(posts, country).select(*POST_KEY, "seq", *flag_columns),
            text_status_df,
        )
        state_df = track_first_rows(
            combined_df,
            POST_KEY,
            flag_columns,
            *(F.sum(name).alias(name) for name in TEXT_COUNT_COLUMNS),
        )
        super().__init__(
            union_batches(state_df.dropna(subset="is_new"), text_status_df), folder
        )
        count_fields = dict.fromkeys(country.counts, schemas.LONG)
        self._summary = self._table(
            "summary", schemas.record(file_name=schemas.STRING, **count_fields), keep=2
        )
        self._country = country

    def apply(self, micro_batch_df: DataFrame, epoch: int) -> None:
        staged_df = self._receive(micro_batch_df, epoch)
        country = self._country
        current_posts_df = staged_df.filter("is_new IS NOT NULL")
        new_payloads_df = staged_df.filter("is_new IS NULL")
        previous_counts_df = summarize_counts(
            self._without(current_posts_df.filter("NOT is_new"), new_payloads_df),
            country,
        )
        retractions_df = previous_counts_df.withColumns(
            {name: -col(name) for name in country.counts}
        )
        updated_df = combine_batch_counts(
            self._summary.at(epoch - 1),
            retractions_df,
            summarize_counts(current_posts_df, country),
        )
        self._summary.put(updated_df, epoch)

    def read(self) -> DataFrame:
        return self._summary.latest()

    @staticmethod
    def _without(posts: DataFrame, payloads: DataFrame) -> DataFrame:
        """Subtract the text status counts of ``payloads`` from ``posts`` to recover each post's previous counts."""
        deltas_df = sum_text_counts(payloads).select(
            *POST_KEY, struct(*TEXT_COUNT_COLUMNS).alias("added")
        )
        previous_counts = {
            name: col(name) - zero_if_null(col("added")[name])
            for name in TEXT_COUNT_COLUMNS
        }
        had_payloads = previous_counts["texts"] + previous_counts["null_texts"] > 0
        nullable_counts = {
            name: when(had_payloads, count) for name, count in previous_counts.items()
        }
        return posts.join(deltas_df, POST_KEY, "left").withColumns(nullable_counts)
