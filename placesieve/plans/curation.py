"""Curation pipeline that reads posts and payloads and writes ID lists, merged tables, a corpus and a summary.

Pending batches are processed in size-limited groups, with one plan per group. A batch's summary row is its commit
marker and is written only after the group's other outputs. An interrupted run can therefore be recovered by
rerunning it, which reprocesses at most one group.
"""

import logging
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, when

from placesieve.country import Country
from placesieve.functions.locations import mentions_country
from placesieve.operators.batch_join import copartition_by_batch, join_dealt
from placesieve.operators.batches import (
    collect_batch_sizes,
    create_batch_names_df,
    combine_batch_counts,
    in_batches,
    chunk_batches_by_size,
    count_rows_per_batch,
)
from placesieve.operators.corpus import build_corpus_from_merged
from placesieve.operators.dedup import POST_KEY, deduplicate_posts
from placesieve.operators.payloads import rename_payload_key, merge_payloads
from placesieve.operators.refine import (
    nullify_non_matching,
    flag_country,
    flatten_and_flag,
    filter_matching,
)
from placesieve.operators.summary import count_authors, count_posts, count_texts
from placesieve.session import MANY_FILES_SETTINGS, default_settings, unsorted_writes
from placesieve.sinks.outputs import CurationOutputs
from placesieve.workspace import scratch_tables, run_concurrently

logger = logging.getLogger(__name__)

MAX_ROWS_PER_COMMIT = 2_000_000_000


@dataclass(frozen=True)
class RunReport:
    """Status of the batches requested in a run. ``pending`` maps each deferred batch to the reason."""

    processed: list[str]
    skipped: list[str]
    pending: dict[str, str]

    @classmethod
    def plan(
        cls, requested: Iterable[str], finished: Iterable[str], available: Iterable[str]
    ) -> Self:
        """Build a report that selects the requested, unfinished batches with available input for processing."""
        requested = set(requested)
        finished = set(finished)
        available = set(available)
        unfinished = requested - finished
        return cls(
            sorted(unfinished & available),
            sorted(requested & finished),
            dict.fromkeys(sorted(unfinished - available), "no_input"),
        )

    def postponing(self, reasons: dict[str, str]) -> Self:
        """Return a copy with the batches in ``reasons`` moved from processed to pending."""
        processed = [batch for batch in self.processed if batch not in reasons]
        return replace(self, processed=processed, pending=self.pending | reasons)

    def logged(self) -> Self:
        """Log a warning if any batches are pending, and return this report."""
        if self.pending:
            logger.warning(
                "%d batches stay pending: %s", len(self.pending), self.pending
            )
        return self


def _deduplicate_and_prune(posts: DataFrame, country: Country) -> DataFrame:
    """Deduplicate posts. Non-matching posts are only counted, so all but their batch name is set to null."""
    deduplicated_posts = deduplicate_posts(nullify_non_matching(posts, country)).drop(
        "seq"
    )
    return deduplicated_posts.withColumn(
        "tweet_id", when(mentions_country(country) == 1, col("tweet_id"))
    )


def _build_merged_rows(
    matching: DataFrame, payloads: DataFrame, country: Country, per_batch: bool
) -> DataFrame:
    """Join flattened, flagged posts to their payloads. With ``per_batch``, one shuffle co-partitions them by batch."""
    if not per_batch:
        return merge_payloads(flatten_and_flag(matching, country), payloads, per_batch)
    # Flatten after the shuffle, because flattening doubles the row size.
    matching, payloads = copartition_by_batch(matching, payloads, POST_KEY)
    return merge_payloads(
        flatten_and_flag(matching, country), payloads, join=join_dealt
    )


@contextmanager
def written_batches(
    posts: DataFrame,
    payloads: DataFrame,
    outputs: CurationOutputs,
    batches: Iterable[str],
    per_batch: bool = True,
) -> Iterator[DataFrame]:
    """Overwrite the ID lists, merged tables and corpus of ``batches``, and yield their summary rows.

    The caller is responsible for writing the summary rows, since doing so commits the batches. Posts are read and
    deduplicated once, into a scratch table. Each text is cleaned once, and counts are computed from the stored data.
    If ``per_batch`` is false, posts are also joined to payloads fetched for other batches.
    """
    spark, country, batches = outputs.spark, outputs.country, set(batches)
    payloads = in_batches(payloads, batches) if per_batch else payloads
    payloads = outputs.without_withdrawn_text(rename_payload_key(payloads))
    with scratch_tables(spark) as write_scratch:
        deduplicated_posts = _deduplicate_and_prune(in_batches(posts, batches), country)
        # Most posts don't match. Partition by the mention flag so that those are only scanned for counting.
        with unsorted_writes(spark, folders=2):
            flagged = write_scratch(
                flag_country(deduplicated_posts, country),
                partitionBy=country.mention_flag,
            )
        matching = filter_matching(flagged, country).select(*deduplicated_posts.columns)

        def write_ids() -> None:
            outputs.ids.rewrite(batches, matching.select("file_name", "tweet_id"))

        def write_merged_and_corpus() -> DataFrame:
            merged_rows = _build_merged_rows(matching, payloads, country, per_batch)
            outputs.merged.rewrite(batches, merged_rows, rebalance=not per_batch)
            stored_merged = in_batches(
                outputs.merged.read(outputs.corpus.schema), batches
            )
            outputs.corpus.rewrite(
                batches,
                build_corpus_from_merged(stored_merged, country),
                rebalance=False,
            )
            return stored_merged

        with default_settings(spark, MANY_FILES_SETTINGS):
            _, merged = run_concurrently(spark, write_ids, write_merged_and_corpus)
        corpus = in_batches(outputs.corpus.read(), batches)
        counts = (
            count_posts(flagged, country),
            count_texts(merged, country),
            count_authors(corpus, country),
        )
        yield combine_batch_counts(create_batch_names_df(spark, batches), *counts)


def commit_batches(
    posts: DataFrame,
    payloads: DataFrame,
    outputs: CurationOutputs,
    batches: list[str],
    run_no: int,
    per_batch: bool = True,
) -> None:
    """Write the outputs of ``batches`` and mark them as finished in run ``run_no``."""
    if batches:
        with written_batches(posts, payloads, outputs, batches, per_batch) as summary:
            outputs.summary.record(batches, summary, run_no)


def curate(
    posts: DataFrame,
    payloads: DataFrame,
    outputs: CurationOutputs,
    batches: Collection[str] | None = None,
    skip: Iterable[str] = (),
    per_batch: bool = True,
    commit_rows: int = MAX_ROWS_PER_COMMIT,
) -> RunReport:
    """Curate ``batches`` (by default all in ``posts``), excluding those already finished or listed in ``skip``.

    A batch without posts stays pending. The outputs of finished batches are not modified. Batches are committed in
    groups of about ``commit_rows`` posts.
    """
    finished = outputs.summary.finished_batches().union(skip)
    batch_sizes = collect_batch_sizes(
        posts if batches is None else in_batches(posts, set(batches) - finished), lit(1)
    )
    report = RunReport.plan(
        batch_sizes if batches is None else batches, finished, batch_sizes
    )
    run_no = outputs.summary.begin_run()
    for batch_group in chunk_batches_by_size(
        report.processed, batch_sizes, commit_rows
    ):
        commit_batches(posts, payloads, outputs, batch_group, run_no, per_batch)
    return report.logged()


def count_stored_rows(outputs: CurationOutputs) -> DataFrame:
    """Return each batch's stored row count per output and the run that finished it, for consistency checks."""
    summary = outputs.summary.read()
    tables = {
        "id_rows": outputs.ids,
        "merged_rows": outputs.merged,
        "corpus_rows": outputs.corpus,
    }
    row_counts = [
        count_rows_per_batch(table.read(table.schema), name)
        for name, table in tables.items()
    ]
    commit_stats = summary.groupBy("file_name").agg(
        count("*").alias("summary_rows"), F.max("run_no").alias("finished_in")
    )
    counts = combine_batch_counts(*row_counts, commit_stats)
    return counts.withColumn(
        "finished_in", nullif(col("finished_in").cast("int"), lit(0))
    )
