"""Maintenance jobs that keep a stored corpus in sync with later fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from placesieve.country import INDIA, Country
from placesieve.functions.dates import floor_divide
from placesieve.functions.values import flag
from placesieve.operators.batches import (
    collect_batch_names,
    collect_batch_sizes,
    combine_batch_counts,
    in_batches,
    count_rows_per_batch,
)
from placesieve.operators.dedup import POST_KEY
from placesieve.operators.joins import join_many_to_one
from placesieve.operators.ordered import with_running_totals
from placesieve.operators.payloads import rename_payload_key
from placesieve.operators.refine import matching_posts
from placesieve.operators.summary import count_authors, count_texts
from placesieve.plans.curation import written_batches
from placesieve.sinks.batch_table import BatchTable
from placesieve.sinks.outputs import CurationOutputs
from placesieve.workspace import materialize

# Maximum number of IDs that the remote service resolves per request.
IDS_PER_REQUEST = 100


def _snapshot_batch_counts(outputs: CurationOutputs, suffix: str) -> DataFrame:
    corpus_counts = count_rows_per_batch(outputs.corpus.read(), f"corpus_{suffix}")
    without_text = col(outputs.country.counts.without_text).alias(
        f"without_text_{suffix}"
    )
    return combine_batch_counts(
        corpus_counts, outputs.summary.read().select("file_name", without_text)
    )


def backfill(
    posts: DataFrame,
    payloads: DataFrame,
    late_payloads: DataFrame,
    outputs: CurationOutputs,
) -> DataFrame:
    """Reprocess finished batches whose ID lists match ``late_payloads``, and return before/after counts per batch.

    ``payloads`` contains all rows fetched so far, including the late ones. Affected batches are rebuilt from it
    rather than appended to, so the backfill is idempotent.
    """
    counts_before = materialize(_snapshot_batch_counts(outputs, "before"))
    late_keys = rename_payload_key(late_payloads).select(*POST_KEY).distinct()
    affected_batches = collect_batch_names(
        outputs.ids.read().join(late_keys, POST_KEY, "left_semi")
    )
    affected_batches &= outputs.summary.finished_batches()
    if affected_batches:
        with written_batches(posts, payloads, outputs, affected_batches) as summary:
            outputs.summary.record(affected_batches, summary)
    return combine_batch_counts(
        counts_before, _snapshot_batch_counts(outputs, "after")
    ).select(
        "file_name",
        flag(col("file_name").isin(sorted(affected_batches))).alias("affected"),
        "corpus_before",
        "corpus_after",
        "without_text_before",
        "without_text_after",
    )


def _delete_posts(table: BatchTable, ids_to_delete: DataFrame) -> DataFrame:
    existing = table.read()
    deletion_counts = materialize(
        join_many_to_one(
            existing,
            ids_to_delete.withColumn("unwanted_id", col("tweet_id")),
            ["tweet_id"],
            "left",
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("rows_before"),
            F.count("unwanted_id").alias("rows_deleted"),
            count_distinct("unwanted_id").alias("ids_deleted"),
        )
    )
    affected_batches = collect_batch_names(
        deletion_counts.filter(col("rows_deleted") > 0)
    )
    if affected_batches:
        remaining = join_many_to_one(
            in_batches(existing, affected_batches),
            ids_to_delete,
            ["tweet_id"],
            "left_anti",
        )
        table.rewrite(affected_batches, remaining.select(*existing.columns))
    return deletion_counts


def _redact_withdrawn_texts(outputs: CurationOutputs) -> set[str]:
    """Set withdrawn texts to null in the merged tables, and return the batches that contain withdrawn posts."""
    if not outputs.merged.batches():
        return set()
    merged = outputs.merged.read()
    withdrawn = join_many_to_one(merged, outputs.withdrawn(), ["tweet_id"])
    text_counts = collect_batch_sizes(withdrawn, flag(col("full_text").isNotNull()))
    if stale_batches := [batch for batch, count in text_counts.items() if count]:
        outputs.merged.rewrite(
            stale_batches,
            outputs.without_withdrawn_text(in_batches(merged, stale_batches)),
        )
    return set(text_counts)


def _recount_texts(outputs: CurationOutputs, batches: set[str]) -> None:
    country = outputs.country
    count_columns = outputs.country.counts
    counts = combine_batch_counts(
        outputs.summary.read().select(
            "file_name",
            count_columns.total,
            count_columns.matching,
            count_columns.outside,
        ),
        count_texts(outputs.merged.read(outputs.corpus.schema), country),
        count_authors(outputs.corpus.read(), country),
    )
    outputs.summary.record(batches, in_batches(counts, batches))


def purge_posts(outputs: CurationOutputs, ids_to_delete: DataFrame) -> DataFrame:
    """Permanently delete all rows of the given posts from the corpus, rewriting only the affected batches.

    The IDs are recorded first, so no later run, backfill or recleaning restores their text. The merged tables
    and the summary then count them as posts without text. Returns the corpus's ``rows_before``, ``rows_deleted``,
    ``ids_deleted`` and ``rows_after`` for each batch that had rows.
    """
    outputs.withdraw(ids_to_delete)
    deletion_counts = _delete_posts(outputs.corpus, outputs.withdrawn())
    if (
        batches_to_recount := _redact_withdrawn_texts(outputs)
        & outputs.summary.finished_batches()
    ):
        _recount_texts(outputs, batches_to_recount)
    return combine_batch_counts(
        deletion_counts, count_rows_per_batch(outputs.corpus.read(), "rows_after")
    )


def build_refetch_backlog(
    posts: DataFrame,
    payloads: DataFrame,
    country: Country = INDIA,
    ids_per_request: int = IDS_PER_REQUEST,
) -> DataFrame:
    """Return the matching posts with no fetched text, grouped into numbered requests in ID order."""
    matching_ids = (
        matching_posts(posts, country=country)
        .groupBy("tweet_id")
        .agg(F.min("file_name").alias("first_file_name"))
    )
    text_counts = (
        rename_payload_key(payloads)
        .groupBy("tweet_id")
        .agg(F.count("full_text").alias("texts"))
    )
    reason = when(col("texts").isNull(), "not_returned").when(
        col("texts") == 0, "no_text"
    )
    backlog = (
        matching_ids.join(text_counts, "tweet_id", "left")
        .select("tweet_id", "first_file_name", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
    numbered = with_running_totals(backlog, ["tweet_id"], {"position": lit(1)})
    return numbered.withColumn(
        "request_no", floor_divide(col("position") - 1, ids_per_request) + 1
    ).drop("position")
