"""Resume curation from the intermediate outputs of earlier runs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from placesieve.country import INDIA, Country
from placesieve.functions.values import zero_if_null
from placesieve.operators.batches import DateRange, collect_batch_names, in_batches
from placesieve.operators.corpus import build_corpus_from_merged
from placesieve.plans.curation import RunReport, curate
from placesieve.sinks.outputs import CurationOutputs
from placesieve.sources.files import RawFolder
from placesieve.sources.merged_csv import parse_merged_files
from placesieve.sources.rejects import filter_rejected_rows, filter_valid_rows
from placesieve.workspace import scratch_tables

# Maps each resume step to the completed stages that lead to it, most advanced stage first.
_STAGES_BY_RESUME_STEP = {
    "skip": ("cleaned",),
    "reclean": ("merged",),
    "merge": ("hydrated",),
    "fetch": ("downloaded", "extracted", "filtered"),
}
_FIRST_STEP = "download"


def plan_batches(
    period: DateRange, stage_files: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return one row per day of ``period`` with its resume step and dump row count."""
    step_exprs = [
        when(bool_or(col("stage").isin(*stages)), step)
        for step, stages in _STAGES_BY_RESUME_STEP.items()
    ]
    next_steps = stage_files.groupBy("file_name").agg(
        coalesce(*step_exprs).alias("next_step")
    )
    return (
        period.calendar(posts.sparkSession)
        .join(next_steps, "file_name", "left")
        .join(posts.groupBy("file_name").count(), "file_name", "left")
        .select(
            "batch_date",
            "file_name",
            coalesce("next_step", lit(_FIRST_STEP)).alias("next_step"),
            zero_if_null("count").alias("post_rows"),
        )
    )


def find_cleaned_batches(stage_files: DataFrame) -> set[str]:
    """Return the batches for which an earlier run already wrote a corpus."""
    return collect_batch_names(stage_files.filter(col("stage") == "cleaned"))


def find_suspect_stage_files(
    stage_files: DataFrame, summary: DataFrame, country: Country = INDIA
) -> DataFrame:
    """Return the stage files that should contain rows but have a zero or null size.

    A failed fetch or write leaves such a file, and a resumed run would treat it as complete. ``expected_rows`` is
    the stage's row count according to the batch's ``summary``.
    """
    count_columns = country.counts
    expected_by_stage = {
        "filtered": col(count_columns.matching),
        "hydrated": col(count_columns.with_text),
        "merged": col(count_columns.with_text) + col(count_columns.without_text),
        "cleaned": col(count_columns.local_rows) + col(count_columns.other_rows),
    }
    expected_rows = coalesce(
        *(
            when(col("stage") == stage, count)
            for stage, count in expected_by_stage.items()
        ),
        count_columns.total
    )
    file_sizes = stage_files.groupBy("file_name", "stage").agg(
        F.max("size_bytes").alias("size_bytes")
    )
    empty_files = file_sizes.filter(zero_if_null("size_bytes") == 0).join(
        summary, "file_name"
    )
    return empty_files.select(
        *file_sizes.columns, expected_rows.alias("expected_rows")
    ).filter(col("expected_rows") > 0)


def _rewrite_corpus(
    outputs: CurationOutputs, batches: set[str], merged: DataFrame
) -> None:
    outputs.corpus.rewrite(
        batches,
        build_corpus_from_merged(
            outputs.without_withdrawn_text(merged), outputs.country
        ),
    )


def reclean(outputs: CurationOutputs, batches: Iterable[str] | None = None) -> set[str]:
    """Rebuild the corpus from the merged tables in ``outputs``, for example after the cleaning rules change.

    Returns the subset of ``batches`` (by default all) that have a merged table.
    """
    merged_batches = (
        outputs.merged.batches()
        if batches is None
        else outputs.merged.batches().intersection(batches)
    )
    if merged_batches:
        _rewrite_corpus(
            outputs,
            merged_batches,
            in_batches(outputs.merged.read(outputs.corpus.schema), merged_batches),
        )
    return merged_batches


def reclean_saved_files(merged_files: DataFrame, outputs: CurationOutputs) -> set[str]:
    """Rebuild the corpus of every batch that has saved merged CSV files, and return those batches.

    No summary rows are added, because the saved files don't record how many posts were filtered out upstream.
    """
    batches = collect_batch_names(merged_files)
    if batches:
        with scratch_tables(outputs.spark) as write_scratch:
            records = write_scratch(parse_merged_files(merged_files, outputs.country))
            outputs.quarantine("merged", filter_rejected_rows(records))
            _rewrite_corpus(outputs, batches, filter_valid_rows(records))
    return batches


def import_existing_outputs(
    cleaned: RawFolder | None,
    merged: RawFolder | None,
    outputs: CurationOutputs,
    batches: Iterable[str],
) -> set[str]:
    """Reuse CSV files from earlier runs, and return the batches that no longer need a dump.

    A batch with a file in ``cleaned`` is left unchanged; one with a file in ``merged`` is recleaned from it.
    """
    requested = set(batches)
    reused_batches = set(cleaned.batch_paths(requested)) if cleaned else set()
    if merged:
        unfinished = requested - reused_batches - outputs.summary.finished_batches()
        reused_batches |= reclean_saved_files(merged.csv_texts(unfinished), outputs)
    return reused_batches


def resume_curation(
    posts: DataFrame,
    payloads: DataFrame,
    merged_files: DataFrame,
    stage_files: DataFrame,
    outputs: CurationOutputs,
    batches: Iterable[str],
) -> RunReport:
    """Resume each batch from its last completed stage: skip if cleaned, reclean if merged, otherwise curate."""
    requested = set(batches)
    cleaned = find_cleaned_batches(stage_files) | outputs.summary.finished_batches()
    recleaned = reclean_saved_files(
        in_batches(merged_files, requested - cleaned), outputs
    )
    return curate(posts, payloads, outputs, requested, skip=cleaned | recleaned)
