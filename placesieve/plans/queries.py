"""Job entry points that read the tables in a data directory. Each job writes to a new path in the shared directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc, when

from placesieve.country import INDIA, Country
from placesieve.functions.dates import UPDATE_BATCH
from placesieve.functions.values import zero_if_null
from placesieve.operators.batches import (
    STUDY_PERIOD,
    DateRange,
    collect_batch_names,
    in_batches,
    outside_batches,
)
from placesieve.operators.corpus import build_corpus, corpus_columns
from placesieve.operators.joins import join_many_to_one
from placesieve.operators.payloads import find_withdrawn_ids
from placesieve.operators.refine import flattened_column_names, flatten_locations
from placesieve.operators.summary import summarize
from placesieve.plans import all_countries, resume, stores, upkeep
from placesieve.plans.curation import count_stored_rows, curate, written_batches
from placesieve.plans.raw_dumps import ParseOptions, curate_folders, curate_raw
from placesieve.sinks.batch_table import CSV
from placesieve.sinks.outputs import CurationOutputs
from placesieve.sources.files import RawFolder
from placesieve.sources.tables import InputTables
from placesieve.storage import write_and_read
from placesieve.workspace import new_temp_path


def _create_outputs(spark: SparkSession, country: Country = INDIA) -> CurationOutputs:
    return CurationOutputs(spark, new_temp_path(spark, "curation"), country)


def curate_corpus(
    spark: SparkSession, data_dir: str, country: Country = INDIA
) -> DataFrame:
    """Curate all batches of the parsed posts and return the stored corpus.

    The ID lists, merged tables and summary are written alongside it.
    """
    tables = InputTables(spark, data_dir)
    outputs = _create_outputs(spark, country)
    curate(tables.posts(), tables.payloads(), outputs)
    return outputs.corpus.read()


def curate_date_range(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = STUDY_PERIOD,
    country: Country = INDIA,
    strict: bool = False,
) -> DataFrame:
    """Curate a period from its zipped dumps and raw payload lines and return the stored summary.

    The ``curate`` command runs this same job on directories. Days with missing or corrupt input have no summary row.
    """
    tables = InputTables(spark, data_dir)
    outputs = _create_outputs(spark, country)
    curate_raw(
        tables.post_archives(),
        tables.payload_lines(),
        outputs,
        period.batches(spark),
        ParseOptions(strict),
    )
    return outputs.summary.read().drop("run_no")


def curate_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both raw feeds to JSON Lines files, curate all batches from them and return the stored corpus."""
    tables = InputTables(spark, data_dir)
    outputs = _create_outputs(spark)
    dumps = RawFolder(spark, f"{outputs.root}/dumps", "json")
    payloads = RawFolder(spark, f"{outputs.root}/payloads", "json")
    dumps.write_lines(tables.post_lines())
    payloads.write_lines(tables.payload_lines())
    curate_folders(dumps, payloads, outputs)
    return outputs.corpus.read()


def curate_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads into one output directory and return the summary.

    The first run stops at the end of March and the other two cover the whole period, simulating dumps that arrive
    over time. Previously cleaned batches are skipped, ``run_no`` identifies the run that added each row, and the
    last run is a no-op.
    """
    tables = InputTables(spark, data_dir)
    outputs = _create_outputs(spark)
    cleaned_batches = resume.find_cleaned_batches(tables.stage_files())
    for period in (replace(STUDY_PERIOD, end="2020-03-31"), STUDY_PERIOD, STUDY_PERIOD):
        curate(
            tables.posts(),
            tables.payloads(),
            outputs,
            period.batches(spark),
            skip=cleaned_batches,
        )
    return outputs.summary.read()


def curate_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a run interrupted after committing only February, rerun it and return the row counts per output.

    This exercises the worst-case failure: all files are written, but most batches have no summary row. The
    counts are read back from the files to expose any rows lost or duplicated by the restart.
    """
    tables = InputTables(spark, data_dir)
    outputs = _create_outputs(spark)
    posts = tables.posts()
    payloads = tables.payloads()
    batches = STUDY_PERIOD.batches(spark)
    with written_batches(
        posts, payloads, outputs, collect_batch_names(in_batches(posts, batches))
    ) as summary:
        outputs.summary.append(
            in_batches(summary, replace(STUDY_PERIOD, end="2020-02-29").batches(spark))
        )
    curate(posts, payloads, outputs, batches)
    return count_stored_rows(outputs)


def curate_update_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update batch's corpus, with each post's row count in the daily batches.

    The corrections are curated as an additional batch and do not overwrite existing rows. Use
    :func:`apply_place_updates` to upsert them instead.
    """
    tables = InputTables(spark, data_dir)
    outputs = _create_outputs(spark)
    curate(
        tables.posts(),
        tables.payloads(),
        outputs,
        replace(STUDY_PERIOD, with_update_batch=True).batches(spark),
    )
    corpus = outputs.corpus.read()
    daily_counts = outside_batches(corpus, [UPDATE_BATCH]).groupBy("tweet_id").count()
    joined = join_many_to_one(
        in_batches(corpus, [UPDATE_BATCH]), daily_counts, ["tweet_id"], "left"
    )
    return joined.select(*corpus_columns(), zero_if_null("count").alias("daily_rows"))


def curate_resume_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each batch from its last completed stage and return the corpus with a ``route`` column.

    ``route`` is ``reclean`` for rows rebuilt from saved merged files without refetching, and ``full`` otherwise.
    """
    tables = InputTables(spark, data_dir)
    outputs = _create_outputs(spark)
    inputs = (
        tables.posts(),
        tables.payloads(),
        tables.merged_files(),
        tables.stage_files(),
    )
    report = resume.resume_curation(*inputs, outputs, STUDY_PERIOD.batches(spark))
    route = when(col("file_name").isin(report.processed), "full").otherwise("reclean")
    return outputs.corpus.read().withColumn("route", route)


def reclean_from_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the corpus from the saved merged files, without refetching."""
    outputs = _create_outputs(spark)
    resume.reclean_saved_files(InputTables(spark, data_dir).merged_files(), outputs)
    return outputs.corpus.read()


def pending_batches(
    spark: SparkSession, data_dir: str, period: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Return the resume step and input row count for each day of ``period``."""
    tables = InputTables(spark, data_dir)
    return resume.plan_batches(period, tables.stage_files(), tables.posts())


def stage_listing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage files that should be regenerated before resuming, with their expected row counts."""
    tables = InputTables(spark, data_dir)
    return resume.find_suspect_stage_files(
        tables.stage_files(), summarize(tables.posts(), tables.payloads())
    )


def curate_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus of every mentioned country and return the summary by batch and country."""
    tables = InputTables(spark, data_dir)
    return all_countries.curate_all_countries(
        tables.posts(), tables.payloads(), new_temp_path(spark, "countries")
    )


def backfill_late_payloads(
    spark: SparkSession, data_dir: str, late_from: str = "2020-04-01"
) -> DataFrame:
    """Curate with the early payloads, backfill the batches affected by late ones and return before/after counts."""
    tables = InputTables(spark, data_dir)
    outputs = _create_outputs(spark)
    posts = tables.posts()
    payloads = tables.payloads()
    is_late = col("fetched_at") >= lit(late_from).cast("timestamp_ntz")
    curate(posts, payloads.filter(~is_late), outputs)
    return upkeep.backfill(posts, payloads, payloads.filter(is_late), outputs)


def purge_withdrawn_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus, delete the posts whose text the latest fetch no longer returns, and count the deletions."""
    tables = InputTables(spark, data_dir)
    outputs = _create_outputs(spark)
    outputs.corpus.replace(build_corpus(tables.posts(), tables.payloads()))
    return upkeep.purge_posts(outputs, find_withdrawn_ids(tables.payloads()))


def refetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the country's posts that still lack text, grouped into numbered requests."""
    tables = InputTables(spark, data_dir)
    backlog = upkeep.build_refetch_backlog(tables.posts(), tables.payloads())
    return write_and_read(
        backlog, new_temp_path(spark, "backlog"), CSV.name, **CSV.options
    )


def upsert_payload_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched payloads one month at a time and return the payload store's contents."""
    payloads = InputTables(spark, data_dir).payloads()
    store = stores.payload_store(spark, new_temp_path(spark, "payload-store"))
    month = trunc(col("fetched_at").cast("date"), "month")
    for row in sorted(payloads.select(month.alias("month")).distinct().collect()):
        stores.upsert_payloads(store, payloads.filter(month == row.month))
    return store.read().select(
        "id",
        "file_name",
        "fetched_at",
        "full_text",
        "retweet_count",
        "favorite_count",
        "first_fetched_at",
    )


def apply_place_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update batch's corrections and return each post's device and tagged locations."""
    posts = InputTables(spark, data_dir).posts()
    store = stores.post_store(spark, new_temp_path(spark, "post-store"))
    stores.initialize_post_store(store, outside_batches(posts, [UPDATE_BATCH]))
    stores.apply_place_updates(store, in_batches(posts, [UPDATE_BATCH]))
    flattened = flatten_locations(store.read(), *stores.UPDATABLE_COLUMNS)
    return flattened.select(
        "tweet_id",
        "file_name",
        *flattened_column_names(*stores.UPDATABLE_COLUMNS),
        "outcome",
    )
