"""Curation pipeline for raw input: zipped or extracted dumps and fetched payload files."""

from collections.abc import Collection, Iterable
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.types import StructType

from placesieve import storage
from placesieve.country import Country
from placesieve.operators.batches import (
    DateRange,
    collect_batch_names,
    collect_batch_sizes,
    in_batches,
    chunk_batches_by_size,
    outside_batches,
)
from placesieve.operators.refine import nullify_non_matching, matching_posts
from placesieve.plans.curation import RunReport, written_batches
from placesieve.schemas import PAYLOAD_JSON, POST_JSON
from placesieve.session import MANY_FILES_SETTINGS, default_settings
from placesieve.sinks.outputs import CurationOutputs
from placesieve.sources.archives import with_arrival_seq, parse_archives
from placesieve.sources.files import RawFolder
from placesieve.sources.json_lines import parse_payload_lines, parse_post_lines
from placesieve.sources.rejects import (
    filter_rejected_rows,
    is_archive_rejection,
    fail_on_bad_lines,
    filter_valid_rows,
)
from placesieve.workspace import scratch_tables, run_concurrently

MAX_BYTES_PER_COMMIT = 256 << 30


@dataclass(frozen=True)
class ParseOptions:
    """Options for parsing raw lines. Fields added to the schemas are passed through to the merged table.

    Malformed lines are quarantined or, with ``strict``, fail the run before it writes any rows.
    """

    strict: bool = False
    post_schema: StructType = field(default_factory=lambda: POST_JSON)
    payload_schema: StructType = field(default_factory=lambda: PAYLOAD_JSON)

    def posts(self, dumps: DataFrame, country: Country) -> DataFrame:
        """Parse archives or raw lines into valid and rejected rows, nulling unused fields of non-matching posts."""
        if "raw_line" in dumps.columns:
            parsed = parse_post_lines(dumps, self.post_schema)
        else:
            parsed = with_arrival_seq(parse_archives(dumps, self.post_schema))
        return self._checked(
            nullify_non_matching(parsed, country, keep=["reason", "raw_line"])
        )

    def payloads(self, lines: DataFrame) -> DataFrame:
        """Parse payload lines into valid and rejected rows."""
        return self._checked(parse_payload_lines(lines, self.payload_schema))

    def _checked(self, parsed: DataFrame) -> DataFrame:
        return fail_on_bad_lines(parsed) if self.strict else parsed


LENIENT_PARSING = ParseOptions()


def _find_corrupt_batches(parsed_dumps: DataFrame) -> dict[str, str]:
    return dict(
        parsed_dumps.filter(is_archive_rejection())
        .groupBy("file_name")
        .agg(F.max("reason"))
        .collect()
    )


def _plan_run(
    dumps: RawFolder, period: DateRange | None, done: Iterable[str]
) -> RunReport:
    available = dumps.batch_paths()
    return RunReport.plan(
        available if period is None else period.batches(dumps.spark), done, available
    )


def _read_dumps(dumps: RawFolder, batches: Iterable[str]) -> DataFrame:
    return dumps.archives(batches) if dumps.extension == "zip" else dumps.lines(batches)


def _get_file_sizes(dumps: RawFolder, batches: Iterable[str]) -> dict[str, int]:
    return {
        batch: storage.total_bytes(dumps.spark, path)
        for batch, path in dumps.batch_paths(batches).items()
    }


def _select_ids_to_fetch(posts: DataFrame, country: Country) -> DataFrame:
    return matching_posts(filter_valid_rows(posts), country=country).select(
        "file_name", "tweet_id"
    )


@dataclass(frozen=True)
class _CurationRun:
    outputs: CurationOutputs
    parsing: ParseOptions
    number: int

    def commit(
        self,
        dumps: DataFrame,
        payload_lines: DataFrame,
        batch_group: list[str],
        unfetched: Collection[str] = (),
    ) -> dict[str, str]:
        """Parse a batch group once into scratch tables, curate it and return the reason for each pending batch."""
        outputs, spark = self.outputs, self.outputs.spark
        with scratch_tables(spark) as write_scratch:
            posts, payloads = run_concurrently(
                spark,
                lambda: write_scratch(self.parsing.posts(dumps, outputs.country)),
                lambda: write_scratch(self.parsing.payloads(payload_lines)),
            )
            corrupt_batches = _find_corrupt_batches(posts)
            pending = corrupt_batches | self._awaiting_fetch(
                posts, set(unfetched) - set(corrupt_batches)
            )
            should_quarantine = is_archive_rejection() | ~col("file_name").isin(
                list(corrupt_batches)
            )
            ready_batches = [batch for batch in batch_group if batch not in pending]
            write_context = written_batches(
                filter_valid_rows(posts),
                filter_valid_rows(payloads),
                outputs,
                ready_batches,
            )
            with default_settings(spark, MANY_FILES_SETTINGS), ExitStack() as stack:
                summary, *_ = run_concurrently(
                    spark,
                    lambda: (
                        stack.enter_context(write_context) if ready_batches else None
                    ),
                    lambda: outputs.quarantine(
                        "posts", filter_rejected_rows(posts).filter(should_quarantine)
                    ),
                    lambda: outputs.quarantine(
                        "payloads",
                        filter_rejected_rows(payloads).filter(should_quarantine),
                    ),
                )
                if ready_batches:
                    outputs.summary.record(ready_batches, summary, self.number)
        return pending

    def _awaiting_fetch(self, posts: DataFrame, unfetched: set[str]) -> dict[str, str]:
        """Write ID lists for the ``unfetched`` batches and return those that have posts to fetch as pending."""
        if not unfetched:
            return {}
        self.outputs.ids.rewrite(
            unfetched,
            _select_ids_to_fetch(in_batches(posts, unfetched), self.outputs.country),
        )
        return dict.fromkeys(
            sorted(collect_batch_names(in_batches(self.outputs.ids.read(), unfetched))),
            "not_fetched",
        )


def curate_raw(
    dumps: DataFrame,
    payload_lines: DataFrame,
    outputs: CurationOutputs,
    batches: Iterable[str],
    parse_options: ParseOptions = LENIENT_PARSING,
    commit_bytes: int = MAX_BYTES_PER_COMMIT,
) -> RunReport:
    """Parse and curate the unfinished batches in ``batches``. ``dumps`` contains either archives or raw lines.

    A corrupt archive leaves its entire batch pending, since a partial day would produce incorrect counts. Batches
    are committed in groups of about ``commit_bytes`` of dump data.
    """
    requested = set(batches)
    finished = outputs.summary.finished_batches()
    content_column = "raw_line" if "raw_line" in dumps.columns else "zip_bytes"
    batch_sizes = collect_batch_sizes(
        in_batches(dumps, requested - finished), octet_length(content_column)
    )
    report = RunReport.plan(requested, finished, batch_sizes)
    run = _CurationRun(outputs, parse_options, outputs.summary.begin_run())
    for batch_group in chunk_batches_by_size(
        report.processed, batch_sizes, commit_bytes
    ):
        report = report.postponing(
            run.commit(
                in_batches(dumps, batch_group),
                in_batches(payload_lines, batch_group),
                batch_group,
            )
        )
    return report.logged()


def curate_folders(
    dumps: RawFolder,
    payloads: RawFolder,
    outputs: CurationOutputs,
    period: DateRange | None = None,
    parse_options: ParseOptions = LENIENT_PARSING,
    skip: Iterable[str] = (),
    reprocess: bool = False,
    commit_bytes: int = MAX_BYTES_PER_COMMIT,
) -> RunReport:
    """Like :func:`curate_raw`, but read the batches of ``period`` (by default all available) from directories.

    A batch with matching posts but no payload file stays pending until the fetcher writes one, even an empty one.
    Batches in ``skip`` are not processed. With ``reprocess``, finished batches are curated again, for example
    after their payload files have grown.
    """
    if not storage.exists(outputs.spark, payloads.path):
        raise FileNotFoundError(f"no folder {payloads.path} to take the payloads from")
    finished = set() if reprocess else outputs.summary.finished_batches()
    report = _plan_run(dumps, period, finished.union(skip))
    run = _CurationRun(outputs, parse_options, outputs.summary.begin_run())
    for batch_group in chunk_batches_by_size(
        report.processed, _get_file_sizes(dumps, report.processed), commit_bytes
    ):
        fetched = payloads.batch_paths(batch_group)
        pending = run.commit(
            _read_dumps(dumps, batch_group),
            payloads.lines(fetched),
            batch_group,
            set(batch_group) - set(fetched),
        )
        report = report.postponing(pending)
    return report.logged()


def export_ids(
    dumps: RawFolder,
    outputs: CurationOutputs,
    period: DateRange | None = None,
    commit_bytes: int = MAX_BYTES_PER_COMMIT,
) -> RunReport:
    """Write missing ID lists and quarantine malformed lines before fetching. No batch is marked as finished."""
    report = _plan_run(dumps, period, done=outputs.ids.batches())
    for batch_group in chunk_batches_by_size(
        report.processed, _get_file_sizes(dumps, report.processed), commit_bytes
    ):
        with scratch_tables(outputs.spark) as write_scratch:
            posts = write_scratch(
                LENIENT_PARSING.posts(_read_dumps(dumps, batch_group), outputs.country)
            )
            corrupt_batches = _find_corrupt_batches(posts)
            outputs.quarantine("posts", filter_rejected_rows(posts))
            outputs.ids.replace(
                _select_ids_to_fetch(
                    outside_batches(posts, corrupt_batches), outputs.country
                )
            )
        report = report.postponing(corrupt_batches)
    return report.logged()
