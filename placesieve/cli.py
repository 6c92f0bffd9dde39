"""Build a cleaned text corpus about one country from daily dumps of located social posts."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from placesieve.catalog import discover_queries
from placesieve.country import INDIA, Country
from placesieve.operators.batches import STUDY_PERIOD, DateRange
from placesieve.plans import raw_dumps, resume
from placesieve.plans.curation import count_stored_rows
from placesieve.schemas import PAYLOAD_JSON, POST_JSON, record
from placesieve.session import build_session
from placesieve.sinks.outputs import CurationOutputs
from placesieve.sources.files import RawFolder

Command = Callable[[SparkSession, argparse.Namespace], None]


def _build_outputs(spark: SparkSession, args: argparse.Namespace) -> CurationOutputs:
    label = args.label or (INDIA.label if args.country == INDIA.code else args.country)
    return CurationOutputs(spark, args.output, Country(args.country, label))


def _build_date_range(args: argparse.Namespace) -> DateRange:
    return DateRange(args.start, args.end, args.date_format, args.with_update_batch)


def _export_ids(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the lists of ids that the fetcher should resolve."""
    dumps = RawFolder(spark, args.dumps, args.dump_type)
    report = raw_dumps.export_ids(
        dumps,
        _build_outputs(spark, args),
        _build_date_range(args),
        args.commit_gib << 30,
    )
    print(json.dumps(asdict(report)))


def _build_parsing_options(args: argparse.Namespace) -> raw_dumps.ParseOptions:
    def extend_schema(schema: StructType, fields_ddl: str | None) -> StructType:
        return record(schema, StructType.fromDDL(fields_ddl)) if fields_ddl else schema

    return raw_dumps.ParseOptions(
        args.strict,
        extend_schema(POST_JSON, args.post_fields),
        extend_schema(PAYLOAD_JSON, args.payload_fields),
    )


def _curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn dumps and fetched payloads into id lists, merged tables, corpus and summary, skipping finished days."""
    outputs = _build_outputs(spark, args)
    date_range = _build_date_range(args)
    cleaned, merged = (
        RawFolder(spark, path, "csv") if path else None
        for path in (args.cleaned_csv, args.saved_csv)
    )
    completed = resume.import_existing_outputs(
        cleaned, merged, outputs, date_range.batches(spark)
    )
    if args.reuse_merged:
        completed |= resume.reclean(
            outputs,
            set(date_range.batches(spark))
            - completed
            - outputs.summary.finished_batches(),
        )
    dumps = RawFolder(spark, args.dumps, args.dump_type)
    payloads = RawFolder(spark, args.payloads, "json")
    report = raw_dumps.curate_folders(
        dumps,
        payloads,
        outputs,
        date_range,
        _build_parsing_options(args),
        completed,
        args.redo,
        args.commit_gib << 30,
    )
    print(json.dumps(asdict(report)))


def _rebuild_corpus(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the corpus from merged tables, without dumps or a new fetch."""
    if bool(args.start) != bool(args.end):
        raise SystemExit("give both --start and --end, or neither for all batches")
    batches = _build_date_range(args).batches(spark) if args.start else None
    if args.saved_csv:
        resume.reclean_saved_files(
            RawFolder(spark, args.saved_csv, "csv").csv_texts(batches),
            _build_outputs(spark, args),
        )
    else:
        resume.reclean(_build_outputs(spark, args), batches)


def _export_merged(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the merged tables as CSV, with nested values serialized as JSON."""
    outputs = _build_outputs(spark, args)
    outputs.export_merged_csv(outputs.merged.read())


def _print_status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the row count of each output, per batch."""
    for row in sorted(count_stored_rows(_build_outputs(spark, args)).collect()):
        print(json.dumps(row.asDict()))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _add_date_range_args(
    parser: argparse.ArgumentParser, start: str | None, end: str | None
) -> None:
    parser.add_argument("--start", default=start, help="first day (%(default)s)")
    parser.add_argument("--end", default=end, help="last day, included (%(default)s)")
    parser.add_argument(
        "--date-format",
        default=STUDY_PERIOD.date_format,
        help="Spark date pattern (%(default)s)",
    )
    parser.add_argument(
        "--with-update-batch",
        action="store_true",
        help="also take the batch of corrections",
    )


def _build_parser() -> argparse.ArgumentParser:
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument(
        "--output", required=True, help="folder for all outputs of one country"
    )
    target.add_argument(
        "--country",
        default=INDIA.code,
        help="country code as the dumps write it (%(default)s)",
    )
    target.add_argument("--label", help="the country's name in column names")

    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("--dumps", required=True, help="folder with one file per batch")
    source.add_argument("--dump-type", choices=["zip", "json"], default="zip")
    source.add_argument(
        "--commit-gib",
        type=int,
        default=raw_dumps.MAX_BYTES_PER_COMMIT >> 30,
        help="dumps finished at a time (%(default)s)",
    )
    _add_date_range_args(source, STUDY_PERIOD.start, STUDY_PERIOD.end)

    parser = argparse.ArgumentParser(prog="placesieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("export-ids", _export_ids, source, target)
    curate = add_command("curate", _curate, source, target)
    curate.add_argument(
        "--payloads", required=True, help="folder with one JSON-lines file per batch"
    )
    curate.add_argument(
        "--strict",
        action="store_true",
        help="stop at a bad line instead of setting it aside",
    )
    curate.add_argument(
        "--redo", action="store_true", help="curate finished days of the period again"
    )
    curate.add_argument(
        "--post-fields",
        help="further fields of the dumps to keep, such as 'lang string'",
    )
    curate.add_argument(
        "--payload-fields", help="further fields of the payloads to keep"
    )
    curate.add_argument(
        "--cleaned-csv",
        help="folder of corpus files from earlier work; their days are skipped",
    )
    curate.add_argument(
        "--saved-csv",
        help="folder of merged files from earlier work; their days are only recleaned",
    )
    curate.add_argument(
        "--reuse-merged",
        action="store_true",
        help="only reclean unfinished days that are merged",
    )
    reclean = add_command("reclean", _rebuild_corpus, target)
    reclean.add_argument(
        "--saved-csv", help="folder of merged CSV files to use instead"
    )
    _add_date_range_args(reclean, None, None)
    add_command("export-merged", _export_merged, target)
    add_command("status", _print_status, target)
    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--output",
        help="new Parquet table for the result; without it the first rows are shown",
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if one is needed and none is provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(spark or build_session(), args)
