"""Command-line interface. Run `python -m termlens <command> --help` for usage."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from termlens.jobs import counts, reports
from termlens.operators.joins import repartition_small_scan
from termlens.operators.records import REVIEW_FIELDS, Fields
from termlens.operators.scoring import DEFAULT_K
from termlens.plans import all_plans
from termlens.profiles import FREQUENCY, PROFILES, STANDARD, Profile
from termlens.session import build_session
from termlens.sources import files
from termlens.sources.storage import require_absent
from termlens.stores.counts import CountStore
from termlens.streaming.counts import ReportStream

Handler = Callable[[SparkSession, argparse.Namespace], None]


def _get_cleaning_kwargs(args: argparse.Namespace) -> dict[str, Profile | Fields]:
    return {"profile": PROFILES[args.profile], "fields": Fields(args.label, args.text)}


def _handle_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the text report of JSON Lines files."""
    result = reports.write_report_from_files(
        spark,
        args.inputs,
        args.stopwords,
        args.output,
        args.k,
        **_get_cleaning_kwargs(args),
    )
    print(f"bad records: {result.bad_records}")


def _select(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the best terms of JSON Lines files as a table."""
    source_args = (spark, args.inputs, args.stopwords)
    if args.work_folder:
        counts.count_then_select(
            *source_args,
            args.work_folder,
            args.output,
            args.k,
            **_get_cleaning_kwargs(args),
        )
    else:
        result = reports.write_selection_from_files(
            *source_args, args.output, args.k, **_get_cleaning_kwargs(args)
        )
        print(f"bad records: {result.bad_records}")


def _handle_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the review counts of JSON Lines files."""
    result = counts.count_documents(
        spark,
        args.inputs,
        args.stopwords,
        args.output,
        args.format,
        **_get_cleaning_kwargs(args),
    )
    print(f"bad records: {result.bad_records}")


def _handle_frequencies(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the term occurrences of JSON Lines files; a bad line fails the job."""
    counts.count_occurrences(
        spark,
        args.inputs,
        args.stopwords,
        args.output,
        args.format,
        **_get_cleaning_kwargs(args),
    )


def _handle_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the best terms of a stored count table."""
    stored_counts = files.read_counts(spark, args.counts, args.format)
    counts.select_from_counts(stored_counts, args.output, args.k)


def _handle_table_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the text report of any labelled Parquet table."""
    table = repartition_small_scan(spark.read.parquet(*args.inputs))
    stopwords = files.read_stopwords(spark, args.stopwords)
    reports.write_report_from_table(
        table,
        args.label,
        args.text,
        stopwords,
        args.output,
        args.k,
        PROFILES[args.profile],
    )


def _handle_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add JSON Lines files to a count store, skipping those that it has."""
    store = CountStore(spark, args.output)
    store.merge_files(
        files.scan_reviews(spark, args.inputs),
        files.read_stopwords(spark, args.stopwords),
    )
    print(f"bad records so far: {store.bad_lines()}")


def _handle_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Republish the text report as JSON Lines files arrive in a folder."""
    job = ReportStream(
        spark, args.output, files.read_stopwords(spark, args.stopwords), args.k
    )
    job.start(job.watch(args.inbox, args.max_files), args.interval).awaitTermination()
    print(f"bad records so far: {job.counts.bad_lines()}")


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made plan over a warehouse folder, and write its result."""
    require_absent(spark, args.output)
    plan = all_plans()[args.plan]
    accepts_store = "store" in inspect.signature(plan).parameters
    result_df = (
        plan(spark, args.tables, args.store)
        if accepts_store
        else plan(spark, args.tables)
    )
    files.write_table(result_df, args.output, args.format)


def _build_shared_option(*flags: str, **kwargs: object) -> argparse.ArgumentParser:
    """Build a parent parser for an option shared by several subcommands."""
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(*flags, **kwargs)
    return parent_parser


def _build_input_options(
    profile: Profile = STANDARD, text: str = REVIEW_FIELDS.text
) -> list[argparse.ArgumentParser]:
    return [
        _build_shared_option(
            "--profile", choices=PROFILES, default=profile.name, help="how to clean"
        ),
        _build_shared_option(
            "--label", default=REVIEW_FIELDS.label, help="the field with the category"
        ),
        _build_shared_option("--text", default=text, help="the field with the text"),
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets `handler` on the parsed arguments."""
    parser = argparse.ArgumentParser(
        "termlens", description="Find the terms that best distinguish each category."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    inputs = _build_shared_option(
        "inputs", nargs="+", help="files, folders or patterns"
    )
    output = _build_shared_option("--output", required=True, help="where to write")
    stopwords = _build_shared_option(
        "--stopwords", help="a text file with one stopword per line"
    )
    k = _build_shared_option(
        "-k", type=int, default=DEFAULT_K, help="terms per category"
    )
    table_format = _build_shared_option(
        "--format", choices=files.TABLE_FORMATS, default="parquet"
    )

    def add_command(
        name: str, handler: Handler, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=[*options, output]
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("report", _handle_report, inputs, stopwords, k, *_build_input_options())
    add_command(
        "count", _handle_count, inputs, stopwords, table_format, *_build_input_options()
    )
    add_command(
        "frequencies",
        _handle_frequencies,
        inputs,
        stopwords,
        table_format,
        *_build_input_options(FREQUENCY),
    )
    add_command(
        "table-report",
        _handle_table_report,
        inputs,
        stopwords,
        k,
        *_build_input_options(text="text"),
    )
    add_command("merge", _handle_merge, inputs, stopwords)

    select_parser = add_command(
        "select", _select, inputs, stopwords, k, *_build_input_options()
    )
    select_parser.add_argument(
        "--work-folder", help="keep the counts here, and resume from them"
    )

    score_parser = add_command("score", _handle_score, k, table_format)
    score_parser.add_argument("counts", help="a folder that the count command wrote")

    watch_parser = add_command("watch", _handle_watch, stopwords, k)
    watch_parser.add_argument("inbox", help="the folder in which files arrive")
    watch_parser.add_argument(
        "--interval", help="such as '5 minutes'; by default, catch up and end"
    )
    watch_parser.add_argument("--max-files", type=int, help="most files per batch")

    run_parser = add_command("run", _handle_run, table_format)
    run_parser.add_argument(
        "plan", choices=all_plans(), metavar="plan", help="one of: %(choices)s"
    )
    run_parser.add_argument("tables", help="the warehouse folder")
    run_parser.add_argument(
        "--store", help="where to keep the tables that the plan stores on its way"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("termlens").setLevel(logging.INFO)
    spark_conf = {
        key: value for key, _, value in (pair.partition("=") for pair in args.conf)
    }
    args.handler(build_session(args.master, spark_conf), args)
