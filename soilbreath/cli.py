"""Soil-chamber gas flux jobs on Spark."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from soilbreath import __version__, streaming
from soilbreath.config import EXAMPLE_CONFIG, ConfigError
from soilbreath.functions.times import FORMAT_NUMBERS, TIME_FORMATS
from soilbreath.jobs.backfill import Backfill
from soilbreath.jobs.logs import (
    LogOptions,
    process_log_folder,
    process_with_config,
    standardize_log_folder,
)
from soilbreath.jobs.reports import chart_report_folder
from soilbreath.jobs.validation import RejectedLogsError
from soilbreath.queries import analysis, feed, logs, models, quality, reports, settings
from soilbreath.scale.scratch import scratch_scope
from soilbreath.session import build_session
from soilbreath.sources.archive import Archive
from soilbreath.sources.stored_table import StoredTable

_MAX_PATHS_SHOWN = 20

QUERIES = {
    name: function
    for module in (settings, logs, reports, feed, quality, analysis, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}

# Maps each streaming job name to its class and required archive tables.
STREAM_JOBS = {
    "finished-logs": (streaming.FinishedLogs, ["runs", "gas_headers", "gas_masses"]),
    "growing-logs": (streaming.GrowingLogs, ["gas_headers"]),
    "readings": (streaming.StandardizedReadings, []),
    "windows": (streaming.ConcentrationWindows, []),
    "sessions": (streaming.MeasuringSessions, []),
    "slots": (streaming.LiveSlotStatistics, ["runs", "gas_masses"]),
    "status": (streaming.RunStatusBoard, ["runs"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except (ConfigError, RejectedLogsError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _example_config(args: argparse.Namespace) -> None:
    """Print an example config file."""
    print(EXAMPLE_CONFIG, end="")


def _process(args: argparse.Namespace) -> None:
    """Process a log file or directory of logs into one CSV report per run and sample."""
    spark = _get_spark_session(args)
    options = LogOptions(time_formats=args.time_formats, strict=args.strict)
    with scratch_scope(spark):
        if args.config:
            result = process_with_config(
                spark, args.input, args.config, args.output, options
            )
        else:
            runs = spark.read.parquet(args.runs)
            result = process_log_folder(spark, args.input, runs, args.output, options)
        for error, count in (
            result.verdicts.groupBy("error").count().orderBy("error").collect()
        ):
            print(f"{count} logs " + (f"rejected: {error}" if error else "processed"))
        written_reports = result.report_index.join(
            result.verdicts, "run_id", "left_semi"
        )
        for report in written_reports.orderBy("run_id", "sample").take(
            _MAX_PATHS_SHOWN
        ):
            print(f"{args.output}/{report.report_path}")
        print(
            f"{written_reports.count()} reports, all listed in {args.output}/report_index"
        )


def _standardize(args: argparse.Namespace) -> None:
    """Load a directory of logs into one table of concentrations in mol/L."""
    options = LogOptions(time_formats=args.time_formats)
    concentrations = standardize_log_folder(
        _get_spark_session(args), args.input, args.output, options
    )
    print(f"{concentrations.count()} rows in {args.output}/concentrations")


def _chart(args: argparse.Namespace) -> None:
    """Build chart layers (raw points, means and error bars) from a report file or directory."""
    layers = chart_report_folder(_get_spark_session(args), args.reports, args.output)
    print(f"{layers.count()} rows in {args.output}/chart_layers")


def _backfill(args: argparse.Namespace) -> None:
    """Backfill an archive's logs in batches, resuming from the last committed batch."""
    archive = Archive(_get_spark_session(args), args.archive)
    tables = [
        archive[name] for name in ("log_lines", "runs", "gas_headers", "gas_masses")
    ]
    Backfill(*tables, args.output).run(args.batches).groupBy(
        "status", "error"
    ).count().show()


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a directory."""
    archive = Archive(_get_spark_session(args), args.archive)
    job_class, table_names = STREAM_JOBS[args.job]
    job = job_class(
        archive.spark, args.output, *[archive[name] for name in table_names]
    )
    trigger = {"processingTime": args.every} if args.every else {}
    job.start(job.watch(args.inbox), **trigger).awaitTermination()


def _queries(args: argparse.Namespace) -> None:
    """List the queries that `query` can run."""
    for name, function in QUERIES.items():
        print(f"{name:30} {function.__doc__.splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a query on an archive."""
    _write_or_show(QUERIES[args.name](_get_spark_session(args), args.archive), args)


def _show(args: argparse.Namespace) -> None:
    """Show or export a table that a job has stored."""
    _write_or_show(StoredTable(_get_spark_session(args), args.table).read(), args)


def _compact(args: argparse.Namespace) -> None:
    """Compact a stored table's commits into one and list the directories that can be deleted."""
    print(*StoredTable(_get_spark_session(args), args.table).compact(), sep="\n")


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.to:
        df.write.parquet(args.to)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="soilbreath", description=__doc__)
    parser.add_argument(
        "--version", action="version", version=f"soilbreath {__version__}"
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        command_name: str, handler: Callable, *path_args: str, **choice_args
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            command_name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument, options in choice_args.items():
            subparser.add_argument(
                argument, choices=options, metavar=argument, help="%(choices)s"
            )
        for path_arg in path_args:
            subparser.add_argument(path_arg, type=lambda text: text.rstrip("/") or "/")
        return subparser

    add_command("example-config", _example_config)
    process_parser = add_command("process", _process, "input", "output")
    settings_group = process_parser.add_mutually_exclusive_group(required=True)
    settings_group.add_argument(
        "-c", "--config", help="TOML file with the settings of all logs"
    )
    settings_group.add_argument(
        "--runs", help="Parquet table of settings, for logs named by run_id"
    )
    process_parser.add_argument(
        "--strict", action="store_true", help="fail if any log is rejected"
    )
    formats_help = "; ".join(
        f"{number}: {time_format}" for number, time_format in TIME_FORMATS
    )
    for subparser in process_parser, add_command(
        "standardize", _standardize, "input", "output"
    ):
        subparser.add_argument(
            "--time-formats",
            type=int,
            nargs="+",
            choices=FORMAT_NUMBERS,
            default=FORMAT_NUMBERS,
            help=f"the formats to accept, in order of preference ({formats_help})",
        )
    add_command("chart", _chart, "reports", "output")
    backfill_parser = add_command("backfill", _backfill, "archive", "output")
    backfill_parser.add_argument(
        "--batches", type=int, default=10, help="commits to make (default 10)"
    )
    stream_parser = add_command(
        "stream", _stream, "inbox", "archive", "output", job=STREAM_JOBS
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; by default, stop once caught up"
    )
    add_command("queries", _queries)
    for subparser in add_command("query", _query, "archive", name=QUERIES), add_command(
        "show", _show, "table"
    ):
        subparser.add_argument(
            "--to", help="new Parquet folder for all rows; by default, show a few"
        )
    add_command("compact", _compact, "table")
    return parser
