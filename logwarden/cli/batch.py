"""CLI commands for batch jobs."""

import datetime
import inspect
import posixpath
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from logwarden.cli.declaring import RECEIVER_HELP, CommandRegistry, argument, flag
from logwarden.jobs.histories import upsert_assets
from logwarden.jobs.ingest import load_market_replies
from logwarden.jobs.metric_loader import load_metric_lines
from logwarden.jobs.quarantine import (
    Quarantine,
    load_or_fit_model,
    classify_and_quarantine,
)
from logwarden.jobs.request_history import RequestHistory
from logwarden.jobs.retention import retain_cpu_samples
from logwarden.operators.metric_lines import CPU_CSV, ONLINE_CSV
from logwarden.operators.symbols import popular_symbol
from logwarden.plans.index import available_reports
from logwarden.sinks.files import HISTORY_FORMATS, export_history_json
from logwarden.sinks.outbox import Outbox
from logwarden.sinks.senders import create_sender
from logwarden.sources import files
from logwarden.storage.catalog import TABLES, open_table

commands = CommandRegistry()

_AVAILABLE_REPORTS = available_reports()
_JOB_FOLDER_ARG = argument("output", "the job's folder")
_LOG_ARG = argument("log", "text file or folder")
_METRIC_FILE_ARGS = (
    argument("metric", "what the files hold", choices=["cpu", "online"]),
    argument("input", "CSV file or folder"),
    flag(
        "--infer-types",
        "take the value's type from the data instead of the declared schema",
    ),
)
_OUTPUT_ARGS = (
    argument("--rows", "rows to show", type=int, default=20),
    argument("--save", "write all rows to this new Parquet folder instead"),
)


def _show_or_save(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=80)


@commands.add(
    "popular-symbol",
    _LOG_ARG,
    argument("--top", "symbols to report", type=int, default=1),
)
def report_popular_symbol(spark: SparkSession, args: Namespace) -> None:
    """Report the most requested symbol in a log."""
    top_symbols = popular_symbol(
        files.scan_log_text(spark, args.log), args.top
    ).collect()
    print(
        "\n".join(f"{row.symbol}: {row.n} requests" for row in top_symbols)
        or "No symbol was requested."
    )


@commands.add(
    "screen",
    _LOG_ARG,
    argument("--corpus", "table of example_id, payload and class_label", required=True),
    argument(
        "--corpus-format",
        "its file format",
        choices=["parquet", "json", "csv"],
        default="parquet",
    ),
    argument(
        "--output", "folder for the model and the quarantine table", required=True
    ),
    argument("--quarantine", "text folder to add suspects to"),
)
def screen(spark: SparkSession, args: Namespace) -> None:
    """Classify a log in one batch and quarantine new suspicious requests."""
    corpus_df = files.scan_labelled_corpus(
        spark, args.corpus, file_format=args.corpus_format
    )
    model = load_or_fit_model(corpus_df, posixpath.join(args.output, "model"))
    quarantine = Quarantine(spark, args.output, args.quarantine)
    classify_and_quarantine(
        files.scan_log_text(spark, args.log, with_origin=True), model, quarantine
    )
    print(f"{quarantine.table.read_last_load().count()} new suspects")


@commands.add(
    "preview-metrics",
    *_METRIC_FILE_ARGS,
    flag("--no-header", "the files have no header"),
    *_OUTPUT_ARGS,
)
def preview_metrics(spark: SparkSession, args: Namespace) -> None:
    """Preview the raw columns of metric CSV files without assigning dates or ingesting them."""
    read_csv = files.scan_cpu_csv if args.metric == "cpu" else files.scan_online_csv
    _show_or_save(
        read_csv(spark, args.input, header=not args.no_header, infer=args.infer_types),
        args,
    )


@commands.add(
    "load-metrics",
    *_METRIC_FILE_ARGS,
    argument("--output", "folder for the history and the rejects", required=True),
    argument(
        "--base-date",
        "day on which files without a date in their path began",
        type=datetime.date.fromisoformat,
    ),
)
def load_metrics(spark: SparkSession, args: Namespace) -> None:
    """Load completed metric CSV files into a typed, timestamped history table and show line counts by kind."""
    layout = CPU_CSV if args.metric == "cpu" else ONLINE_CSV
    lines_df = files.scan_metric_lines(
        spark, args.input, args.base_date
    ).withColumnRenamed("host", layout.key)
    load_metric_lines(lines_df, args.output, layout, args.infer_types).groupBy(
        "line_kind"
    ).count().show()


@commands.add(
    "load-quotes",
    argument("input", "folder with one saved reply of the price source per file"),
    argument(
        "--output", "folder for the quote history and the asset list", required=True
    ),
)
def load_quotes(spark: SparkSession, args: Namespace) -> None:
    """Append saved price API responses to the quote history and upsert them into the assets table."""
    responses_df = files.scan_market_json(spark, args.input)
    load_result = load_market_replies(responses_df, args.output)
    upsert_assets(responses_df, args.output)
    print(
        f"{load_result.accepted.count()} new quotes, {load_result.rejected.count()} refused replies or elements"
    )


@commands.add(
    "deliver",
    _JOB_FOLDER_ARG,
    argument("receiver", RECEIVER_HELP),
    argument("--passes", "attempts per message", type=int, default=3),
)
def deliver(spark: SparkSession, args: Namespace) -> int:
    """Send a job's pending outbox messages; exit with status 1 if any remain unsent."""
    n_unsent = Outbox(spark, args.output).deliver(
        create_sender(args.receiver), args.passes
    )
    print(f"{n_unsent} messages remain unsent")
    return 1 if n_unsent else 0


@commands.add(
    "show",
    _JOB_FOLDER_ARG,
    argument("table", "one of: %(choices)s", choices=TABLES, metavar="table"),
    *_OUTPUT_ARGS,
)
def show(spark: SparkSession, args: Namespace) -> None:
    """Show or save the current content of a job's table."""
    _show_or_save(open_table(spark, args.output, args.table).read(), args)


@commands.add(
    "export",
    _JOB_FOLDER_ARG,
    argument("table", "the history", choices=HISTORY_FORMATS),
    argument("target", "new folder for the JSON files"),
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export a history table as ordered JSON Lines."""
    history_df = open_table(spark, args.output, args.table).read_numbered()
    export_history_json(history_df, args.target, HISTORY_FORMATS[args.table])


@commands.add("clear-history", _JOB_FOLDER_ARG)
def clear_history(spark: SparkSession, args: Namespace) -> None:
    """Clear the request history for all hosts, leaving logs and the quarantine unchanged."""
    RequestHistory(spark, args.output).clear_all()


@commands.add(
    "retain",
    argument("input", "Parquet table of seq, host, ts and cpu_pct"),
    argument("--output", "folder for the history", required=True),
    argument("--recent-days", "days whose samples stay raw", type=int, default=2),
)
def retain(spark: SparkSession, args: Namespace) -> None:
    """Append new CPU samples to the history and roll up older days into hourly summaries."""
    retain_cpu_samples(spark.read.parquet(args.input), args.output, args.recent_days)


@commands.add("superseded", _JOB_FOLDER_ARG)
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List obsolete directories from earlier runs that no table references."""
    for name in TABLES:
        for path in open_table(spark, args.output, name).superseded():
            print(path)


@commands.add(
    "report",
    argument(
        "name", "one of the reports below", choices=_AVAILABLE_REPORTS, metavar="name"
    ),
    argument("archive", "folder of Parquet tables"),
    argument(
        "--output", "keep the tables and files that the report writes in this folder"
    ),
    *_OUTPUT_ARGS,
    epilog="\n".join(
        f"{name}\n    {report_fn.__doc__.splitlines()[0]}"
        for name, report_fn in _AVAILABLE_REPORTS.items()
    ),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report or backfill over an archive."""
    report_fn = _AVAILABLE_REPORTS[args.name]
    options = (
        {"output": args.output}
        if "output" in inspect.signature(report_fn).parameters
        else {}
    )
    _show_or_save(report_fn(spark, args.archive, **options), args)
