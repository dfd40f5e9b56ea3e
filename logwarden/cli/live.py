"""CLI commands for streaming jobs."""

import datetime
import posixpath
from argparse import Namespace

from pyspark.sql import SparkSession

from logwarden.cli.declaring import (
    RECEIVER_HELP,
    Argument,
    CommandRegistry,
    argument,
    flag,
)
from logwarden.functions.metrics import (
    CPU_NORMAL_RANGE,
    HIGH_ACTIVITY_THRESHOLD,
    NormalRange,
)
from logwarden.operators.access_log import parse_access_log
from logwarden.sources.files import stream_text_dir
from logwarden.storage.scratch import scratch_folder
from logwarden.streaming.feeds import FEED_KINDS, Feed
from logwarden.streaming.runner import sink_console
from logwarden.streaming.service import (
    DEFAULT_INTERVALS,
    MonitoringService,
    ServiceConfig,
)

commands = CommandRegistry()

_ONCE_FLAG = flag("--once", "catch up with the input and end")
_LOG_FEED_ARG = argument(
    "--feed", "how lines arrive", choices=FEED_KINDS, default="text"
)
_BASE_DATE_ARG = argument(
    "--base-date",
    "day on which files without a date in their path began",
    type=datetime.date.fromisoformat,
)
_METRIC_FEED_ARGS = (
    argument(
        "--feed", "how lines arrive", choices=["growing", "parquet"], default="growing"
    ),
    _BASE_DATE_ARG,
    argument("--receiver", RECEIVER_HELP),
)


def _job_arguments(job: str) -> tuple[Argument, ...]:
    return (
        argument("input", "folder to follow"),
        argument("--output", f"the job keeps its state in OUTPUT/{job}", required=True),
        argument(
            "--interval",
            "seconds per cycle",
            type=float,
            default=DEFAULT_INTERVALS[job],
        ),
        _ONCE_FLAG,
    )


def _run_service(spark: SparkSession, config: ServiceConfig, once: bool) -> None:
    with MonitoringService(spark, config) as monitoring_service:
        if once:
            monitoring_service.run_once()
            monitoring_service.status().show(truncate=False)
        else:
            monitoring_service.run()


def _run_job(
    spark: SparkSession, job: str, args: Namespace, **settings: object
) -> None:
    _run_service(
        spark,
        ServiceConfig(
            args.output, jobs=[job], intervals={job: args.interval}, **settings
        ),
        args.once,
    )


@commands.add("service", argument("config", "TOML file"), _ONCE_FLAG)
def service(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming jobs concurrently from a single config file."""
    _run_service(spark, ServiceConfig.from_toml(args.config), args.once)


@commands.add("live-counts", *_job_arguments("live_counts"), _LOG_FEED_ARG)
def live_counts(spark: SparkSession, args: Namespace) -> None:
    """Keep a running count of requests per symbol."""
    _run_job(spark, "live_counts", args, access_log=Feed(args.input, args.feed))


@commands.add("popularity", *_job_arguments("popularity"), _LOG_FEED_ARG)
def popularity(spark: SparkSession, args: Namespace) -> None:
    """Continuously report the most requested symbol of all time."""
    _run_job(spark, "popularity", args, access_log=Feed(args.input, args.feed))


@commands.add(
    "detection",
    *_job_arguments("detection"),
    _LOG_FEED_ARG,
    argument("--model", "saved attack model"),
    argument(
        "--corpus",
        "Parquet table of labelled payloads to fit the model on, if none is saved yet",
    ),
    argument("--quarantine", "text folder to add suspects to"),
)
def detection(spark: SparkSession, args: Namespace) -> None:
    """Classify incoming requests and quarantine each distinct suspicious request."""
    if not (args.model or args.corpus):
        raise SystemExit("detection needs --model or --corpus")
    feed = Feed(args.input, args.feed)
    _run_job(
        spark,
        "detection",
        args,
        access_log=feed,
        corpus=args.corpus,
        model=args.model,
        quarantine=args.quarantine,
    )


@commands.add(
    "tracking",
    *_job_arguments("tracking"),
    argument("--files-per-cycle", "0 takes all", type=int, default=1),
)
def tracking(spark: SparkSession, args: Namespace) -> None:
    """Watch a quarantine directory and print the client and timestamp of each suspicious request."""
    _run_job(
        spark,
        "tracking",
        args,
        quarantine=args.input,
        tracker_files=args.files_per_cycle,
    )


@commands.add(
    "cpu-alerts",
    *_job_arguments("cpu_alerts"),
    *_METRIC_FEED_ARGS,
    argument("--low", "lowest normal load", type=float, default=CPU_NORMAL_RANGE.low),
    argument(
        "--high", "highest normal load", type=float, default=CPU_NORMAL_RANGE.high
    ),
    flag("--skip-existing", "raise no alerts for the lines present at the first start"),
)
def cpu_alerts(spark: SparkSession, args: Namespace) -> None:
    """Watch CPU metric files and send one alert per reading outside the normal range."""
    _run_job(
        spark,
        "cpu_alerts",
        args,
        cpu_files=Feed(args.input, args.feed, args.base_date),
        band=NormalRange(args.low, args.high),
        skip_existing=args.skip_existing,
        receiver=args.receiver,
    )


@commands.add(
    "forecast",
    *_job_arguments("forecast"),
    *_METRIC_FEED_ARGS,
    argument(
        "--threshold",
        "users from which a site is busy",
        type=float,
        default=HIGH_ACTIVITY_THRESHOLD,
    ),
)
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Watch online-user metric files and publish a low or high activity forecast for each site."""
    feed = Feed(args.input, args.feed, args.base_date)
    _run_job(
        spark,
        "forecast",
        args,
        online_files=feed,
        threshold=args.threshold,
        receiver=args.receiver,
    )


@commands.add("ship", *_job_arguments("shipping"), _BASE_DATE_ARG)
def ship(spark: SparkSession, args: Namespace) -> None:
    """Tail files and ship each new complete line once, to one directory per feed=... path segment."""
    trigger_interval = (
        None if args.once else f"{round(args.interval * 1000)} milliseconds"
    )
    feed = Feed(args.input, "growing", args.base_date)
    if query := feed.start_shipping(
        spark, posixpath.join(args.output, "shipping"), trigger_interval
    ):
        query.awaitTermination()


@commands.add("tail", argument("input", "folder of log files"), _ONCE_FLAG)
def tail(spark: SparkSession, args: Namespace) -> None:
    """Stream parsed lines from a log directory to the console without persisting them."""
    requests_df = parse_access_log(stream_text_dir(spark, args.input)).drop("request")
    sink_console(
        requests_df,
        scratch_folder(spark, "tail").path,
        None if args.once else "5 seconds",
    ).awaitTermination()
