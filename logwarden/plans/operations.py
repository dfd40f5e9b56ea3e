"""Service-wide operations: dashboards, exports and the monitoring service."""

import posixpath
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logwarden.concurrency import run_concurrently
from logwarden.operators import health
from logwarden.operators.metric_lines import CPU_CSV, ONLINE_CSV, MetricLayout
from logwarden.sinks.files import sink_access_log, sink_metric_csv
from logwarden.sources.archive import load_table, table_path
from logwarden.sources.replay import STREAM_CHUNKS, Replay
from logwarden.storage.catalog import open_table
from logwarden.storage.scratch import output_or_scratch
from logwarden.streaming.feeds import Feed
from logwarden.streaming.service import (
    DEFAULT_INTERVALS,
    MonitoringService,
    ServiceConfig,
)

# Each job's trigger interval is divided by this factor during a backfill.
_BACKFILL_SPEED = 100


def latest_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Return the latest CPU load and online user count for each host."""
    return health.latest_readings(
        load_table(spark, archive, "cpu_samples"),
        load_table(spark, archive, "online_samples"),
    )


def sample_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find gaps of more than five minutes between samples for each host and metric."""
    return health.metric_gaps(
        load_table(spark, archive, "cpu_samples"),
        load_table(spark, archive, "online_samples"),
    )


def raw_line_quality(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the fraction of malformed lines in each host's raw feeds to identify faulty producers."""
    table_names = ("access_log", "suspect_log", "cpu_csv_lines", "online_csv_lines")
    return health.line_quality(
        *(load_table(spark, archive, name) for name in table_names)
    )


def host_health_panel(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Build and save the hourly table for the monitoring dashboard."""
    table_names = ("api_requests", "cpu_samples", "suspect_log", "online_samples")
    panel_table = open_table(spark, output_or_scratch(spark, output), "health_panel")
    panel_table.replace(
        health.hourly_health(
            *(load_table(spark, archive, name) for name in table_names)
        )
    )
    return panel_table.read()


def metric_csv_export(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Append the samples to the CSV folders ``cpu`` and ``online``, and return the lines written."""
    output = output_or_scratch(spark, output)

    def export_metric(layout: MetricLayout) -> DataFrame:
        samples = load_table(spark, archive, f"{layout.metric}_samples")
        return sink_metric_csv(
            samples, posixpath.join(output, layout.metric), layout
        ).select(
            lit(layout.metric).alias("metric"),
            "seq",
            col(layout.key).alias("host"),
            col("file_date").alias("sample_date"),
            "line",
        )

    cpu, online = run_concurrently(
        spark, partial(export_metric, CPU_CSV), partial(export_metric, ONLINE_CSV)
    )
    return cpu.unionByName(online)


def monitoring_service_run(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
    interrupted: Sequence[str] = ("live_counts", "cpu_alerts"),
) -> DataFrame:
    """Backfill all six monitoring service jobs concurrently and return the status of each.

    The ``interrupted`` jobs are stopped between chunks to exercise the service's restart logic.
    """
    output = output_or_scratch(spark, output)
    suspect_dir = posixpath.join(output, "suspect_log")
    log_replay, cpu_replay, online_replay, _ = run_concurrently(
        spark,
        lambda: Replay(
            load_table(spark, archive, "access_log"), portions, as_text=True
        ),
        lambda: Replay(load_table(spark, archive, "cpu_csv_lines"), portions),
        lambda: Replay(load_table(spark, archive, "online_csv_lines"), portions),
        lambda: sink_access_log(
            load_table(spark, archive, "suspect_log"), suspect_dir, "archived"
        ),
    )
    config = ServiceConfig(
        output,
        access_log=Feed(log_replay.inbox.path),
        cpu_files=Feed(cpu_replay.inbox.path, "parquet"),
        online_files=Feed(online_replay.inbox.path, "parquet"),
        corpus=table_path(archive, "payload_corpus"),
        quarantine=suspect_dir,
        intervals={
            job: seconds / _BACKFILL_SPEED for job, seconds in DEFAULT_INTERVALS.items()
        },
        tracker_files=None,
        print_suspects=False,
        max_failures=3,
    )
    with MonitoringService(spark, config) as service:
        for chunk_index in range(portions):
            for job_name in interrupted if chunk_index else ():
                service.jobs[job_name].query.stop()
            for replay in (log_replay, cpu_replay, online_replay):
                replay.deliver(chunk_index)
            service.run(until=service.has_caught_up)
        return service.status()
