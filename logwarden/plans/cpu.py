"""CPU metric plans: ingestion, alert generation and delivery, and load analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from logwarden.functions.metrics import CPU_NORMAL_RANGE
from logwarden.jobs.cpu_monitor import CpuMonitor
from logwarden.jobs.histories import load_new_cpu_samples
from logwarden.jobs.ingest import load_anomaly_posts
from logwarden.jobs.metric_loader import load_metric_lines
from logwarden.jobs.retention import retain_cpu_samples
from logwarden.models.kmeans import cluster
from logwarden.operators import cpu
from logwarden.operators.messages import ingest_anomaly_json, unpack_anomaly_messages
from logwarden.operators.metric_lines import CPU_CSV
from logwarden.operators.ranking import tail_rows
from logwarden.operators.samples import count_samples
from logwarden.sinks.senders import MESSAGE_SCHEMA, FolderSender, FlakySender
from logwarden.sources.archive import load_table
from logwarden.sources.replay import (
    BATCH_CHUNKS,
    STREAM_CHUNKS,
    Replay,
    backfill,
    build_chunk_filters,
)
from logwarden.storage.catalog import open_table
from logwarden.storage.folders import Folder
from logwarden.storage.scratch import output_or_scratch
from logwarden.streaming import metrics as live


def cpu_csv_ingest(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Ingest the raw CPU CSVs into a typed, timestamped history and return each line's classification."""
    lines = load_table(spark, archive, "cpu_csv_lines")
    return load_metric_lines(
        lines, output_or_scratch(spark, output), CPU_CSV, infer_types
    )


def cpu_incremental_load(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = BATCH_CHUNKS,
) -> DataFrame:
    """Backfill the incremental loader, adding one chunk to its input per run, and summarise the history per host."""
    output = output_or_scratch(spark, output)
    samples = load_table(spark, archive, "cpu_samples")
    cumulative_filter = lit(False)
    for chunk_filter in build_chunk_filters(samples, portions):
        cumulative_filter |= chunk_filter
        load_new_cpu_samples(samples.filter(cumulative_filter), output)
    history = open_table(spark, output, "cpu_samples").read()
    return history.groupBy("host").agg(
        count("*").alias("n_samples"),
        count_if(CPU_NORMAL_RANGE.excludes(col("cpu_pct"))).alias("n_out_of_band"),
        F.max("seq").alias("last_seq"),
    )


def cpu_history_retention(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = BATCH_CHUNKS,
    recent_days: int = 2,
) -> DataFrame:
    """Backfill and return the CPU history, with older days downsampled to hourly aggregates."""
    output = output_or_scratch(spark, output)
    samples = load_table(spark, archive, "cpu_samples")
    for chunk_filter in build_chunk_filters(samples, portions):
        retain_cpu_samples(samples.filter(chunk_filter), output, recent_days)
    return open_table(spark, output, "cpu_retained").read()


def cpu_alert_monitor(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = BATCH_CHUNKS,
) -> DataFrame:
    """Backfill the CPU monitor from the raw CSVs, one poll per chunk, and return its alerts."""
    monitor = CpuMonitor(spark, output_or_scratch(spark, output))
    replay = Replay(load_table(spark, archive, "cpu_csv_lines"), portions)
    backfill(lambda lines: live.stream_cpu_monitor(lines, monitor, every=None), replay)
    return monitor.alerts()


def stream_cpu_alerts(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
    lateness: str | None = None,
) -> DataFrame:
    """Backfill the streaming CPU alerts from typed samples."""
    output = output_or_scratch(spark, output)
    replay = Replay(load_table(spark, archive, "cpu_samples"), portions)
    backfill(
        lambda samples: live.stream_cpu_alerts(
            samples, output, every=None, lateness=lateness
        ),
        replay,
    )
    return open_table(spark, output, "sample_alerts").read()


def stream_cpu_alerts_bounded_state(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
    lateness: str = "1 hour",
) -> DataFrame:
    """Backfill the streaming CPU alerts with state bounded by a ``lateness`` watermark; late samples may be dropped."""
    return stream_cpu_alerts(spark, archive, output, portions, lateness)


def alert_delivery(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Deliver all alerts to a directory, simulating a failure on each first attempt, and return the delivered alerts."""
    output = output_or_scratch(spark, output)
    monitor = CpuMonitor(spark, output)
    received_dir = (Folder(spark, output) / "received").create()
    monitor.raise_alerts(load_table(spark, archive, "cpu_samples"))
    monitor.outbox.deliver(
        FlakySender(FolderSender(received_dir.uri)), max_passes=5, pause_s=0
    )
    return unpack_anomaly_messages(
        spark.read.schema(MESSAGE_SCHEMA).json(received_dir.path)
    )


def anomaly_inbox(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Append each element of the posted alert messages to the anomaly history."""
    return load_anomaly_posts(
        load_table(spark, archive, "anomaly_posts"), output_or_scratch(spark, output)
    ).accepted


def cpu_sample_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count CPU samples per host, including invalid ones."""
    return count_samples(load_table(spark, archive, "cpu_samples"), ["host"])


def cpu_alert_list(
    spark: SparkSession, archive: str, after_seq: int | None = None
) -> DataFrame:
    """Return the distinct out-of-range readings, optionally limited to samples after ``after_seq``."""
    return cpu.cpu_alerts(
        load_table(spark, archive, "cpu_samples"), after_seq=after_seq
    )


def cpu_alerts_unsent(spark: SparkSession, archive: str) -> DataFrame:
    """Return the alerts that the service has not received yet."""
    received_alerts = ingest_anomaly_json(load_table(spark, archive, "anomaly_posts"))
    return cpu.cpu_alerts(
        load_table(spark, archive, "cpu_samples"), sent=received_alerts
    )


def cpu_anomaly_tail(spark: SparkSession, archive: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most recently received out-of-range samples per host."""
    anomalies = cpu.filter_out_of_band(load_table(spark, archive, "cpu_samples"))
    return tail_rows(anomalies, n, keys=["host"]).select(
        "host", "place", "seq", "ts", "cpu_pct"
    )


def cpu_alert_episodes(spark: SparkSession, archive: str) -> DataFrame:
    """Group runs of out-of-range readings into incidents, with their start, end and most extreme value."""
    return cpu.alert_episodes(load_table(spark, archive, "cpu_samples"))


def cpu_alert_traffic(spark: SparkSession, archive: str) -> DataFrame:
    """Enrich each alert with the traffic and quarantined requests from the preceding five minutes."""
    alerts = cpu_alert_list(spark, archive).select(*cpu.READING_KEYS)
    return cpu.traffic_before_alerts(
        alerts,
        load_table(spark, archive, "access_log"),
        load_table(spark, archive, "suspect_log"),
    )


def cpu_learned_band(spark: SparkSession, archive: str) -> DataFrame:
    """Fit an adaptive normal range to each host's history and compare it with the fixed range."""
    return cpu.fit_adaptive_bands(load_table(spark, archive, "cpu_samples"))


def cpu_load_regimes(spark: SparkSession, archive: str, regimes: int = 3) -> DataFrame:
    """Cluster host-hours by CPU load to check whether the fixed normal range matches actual usage."""
    hourly_stats = cpu.hourly_load(load_table(spark, archive, "cpu_samples"))
    return cluster(
        hourly_stats,
        ["min_pct", "mean_pct", "max_pct"],
        order_by="mean_pct",
        k=regimes,
        name="regime",
    )
