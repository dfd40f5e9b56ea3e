"""Incremental ingestion of log and metric files that are appended to and rotated while being tailed."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from logwarden.functions.metrics import CPU_NORMAL_RANGE, NormalRange
from logwarden.jobs.cpu_monitor import CpuMonitor
from logwarden.jobs.shipper import LineShipper
from logwarden.operators.frames import union_with_tag
from logwarden.operators.metric_lines import CPU_CSV, ONLINE_CSV
from logwarden.sources.archive import load_table
from logwarden.sources.replay import FileStateReplay
from logwarden.storage.catalog import open_table
from logwarden.storage.scratch import materialize, output_or_scratch
from logwarden.streaming.feeds import stream_shipped_lines
from logwarden.streaming.metrics import stream_cpu_monitor, stream_metric_history


def _create_replay_and_shipper(
    spark: SparkSession, archive: str, output: str
) -> tuple[FileStateReplay, LineShipper]:
    replay = FileStateReplay(load_table(spark, archive, "file_states"))
    # Archived modification times may not change when the content does, so open every file on every poll.
    return replay, LineShipper(spark, replay.folder.path, output, opens_all=True)


def _replay_polls(replay: FileStateReplay, shipper: LineShipper) -> Iterator[int]:
    """Restore and ship each poll's files, then yield the poll number."""
    for poll_no in replay.polls:
        replay.deliver(poll_no)
        shipper.ship(partial(replay.describe, poll_no=poll_no), poll_no)
        yield poll_no


def growing_file_shipping(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Tail the archived files poll by poll and return the complete lines shipped from each file generation."""
    replay, shipper = _create_replay_and_shipper(
        spark, archive, output_or_scratch(spark, output)
    )
    list(_replay_polls(replay, shipper))
    shipped = shipper.shipped().withColumns(
        {"file_id": replay.archived_id(), "line_no": col("seq")}
    )
    return shipped.select(
        "file_id", "generation", "line_no", "poll_no", "host", "feed", "line"
    )


def metric_file_monitor(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    band: NormalRange = CPU_NORMAL_RANGE,
) -> DataFrame:
    """Tail undated metric files into their history tables and the CPU outbox, and return each stored sample.

    For each alert raised, ``is_alert`` flags the first sample with the same host, timestamp and reading.
    """
    output = output_or_scratch(spark, output)
    (replay, shipper), monitor = _create_replay_and_shipper(
        spark, archive, output
    ), CpuMonitor(spark, output, band)
    cpu_lines = stream_shipped_lines(shipper, CPU_CSV.metric)
    online_lines = stream_shipped_lines(shipper, ONLINE_CSV.metric).withColumnRenamed(
        "host", ONLINE_CSV.key
    )
    for _ in _replay_polls(replay, shipper):
        cpu_query = stream_cpu_monitor(cpu_lines, monitor, every=None)
        stream_metric_history(
            online_lines, output, ONLINE_CSV, every=None
        ).awaitTermination()
        cpu_query.awaitTermination()

    histories = {
        layout.metric: open_table(spark, output, f"{layout.metric}_history")
        .read()
        .select(
            "file_id", "seq", "ts", col(layout.value).cast("double").alias("reading")
        )
        for layout in (CPU_CSV, ONLINE_CSV)
    }
    position = struct(
        "poll_no", replay.archived_id().alias("file_id"), col("seq").alias("line_no")
    ).alias("place")
    enriched = union_with_tag(histories, "feed").join(
        shipper.shipped(), ["feed", "file_id", "seq"]
    )
    samples = materialize(
        enriched.select(position, "generation", "feed", "host", "ts", "reading")
    )
    alert_keys = ["host", "ts", "reading"]
    alert_flags = (
        samples.filter(col("feed") == CPU_CSV.metric)
        .groupBy(*alert_keys)
        .agg(F.min("place").alias("place"))
        .join(monitor.alerts().toDF(*alert_keys), alert_keys)
        .select("place", lit(True).alias("is_alert"))
    )
    return (
        samples.join(alert_flags, "place", "left")
        .fillna({"is_alert": False})
        .select(
            "place.file_id",
            "generation",
            "place.line_no",
            "feed",
            *alert_keys,
            "is_alert",
        )
    )
