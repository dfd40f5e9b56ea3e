"""Streaming CPU alerts and activity forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logwarden.functions.metrics import CPU_NORMAL_RANGE, NormalRange
from logwarden.jobs.cpu_monitor import CpuMonitor
from logwarden.jobs.forecaster import Forecaster
from logwarden.jobs.metric_loader import MetricLoader
from logwarden.operators.cpu import READING_KEYS, filter_out_of_band, to_readings
from logwarden.operators.messages import ingest_prediction_json
from logwarden.operators.metric_lines import MetricLayout
from logwarden.operators.ranking import latest_row
from logwarden.storage.folders import Folder
from logwarden.streaming.dedup import deduplicate_stream
from logwarden.streaming.runner import start_job, stream_to_table


def stream_cpu_alerts(
    samples: DataFrame,
    output: str,
    every: str | None = "5 seconds",
    normal_range: NormalRange = CPU_NORMAL_RANGE,
    lateness: str | None = None,
) -> StreamingQuery:
    """Append deduplicated out-of-range readings from a stream of typed samples to ``sample_alerts``.

    By default deduplication state never expires, so late samples are never dropped. A ``lateness`` such as
    ``"1 hour"`` sets a watermark that evicts older state and drops samples that far behind the latest alert.
    """
    alerts = to_readings(filter_out_of_band(samples, normal_range)).select(
        *READING_KEYS
    )
    if lateness:
        alerts = alerts.withWatermark("ts", lateness)
    return stream_to_table(deduplicate_stream(alerts), output, "sample_alerts", every)


def stream_cpu_monitor(
    lines: DataFrame,
    monitor: CpuMonitor,
    every: str | None = "5 seconds",
    skip_existing: bool = False,
) -> StreamingQuery:
    """Run the monitor on each micro-batch of raw CPU lines.

    With ``skip_existing``, lines already present on the first start raise no alerts. They are still
    loaded so that later lines are assigned the correct dates.
    """
    start_marker = (
        Folder(lines.sparkSession, monitor.output) / "started" / "cpu_alerting"
    )
    if skip_existing and not start_marker.exists():
        start_job(
            lines, monitor.output, "cpu_monitor", monitor.skip, None, knows_repeats=True
        ).awaitTermination()
    start_marker.create()
    return start_job(
        lines, monitor.output, "cpu_monitor", monitor.poll, every, knows_repeats=True
    )


def stream_metric_history(
    lines: DataFrame, output: str, layout: MetricLayout, every: str | None = "5 seconds"
) -> StreamingQuery:
    """Parse raw metric lines, append the dated samples to the history, and store invalid lines separately."""
    loader = MetricLoader(lines.sparkSession, output, layout)
    return start_job(
        lines,
        output,
        f"{layout.metric}_history",
        loader.load,
        every,
        knows_repeats=True,
    )


def stream_forecast_refresh(
    samples: DataFrame, forecaster: Forecaster, every: str | None = "300 seconds"
) -> StreamingQuery:
    """Refit and publish the forecast on each micro-batch of typed samples."""
    return start_job(
        samples,
        forecaster.output,
        "forecast",
        forecaster.refresh_from_samples,
        every,
        knows_repeats=True,
    )


def stream_file_forecasts(
    lines: DataFrame, forecaster: Forecaster, every: str | None = "300 seconds"
) -> StreamingQuery:
    """Refit and publish the forecast on each micro-batch of raw file lines."""
    return start_job(
        lines,
        forecaster.output,
        "forecast",
        forecaster.refresh_from_lines,
        every,
        knows_repeats=True,
    )


def stream_latest_prediction(
    messages: DataFrame, output: str, every: str | None = "5 seconds"
) -> StreamingQuery:
    """Upsert the most recently received valid level for each site into ``current_levels``."""
    valid_df = (
        ingest_prediction_json(messages)
        .filter(col("is_valid"))
        .select("site", "seq", "received_at", "level")
    )
    return stream_to_table(
        latest_row(valid_df, ["site"], order=["seq"]), output, "current_levels", every
    )
