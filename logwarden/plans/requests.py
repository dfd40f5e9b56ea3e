"""API request logging, request history and response time reports."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.jobs.histories import record_latencies
from logwarden.jobs.request_history import RequestHistory
from logwarden.operators import requests as operators
from logwarden.sinks.files import HISTORY_FORMATS, export_history_json
from logwarden.sources.archive import load_table
from logwarden.sources.replay import (
    BATCH_CHUNKS,
    STREAM_CHUNKS,
    Replay,
    backfill,
    build_chunk_filters,
)
from logwarden.storage.catalog import open_table
from logwarden.storage.scratch import output_or_scratch
from logwarden.streaming.traffic import stream_response_times


def request_logging(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Append the price requests as log lines to the folder ``access_log`` and to the request history."""
    output = output_or_scratch(spark, output)
    history = RequestHistory(spark, output, posixpath.join(output, "access_log"))
    return history.log(load_table(spark, archive, "api_requests")).select(
        "request_id", "host", "line"
    )


def request_history_clear(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
) -> DataFrame:
    """Backfill each host's request history, clearing it whenever the host received a clear request."""
    history = RequestHistory(spark, output_or_scratch(spark, output))
    requests = load_table(spark, archive, "api_requests")
    for chunk_filter in build_chunk_filters(requests, portions, order="request_id"):
        history.log(requests.filter(chunk_filter))
        history.clear(requests.filter(chunk_filter))
    return history.table.read().drop("line")


def request_history_service(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = BATCH_CHUNKS,
) -> DataFrame:
    """Append to, list and clear each host's request history, export remaining rows, and return the list responses."""
    output = output_or_scratch(spark, output)
    history = RequestHistory(spark, output, posixpath.join(output, "access_log"))
    requests = load_table(spark, archive, "api_requests")
    for chunk_filter in build_chunk_filters(requests, portions, order="request_id"):
        history.serve(requests.filter(chunk_filter))
    export_path = posixpath.join(
        output, "json", f"request_history-{history.table.next_load()}"
    )
    export_history_json(
        history.table.read(), export_path, HISTORY_FORMATS["request_history"]
    )
    return history.answers.read()


def request_latencies(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Record the response time of each price request, in hundredths of a second."""
    return record_latencies(
        load_table(spark, archive, "api_requests"), output_or_scratch(spark, output)
    )


def response_time_stats(spark: SparkSession, archive: str) -> DataFrame:
    """Return the number of completed requests and their mean response time."""
    finished = operators.finished_requests(load_table(spark, archive, "api_requests"))
    return operators.latency_stats(finished).select(
        "total_requests", "average_response_time"
    )


def latency_percentiles(spark: SparkSession, archive: str) -> DataFrame:
    """Compute exact daily latency percentiles per host."""
    return operators.daily_latency_percentiles(
        load_table(spark, archive, "api_requests")
    )


def approx_latency_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Compute approximate daily latency percentiles per path across all hosts."""
    return operators.estimated_latency_percentiles(
        load_table(spark, archive, "api_requests")
    )


def latency_by_cpu_state(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each host's latency when its CPU load is inside and outside the normal range."""
    return operators.latency_by_cpu_state(
        load_table(spark, archive, "api_requests"),
        load_table(spark, archive, "cpu_samples"),
    )


def stream_response_time_stats(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
) -> DataFrame:
    """Backfill the streaming request counts and response times per host and path."""
    output = output_or_scratch(spark, output)
    # The archive does not record redelivery times, so duplicates of a record may land in any chunk.
    arrival_order = F.hash("_metadata.file_name", "_metadata.row_index")
    replay = Replay(
        load_table(spark, archive, "api_requests").withColumn("seq", arrival_order),
        portions,
    )
    backfill(
        lambda requests: stream_response_times(requests, output, every=None), replay
    )
    return open_table(spark, output, "response_times").read()
