"""Streaming symbol and response time aggregations. No watermarks are used, so late rows are always counted."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from logwarden.functions.times import MINUTE, time_bucket_start
from logwarden.operators.requests import (
    latency_stats,
    merge_latency_stats,
    with_latency,
)
from logwarden.operators.symbols import (
    count_by_symbol,
    requested_symbols,
    timestamped_symbols,
    top_symbols,
    verbatim_symbols,
)
from logwarden.storage.catalog import open_table
from logwarden.storage.tables import MicroBatch
from logwarden.streaming.dedup import deduplicate_stream
from logwarden.streaming.runner import consume_batch, start_job, stream_to_table

log = logging.getLogger(__name__)


def stream_symbol_counts(
    lines: DataFrame, output: str, every: str | None = "1 second"
) -> StreamingQuery:
    """Maintain request counts per raw, unnormalized symbol in ``symbol_counts``."""
    return stream_to_table(
        count_by_symbol(verbatim_symbols(lines)), output, "symbol_counts", every
    )


def stream_symbol_slots(
    lines: DataFrame,
    output: str,
    every: str | None = "10 seconds",
    bucket_s: int = 5 * MINUTE,
) -> StreamingQuery:
    """Maintain request counts per lowercased symbol and time bucket in ``symbol_slots``."""
    grouped = timestamped_symbols(lines).groupBy(
        time_bucket_start("ts", bucket_s).alias("slot_start"), "symbol"
    )
    return stream_to_table(
        grouped.agg(count("*").alias("n")), output, "symbol_slots", every
    )


def stream_top_symbol(
    lines: DataFrame, output: str, every: str | None = "10 seconds", k: int = 1
) -> StreamingQuery:
    """Log the all-time ``k`` most requested symbols and append them to ``symbol_leaders`` on each micro-batch.

    Counts only increase, so the new top ``k`` can be computed from the previous top ``k`` and the
    updated symbols without scanning the rest of the state.
    """
    top_k_table = open_table(lines.sparkSession, output, "symbol_leaders")

    def report_top_symbols(updated_counts: DataFrame, micro_batch: MicroBatch) -> None:
        if top_k_table.has(micro_batch):
            consume_batch(updated_counts)
        candidates = top_symbols(updated_counts, k).unionByName(
            top_k_table.read_last_load()
        )
        top_k_df = top_k_table.append(
            top_symbols(candidates.groupBy("symbol").agg(F.max("n").alias("n")), k),
            micro_batch,
        )
        for row in top_symbols(top_k_df, k).collect():
            log.info("most requested symbol: %s with %d requests", row.symbol, row.n)

    return start_job(
        count_by_symbol(requested_symbols(lines)),
        output,
        "symbol_leaders",
        report_top_symbols,
        every,
    )


def read_top_symbols(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest top symbols written by ``stream_top_symbol``."""
    return open_table(spark, output, "symbol_leaders").read_last_load()


def stream_response_times(
    requests: DataFrame, output: str, every: str | None = "10 seconds"
) -> StreamingQuery:
    """Maintain latency statistics of deduplicated requests per host and path in ``response_times``."""
    stats_table = open_table(requests.sparkSession, output, "response_times")

    def upsert_stats(new_requests: DataFrame, micro_batch: MicroBatch) -> None:
        if stats_table.has(micro_batch):
            consume_batch(new_requests)
        else:
            batch_stats = latency_stats(new_requests, stats_table.keys)
            stats_table.upsert(
                merge_latency_stats(stats_table.read(), batch_stats, stats_table.keys),
                micro_batch,
            )

    completed_requests = (
        with_latency(requests)
        .select("request_id", *stats_table.keys, "latency_s")
        .dropna(subset=["latency_s"])
    )
    return start_job(
        deduplicate_stream(completed_requests),
        output,
        "response_times",
        upsert_stats,
        every,
    )
