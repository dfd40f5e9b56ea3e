"""Streaming incident detection: bursts of suspect requests, and suspect requests followed by high CPU load.

Rows that arrive days late can change either result. Spark's session windows and stream-stream joins
either need a watermark, which drops late rows, or process an entire key in one task. These jobs keep
their state in tables instead, and each micro-batch recomputes only the results its rows can affect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from logwarden.functions.metrics import CPU_NORMAL_RANGE
from logwarden.functions.times import MINUTE
from logwarden.operators.access_log import filter_well_formed
from logwarden.operators.cpu import load_after_requests, to_readings
from logwarden.operators.frames import union_with_tag
from logwarden.operators.neighbourhood import Neighbourhood
from logwarden.operators.windows import run_bound_timestamps, to_spans, with_run_bounds
from logwarden.storage.catalog import open_table
from logwarden.storage.scratch import materialize
from logwarden.storage.tables import MicroBatch, KeyedTable
from logwarden.streaming.runner import start_job


def _find_mergeable_spans(
    spans_table: KeyedTable, new_spans: DataFrame, gap: int
) -> DataFrame:
    """Return stored spans that share an IP with the new spans and are within ``gap`` of their time range."""
    earliest, latest = new_spans.agg(
        F.min("first_second") - gap, F.max("last_second") + gap
    ).first()
    overlaps = (col("last_second") >= lit(earliest)) & (
        col("first_second") <= lit(latest)
    )
    return spans_table.read_some(
        lambda df: df.filter(overlaps).join(new_spans, "ip", "left_semi")
    )


def stream_suspect_bursts(
    lines: DataFrame,
    output: str,
    every: str | None = "5 seconds",
    gap: int = 5 * MINUTE,
) -> StreamingQuery:
    """Sessionize quarantined lines by IP into ``suspect_bursts``, splitting on gaps over ``gap`` seconds.

    When a later line extends a burst or merges it with another, one upsert deletes the old burst and adds
    its replacement. ``burst_spans`` stores the same bursts per host so that host counts can be recomputed.
    """
    bursts_table, spans_table = (
        open_table(lines.sparkSession, output, name)
        for name in ("suspect_bursts", "burst_spans")
    )

    def upsert_bursts(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        new_spans = materialize(to_spans(batch_df, ["ip", "host"], gap))
        old_spans = (
            _find_mergeable_spans(spans_table, new_spans, gap)
            if spans_table.next_load()
            else new_spans.limit(0)
        )
        sessionized = with_run_bounds(
            union_with_tag({"old": old_spans, "new": new_spans}, "age"), ["ip"], gap
        )
        bounds_changed = (col("first_second") != col("run_first")) | (
            col("last_second") != col("run_last")
        )
        stale_spans = sessionized.filter((col("age") == "old") & bounds_changed)
        merged = sessionized.groupBy("ip", "run_first", "run_last", "host").agg(
            F.sum("n").alias("n")
        )

        totals = merged.groupBy("ip", *run_bound_timestamps()).agg(
            F.sum("n").alias("n_lines"), count("*").alias("n_hosts")
        )
        stale_bursts = stale_spans.select(
            "ip", *run_bound_timestamps("first_second", "last_second")
        ).distinct()
        # Write the spans last: until they are committed, retrying this micro-batch produces the same bursts.
        bursts_table.upsert(totals, micro_batch, deleted=stale_bursts)
        spans_table.upsert(
            merged.toDF("ip", "first_second", "last_second", "host", "n"),
            micro_batch,
            deleted=stale_spans,
        )

    return start_job(
        filter_well_formed(lines).select("ip", "host", "ts"),
        output,
        "suspect_bursts",
        upsert_bursts,
        every,
    )


def stream_load_matches(
    lines: DataFrame,
    samples: DataFrame,
    output: str,
    every: str | None = "5 seconds",
    cpu_threshold: float = CPU_NORMAL_RANGE.high,
    window_s: int = MINUTE,
) -> StreamingQuery:
    """Upsert quarantined lines followed by load above ``cpu_threshold`` within ``window_s`` into ``load_matches``."""
    events_table, matches_table = (
        open_table(lines.sparkSession, output, name)
        for name in ("load_events", "load_matches")
    )

    def upsert_matches(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        events = affected = events_table.append(
            batch_df.withColumn("second", unix_seconds("ts")), micro_batch
        )
        if events_table.next_load() > 1:
            neighbourhood = Neighbourhood(events, ["host"], window_s, back=0, ahead=1)
            events = neighbourhood.needed_from(events_table)
            affected = neighbourhood.affected(events)
        is_request = col("feed") == "requests"
        requests = affected.filter(is_request).select("seq", "host", "ip", "ts")
        matches_table.upsert(
            load_after_requests(requests, events.filter(~is_request), window_s),
            micro_batch,
        )

    feeds = {
        "requests": filter_well_formed(lines).drop("line"),
        "readings": to_readings(samples).filter(col("cpu_pct") > cpu_threshold),
    }
    return start_job(
        union_with_tag(feeds, "feed"), output, "load_matches", upsert_matches, every
    )
