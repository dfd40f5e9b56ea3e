"""Reports on quarantined requests: their source IPs, payloads and impact."""

from pyspark.sql import DataFrame, SparkSession

from logwarden.concurrency import run_concurrently
from logwarden.operators import clients, suspects
from logwarden.operators.access_log import split_log_fields
from logwarden.sources.archive import load_table
from logwarden.sources.replay import STREAM_CHUNKS, Replay, backfill
from logwarden.storage.catalog import open_table
from logwarden.storage.scratch import output_or_scratch
from logwarden.streaming import incidents
from logwarden.streaming.security import stream_suspect_fields


def suspect_tracking(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
    echo: bool = True,
) -> DataFrame:
    """Backfill the suspect tracker and return each quarantined request's IP and timestamp, printed if ``echo``."""
    output = output_or_scratch(spark, output)
    replay = Replay(load_table(spark, archive, "suspect_log"), portions, as_text=True)
    backfill(
        lambda lines: stream_suspect_fields(lines, output, every=None, echo=echo),
        replay,
    )
    return open_table(spark, output, "tracked_suspects").read()


def suspect_token_fields(spark: SparkSession, archive: str) -> DataFrame:
    """Split quarantined lines into the positional fields that legacy consumers expect."""
    return split_log_fields(load_table(spark, archive, "suspect_log")).drop(
        "host", "line"
    )


def suspect_payload_shapes(spark: SparkSession, archive: str) -> DataFrame:
    """Group quarantined payloads by punctuation pattern, so analysts can review attack types instead of lines."""
    return suspects.payload_shapes(load_table(spark, archive, "suspect_log"))


def attack_campaigns(spark: SparkSession, archive: str) -> DataFrame:
    """Group attacker IPs into connected components linked by shared payloads."""
    return suspects.attack_campaigns(load_table(spark, archive, "suspect_log"))


def blocklist_impact(spark: SparkSession, archive: str) -> DataFrame:
    """Count the requests that blocking each IP after its first quarantined request would have rejected."""
    return clients.blocklist_impact(
        load_table(spark, archive, "access_log"),
        load_table(spark, archive, "suspect_log"),
    )


def stream_suspect_bursts(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
) -> DataFrame:
    """Backfill bursts of suspect requests per IP, so each attack is reported as a single incident."""
    output = output_or_scratch(spark, output)
    replay = Replay(load_table(spark, archive, "suspect_log"), portions)
    backfill(
        lambda lines: incidents.stream_suspect_bursts(lines, output, every=None), replay
    )
    return open_table(spark, output, "suspect_bursts").read()


def stream_suspect_cpu_matches(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
) -> DataFrame:
    """Backfill the suspect requests followed within a minute by high CPU load on the same host."""
    output = output_or_scratch(spark, output)
    replays = run_concurrently(
        spark,
        lambda: Replay(load_table(spark, archive, "suspect_log"), portions),
        lambda: Replay(load_table(spark, archive, "cpu_samples"), portions),
    )
    backfill(
        lambda lines, samples: incidents.stream_load_matches(
            lines, samples, output, every=None
        ),
        *replays
    )
    return open_table(spark, output, "load_matches").read()
