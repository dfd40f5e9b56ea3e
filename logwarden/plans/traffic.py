"""Access log ingestion and reports on symbol popularity and client activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logwarden.jobs.ingest import load_access_log
from logwarden.operators import clients, symbols
from logwarden.sources.archive import load_table
from logwarden.sources.files import scan_log_text
from logwarden.sources.replay import STREAM_CHUNKS, Replay, backfill, restore_log_files
from logwarden.storage.catalog import open_table
from logwarden.storage.scratch import output_or_scratch
from logwarden.streaming import traffic as live


def access_log_ingest(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Ingest the access log into the request and rejects tables, and return each line's parsed fields."""
    result = load_access_log(
        load_table(spark, archive, "access_log"), output_or_scratch(spark, output)
    )
    return result.accepted.unionByName(
        result.rejected, allowMissingColumns=True
    ).select(
        "seq",
        "host",
        col("ts").isNotNull().alias("is_valid"),
        "ip",
        "ts",
        "http_method",
        "url_path",
        "url_query",
        "status_code",
    )


def popular_symbol(spark: SparkSession, archive: str) -> DataFrame:
    """Return the most requested symbol and its count, reading the log as text files."""
    return symbols.popular_symbol(
        scan_log_text(
            spark, restore_log_files(load_table(spark, archive, "access_log"))
        )
    )


def symbol_counts_folded(spark: SparkSession, archive: str) -> DataFrame:
    """Count requests per symbol (case-insensitive)."""
    return symbols.merge_case_variants(symbol_counts(spark, archive))


def symbol_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count requests per symbol (case-sensitive)."""
    return symbols.count_by_symbol(
        symbols.requested_symbols(load_table(spark, archive, "access_log"))
    )


def symbol_daily_top(spark: SparkSession, archive: str) -> DataFrame:
    """Return the ten most requested symbols per day, with their request share and distinct client count."""
    return symbols.daily_top_symbols(load_table(spark, archive, "access_log"))


def symbol_trends(spark: SparkSession, archive: str) -> DataFrame:
    """Return each hour's five symbols with the largest hour-over-hour increase in requests."""
    return symbols.rising_symbols(load_table(spark, archive, "access_log"))


def approx_heavy_symbols(spark: SparkSession, archive: str) -> DataFrame:
    """Find the heavy hitters (symbols with at least 0.5% of requests) using bounded memory."""
    return symbols.heavy_symbols(load_table(spark, archive, "access_log"))


def live_symbol_counts(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
) -> DataFrame:
    """Backfill the running count of requests per symbol."""
    output = output_or_scratch(spark, output)
    replay = Replay(load_table(spark, archive, "access_log"), portions, as_text=True)
    backfill(lambda lines: live.stream_symbol_counts(lines, output, every=None), replay)
    return open_table(spark, output, "symbol_counts").read()


def stream_top_symbol(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
) -> DataFrame:
    """Backfill the all-time top symbol reports and return the latest one."""
    output = output_or_scratch(spark, output)
    replay = Replay(load_table(spark, archive, "access_log"), portions, as_text=True)
    backfill(lambda lines: live.stream_top_symbol(lines, output, every=None), replay)
    return live.read_top_symbols(spark, output)


def stream_symbol_windows(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
) -> DataFrame:
    """Backfill the live chart's request counts per symbol and five-minute tumbling window."""
    output = output_or_scratch(spark, output)
    replay = Replay(load_table(spark, archive, "access_log"), portions, as_text=True)
    backfill(lambda lines: live.stream_symbol_slots(lines, output, every=None), replay)
    return open_table(spark, output, "symbol_slots").read()


def client_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Sessionize each client's requests using a 30-minute inactivity gap."""
    return clients.client_sessions(load_table(spark, archive, "access_log"))


def client_peak_rate(spark: SparkSession, archive: str) -> DataFrame:
    """Return each client's peak requests per minute, to detect floods and choose a rate limit."""
    return clients.peak_rates(load_table(spark, archive, "access_log"))


def approx_distinct_clients(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Save a client sketch per host and day, then use the sketches to estimate daily and overall distinct counts."""
    sketch_table = open_table(
        spark, output_or_scratch(spark, output), "client_sketches"
    )
    sketch_table.replace(
        clients.build_client_sketches(load_table(spark, archive, "access_log"))
    )
    return clients.estimate_clients(sketch_table.read())
