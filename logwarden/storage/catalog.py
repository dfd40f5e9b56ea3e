"""Catalog of job tables, each stored in a directory of the same name under the job's output directory.

Tables that are filtered by time also store it as an epoch ``second``: Spark's default Parquet timestamp
encoding has no statistics, so data skipping requires a numeric column.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from logwarden.storage.folders import Folder
from logwarden.storage.tables import KeyedTable, Table


@dataclass(frozen=True)
class TableSpec:
    """Schema and options for a ``Table``, or for a ``KeyedTable`` if ``keys`` is set."""

    schema: str
    keys: tuple[str, ...] = ()
    keeps_greatest: bool = False
    partition_by: str | None = None


_QUOTE = "asset_id bigint, symbol string, asset_name string, price_usd double, market_cap bigint"
_SAMPLE_ORIGIN = (
    "second bigint, seq bigint, file_id bigint, clock bigint, midnights bigint"
)
_FILE_POSITION = TableSpec(
    "file_id bigint, last_sample bigint, last_reject bigint, "
    "last_clock struct<seq: bigint, clock: bigint, midnights: bigint>",
    keys=("file_id",),
    keeps_greatest=True,
)
_DAY = "to_date(timestamp_seconds(second))"
_SHIPPING_PROGRESS = "n_bytes bigint, checksum string, listed_as string"
SHIPPED_LINE = (
    "seq bigint, file_id bigint, host string, file_date date, line string, modified_at timestamp, "
    "file_path string, generation int, poll_no int, feed string"
)

TABLES = {
    # Traffic
    "requests": TableSpec(
        "seq bigint, host string, ip string, ts timestamp, http_method string, url_path string, "
        "url_query string, status_code int, log_date date",
        partition_by="log_date",
    ),
    "rejected_log_lines": TableSpec("seq bigint, host string, line string"),
    "request_history": TableSpec(
        "request_id bigint, host string, ip string, url_query string, started_at timestamp, line string",
        partition_by="pmod(xxhash64(host), 16)",
    ),
    "history_clears": TableSpec(
        "host string, cleared_by bigint", keys=("host",), keeps_greatest=True
    ),
    "history_listings": TableSpec(
        "listing_id bigint, host string, pos bigint, logged_id bigint, line string"
    ),
    "symbol_counts": TableSpec("symbol string, n bigint", keys=("symbol",)),
    "symbol_slots": TableSpec(
        "slot_start timestamp, symbol string, n bigint", keys=("slot_start", "symbol")
    ),
    "symbol_leaders": TableSpec("symbol string, n bigint"),
    "client_sketches": TableSpec(
        "host string, log_date date, n_requests bigint, clients binary"
    ),
    # Response times
    "latencies": TableSpec("request_id bigint, host string, latency_s double"),
    "response_times": TableSpec(
        "host string, url_path string, total_requests bigint, average_response_time double, "
        "max_response_time double",
        keys=("host", "url_path"),
    ),
    # Security
    "quarantine": TableSpec(
        "decoded string, attack_type string, seq bigint, host string, second bigint, line_key string, "
        "origin struct<modified_at: timestamp, file_path: string, first_byte: bigint>",
        partition_by=_DAY,
    ),
    "tracked_suspects": TableSpec(
        "line string, is_valid boolean, ip_address string, ts timestamp, request string, status_code int"
    ),
    "suspect_bursts": TableSpec(
        "ip string, first_ts timestamp, last_ts timestamp, n_lines bigint, n_hosts bigint",
        keys=("ip", "first_ts", "last_ts"),
    ),
    "burst_spans": TableSpec(
        "ip string, first_second bigint, last_second bigint, host string, n bigint",
        keys=("ip", "first_second", "last_second", "host"),
    ),
    "load_events": TableSpec(
        "feed string, seq bigint, host string, ip string, ts timestamp, cpu_pct double, second bigint",
        partition_by=_DAY,
    ),
    "load_matches": TableSpec(
        "seq bigint, host string, ip string, ts timestamp, n_high bigint, peak_pct double",
        keys=("seq",),
    ),
    "vocabulary": TableSpec(
        "term string, term_index bigint, n bigint, n_examples bigint"
    ),
    "holdout_predictions": TableSpec(
        "example_id bigint, payload string, class_label string, attack_type string"
    ),
    # Raw files
    "last_poll": TableSpec(f"{SHIPPED_LINE}, {_SHIPPING_PROGRESS}"),
    "shipped_files": TableSpec(
        f"file_path string, generation int, seq bigint, {_SHIPPING_PROGRESS}",
        keys=("file_path",),
    ),
    "cpu_history": TableSpec(
        f"host string, ts timestamp, cpu_pct double, {_SAMPLE_ORIGIN}"
    ),
    "cpu_rejects": TableSpec("host string, file_id bigint, seq bigint, line string"),
    "cpu_positions": _FILE_POSITION,
    "online_history": TableSpec(
        f"site string, ts timestamp, online bigint, {_SAMPLE_ORIGIN}", partition_by=_DAY
    ),
    "online_rejects": TableSpec("site string, file_id bigint, seq bigint, line string"),
    "online_positions": _FILE_POSITION,
    # CPU
    "cpu_samples": TableSpec("seq bigint, host string, ts timestamp, cpu_pct double"),
    "cpu_retained": TableSpec(
        "tier string, host string, ts timestamp, first_seq bigint, n_samples bigint, n_out_of_band bigint, "
        "min_pct double, mean_pct double, max_pct double",
        partition_by="concat(tier, '_', to_date(ts))",
    ),
    "unusable_cpu_samples": TableSpec(
        "seq bigint, host string, ts timestamp, cpu_pct double"
    ),
    "cpu_alerts": TableSpec(
        "host string, ts timestamp, cpu_pct double, second bigint", partition_by=_DAY
    ),
    "sample_alerts": TableSpec("host string, ts timestamp, cpu_pct double"),
    "anomalies": TableSpec(
        "seq bigint, pos int, host string, ts timestamp, cpu_pct double"
    ),
    "rejected_anomaly_posts": TableSpec(
        "seq bigint, host string, received_at timestamp, body string"
    ),
    "health_panel": TableSpec(
        "host string, hour_start timestamp, n_requests bigint, mean_latency_s double, n_cpu_samples bigint, "
        "mean_cpu_pct double, n_out_of_band bigint, n_suspect bigint, mean_online double"
    ),
    # Activity
    "online_samples": TableSpec(
        "origin string, seq bigint, site string, ts timestamp, online bigint, second bigint",
        partition_by=_DAY,
    ),
    "activity_hours": TableSpec(
        "site string, second bigint, n_usable bigint, latest struct<second: bigint, avg_last: double>, mass bigint, "
        "x_mean double, y_mean double, x_variance double, covariance double, x_min double, x_max double",
        keys=("site", "second"),
    ),
    "activity_lines": TableSpec(
        "site string, n bigint, slope double, intercept double"
    ),
    "prediction_history": TableSpec(
        "cycle bigint, site string, n_usable bigint, slope double, intercept double, ts timestamp, "
        "avg_last double, prediction double, level string"
    ),
    "received_predictions": TableSpec(
        "seq bigint, site string, received_at timestamp, level string"
    ),
    "rejected_prediction_posts": TableSpec(
        "seq bigint, site string, received_at timestamp, body string"
    ),
    "current_levels": TableSpec(
        "site string, seq bigint, received_at timestamp, level string", keys=("site",)
    ),
    # Markets
    "quotes": TableSpec(f"seq bigint, pos int, fetched_at timestamp, {_QUOTE}"),
    "rejected_quotes": TableSpec(
        "seq bigint, pos int, fetched_at timestamp, refusal string, refused_text string"
    ),
    "assets": TableSpec(f"{_QUOTE}, fetched_at timestamp, seq bigint, pos int"),
    # Outgoing messages
    "outbox": TableSpec(
        "message_id string, topic string, host string, body string, cycle bigint"
    ),
    "deliveries": TableSpec(
        "message_id string, topic string, host string, body string, cycle bigint, attempt int, is_sent boolean, "
        "next_outbox_load bigint"
    ),
}


def open_table(spark: SparkSession, output_dir: str, name: str) -> Table | KeyedTable:
    """Open the named table under an output directory. A table that was never written reads as empty."""
    spec = TABLES[name]
    folder = Folder(spark, output_dir) / name
    if spec.keys:
        return KeyedTable(folder, spec.schema, spec.keys)
    return Table(folder, spec.schema, spec.partition_by)
