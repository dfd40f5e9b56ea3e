"""Readers for the archive, a folder with one Parquet table (``<name>.parquet``) per service feed.

``seq`` is a sequence number in arrival order and may have gaps. ``host`` and ``site`` identify the service
instance that produced a row.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from logwarden.session import configure

SCHEMAS = {
    "access_log": "seq bigint, host string, line string",
    "suspect_log": "seq bigint, host string, line string",
    "api_requests": (
        "request_id bigint, host string, ip string, http_method string, url_path string, "
        "url_query string, started_at timestamp, ended_at timestamp"
    ),
    "payload_corpus": "example_id bigint, payload string, class_label string",
    "cpu_csv_lines": "seq bigint, file_id bigint, host string, file_date date, line string",
    "online_csv_lines": "seq bigint, file_id bigint, site string, file_date date, line string",
    "cpu_samples": "seq bigint, host string, ts timestamp, cpu_pct double",
    "online_samples": "seq bigint, site string, ts timestamp, online bigint",
    "anomaly_posts": "seq bigint, host string, received_at timestamp, body string",
    "prediction_posts": "seq bigint, site string, received_at timestamp, body string",
    "market_snapshots": "seq bigint, fetched_at timestamp, body string",
    "market_quotes": "asset_id bigint, symbol string, asset_name string, price_usd double, market_cap bigint",
    "file_states": (
        "seq bigint, file_id bigint, host string, poll_no int, modified_at timestamp, feed string, content string"
    ),
}


def table_path(archive: str, name: str) -> str:
    """Return the path of a table in the archive."""
    return posixpath.join(archive, f"{name}.parquet")


def load_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(archive, name))
    )


def load_examples(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archive's training examples, dropping rows with a null ID, payload or label."""
    return load_table(spark, archive, "payload_corpus").dropna()
