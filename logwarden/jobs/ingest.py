"""Ingestion of raw lines and POST bodies into typed tables, routing unparseable records to reject tables.

Rows are matched against existing data on ``seq``, so reloading the same input is idempotent. Each
function returns the rows it appended to the accepted and rejected tables.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date

from logwarden.concurrency import run_concurrently
from logwarden.jobs.appending import append_new_rows
from logwarden.operators.access_log import parse_access_log
from logwarden.operators.markets import parse_market_replies
from logwarden.operators.messages import ingest_anomaly_json, ingest_prediction_json
from logwarden.storage.catalog import open_table


class LoadResult(NamedTuple):
    """Accepted and rejected rows appended by a single load."""

    accepted: DataFrame
    rejected: DataFrame


def _append_accepted_and_rejected(
    parsed_df: DataFrame, is_valid: Column, output: str, table_names: Sequence[str]
) -> LoadResult:
    spark = parsed_df.sparkSession
    accepted_table, rejected_table = (
        open_table(spark, output, name) for name in table_names
    )
    return LoadResult(
        *run_concurrently(
            spark,
            lambda: append_new_rows(
                accepted_table, parsed_df.filter(is_valid), ["seq"], clustered_by="seq"
            ),
            lambda: append_new_rows(
                rejected_table, parsed_df.filter(~is_valid), ["seq"], clustered_by="seq"
            ),
        )
    )


def load_access_log(lines: DataFrame, output: str) -> LoadResult:
    """Append valid lines to ``requests``, partitioned by day, and malformed lines as is to ``rejected_log_lines``."""
    parsed_df = parse_access_log(lines).withColumn("log_date", to_date("ts"))
    return _append_accepted_and_rejected(
        parsed_df, col("is_valid"), output, ["requests", "rejected_log_lines"]
    )


def load_anomaly_posts(posts: DataFrame, output: str) -> LoadResult:
    """Append each posted alert to ``anomalies`` and invalid posts to ``rejected_anomaly_posts``."""
    return _append_accepted_and_rejected(
        ingest_anomaly_json(posts),
        col("pos").isNotNull(),
        output,
        ["anomalies", "rejected_anomaly_posts"],
    )


def load_prediction_posts(posts: DataFrame, output: str) -> LoadResult:
    """Append posted activity levels to ``received_predictions`` and invalid posts to ``rejected_prediction_posts``."""
    table_names = ["received_predictions", "rejected_prediction_posts"]
    return _append_accepted_and_rejected(
        ingest_prediction_json(posts), col("is_valid"), output, table_names
    )


def load_market_replies(replies: DataFrame, output: str) -> LoadResult:
    """Append parsed quotes to ``quotes`` and invalid responses or array elements to ``rejected_quotes``."""
    return _append_accepted_and_rejected(
        parse_market_replies(replies),
        col("asset_id").isNotNull(),
        output,
        ["quotes", "rejected_quotes"],
    )
