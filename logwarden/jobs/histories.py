"""Incremental loads for the latency, metric sample and asset tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_seconds

from logwarden.jobs.appending import append_new_rows
from logwarden.operators.markets import extract_quotes
from logwarden.operators.ranking import latest_row
from logwarden.operators.requests import filter_price_requests, request_latencies
from logwarden.operators.samples import append_history, incremental_new_rows
from logwarden.storage.catalog import open_table
from logwarden.storage.tables import MicroBatch


def record_latencies(requests_df: DataFrame, output: str, digits: int = 2) -> DataFrame:
    """Append the rounded latency of each new price request to ``latencies``."""
    latencies_df = request_latencies(
        filter_price_requests(requests_df), "host", digits=digits
    )
    table = open_table(requests_df.sparkSession, output, "latencies")
    return append_new_rows(
        table, latencies_df, ["request_id"], clustered_by="request_id"
    )


def load_new_cpu_samples(samples_df: DataFrame, output: str) -> None:
    """Append samples above the high-water mark to ``cpu_samples``, committing the rows and new mark atomically."""
    history = open_table(samples_df.sparkSession, output, "cpu_samples")
    new_samples_df = incremental_new_rows(samples_df, history.last_cycle("seq"))
    if (high_water_mark := new_samples_df.agg(F.max("seq")).first()[0]) is not None:
        history.append(new_samples_df, MicroBatch("seq", high_water_mark))


def append_online_samples(
    samples_df: DataFrame,
    output: str,
    origin: str,
    micro_batch: MicroBatch | None = None,
) -> None:
    """Append samples with a new ``(origin, seq)`` key to ``online_samples``, preserving repeated values and nulls."""
    history = open_table(samples_df.sparkSession, output, "online_samples")
    enriched_df = samples_df.withColumns(
        {"origin": lit(origin), "second": unix_seconds("ts")}
    )
    append_new_rows(
        history, enriched_df, ["origin", "seq"], clustered_by="seq", cycle=micro_batch
    )


def seed_assets(quotes_df: DataFrame, output: str) -> None:
    """Initialize the ``assets`` table from quotes if it does not already exist."""
    assets = open_table(quotes_df.sparkSession, output, "assets")
    if not assets.next_load():
        assets.replace(quotes_df)


def upsert_assets(responses_df: DataFrame, output: str) -> None:
    """Upsert quotes from price API responses into ``assets``.

    Each row records its source response, so the latest quote per asset is kept even when responses
    are merged out of order or more than once.
    """
    assets = open_table(responses_df.sparkSession, output, "assets")
    combined_df = append_history(assets.read(), extract_quotes(responses_df))
    assets.replace(
        latest_row(combined_df, ["asset_id"], order=["fetched_at", "seq", "pos"])
    )
