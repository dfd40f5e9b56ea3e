"""Market quote ingestion, lookups and comparison with client demand."""

from pyspark.sql import DataFrame, SparkSession

from logwarden.jobs.histories import seed_assets, upsert_assets
from logwarden.jobs.ingest import load_market_replies
from logwarden.operators import markets
from logwarden.sources.archive import load_table
from logwarden.sources.replay import BATCH_CHUNKS, build_chunk_filters
from logwarden.storage.catalog import open_table
from logwarden.storage.scratch import output_or_scratch


def quote_lookup(spark: SparkSession, archive: str) -> DataFrame:
    """Return the response to each symbol request: the matching quote with the largest market cap, or 404."""
    quotes = load_table(spark, archive, "market_quotes")
    return markets.lookup_market(load_table(spark, archive, "api_requests"), quotes)


def top_markets(
    spark: SparkSession, archive: str, per_page: int = 20, page: int = 1
) -> DataFrame:
    """Return the response to a request without a symbol: one page of assets ranked by market cap."""
    return markets.top_markets(
        load_table(spark, archive, "market_quotes"), per_page, page
    )


def market_snapshot_ingest(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Load the saved price source responses into the quote history."""
    responses = load_table(spark, archive, "market_snapshots")
    return load_market_replies(responses, output_or_scratch(spark, output)).accepted


def market_quote_upsert(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = BATCH_CHUNKS,
) -> DataFrame:
    """Upsert the saved responses into a stored copy of the asset list and return the updated table."""
    output = output_or_scratch(spark, output)
    seed_assets(load_table(spark, archive, "market_quotes"), output)
    responses = load_table(spark, archive, "market_snapshots")
    for chunk_filter in build_chunk_filters(responses, portions):
        upsert_assets(responses.filter(chunk_filter), output)
    return (
        open_table(spark, output, "assets")
        .read()
        .select(*markets.QUOTE_COLUMNS, "fetched_at")
    )


def market_price_bars(spark: SparkSession, archive: str) -> DataFrame:
    """Compute hourly OHLC bars per asset for price charts."""
    return markets.hourly_ohlc_bars(
        markets.extract_quotes(load_table(spark, archive, "market_snapshots"))
    )


def symbol_demand_vs_market(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each symbol's request count with its market cap, including symbols without a quote."""
    return markets.compare_demand_to_market_cap(
        load_table(spark, archive, "access_log"),
        load_table(spark, archive, "market_quotes"),
    )


def quote_at_request_time(spark: SparkSession, archive: str) -> DataFrame:
    """Return the latest price as of each logged request, along with the quote's age."""
    quotes = markets.extract_quotes(load_table(spark, archive, "market_snapshots"))
    return markets.quotes_at_request_time(
        load_table(spark, archive, "access_log"), quotes
    )
