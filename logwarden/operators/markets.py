"""Parse market quotes from price source responses and use them to answer requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc_nulls_last,
    lag,
    lower,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_json,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from logwarden.functions.logs import query_parameter
from logwarden.functions.metrics import is_finite
from logwarden.functions.strict_json import extract_fields
from logwarden.functions.times import HOUR, MICROS_PER_SECOND, time_bucket_start
from logwarden.operators.as_of import as_of_join
from logwarden.operators.frames import with_column_once
from logwarden.operators.joins import lookup_join
from logwarden.operators.messages import explode_json_array
from logwarden.operators.ranking import top_rows, with_descending_rank
from logwarden.operators.requests import deduplicate_requests, filter_price_requests
from logwarden.operators.symbols import (
    count_by_symbol,
    filter_has_symbol,
    requested_symbols,
    timestamped_symbols,
)
from logwarden.storage.scratch import materialize

# Schema of one array element in a price source response.
QUOTE_JSON_SCHEMA = (
    StructType()
    .add("asset_id", LongType())
    .add("symbol", StringType())
    .add("name", StringType())
    .add("price_usd", DoubleType())
    .add("market_cap", LongType())
)
QUOTE_COLUMNS = ("asset_id", "symbol", "asset_name", "price_usd", "market_cap")


def parse_market_replies(replies: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse replies into quote columns, with one row per array element and one per rejected reply.

    ``refusal`` is null for a valid quote. Otherwise it gives the rejection reason, and
    ``refused_text`` holds the rejected reply or element.
    """
    element = col("element")
    parsed = explode_json_array(replies, body_col).withColumns(
        extract_fields(element, QUOTE_JSON_SCHEMA)
    )
    is_invalid_reply = col("pos").isNull()
    is_missing_id = col("asset_id").isNull()
    return (
        parsed.withColumnRenamed("name", "asset_name")
        .withColumn(
            "refusal",
            when(is_invalid_reply, "not_an_array").when(is_missing_id, "no_asset_id"),
        )
        .withColumn(
            "refused_text",
            when(is_invalid_reply, col(body_col)).when(is_missing_id, to_json(element)),
        )
        .drop(body_col, "element")
    )


def extract_quotes(replies: DataFrame) -> DataFrame:
    """Return the valid quotes, each with its reply's ``seq`` and ``fetched_at`` and its own ``pos``."""
    quotes = parse_market_replies(replies).filter(col("asset_id").isNotNull())
    return quotes.select("seq", "pos", "fetched_at", *QUOTE_COLUMNS)


def _market_cap_sort_keys() -> list[Column]:
    """Return sort keys whose maximum is the highest market cap, with ties broken by lowest asset ID."""
    return [col("market_cap"), bitwise_not("asset_id")]


def top_quote_per_symbol(quotes: DataFrame) -> DataFrame:
    """Return the quote with the highest market cap per lowercased symbol, breaking ties by lowest asset ID."""
    value_cols = [name for name in quotes.columns if name != "symbol"]
    return (
        quotes.groupBy(lower("symbol").alias("symbol"))
        .agg(
            max_by(struct(*value_cols), struct(*_market_cap_sort_keys())).alias("quote")
        )
        .select("symbol", "quote.*")
    )


def lookup_market(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each GET request for a symbol to its top quote, with status 200 if found and 404 otherwise."""
    price_requests = filter_price_requests(requests).filter(col("http_method") == "GET")
    with_symbol = filter_has_symbol(
        with_column_once(
            price_requests, "symbol", lower(query_parameter(col("url_query")))
        )
    )
    status = when(col("asset_id").isNull(), 404).otherwise(200)
    return lookup_join(
        deduplicate_requests(with_symbol, "symbol"),
        top_quote_per_symbol(quotes),
        ["symbol"],
    ).select(
        "request_id",
        "symbol",
        status.alias("status_code"),
        "asset_id",
        "asset_name",
        "price_usd",
        "market_cap",
    )


def top_markets(quotes: DataFrame, per_page: int = 20, page: int = 1) -> DataFrame:
    """Return one page of assets by descending market cap, with each asset's overall rank in ``place``."""
    if per_page < 1 or page < 1:
        raise ValueError("page and per_page start at 1")
    top_quotes = top_rows(
        quotes, page * per_page, [desc_nulls_last("market_cap"), "asset_id"]
    )
    return top_quotes.filter(col("place") > (page - 1) * per_page).select(
        "place", *quotes.columns
    )


def compare_demand_to_market_cap(lines: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each requested symbol's demand rank and the market cap rank of its top quote."""
    counts = materialize(count_by_symbol(requested_symbols(lines), fold_case=True))
    demand_ranks = with_descending_rank(counts, "n", "demand_rank")
    cap_ranks = with_descending_rank(
        quotes.select("symbol", "asset_id", "market_cap"), "market_cap", "cap_rank"
    )
    return demand_ranks.join(top_quote_per_symbol(cap_ranks), "symbol", "left").select(
        "symbol", "n", "demand_rank", "asset_id", "market_cap", "cap_rank"
    )


def quotes_at_request_time(lines: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join each logged request to the latest quote from ``extract_quotes`` and add the quote's age."""
    requests = materialize(
        timestamped_symbols(lines).select(
            "seq", "symbol", unix_seconds("ts").alias("second")
        )
    )
    # Log timestamps have second precision, so round each quote's fetch time up to a whole second.
    valid_from = unix_seconds(
        timestamp_micros(unix_micros("fetched_at") + (MICROS_PER_SECOND - 1))
    )
    precedence = struct("fetched_at", "seq", *_market_cap_sort_keys(), -col("pos"))
    prices = (
        filter_has_symbol(quotes)
        .withColumn("second", valid_from)
        .groupBy(lower("symbol").alias("symbol"), "second")
        .agg(
            max_by(struct("asset_id", "price_usd", "second"), precedence).alias("quote")
        )
    )
    as_of_quotes = as_of_join(
        requests.select("symbol", "second").distinct(), prices, ["symbol"], "quote"
    )
    age = (col("second") - col("quote.second")).alias("age_s")
    return lookup_join(
        requests, as_of_quotes.dropna(subset=["quote"]), ["symbol", "second"]
    ).select(
        "seq",
        "symbol",
        timestamp_seconds("second").alias("ts"),
        "quote.asset_id",
        "quote.price_usd",
        age,
    )


def hourly_ohlc_bars(quotes: DataFrame) -> DataFrame:
    """Compute open, high, low and close per asset and clock hour over the finite prices from ``extract_quotes``."""
    price = col("price_usd")
    order = struct("fetched_at", "seq", "pos")
    asset_window = Window.partitionBy("asset_id").orderBy("hour_start")
    return (
        quotes.filter(is_finite(price))
        .groupBy("asset_id", time_bucket_start("fetched_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_quotes"),
            min_by(price, order).alias("open_usd"),
            F.max(price).alias("high_usd"),
            F.min(price).alias("low_usd"),
            max_by(price, order).alias("close_usd"),
        )
        .withColumn("previous_close_usd", lag("close_usd").over(asset_window))
    )
