"""DuckDB SQL for the results of ``logwarden.plans.markets``."""

from logwarden.plans.shared_sql import (
    FETCHED_QUOTES,
    REQUESTS,
    SYMBOL,
    TIMESTAMPED_SYMBOLS,
    decoded,
)

_TOP_QUOTE_PER_SYMBOL = """(
    SELECT * REPLACE (lower(symbol) AS symbol),
           if(market_cap IS NULL, NULL, rank() OVER (ORDER BY market_cap DESC NULLS LAST)) AS cap_rank
    FROM market_quotes
    QUALIFY row_number() OVER (PARTITION BY lower(symbol) ORDER BY market_cap DESC NULLS LAST, asset_id) = 1)"""

QUOTE_RESPONSES = f"""
WITH encoded AS (
    SELECT request_id, list_filter(string_split(url_query, '&'), lambda p: starts_with(p, 'symbol=')) AS parameters,
           replace(parameters[-1][8:], '+', ' ') AS text
    FROM {REQUESTS} WHERE http_method = 'GET' AND url_path = '/api/cryptos')
SELECT request_id, symbol, if(asset_id IS NULL, 404, 200) AS status_code, asset_id, asset_name, price_usd, market_cap
FROM (SELECT request_id, lower({decoded("text")}) AS symbol FROM encoded WHERE text <> '')
LEFT JOIN {_TOP_QUOTE_PER_SYMBOL} USING (symbol)
"""

TOP_MARKETS = """
SELECT row_number() OVER (ORDER BY market_cap DESC NULLS LAST, asset_id)::INT AS place, *
FROM market_quotes QUALIFY place <= 20
"""

QUOTE_HISTORY = f"SELECT * FROM {FETCHED_QUOTES}"

LATEST_QUOTES = f"""
SELECT asset_id, symbol, asset_name, price_usd, market_cap, fetched_at
FROM (SELECT * FROM market_quotes UNION ALL BY NAME SELECT * FROM {FETCHED_QUOTES})
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY fetched_at DESC NULLS LAST, seq DESC, pos DESC) = 1
"""

DEMAND_VS_MARKET_CAP = f"""
SELECT symbol, n, rank() OVER (ORDER BY n DESC) AS demand_rank, asset_id, market_cap, cap_rank
FROM (SELECT lower({SYMBOL}) AS symbol, count(*) AS n FROM access_log WHERE symbol <> '' GROUP BY symbol)
LEFT JOIN {_TOP_QUOTE_PER_SYMBOL} USING (symbol)
"""

QUOTES_AT_REQUEST_TIME = f"""
WITH prices AS (
    SELECT lower(symbol) AS ticker, fetched_at, asset_id, price_usd FROM {FETCHED_QUOTES}
    QUALIFY row_number() OVER (
        PARTITION BY ticker, fetched_at ORDER BY seq DESC, market_cap DESC NULLS LAST, asset_id, pos) = 1)
SELECT seq, symbol, ts, asset_id, price_usd, (epoch_us(ts) - epoch_us(fetched_at)) // 1000000 AS age_s
FROM {TIMESTAMPED_SYMBOLS} ASOF LEFT JOIN prices ON ticker = symbol AND fetched_at <= ts
"""

HOURLY_PRICE_BARS = f"""
SELECT *, lag(close_usd) OVER (PARTITION BY asset_id ORDER BY hour_start) AS previous_close_usd
FROM (SELECT asset_id, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_quotes,
             first(price_usd ORDER BY fetched_at, seq, pos) AS open_usd, max(price_usd) AS high_usd,
             min(price_usd) AS low_usd, last(price_usd ORDER BY fetched_at, seq, pos) AS close_usd
      FROM {FETCHED_QUOTES} WHERE isfinite(price_usd) GROUP BY ALL)
"""
