"""DuckDB reference queries for ``logwarden.plans.traffic``."""

from logwarden.plans.shared_sql import LOG, SYMBOL, TIMESTAMPED_SYMBOLS, parse_log_lines

PARSED_LOG = rf"""
SELECT seq, host, is_valid, ip, ts, http_method, regexp_extract(target, '^[^? ]*') AS url_path,
       regexp_replace(target, '^[^? ]*\??', '') AS url_query, status_code
FROM {parse_log_lines("access_log")}
"""

SYMBOL_COUNTS = f"SELECT {SYMBOL} AS symbol, count(*) AS n FROM access_log WHERE symbol <> '' GROUP BY symbol"

POPULAR_SYMBOL = f"{SYMBOL_COUNTS} ORDER BY n DESC, symbol LIMIT 1"

CASE_FOLDED_SYMBOL_COUNTS = f"""
SELECT lower(spelling) AS symbol, sum(n_spelt)::BIGINT AS n, count(*) AS n_spellings,
       first(spelling ORDER BY n_spelt DESC, spelling) AS top_spelling
FROM ({SYMBOL_COUNTS}) counts(spelling, n_spelt) GROUP BY symbol
"""

VERBATIM_SYMBOL_COUNTS = r"""
SELECT regexp_extract(line, '/api/cryptos\?symbol=([^ ]*)', 1) AS symbol, count(*) AS n
FROM access_log WHERE contains(line, '/api/cryptos?symbol=') GROUP BY symbol
"""

SYMBOL_SLOT_COUNTS = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS slot_start, symbol, count(*) AS n FROM {TIMESTAMPED_SYMBOLS} GROUP BY ALL
"""

DAILY_TOP_SYMBOLS = f"""
SELECT log_date, row_number() OVER (PARTITION BY log_date ORDER BY n DESC, symbol)::INT AS place,
       symbol, n, n_clients, n / sum(n) OVER (PARTITION BY log_date) AS share
FROM (SELECT ts::DATE AS log_date, symbol, count(*) AS n, count(DISTINCT ip) AS n_clients
      FROM {TIMESTAMPED_SYMBOLS} GROUP BY ALL)
QUALIFY place <= 10
"""

RISING_SYMBOLS = f"""
WITH hourly AS (SELECT date_trunc('hour', ts) AS hour_start, symbol, count(*) AS n FROM {TIMESTAMPED_SYMBOLS} GROUP BY ALL),
changes AS (
    SELECT hourly.*, coalesce(earlier.n, 0) AS n_before, hourly.n - n_before AS rise
    FROM hourly LEFT JOIN hourly earlier
        ON earlier.symbol = hourly.symbol AND earlier.hour_start = hourly.hour_start - INTERVAL 1 HOUR)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY rise DESC, symbol)::INT AS place,
       symbol, n, n_before, rise
FROM changes WHERE rise > 0 QUALIFY place <= 5
"""

CLIENT_SESSIONS = f"""
WITH paused AS (SELECT *, epoch(ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts)) AS pause FROM {LOG}),
numbered AS (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY ip ORDER BY ts) AS visit FROM paused)
SELECT ip, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_requests,
       count(DISTINCT nullif(lower({SYMBOL}), '')) AS n_symbols, count(DISTINCT host) AS n_hosts
FROM numbered GROUP BY ip, visit
"""

CLIENT_PEAK_RATES = f"""
SELECT ip, count(*) AS n_requests, max(rate) AS peak_rate, first(ts ORDER BY rate DESC, ts) AS peak_ts
FROM (SELECT *, count(*) OVER (PARTITION BY ip ORDER BY ts RANGE INTERVAL 59 SECOND PRECEDING) AS rate FROM {LOG})
GROUP BY ip
"""

EXACT_DISTINCT_CLIENTS = f"""
SELECT host, coalesce(log_date, 'all') AS period_name, count(*) AS n_requests, count(DISTINCT ip) AS n_clients
FROM (SELECT *, strftime(ts, '%Y-%m-%d') AS log_date FROM {LOG}) GROUP BY GROUPING SETS ((host, log_date), (host))
"""
