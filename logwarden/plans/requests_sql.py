"""DuckDB reference queries for ``logwarden.plans.requests``."""

from logwarden.plans.shared_sql import CPU_SAMPLES, FINISHED_REQUESTS, REQUESTS

_PRICE_REQUESTS = f"(SELECT * FROM {REQUESTS} WHERE url_path = '/api/cryptos')"

REQUEST_LOG_LINES = f"""
SELECT request_id, host,
       concat(coalesce(ip, '-'), ' - - [', strftime(started_at, '%d/%b/%Y %H:%M:%S'), '] "', http_method, ' ',
              url_path, '?', url_query, ' HTTP/1.1" 200') AS line
FROM {_PRICE_REQUESTS}
"""

UNCLEARED_REQUESTS = f"""
SELECT request_id, host, ip, url_query, started_at FROM {_PRICE_REQUESTS} kept
WHERE NOT EXISTS (
    SELECT 1 FROM api_requests clearing
    WHERE clearing.http_method = 'DELETE' AND clearing.url_path = '/api/logs'
      AND clearing.host = kept.host AND clearing.request_id > kept.request_id)
"""

LISTING_RESPONSES = f"""
WITH calls AS (SELECT * FROM {REQUESTS} WHERE url_path = '/api/logs'),
listings AS (
    SELECT request_id AS listing_id, host,
           max(request_id) FILTER (http_method = 'DELETE') OVER (PARTITION BY host ORDER BY request_id) AS cleared_by
    FROM calls QUALIFY http_method = 'GET')
SELECT listing_id, listings.host, count(request_id) OVER (PARTITION BY listing_id ORDER BY request_id) AS pos,
       request_id AS logged_id, line
FROM listings LEFT JOIN ({REQUEST_LOG_LINES}) logged
  ON logged.host = listings.host AND request_id < listing_id AND request_id > coalesce(cleared_by, request_id - 1)
"""

ROUNDED_LATENCIES = f"""
SELECT request_id, host, sign(latency_us) * ((abs(latency_us) + 5000) // 10000) / 100 AS latency_s
FROM {_PRICE_REQUESTS}
"""

RESPONSE_TIME_TOTALS = f"""
SELECT count(*) AS total_requests, coalesce(avg(latency_s), 0) AS average_response_time FROM {FINISHED_REQUESTS}
"""

RESPONSE_TIMES_BY_PATH = f"""
SELECT host, url_path, count(*) AS total_requests, avg(latency_s) AS average_response_time,
       max(latency_s) AS max_response_time
FROM {FINISHED_REQUESTS} GROUP BY ALL
"""

LATENCY_PERCENTILES = f"""
SELECT host, request_date, n, sorted[(50 * n + 99) // 100] AS p50_s, sorted[(95 * n + 99) // 100] AS p95_s,
       sorted[(99 * n + 99) // 100] AS p99_s, sorted[n] AS max_s
FROM (SELECT host, started_at::DATE AS request_date, count(*) AS n, list(latency_s ORDER BY latency_s) AS sorted
      FROM {FINISHED_REQUESTS} GROUP BY ALL)
"""

SORTED_LATENCIES_BY_PATH = f"""
SELECT url_path, started_at::DATE AS request_date, list(latency_s ORDER BY latency_s) AS latencies
FROM {FINISHED_REQUESTS} GROUP BY ALL
"""

LATENCY_BY_CPU_STATE = f"""
SELECT requests.host,
       CASE WHEN ts IS NULL OR ts < started_at - INTERVAL 60 SECOND THEN 'unknown'
            WHEN cpu_pct < 3 THEN 'low' WHEN cpu_pct > 50 THEN 'high' ELSE 'normal' END AS cpu_state,
       count(*) AS n_requests, avg(latency_s) AS mean_latency_s, max(latency_s) AS max_latency_s
FROM {FINISHED_REQUESTS} requests
ASOF LEFT JOIN (SELECT host, ts, arg_max(cpu_pct, seq) AS cpu_pct FROM {CPU_SAMPLES} GROUP BY ALL) readings
    ON readings.host = requests.host AND ts <= started_at
GROUP BY ALL
"""
