"""DuckDB reference queries for ``logwarden.plans.suspects``."""

from logwarden.plans.shared_sql import (
    CPU_READINGS,
    LOG,
    SUSPECT_LOG,
    parse_log_lines,
    extract_payload,
)

_PAYLOADS = f"(SELECT *, {extract_payload('line')} AS payload FROM {SUSPECT_LOG} WHERE payload <> '')"

TRACKED_SUSPECTS = f"""
SELECT line, is_valid, ip AS ip_address, ts, http_method || ' ' || target || ' HTTP/1.1' AS request, status_code
FROM {parse_log_lines("suspect_log")}
"""

POSITIONAL_FIELDS = r"""
SELECT seq, pieces[1] AS ip_address, coalesce(array_to_string(pieces[4:5], ' '), '') AS time_text,
       coalesce(array_to_string(pieces[6:9], ' '), '') AS request,
       TRY_CAST(regexp_extract(pieces[10], '^\s*([+-]?\d+)\s*$', 1) AS INT) AS status_code
FROM (SELECT seq, string_split(line, ' ') AS pieces FROM suspect_log)
"""

PAYLOAD_SHAPES = rf"""
SELECT regexp_replace(payload, '[\pL\pN_]+', 'w', 'g') AS shape, count(*) AS n_lines,
       count(DISTINCT payload) AS n_payloads, count(DISTINCT ip) AS n_ips, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(payload, seq) AS example
FROM {_PAYLOADS} GROUP BY shape
"""

CAMPAIGNS = f"""
WITH RECURSIVE sent AS MATERIALIZED (
    SELECT DISTINCT ip, payload, min(ip) OVER (PARTITION BY payload) AS first_sender FROM {_PAYLOADS}),
links(ip, partner) AS MATERIALIZED (SELECT ip, first_sender FROM sent UNION SELECT first_sender, ip FROM sent),
reach(ip, origin) AS (
    SELECT ip, ip FROM links GROUP BY ip HAVING ip <= min(partner)
    UNION SELECT partner, origin FROM reach JOIN links USING (ip) WHERE partner > origin),
members AS (SELECT ip, min(origin) AS campaign FROM reach GROUP BY ip)
SELECT ip, campaign, n_ips, n_payloads
FROM members JOIN (
    SELECT campaign, count(DISTINCT ip) AS n_ips, count(DISTINCT payload) AS n_payloads
    FROM members JOIN sent USING (ip) GROUP BY campaign) USING (campaign)
"""

BLOCKLIST_IMPACT = f"""
SELECT ip, n_suspect, blocked_from, count(seq) AS n_requests, count(*) FILTER (ts > blocked_from) AS n_blocked,
       count(DISTINCT host) FILTER (ts > blocked_from) AS n_hosts_blocked
FROM (SELECT ip, count(*) AS n_suspect, min(ts) AS blocked_from FROM {SUSPECT_LOG} GROUP BY ip)
LEFT JOIN {LOG} USING (ip) GROUP BY ip, n_suspect, blocked_from
"""

BURSTS = f"""
WITH paused AS (SELECT *, epoch(ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts)) AS pause FROM {SUSPECT_LOG}),
numbered AS (SELECT *, count(*) FILTER (pause > 300) OVER (PARTITION BY ip ORDER BY ts) AS burst FROM paused)
SELECT ip, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_lines, count(DISTINCT host) AS n_hosts
FROM numbered GROUP BY ip, burst
"""

SUSPECTS_BEFORE_HIGH_LOAD = f"""
SELECT seq, lines.host, ip, lines.ts, count(*) AS n_high, max(cpu_pct) AS peak_pct
FROM {SUSPECT_LOG} lines JOIN {CPU_READINGS} readings
    ON readings.host = lines.host AND readings.ts BETWEEN lines.ts AND lines.ts + INTERVAL 60 SECOND
WHERE cpu_pct > 50 GROUP BY ALL
"""
