"""DuckDB SQL for the results of ``logwarden.plans.operations``."""

from logwarden.plans.shared_sql import (
    CPU_LINES,
    CPU_SAMPLES,
    ONLINE_LINES,
    ONLINE_SAMPLES,
    REQUESTS,
    SUSPECT_LOG,
    parse_log_lines,
)

LATEST_READINGS = f"""
SELECT *
FROM (SELECT DISTINCT ON (host) host, ts AS cpu_ts, cpu_pct FROM {CPU_SAMPLES} ORDER BY ts DESC, seq DESC)
FULL JOIN (SELECT DISTINCT ON (site) site AS host, ts AS online_ts, online
           FROM {ONLINE_SAMPLES} ORDER BY ts DESC, seq DESC) USING (host)
"""

SAMPLE_GAPS = f"""
WITH times AS (
    SELECT 'cpu' AS metric, host, date_trunc('second', ts) AS gap_end FROM {CPU_SAMPLES}
    UNION SELECT 'online', site, date_trunc('second', ts) FROM {ONLINE_SAMPLES})
SELECT metric, host, lag(gap_end) OVER (PARTITION BY metric, host ORDER BY gap_end) AS gap_start, gap_end,
       epoch(gap_end - gap_start)::BIGINT AS gap_s
FROM times QUALIFY gap_s > 300
"""

LINE_QUALITY = f"""
WITH lines(feed, host, is_bad) AS (
    SELECT 'access_log', host, NOT is_valid FROM {parse_log_lines("access_log")}
    UNION ALL SELECT 'suspect_log', host, NOT is_valid FROM {parse_log_lines("suspect_log")}
    UNION ALL SELECT 'cpu_files', host, line_kind = 'bad' FROM {CPU_LINES}
    UNION ALL SELECT 'online_files', site, line_kind = 'bad' FROM {ONLINE_LINES})
SELECT feed, host, count(*) AS n_lines, count(*) FILTER (is_bad) AS n_unreadable, avg(is_bad::INT) AS unreadable_share
FROM lines GROUP BY feed, host
"""

HEALTH_PANEL = f"""
WITH feeds AS (
    SELECT host, started_at AS ts, request_id, latency_s FROM {REQUESTS}
    UNION ALL BY NAME SELECT host, ts, cpu_pct FROM {CPU_SAMPLES}
    UNION ALL BY NAME SELECT host, ts, line FROM {SUSPECT_LOG}
    UNION ALL BY NAME SELECT site AS host, ts, online FROM {ONLINE_SAMPLES})
SELECT host, date_trunc('hour', ts) AS hour_start, count(request_id) AS n_requests, avg(latency_s) AS mean_latency_s,
       count(cpu_pct) AS n_cpu_samples, avg(cpu_pct) AS mean_cpu_pct,
       count(*) FILTER (cpu_pct NOT BETWEEN 3 AND 50) AS n_out_of_band, count(line) AS n_suspect,
       avg(online) AS mean_online
FROM feeds GROUP BY ALL
"""

METRIC_CSV_LINES = f"""
SELECT 'cpu' AS metric, seq, host, ts::DATE AS sample_date,
       cpu_pct::VARCHAR::DECIMAL(38, 1) || strftime(ts, ', %H:%M:%S') AS line
FROM {CPU_SAMPLES}
UNION ALL SELECT 'online', seq, site, ts::DATE, strftime(ts, '%H:%M, ') || online FROM {ONLINE_SAMPLES}
"""
