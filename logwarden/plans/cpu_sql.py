"""DuckDB SQL for the results of ``logwarden.plans.cpu``."""

from logwarden.plans.shared_sql import (
    ALL_CPU_SAMPLES,
    CPU_ALERTS,
    CPU_LINES,
    CPU_READINGS,
    CPU_SAMPLES,
    LOG,
    POSTED_ANOMALIES,
    SUSPECT_LOG,
)

_OUT_OF_BAND = "isfinite(cpu_pct) AND cpu_pct NOT BETWEEN 3 AND 50"

CLASSIFIED_LINES = f"SELECT seq, host, line_kind, ts, cpu_pct FROM {CPU_LINES}"

FILE_ALERTS = f"SELECT DISTINCT host, ts, cpu_pct FROM {CPU_LINES} WHERE {_OUT_OF_BAND}"

SAMPLE_ALERTS = f"SELECT host, ts, cpu_pct FROM {CPU_ALERTS}"

ALERT_LIST = f"SELECT * FROM {CPU_ALERTS}"

SAMPLE_COUNTS = "SELECT host, count(*) AS n FROM cpu_samples GROUP BY host"

LOADED_SAMPLE_COUNTS = f"""
SELECT host, count(*) AS n_samples, count(*) FILTER ({_OUT_OF_BAND}) AS n_out_of_band, max(seq) AS last_seq
FROM cpu_samples GROUP BY host
"""

ANOMALY_HISTORY = f"SELECT * FROM {POSTED_ANOMALIES}"

UNSENT_ALERTS = (
    f"SELECT * FROM {CPU_ALERTS} ANTI JOIN {POSTED_ANOMALIES} USING (host, ts, cpu_pct)"
)

ANOMALY_TAIL = f"""
SELECT host, row_number() OVER (PARTITION BY host ORDER BY seq DESC)::INT AS place, seq, ts, cpu_pct
FROM {ALL_CPU_SAMPLES} WHERE {_OUT_OF_BAND} QUALIFY place <= 10
"""

ALERT_EPISODES = f"""
WITH marked AS (
    SELECT *, CASE WHEN cpu_pct < 3 THEN 'low' WHEN cpu_pct > 50 THEN 'high' ELSE 'normal' END AS direction,
           direction = lag(direction) OVER series AND epoch(ts - lag(ts) OVER series) <= 300 AS continues
    FROM {CPU_READINGS} WINDOW series AS (PARTITION BY host ORDER BY ts, first_seq)),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY host ORDER BY ts, first_seq) AS episode_no
    FROM marked WHERE direction <> 'normal')
SELECT host, episode_no, direction, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings,
       if(direction = 'low', min(cpu_pct), max(cpu_pct)) AS extreme_pct
FROM numbered GROUP BY host, episode_no, direction
"""

_BEFORE_ALERT = "lines.host = alerts.host AND lines.ts >= alerts.ts - INTERVAL 300 SECOND AND lines.ts < alerts.ts"
TRAFFIC_BEFORE_ALERTS = f"""
SELECT host, ts, cpu_pct, (SELECT count(*) FROM {LOG} lines WHERE {_BEFORE_ALERT}) AS n_requests,
       (SELECT count(*) FROM {SUSPECT_LOG} lines WHERE {_BEFORE_ALERT}) AS n_suspect
FROM {CPU_ALERTS} alerts
"""

LEARNED_BANDS = f"""
WITH samples AS MATERIALIZED (SELECT host, ts::DATE AS sample_date, cpu_pct FROM {CPU_SAMPLES}),
bands AS (
    SELECT host, sample_date, n_history, if(n_history >= 100, sorted[(n_history + 99) // 100], 3) AS low_pct,
           if(n_history >= 100, sorted[(99 * n_history + 99) // 100], 50) AS high_pct
    FROM (SELECT today.host, today.sample_date, count(cpu_pct) AS n_history, list(cpu_pct ORDER BY cpu_pct) AS sorted
          FROM (SELECT DISTINCT host, sample_date FROM samples) today
          LEFT JOIN samples past ON past.host = today.host AND past.sample_date < today.sample_date GROUP BY ALL))
SELECT host, sample_date, n_history, low_pct, high_pct, count(*) AS n_samples,
       count(*) FILTER (cpu_pct NOT BETWEEN low_pct AND high_pct) AS n_outside_learned,
       count(*) FILTER (cpu_pct NOT BETWEEN 3 AND 50) AS n_outside_fixed
FROM samples JOIN bands USING (host, sample_date) GROUP BY ALL
"""

HOURLY_LOAD = f"""
SELECT host, date_trunc('hour', ts) AS hour_start, min(cpu_pct) AS min_pct, avg(cpu_pct) AS mean_pct,
       max(cpu_pct) AS max_pct
FROM {CPU_SAMPLES} GROUP BY ALL
"""

RETAINED_HISTORY = f"""
WITH aged AS (SELECT *, ts::DATE >= max(ts::DATE) OVER () - 1 AS is_recent FROM {CPU_SAMPLES})
SELECT if(is_recent, 'raw', 'hourly') AS tier, host, min(if(is_recent, ts, date_trunc('hour', ts))) AS ts,
       min(seq) AS first_seq, count(*) AS n_samples, count(*) FILTER (cpu_pct NOT BETWEEN 3 AND 50) AS n_out_of_band,
       min(cpu_pct) AS min_pct, avg(cpu_pct) AS mean_pct, max(cpu_pct) AS max_pct
FROM aged GROUP BY is_recent, host, date_trunc('hour', aged.ts), if(is_recent, seq, NULL)
"""
