"""DuckDB reference queries for ``logwarden.plans.activity``."""

from logwarden.plans.shared_sql import (
    ALL_ONLINE_SAMPLES,
    ONLINE_LINES,
    ONLINE_SAMPLES,
    POSTED_LEVELS,
    level,
    with_rolling_means,
)

CLASSIFIED_LINES = f"SELECT seq, site, line_kind, ts, online FROM {ONLINE_LINES}"

COMBINED_HISTORY = f"""
SELECT 'typed' AS origin, seq, site, ts, online FROM {ALL_ONLINE_SAMPLES}
UNION ALL SELECT 'csv', seq, site, ts, online FROM {ONLINE_LINES} WHERE line_kind = 'sample'
"""

JSON_HISTORY = f"""
SELECT site, row_number() OVER (PARTITION BY site ORDER BY seq) AS pos, seq,
       json_object('time', strftime(ts, '%H:%M'), 'users_online', online)::VARCHAR AS json_text
FROM {ALL_ONLINE_SAMPLES}
"""

WINDOW_MEANS = f"SELECT seq, site, ts, online, avg_last, avg_next FROM {with_rolling_means(ALL_ONLINE_SAMPLES)}"

POOLED_WINDOW_MEANS = f"SELECT seq, ts, online, avg_last, avg_next FROM {with_rolling_means(ALL_ONLINE_SAMPLES, partition='')}"

QUIET_HOURS = f"""
SELECT site, hour(ts)::INT AS hour_of_day, count(*) AS n_samples, count(DISTINCT ts::DATE) AS n_days,
       avg(online) AS mean_online, max(online) AS max_online, avg((online < 30)::INT) AS low_share,
       row_number() OVER (PARTITION BY site ORDER BY mean_online, hour_of_day)::INT AS place
FROM {ONLINE_SAMPLES} GROUP BY site, hour_of_day
"""

VALIDATED_POSTS = f"SELECT seq, site, received_at, level IS NOT NULL AS is_valid, level FROM {POSTED_LEVELS}"

LATEST_LEVELS = f"""
SELECT site, seq, received_at, level FROM {POSTED_LEVELS} WHERE level IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY site)
"""

LEVEL_AUDIT = f"""
WITH outcomes AS (
    SELECT posts.seq, posts.site, level, avg(online) AS avg_next
    FROM {POSTED_LEVELS} posts LEFT JOIN {ONLINE_SAMPLES} samples ON samples.site = posts.site
        AND ts >= date_trunc('second', received_at) AND ts < date_trunc('second', received_at) + INTERVAL 301 SECOND
    WHERE level IN ('low', 'high') GROUP BY ALL)
SELECT site, level AS published_level, coalesce({level("avg_next")}, 'unknown') AS actual_level, count(*) AS n_posts
FROM outcomes GROUP BY ALL
"""
