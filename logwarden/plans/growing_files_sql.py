"""DuckDB SQL for the results of ``logwarden.plans.growing_files``."""

from logwarden.plans.shared_sql import parse_metric_lines, with_utc_timestamps

_NEW_LINES = rf"""(
    WITH states AS (
        SELECT *, regexp_extract(content, '(?s)^.*\n') AS complete FROM {with_utc_timestamps("file_states", "modified_at")}
        WHERE content IS NOT NULL QUALIFY row_number() OVER (PARTITION BY file_id, poll_no ORDER BY seq DESC) = 1),
    compared AS (SELECT *, lag(complete, 1, '') OVER (PARTITION BY file_id ORDER BY poll_no) AS earlier FROM states),
    generations AS (
        SELECT *, string_split(complete, chr(10))[:-2] AS lines,
               if(starts_with(content, earlier), len(string_split(earlier, chr(10))) - 1, 0) AS n_shipped,
               count(*) FILTER (NOT starts_with(content, earlier)) OVER (PARTITION BY file_id ORDER BY poll_no) AS turns
        FROM compared)
    SELECT file_id, (turns + 1)::INT AS generation, line_no, poll_no, host, feed,
           regexp_replace(raw, '\r$', '') AS line, modified_at
    FROM (SELECT * EXCLUDE (content, complete, earlier, lines), unnest(lines) AS raw,
                 generate_subscripts(lines, 1) AS line_no FROM generations)
    WHERE line_no > n_shipped)"""

SHIPPED_LINES = f"SELECT * EXCLUDE (modified_at) FROM {_NEW_LINES}"


def _parsed_samples_sql(
    feed: str, header: str, time_field: int, value_pattern: str
) -> str:
    lines = f"(SELECT *, line_no AS seq, NULL::DATE AS file_date FROM {_NEW_LINES} WHERE feed = '{feed}')"
    return f"SELECT * FROM {parse_metric_lines(lines, header, time_field, value_pattern)} WHERE line_kind = 'sample'"


DATED_FILE_SAMPLES = f"""
WITH RECURSIVE samples AS MATERIALIZED (
    SELECT file_id, generation, line_no, poll_no, feed, host, stated, clock, modified_at, value_text::DOUBLE AS reading,
           row_number() OVER (PARTITION BY file_id, poll_no, clock IS NULL ORDER BY line_no DESC) AS from_end
    FROM ({_parsed_samples_sql("cpu", "Cpu_data,time", 2, r"[0-9]+(\.[0-9]+)?")}
          UNION ALL {_parsed_samples_sql("online", "time,online", 1, "[0-9]{1,9}")})),
walked AS (
    SELECT file_id, poll_no, line_no, from_end,
           modified_at::DATE + to_seconds(clock)
               - to_days((modified_at::DATE + to_seconds(clock) > modified_at)::INT) AS dated
    FROM samples WHERE from_end = 1 AND clock IS NOT NULL
    UNION ALL
    SELECT s.file_id, s.poll_no, s.line_no, s.from_end,
           dated::DATE + to_seconds(clock)
               - to_days((dated::DATE + to_seconds(clock) > least(modified_at, dated + INTERVAL 12 HOURS))::INT)
    FROM walked w JOIN samples s ON s.file_id = w.file_id AND s.poll_no = w.poll_no AND s.from_end = w.from_end + 1
    WHERE clock IS NOT NULL)
SELECT file_id, generation, line_no, feed, host, coalesce(stated, dated) AS ts, reading,
       feed = 'cpu' AND reading NOT BETWEEN 3 AND 50
           AND row_number() OVER (PARTITION BY feed, host, ts, reading ORDER BY poll_no, file_id, line_no) = 1
           AS is_alert
FROM samples LEFT JOIN walked USING (file_id, poll_no, line_no)
"""
