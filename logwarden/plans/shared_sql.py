"""Shared DuckDB SQL fragments for querying the archive.

These favor simplicity, using windows over entire keys and range joins, so that they validate
the scalable Spark plans independently instead of duplicating their logic.
"""

_YEAR = r"(?:[1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])"
_LOG_LINE_PATTERN = (
    rf"(?s)^(\S+) - - \[(\d\d/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/{_YEAR} \d\d:\d\d:\d\d)\] "
    r'"(\S+) (.*) HTTP/1\.1" (\d{3})$'
)
_CONTINUATION_BYTE = "%[89ab][0-9a-f]"
_VALID_UTF8_SEQUENCE = (
    f"%[0-7][0-9a-f]|%(?:c[2-9a-f]|d[0-9a-f]){_CONTINUATION_BYTE}"
    f"|%(?:e0%[ab][0-9a-f]|ed%[89][0-9a-f]|e[1-9abcef]{_CONTINUATION_BYTE}){_CONTINUATION_BYTE}"
    f"|%(?:f0%[9ab][0-9a-f]|f4%8[0-9a-f]|f[1-3]{_CONTINUATION_BYTE}){_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
)
_INVALID_UTF8_SEQUENCE = (
    f"%(?:e0%[ab][0-9a-f]|ed%[89][0-9a-f]|e[1-9abcef]{_CONTINUATION_BYTE})"
    f"|%(?:f0%[9ab][0-9a-f]|f4%8[0-9a-f]|f[1-3]{_CONTINUATION_BYTE})(?:{_CONTINUATION_BYTE})?|%[0-9a-f][0-9a-f]"
)
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DATE_TIME = rf"{_YEAR}-\d\d-\d\d {_HOUR_MINUTE}:[0-5]\d"

WORDS = r"[\p{L}\p{N}_]{2,}"
WORDS_AND_PUNCTUATION = WORDS + r"|[!-/:-@\[-^`{-~]"
SYMBOL = r"regexp_extract(line, 'GET /api/cryptos\?symbol=([A-Za-z0-9]+)', 1)"


def parse_log_lines(lines: str) -> str:
    """Build a subquery that parses log lines into fields, which are null for malformed lines."""
    return f"""(
        SELECT * EXCLUDE (part), ts IS NOT NULL AS is_valid,
               if(is_valid, part.ip, NULL) AS ip, if(is_valid, part.verb, NULL) AS http_method,
               if(is_valid, part.target, NULL) AS target, if(is_valid, part.status, NULL)::INT AS status_code
        FROM (SELECT *, regexp_extract(line, '{_LOG_LINE_PATTERN}', ['ip', 'stamp', 'verb', 'target', 'status']) AS part,
                     try_strptime(part['stamp'], '%d/%b/%Y %H:%M:%S') AS ts
              FROM {lines}))"""


def filter_well_formed(lines: str) -> str:
    """Build a subquery that parses log lines and drops the malformed ones."""
    return f"(SELECT * FROM {parse_log_lines(lines)} WHERE is_valid)"


def decoded(text: str) -> str:
    """Build an expression that percent-decodes ``text`` once, replacing invalid UTF-8 sequences with U+FFFD."""
    return f"""if(contains({text}, '%'), array_to_string(list_transform(
        regexp_extract_all({text}, '(?is){_VALID_UTF8_SEQUENCE}|{_INVALID_UTF8_SEQUENCE}|[^%]+|%'),
        lambda piece: CASE WHEN regexp_full_match(piece, '(?i){_VALID_UTF8_SEQUENCE}') THEN url_decode(piece)
                           WHEN starts_with(piece, '%') AND piece <> '%' THEN chr(65533)
                           ELSE piece END), ''), {text})"""


def extract_payload(text: str) -> str:
    """Build an expression that extracts the payload from a decoded line, or null if there is none."""
    return rf"regexp_extract_all({text}, '(?s)symbol=(.*) HTTP/1\.1', 1)[1]"


def tokens(pattern: str = WORDS) -> str:
    """Build an expression that lowercases and tokenizes ``payload``."""
    return f"regexp_extract_all(lower(payload), '{pattern}')"


def _parse_strict_json(body: str) -> str:
    """Build an expression that casts ``body`` to JSON, or null if it is not strict JSON.

    DuckDB's own validation also accepts trailing commas, NaN and Infinity.
    """
    without_strings = rf"""regexp_replace({body}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return (
        f"CASE WHEN json_valid({body}) AND NOT {is_nonstandard} THEN {body} END::JSON"
    )


def json_field(json_expr: str, key: str, sql_type: str) -> str:
    """Build an expression that extracts a JSON field, or null if its type does not match ``sql_type``.

    If the key is duplicated, the last value is used.
    """
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    reverse_index = f"list_position(list_reverse(json_keys({json_expr})), '{key}')"
    value = f"json_extract({json_expr}, '$.*')[-{reverse_index}]"
    return f"CASE WHEN json_type({value}) IN ({json_types[sql_type]}) THEN TRY_CAST({value} ->> '$' AS {sql_type}) END"


def explode_json_array(posts: str) -> str:
    """Build a subquery that explodes JSON array bodies into one row per ``element``, with its index ``pos``."""
    return f"""(
        SELECT * EXCLUDE (items), unnest(items) AS element, (generate_subscripts(items, 1) - 1)::INT AS pos
        FROM (SELECT *, json_extract({_parse_strict_json("body")}, '$[*]') AS items FROM {posts}))"""


def parse_metric_lines(
    lines: str, header: str, time_field: int, value_pattern: str
) -> str:
    """Build a subquery that adds ``line_kind`` to metric lines and parses ``ts`` and ``value_text`` for samples."""
    return f"""(
        WITH fields AS (
            SELECT *, trim(split_part(line, ',', {time_field}), ' ') AS time_text,
                   trim(split_part(line, ',', {3 - time_field}), ' ') AS number,
                   len(string_split(line, ',')) = 2 AND regexp_full_match(number, '{value_pattern}') AS has_value,
                   CASE WHEN has_value AND regexp_full_match(time_text, '{_DATE_TIME}')
                        THEN TRY_CAST(time_text AS TIMESTAMP) END AS stated,
                   CASE WHEN has_value AND regexp_full_match(time_text, '{_HOUR_MINUTE}(:[0-5][0-9])?')
                        THEN epoch(TRY_CAST(time_text AS TIME))::BIGINT END AS clock
            FROM {lines}),
        steps AS (
            SELECT *, lag(clock IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY seq) - clock AS step_back
            FROM fields)
        SELECT *, count(*) FILTER (step_back > 43200) OVER (PARTITION BY file_id ORDER BY seq) AS midnights,
               coalesce(stated, file_date + to_seconds(86400 * midnights + clock)) AS ts,
               if(coalesce(stated::VARCHAR, clock::VARCHAR) IS NULL, NULL, number) AS value_text,
               CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN line = '{header}' THEN 'header'
                    WHEN value_text IS NULL THEN 'bad' ELSE 'sample' END AS line_kind
        FROM steps)"""


def with_rolling_means(samples: str, partition: str = "PARTITION BY site") -> str:
    """Build a subquery that adds epoch seconds ``t``, ``avg_last`` and ``avg_next``, dropping null timestamps."""
    return f"""(
        SELECT *, avg(online) OVER ({partition} ORDER BY t RANGE BETWEEN 300 PRECEDING AND 1 PRECEDING) AS avg_last,
               avg(online) OVER ({partition} ORDER BY t RANGE BETWEEN CURRENT ROW AND 300 FOLLOWING) AS avg_next
        FROM (SELECT *, epoch(date_trunc('second', ts))::BIGINT AS t FROM {samples} WHERE ts IS NOT NULL))"""


def with_utc_timestamps(table: str, *columns: str) -> str:
    """Build a subquery that converts ``columns`` to naive UTC timestamps, regardless of the session time zone."""
    converted = ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}" for column in columns
    )
    return f"(SELECT * REPLACE ({converted}) FROM {table})"


def level(user_count: str) -> str:
    """Build an expression that classifies a user count as high or low activity."""
    return f"CASE WHEN {user_count} >= 30 THEN 'high' WHEN {user_count} < 30 THEN 'low' END"


LOG = filter_well_formed("access_log")
SUSPECT_LOG = filter_well_formed("suspect_log")
TIMESTAMPED_SYMBOLS = (
    f"(SELECT *, lower({SYMBOL}) AS symbol FROM {LOG} WHERE symbol <> '')"
)
DECODED_LOG = f"""(
    SELECT *, {extract_payload("decoded")} AS payload FROM (SELECT *, {decoded("line")} AS decoded FROM access_log))"""

REQUESTS = f"""(
    SELECT DISTINCT *, epoch_us(ended_at) - epoch_us(started_at) AS latency_us, latency_us / 1e6 AS latency_s
    FROM {with_utc_timestamps("api_requests", "started_at", "ended_at")})"""
FINISHED_REQUESTS = f"(SELECT * FROM {REQUESTS} WHERE ended_at IS NOT NULL)"

ALL_CPU_SAMPLES = with_utc_timestamps("cpu_samples", "ts")
CPU_SAMPLES = (
    f"(SELECT * FROM {ALL_CPU_SAMPLES} WHERE ts IS NOT NULL AND isfinite(cpu_pct))"
)
CPU_READINGS = f"""(
    SELECT host, date_trunc('second', ts) AS ts, cpu_pct, min(seq) AS first_seq FROM {CPU_SAMPLES} GROUP BY ALL)"""
CPU_ALERTS = f"(SELECT * FROM {CPU_READINGS} WHERE cpu_pct NOT BETWEEN 3 AND 50)"
CPU_LINES = f"""(
    SELECT *, value_text::DOUBLE AS cpu_pct FROM {parse_metric_lines("cpu_csv_lines", "Cpu_data,time", 2, r"\d+(\.\d+)?")})"""

ALL_ONLINE_SAMPLES = with_utc_timestamps("online_samples", "ts")
ONLINE_SAMPLES = (
    f"(SELECT * FROM {ALL_ONLINE_SAMPLES} WHERE ts IS NOT NULL AND online IS NOT NULL)"
)
ONLINE_LINES = f"""(
    SELECT *, value_text::BIGINT AS online FROM {parse_metric_lines("online_csv_lines", "time,online", 1, r"\d{1,9}")})"""

POSTED_ANOMALIES = f"""(
    SELECT seq, pos, host,
           CASE WHEN regexp_full_match(stamp, '{_DATE_TIME}') THEN TRY_CAST(stamp AS TIMESTAMP) END AS ts,
           {json_field("element", "Cpu_data", "DOUBLE")} AS cpu_pct
    FROM (SELECT *, {json_field("element", "time", "VARCHAR")} AS stamp FROM {explode_json_array("anomaly_posts")}))"""
POSTED_LEVELS = f"""(
    SELECT seq, site, received_at, {json_field("document", "prediction", "VARCHAR")} AS level
    FROM (SELECT *, {_parse_strict_json("body")} AS document FROM {with_utc_timestamps("prediction_posts", "received_at")}))"""
FETCHED_QUOTES = f"""(
    SELECT seq, pos, fetched_at, {json_field("element", "asset_id", "BIGINT")} AS asset_id,
           {json_field("element", "symbol", "VARCHAR")} AS symbol, {json_field("element", "name", "VARCHAR")} AS asset_name,
           {json_field("element", "price_usd", "DOUBLE")} AS price_usd,
           {json_field("element", "market_cap", "BIGINT")} AS market_cap
    FROM {explode_json_array(with_utc_timestamps("market_snapshots", "fetched_at"))} WHERE asset_id IS NOT NULL)"""

EXAMPLES = "(SELECT *, false AS is_test FROM payload_corpus WHERE payload IS NOT NULL AND class_label IS NOT NULL)"
SPLIT_EXAMPLES = f"""(
    SELECT * REPLACE (
        row_number() OVER (ORDER BY md5('42:' || example_id), example_id) <= (count(*) OVER () + 4) // 5 AS is_test)
    FROM {EXAMPLES})"""


def model(examples: str = EXAMPLES, pattern: str = WORDS) -> str:
    """Build the ``classes`` and ``weights`` CTEs for a naive Bayes model fitted on the training split."""
    return f"""
        examples AS MATERIALIZED (SELECT *, {tokens(pattern)} AS terms FROM {examples}),
        occurrences AS (SELECT class_label, is_test, unnest(terms) AS term FROM examples),
        vocabulary AS (SELECT DISTINCT term FROM occurrences),
        classes AS (
            SELECT class_label, count(*) AS class_rows, sum(len(terms)) AS n_tokens,
                   ln(count(*) / sum(count(*)) OVER ()) AS log_prior
            FROM examples WHERE NOT is_test GROUP BY class_label),
        weights AS MATERIALIZED (
            SELECT class_label, term, coalesce(seen.n, 0) AS n, class_rows, n_tokens, log_prior,
                   ln((coalesce(seen.n, 0) + 1) / (n_tokens + (SELECT count(*) FROM vocabulary))) AS log_weight
            FROM (SELECT term, unnest((SELECT list(class_label) FROM classes)) AS class_label FROM vocabulary)
            JOIN classes USING (class_label)
            LEFT JOIN (SELECT class_label, term, count(*) AS n FROM occurrences WHERE NOT is_test GROUP BY ALL) seen
                USING (class_label, term))"""


def score_payloads(table: str, examples: str = EXAMPLES, pattern: str = WORDS) -> str:
    """Build a subquery that computes ``score`` and ``is_best`` for each distinct ``payload`` and ``class_label``."""
    return f"""(
        WITH {model(examples, pattern)},
        payloads AS MATERIALIZED (
            SELECT payload, row_number() OVER () AS id FROM {table} WHERE payload IS NOT NULL GROUP BY payload),
        evidence AS (
            SELECT id, class_label, sum(log_weight) AS evidence
            FROM (SELECT id, unnest({tokens(pattern)}) AS term FROM payloads) JOIN weights USING (term) GROUP BY ALL),
        scored AS (
            SELECT id, payload, class_label, log_prior + coalesce(evidence, 0) AS score,
                   score >= max(score) OVER (PARTITION BY id) - 1e-9 AS ties_best
            FROM (SELECT *, unnest((SELECT list(class_label) FROM classes)) AS class_label FROM payloads)
            JOIN classes USING (class_label) LEFT JOIN evidence USING (id, class_label))
        SELECT payload, class_label, score,
               class_label = min(class_label) FILTER (ties_best) OVER (PARTITION BY id) AS is_best
        FROM scored)"""


def verdicts(table: str, examples: str = EXAMPLES, pattern: str = WORDS) -> str:
    """Build a subquery that predicts the ``attack_type`` of each distinct ``payload``."""
    return f"(SELECT payload, class_label AS attack_type FROM {score_payloads(table, examples, pattern)} WHERE is_best)"
