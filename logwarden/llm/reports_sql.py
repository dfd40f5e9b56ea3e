"""DuckDB equivalents of the reports in ``logwarden.llm.reports`` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_NORMALISED_WORDS_SQL = (
    f"regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), "
    r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALISED_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS wording
    FROM items WHERE len(words) > 0),
texts AS (SELECT doc_id, {_NORMALISED_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS wording
    FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word_no
          FROM places JOIN windows USING (size, wording))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
repeated_windows AS (
    SELECT doc_id, place
    FROM (SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
                 unnest(list_transform(range(1, len(words) - 3), lambda i: words[i:i + 4])) AS wording
          FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT word_no) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word_no FROM repeated_windows) GROUP BY doc_id),
normalised AS (
    SELECT doc_id, source,
           regexp_extract_all(regexp_replace(lower(line), '\pN+', '0', 'g'), '[\pL\pM\pN]+') AS line_words
    FROM (SELECT doc_id, source, unnest(lines) AS line FROM texts) WHERE len(line_words) > 0),
counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, line_words) AS n,
           count(DISTINCT doc_id) OVER (PARTITION BY source) AS of_host
    FROM normalised),
judged AS (
    SELECT doc_id, count(*) FILTER (is_frequent) AS n_removed, sum(len(line_words)) AS n_all,
           sum(if(is_frequent, 0, len(line_words))) AS n_kept
    FROM (SELECT *, n > 20 OR (n > 2 AND n > 0.05 * of_host) AS is_frequent FROM counted) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND coalesce(n_kept >= 10 AND 4 * n_kept >= n_all, false) AS kept,
       coalesce(n_removed, 0)::INT AS n_removed_lines, coalesce(n_kept, 0)::BIGINT AS n_kept_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN judged USING (doc_id)
"""
