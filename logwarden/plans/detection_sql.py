"""DuckDB SQL for the results of ``logwarden.plans.detection``."""

from logwarden.plans.shared_sql import (
    DECODED_LOG,
    EXAMPLES,
    SPLIT_EXAMPLES,
    WORDS_AND_PUNCTUATION,
    parse_log_lines,
    extract_payload,
    score_payloads,
    tokens,
    verdicts,
    filter_well_formed,
)

_REQUESTS = f"requests AS MATERIALIZED {DECODED_LOG}"
_CLASSIFIED = f"""{_REQUESTS},
    classified AS (SELECT * FROM requests JOIN {verdicts("requests")} USING (payload)),
    suspects AS (SELECT * FROM classified WHERE attack_type <> 'normal_request')"""
_KNOWN_TERMS = f"(SELECT unnest({tokens()}) FROM {EXAMPLES})"

DECODED_PAYLOADS = f"SELECT seq, decoded, payload FROM {DECODED_LOG}"

PAYLOAD_TERM_COUNTS = f"""
SELECT seq, term, count(*) AS n FROM (SELECT seq, unnest({tokens()}) AS term FROM {DECODED_LOG})
WHERE term IN {_KNOWN_TERMS} GROUP BY ALL
"""

LABELLED_REQUESTS = f"""
WITH {_REQUESTS}
SELECT decoded, payload, count(*) AS n_lines, attack_type,
       CASE WHEN attack_type <> 'normal_request'
            THEN concat_ws(' ', decoded, '\N{SYRINGE}', 'Type of attack:', attack_type, '\N{SYRINGE}') END AS notice
FROM requests LEFT JOIN {verdicts("requests", SPLIT_EXAMPLES)} USING (payload)
WHERE payload IS NOT NULL GROUP BY decoded, payload, attack_type
"""

FIRST_OCCURRENCES = f"""
WITH {_CLASSIFIED}
SELECT decoded, attack_type, min(seq) AS seq, arg_min(host, seq) AS host FROM suspects GROUP BY decoded, attack_type
"""

SUSPECT_LISTS = f"""
SELECT host, row_number() OVER (PARTITION BY host ORDER BY seq) AS pos, seq,
       concat_ws(' ', decoded, '\N{SYRINGE}', 'Type of attack:', attack_type, '\N{SYRINGE}') AS notice
FROM ({FIRST_OCCURRENCES})
"""

UNKNOWN_SUSPECTS = f"SELECT * FROM ({FIRST_OCCURRENCES}) WHERE decoded NOT IN (SELECT line FROM suspect_log)"

QUARANTINE_BY_CLASS = f"""
WITH quarantined AS MATERIALIZED (SELECT host, {extract_payload("line")} AS payload FROM suspect_log)
SELECT host, attack_type, count(*) AS n_lines, n_lines / sum(n_lines) OVER (PARTITION BY host) AS share
FROM quarantined JOIN {verdicts("quarantined")} USING (payload) GROUP BY host, attack_type
"""

DISTINCT_SUSPECTS = (
    f"WITH {_CLASSIFIED} SELECT DISTINCT decoded, payload, attack_type FROM suspects"
)

TRACKED_DETECTIONS = f"""
WITH quarantined AS (
    SELECT replace(replace(decoded, chr(13), '%0D'), chr(10), '%0A') AS line FROM ({DISTINCT_SUSPECTS}))
SELECT line, ip AS ip_address, ts, status_code FROM {parse_log_lines("quarantined")}
"""

PAYLOAD_SCORES = f"SELECT * FROM {score_payloads(DECODED_LOG)}"

VERDICTS_WITH_AND_WITHOUT_PUNCTUATION = f"""
WITH {_REQUESTS}
SELECT words.attack_type AS old_type, marks.attack_type AS new_type, count(*) AS n_lines,
       count(DISTINCT payload) AS n_payloads
FROM requests JOIN {verdicts("requests")} words USING (payload)
JOIN {verdicts("requests", pattern=WORDS_AND_PUNCTUATION)} marks USING (payload) GROUP BY ALL
"""

BLIND_SPOTS = f"""
WITH {_REQUESTS},
understood AS (SELECT seq FROM (SELECT seq, unnest({tokens()}) AS term FROM requests) WHERE term IN {_KNOWN_TERMS})
SELECT payload, if(len({tokens()}) = 0, 'no_tokens', 'unknown_tokens') AS reason, count(*) AS n_lines,
       count(DISTINCT host) AS n_hosts, min(seq) AS first_seq
FROM requests ANTI JOIN understood USING (seq) WHERE payload <> '' GROUP BY payload
"""

ATTACK_TIMELINE = f"""
WITH {_CLASSIFIED}
SELECT date_trunc('hour', ts) AS hour_start, attack_type, count(*) AS n_lines, count(DISTINCT ip) AS n_clients,
       n_lines / sum(n_lines) OVER (PARTITION BY hour_start) AS share
FROM {filter_well_formed("classified")} GROUP BY hour_start, attack_type
"""

ATTACKER_PROFILES = f"""
WITH {_CLASSIFIED},
attacks AS (SELECT *, count(*) OVER (PARTITION BY ip, attack_type) AS n_of_type FROM {filter_well_formed("suspects")})
SELECT ip, n_requests, count(*) AS n_suspect, count(DISTINCT host) AS n_hosts, min(ts) AS first_ts,
       max(ts) AS last_ts, first(attack_type ORDER BY n_of_type DESC, attack_type) AS main_type
FROM attacks JOIN (SELECT ip, count(*) AS n_requests FROM {filter_well_formed("access_log")} GROUP BY ip) USING (ip)
GROUP BY ip, n_requests
"""
