"""DuckDB reference queries for ``logwarden.plans.attack_model``."""

from logwarden.plans.shared_sql import EXAMPLES, SPLIT_EXAMPLES, model, tokens, verdicts

VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(*) AS n,
       count(DISTINCT example_id) AS n_examples
FROM (SELECT example_id, unnest({tokens()}) AS term FROM {EXAMPLES}) GROUP BY term
"""

HOLDOUT_SPLIT = f"SELECT example_id, class_label, is_test FROM {SPLIT_EXAMPLES}"

MODEL_PARAMETERS = (
    f"WITH {model()} SELECT class_label, term, n, log_weight, log_prior FROM weights"
)

SEEN_TERM_WEIGHTS = f"WITH {model()} SELECT class_label, term, n, class_rows, log_weight FROM weights WHERE n > 0"

HOLDOUT_REPORT = f"""
WITH held_out AS MATERIALIZED (SELECT * FROM {SPLIT_EXAMPLES} WHERE is_test),
judged AS MATERIALIZED (SELECT * FROM held_out LEFT JOIN {verdicts("held_out", SPLIT_EXAMPLES)} USING (payload))
SELECT *, coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision_score,
       coalesce(n_correct / nullif(support, 0), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
FROM (SELECT label AS class_label, n_examples,
             (SELECT count(*) FROM judged WHERE class_label = label) AS support,
             (SELECT count(*) FROM judged WHERE attack_type = label) AS n_predicted,
             (SELECT count(*) FROM judged WHERE class_label = label AND attack_type = label) AS n_correct
      FROM (SELECT class_label AS label, count(*) AS n_examples FROM {EXAMPLES} GROUP BY ALL))
"""

LEAVE_ONE_OUT_RESULTS = f"""
WITH {model()},
trials AS (
    SELECT *, unnest((SELECT list(class_label) FROM classes)) AS class_label
    FROM (SELECT example_id, class_label AS truth, len(terms) AS n_own,
                 unnest([0.01, 0.1, 0.5, 1, 2]::DOUBLE[]) AS alpha FROM examples)),
own_terms AS (
    SELECT example_id, term, count(*) AS k FROM (SELECT example_id, unnest(terms) AS term FROM examples) GROUP BY ALL),
scored AS (
    SELECT example_id, truth, alpha, class_label,
           ln(any_value(classes.class_rows - (truth = class_label)::INT) / ((SELECT count(*) FROM examples) - 1))
           + coalesce(sum(k * ln((n - if(truth = class_label, k, 0) + alpha) / (
                 classes.n_tokens - if(truth = class_label, n_own, 0) + alpha * (SELECT count(*) FROM vocabulary)))), 0)
           AS score
    FROM trials JOIN classes USING (class_label) LEFT JOIN own_terms USING (example_id)
    LEFT JOIN weights USING (class_label, term)
    WHERE classes.class_rows > (truth = class_label)::INT GROUP BY example_id, truth, alpha, class_label),
chosen AS (
    SELECT example_id, truth, alpha, min(class_label) AS verdict
    FROM (SELECT * FROM scored QUALIFY score >= max(score) OVER (PARTITION BY example_id, alpha) - 1e-9) GROUP BY ALL)
SELECT alpha, count(*) AS n_examples, count(*) FILTER (verdict = truth) AS n_correct,
       count(*) FILTER (truth <> 'normal_request' AND verdict = 'normal_request') AS n_missed,
       count(*) FILTER (truth = 'normal_request' AND verdict <> 'normal_request') AS n_false_alarms,
       row_number() OVER (ORDER BY n_correct DESC, alpha DESC) = 1 AS is_best
FROM chosen GROUP BY alpha
"""

DISCRIMINATIVE_TERMS = f"""
WITH {model()},
usual AS (SELECT term, sum(if(class_label = 'normal_request', n, 0))::BIGINT AS n_normal FROM weights GROUP BY term)
SELECT class_label,
       row_number() OVER (PARTITION BY class_label ORDER BY (n + 1) / (n_normal + 1) DESC, term)::INT AS place,
       term, n AS n_class, n_normal,
       exp(log_weight) / ((n_normal + 1) / (SELECT sum(n_normal + 1) FROM usual)) AS weight_ratio
FROM weights JOIN usual USING (term) WHERE class_label <> 'normal_request' AND n > 0
QUALIFY place <= 20
"""
