"""Apply the attack classifier to access logs to detect attacks, profile attackers and find potential misses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    col,
    count,
    count_distinct,
    desc,
    explode,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from logwarden.functions.logs import annotate_attack, extract_payload
from logwarden.functions.text import tokenize_payload
from logwarden.functions.times import HOUR, time_bucket_start
from logwarden.models.naive_bayes import (
    Classifier,
    naive_bayes_predict,
    with_payload_key,
)
from logwarden.models.novelty import fit_char_bigram_model, with_novelty_score
from logwarden.operators.access_log import (
    decode_payloads,
    extract_logged_payloads,
    filter_well_formed,
)
from logwarden.operators.frames import with_column_once
from logwarden.operators.joins import lookup_join
from logwarden.operators.ordering import with_global_row_number
from logwarden.operators.sizing import count_duplicates, aggregate_duplicates
from logwarden.storage.scratch import materialize

# The only class label that is not an attack.
NORMAL_CLASS = "normal_request"
# Optional columns that identify when and where a line arrived, in order of sort precedence.
_ARRIVAL_COLUMNS = ("origin", "seq", "host")
# Matches a log record that starts inside a request. Clients cannot forge it, since their spaces are encoded.
_EMBEDDED_RECORD_PATTERN = r'(?s)symbol=.* - - \[[^\]]*\] "'


def filter_suspects(
    classified: DataFrame, normal_label: str = NORMAL_CLASS
) -> DataFrame:
    """Keep the rows whose ``attack_type`` is not the normal class."""
    return classified.filter(col("attack_type") != normal_label)


def classify_log(lines: DataFrame, classifier: Classifier) -> DataFrame:
    """Classify raw log lines that have a payload, returning ``decoded``, ``payload`` and ``attack_type``.

    The log is read once. If ``seq`` is missing, it is generated to increase monotonically in read order.
    """
    sequenced = (
        lines
        if "seq" in lines.columns
        else lines.withColumn("seq", monotonically_increasing_id())
    )
    arrival_columns = [name for name in _ARRIVAL_COLUMNS if name in sequenced.columns]
    return naive_bayes_predict(
        extract_logged_payloads(sequenced).select(
            "decoded", "payload", *arrival_columns
        ),
        classifier,
    )


def deduplicate_suspects(classified: DataFrame) -> DataFrame:
    """Deduplicate the suspect lines of a classified log, keeping the position and host of the first arrival.

    The input is scanned several times; ``classify_log`` returns a log backed by materialized data.
    """
    suspects = filter_suspects(classified)
    arrival = struct(*(name for name in _ARRIVAL_COLUMNS if name in classified.columns))
    first_arrivals = aggregate_duplicates(
        suspects, "decoded", ["decoded", "attack_type"], F.min(arrival).alias("first")
    )
    return first_arrivals.select("decoded", "attack_type", "first.*")


def detect_attacks(lines: DataFrame, classifier: Classifier) -> DataFrame:
    """Return the distinct suspect lines of a raw log with ``decoded``, ``attack_type`` and their first arrival."""
    return deduplicate_suspects(classify_log(lines, classifier))


def deduplicate_classified(
    classified: DataFrame, normal_label: str = NORMAL_CLASS
) -> DataFrame:
    """Deduplicate a classified log, returning each line with its count, class and, if suspect, a ``notice``."""
    attack_type = col("attack_type")
    return (
        count_duplicates(
            classified.select("decoded", "payload", "attack_type"), "decoded", "n_lines"
        )
        .withColumn(
            "notice",
            when(
                attack_type != normal_label,
                annotate_attack(col("decoded"), attack_type),
            ),
        )
        .select("decoded", "payload", "n_lines", "attack_type", "notice")
    )


def attack_timeline(lines: DataFrame, classifier: Classifier) -> DataFrame:
    """Return the line count, distinct client count and share of lines for each class and clock hour."""
    requests = filter_well_formed(extract_logged_payloads(lines)).select(
        time_bucket_start("ts", HOUR).alias("hour_start"), "ip", "payload"
    )
    return (
        naive_bayes_predict(requests, classifier)
        .groupBy("hour_start", "attack_type")
        .agg(count("*").alias("n_lines"), count_distinct("ip").alias("n_clients"))
        .withColumn(
            "share",
            col("n_lines") / F.sum("n_lines").over(Window.partitionBy("hour_start")),
        )
    )


def attacker_profiles(
    lines: DataFrame, classifier: Classifier, normal_label: str = NORMAL_CLASS
) -> DataFrame:
    """Return request counts, targeted host count, time range and main attack type for each suspect client."""
    is_suspect = col("attack_type") != normal_label
    # Normal requests are only counted, so they collapse into one row per client regardless of host.
    request_stats = materialize(
        naive_bayes_predict(
            filter_well_formed(decode_payloads(lines)).select(
                "ip", "host", "ts", "payload"
            ),
            classifier,
        )
        .groupBy("ip", "attack_type", when(is_suspect, col("host")).alias("host"))
        .agg(
            count("*").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    suspect_stats = (
        request_stats.filter(is_suspect)
        .groupBy("ip")
        .agg(
            F.sum("n").alias("n_suspect"),
            count_distinct("host").alias("n_hosts"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    most_common_attack = min_by(
        "attack_type", when(is_suspect, struct(-col("n"), "attack_type"))
    )
    client_totals = (
        request_stats.groupBy("ip", "attack_type")
        .agg(F.sum("n").alias("n"))
        .groupBy("ip")
        .agg(F.sum("n").alias("n_requests"), most_common_attack.alias("main_type"))
    )
    return client_totals.join(suspect_stats, "ip").select(
        "ip", "n_requests", "n_suspect", "n_hosts", "first_ts", "last_ts", "main_type"
    )


def audit_quarantine(quarantined: DataFrame, classifier: Classifier) -> DataFrame:
    """Count each host's quarantined lines by predicted class. Lines classified as normal are likely false positives."""
    payloads = with_column_once(
        quarantined, "payload", extract_payload(col("line"))
    ).dropna(subset=["payload"])
    return (
        naive_bayes_predict(payloads.select("host", "payload"), classifier)
        .groupBy("host", "attack_type")
        .agg(count("*").alias("n_lines"))
        .withColumn(
            "share", col("n_lines") / F.sum("n_lines").over(Window.partitionBy("host"))
        )
    )


def count_payloads(lines: DataFrame) -> DataFrame:
    """Return ``n_lines`` per distinct logged ``payload``, materialized because callers read it twice."""
    return materialize(
        extract_logged_payloads(lines)
        .groupBy("payload")
        .agg(count("*").alias("n_lines"))
    )


def compare_classifiers(
    lines: DataFrame, old_classifier: Classifier, new_classifier: Classifier
) -> DataFrame:
    """Count log lines and distinct payloads for each pair of predictions from two classifiers."""
    payloads = count_payloads(lines)
    old_predictions = old_classifier.verdicts(
        payloads, keep=["n_lines"]
    ).withColumnRenamed("attack_type", "old_type")
    new_predictions = new_classifier.verdicts(payloads).select(
        "payload_key", col("attack_type").alias("new_type")
    )
    return (
        old_predictions.join(new_predictions, "payload_key")
        .groupBy("old_type", "new_type")
        .agg(F.sum("n_lines").alias("n_lines"), count("*").alias("n_payloads"))
    )


def _aggregate_payload_stats(lines: DataFrame) -> DataFrame:
    return materialize(
        extract_logged_payloads(lines)
        .filter(col("payload") != "")
        .groupBy("payload")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("host").alias("n_hosts"),
            F.min("seq").alias("first_seq"),
            bool_and(col("line").rlike(_EMBEDDED_RECORD_PATTERN)).alias(
                "is_doubled_line"
            ),
        )
    )


def find_out_of_vocabulary_payloads(
    lines: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return non-empty payloads with no term in the vocabulary, which give a model built on it no evidence."""
    payloads = with_payload_key(_aggregate_payload_stats(lines))
    tokens = payloads.select(
        "payload_key",
        explode(array_distinct(tokenize_payload("payload"))).alias("term"),
    )
    in_vocabulary_keys = (
        lookup_join(tokens, vocabulary.select("term"), ["term"], "left_semi")
        .select("payload_key")
        .distinct()
    )
    reason = when(size(tokenize_payload("payload")) == 0, "no_tokens").otherwise(
        "unknown_tokens"
    )
    return payloads.join(in_vocabulary_keys, "payload_key", "left_anti").select(
        "payload", reason.alias("reason"), "n_lines", "n_hosts", "first_seq"
    )


def rank_anomalous_payloads(
    lines: DataFrame,
    examples: DataFrame,
    classifier: Classifier,
    normal_label: str = NORMAL_CLASS,
) -> DataFrame:
    """Rank the non-empty payloads classified as normal by character-level novelty score.

    The bigram model is fitted on the normal examples and the candidate payloads themselves, so common
    client patterns missing from the corpus do not dominate the ranking. Each payload counts once, so
    repeating an attack cannot lower its score.

    A payload that only occurs where two log records were concatenated is flagged ``is_doubled_line``. It
    is a logging artifact rather than a request, so it is excluded from training and ranked last.
    """
    payloads = _aggregate_payload_stats(lines)
    predicted_normal = (
        classifier.verdicts(payloads)
        .filter(col("attack_type") == normal_label)
        .select("payload_key", "is_informed")
    )
    candidates = materialize(
        with_payload_key(payloads)
        .join(predicted_normal, "payload_key")
        .drop("payload_key")
    )
    normal_payloads = examples.filter(col("class_label") == normal_label).select(
        "payload"
    )
    normal_payloads = normal_payloads.union(
        candidates.filter(~col("is_doubled_line")).select("payload")
    )
    scored = with_novelty_score(
        candidates, fit_char_bigram_model(normal_payloads)
    ).withColumnRenamed("is_informed", "has_known_term")
    return with_global_row_number(
        materialize(scored), ["is_doubled_line", desc("surprise"), "payload"], "place"
    ).select(
        "place",
        "payload",
        "surprise",
        "has_known_term",
        "is_doubled_line",
        "n_lines",
        "n_hosts",
        "first_seq",
    )
