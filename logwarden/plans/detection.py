"""Attack detection on the access log."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logwarden.concurrency import run_concurrently
from logwarden.functions.logs import extract_payload
from logwarden.functions.text import (
    WORD_AND_PUNCTUATION_TOKEN_PATTERN,
    WORD_TOKEN_PATTERN,
)
from logwarden.jobs.quarantine import (
    Quarantine,
    load_or_fit_model,
    classify_and_quarantine,
)
from logwarden.models import detection
from logwarden.models.naive_bayes import Classifier, naive_bayes_fit
from logwarden.models.vocabulary import count_vectorize, fit_vocabulary
from logwarden.operators.access_log import decode_payloads, extract_logged_payloads
from logwarden.sinks.files import HISTORY_FORMATS, export_history_json
from logwarden.sources.archive import load_examples, load_table, table_path
from logwarden.sources.files import scan_labelled_corpus, scan_log_text, stream_text_dir
from logwarden.sources.replay import STREAM_CHUNKS, Replay, backfill, restore_log_files
from logwarden.storage.catalog import open_table
from logwarden.storage.folders import Folder
from logwarden.storage.scratch import output_or_scratch, scratch_folder
from logwarden.streaming import security as live


def _fit_classifier(
    spark: SparkSession, archive: str, pattern: str = WORD_TOKEN_PATTERN
) -> Classifier:
    return Classifier(naive_bayes_fit(load_examples(spark, archive), pattern=pattern))


def _prepare_model_and_replay(
    spark: SparkSession, archive: str, portions: int, as_text: bool = True
) -> tuple[str, Replay]:
    """Fit and save a model on all examples, and return its path and an access log replay for backfilling."""
    model_path = scratch_folder(spark, "model").path
    _, log_replay = run_concurrently(
        spark,
        lambda: naive_bayes_fit(load_examples(spark, archive), model_path),
        lambda: Replay(
            load_table(spark, archive, "access_log"), portions, as_text=as_text
        ),
    )
    return model_path, log_replay


def payload_decode(spark: SparkSession, archive: str) -> DataFrame:
    """Decode each log line and extract the payload used as classifier input."""
    return decode_payloads(load_table(spark, archive, "access_log")).select(
        "seq", "decoded", "payload"
    )


def payload_term_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Compute term counts for each logged payload using the corpus vocabulary."""
    vocabulary = fit_vocabulary(load_examples(spark, archive))
    return count_vectorize(
        extract_logged_payloads(load_table(spark, archive, "access_log")),
        vocabulary,
        ["seq"],
    )


def attack_detection(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Train on 80% of the corpus, classify each distinct logged request and quarantine the suspects."""
    output = output_or_scratch(spark, output)
    corpus = scan_labelled_corpus(spark, table_path(archive, "payload_corpus"))
    model, log_folder = run_concurrently(
        spark,
        lambda: load_or_fit_model(corpus, posixpath.join(output, "model")),
        lambda: restore_log_files(load_table(spark, archive, "access_log")),
    )
    quarantine = Quarantine(spark, output, posixpath.join(output, "suspect_log"))
    return classify_and_quarantine(
        scan_log_text(spark, log_folder, with_origin=True), model, quarantine
    )


def quarantine_merge(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Rescan the log, then insert and return the suspects missing from the archived quarantine."""
    quarantine = Quarantine(spark, output_or_scratch(spark, output))
    _, suspects = run_concurrently(
        spark,
        lambda: quarantine.adopt(load_table(spark, archive, "suspect_log")),
        lambda: detection.detect_attacks(
            load_table(spark, archive, "access_log"), _fit_classifier(spark, archive)
        ),
    )
    return quarantine.add(suspects).select("decoded", "attack_type", "seq", "host")


def distinct_suspects(spark: SparkSession, archive: str) -> DataFrame:
    """Return each distinct suspect request with its class and first occurrence, without saving the result."""
    return detection.detect_attacks(
        load_table(spark, archive, "access_log"), _fit_classifier(spark, archive)
    )


def quarantine_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Count the archived quarantine's unlabelled lines by predicted class to estimate false positives."""
    return detection.audit_quarantine(
        load_table(spark, archive, "suspect_log"), _fit_classifier(spark, archive)
    )


def attack_payload_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Compute per-class scores for each distinct logged payload."""
    payloads = detection.count_payloads(load_table(spark, archive, "access_log"))
    return _fit_classifier(spark, archive).class_scores(payloads)


def attack_model_with_punctuation(spark: SparkSession, archive: str) -> DataFrame:
    """Compare predictions on logged traffic with and without punctuation tokens."""
    baseline, candidate = run_concurrently(
        spark,
        lambda: _fit_classifier(spark, archive),
        lambda: _fit_classifier(spark, archive, WORD_AND_PUNCTUATION_TOKEN_PATTERN),
    )
    return detection.compare_classifiers(
        load_table(spark, archive, "access_log"), baseline, candidate
    )


def classifier_blind_spots(spark: SparkSession, archive: str) -> DataFrame:
    """Return logged payloads that have no tokens in the model's vocabulary."""
    vocabulary = fit_vocabulary(load_examples(spark, archive))
    return detection.find_out_of_vocabulary_payloads(
        load_table(spark, archive, "access_log"), vocabulary
    )


def unusual_payload_ranking(spark: SparkSession, archive: str) -> DataFrame:
    """Rank payloads classified as normal, most anomalous first, to reveal new attack types."""
    lines = load_table(spark, archive, "access_log")
    return detection.rank_anomalous_payloads(
        lines, load_examples(spark, archive), _fit_classifier(spark, archive)
    )


def attack_timeline(spark: SparkSession, archive: str) -> DataFrame:
    """Break down hourly traffic into normal requests and attack types."""
    return detection.attack_timeline(
        load_table(spark, archive, "access_log"), _fit_classifier(spark, archive)
    )


def attacker_profiles(spark: SparkSession, archive: str) -> DataFrame:
    """Build a profile of each client that sent a suspect request."""
    return detection.attacker_profiles(
        load_table(spark, archive, "access_log"), _fit_classifier(spark, archive)
    )


def stream_attack_detection(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
) -> DataFrame:
    """Backfill the streaming detector and return the quarantined requests."""
    output = output_or_scratch(spark, output)
    model_path, log_replay = _prepare_model_and_replay(spark, archive, portions)
    backfill(
        lambda lines: live.stream_attack_detection(
            lines, model_path, output, every=None
        ),
        log_replay,
    )
    quarantined = open_table(spark, output, "quarantine").read()
    return quarantined.select(
        "decoded", extract_payload(col("decoded")).alias("payload"), "attack_type"
    )


def suspect_list_export(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
) -> DataFrame:
    """Backfill the streaming detector, export each host's suspects as JSON in arrival order, and return the export."""
    output = output_or_scratch(spark, output)
    model_path, log_replay = _prepare_model_and_replay(
        spark, archive, portions, as_text=False
    )
    backfill(
        lambda lines: live.stream_attack_detection(
            lines, model_path, output, every=None
        ),
        log_replay,
    )
    quarantine = open_table(spark, output, "quarantine")
    path = posixpath.join(output, "json", f"quarantine-{quarantine.next_load()}")
    exported = export_history_json(
        quarantine.read_numbered(), path, HISTORY_FORMATS["quarantine"]
    )
    return exported.select(
        "host", col("position").alias("pos"), "seq", col("record").alias("notice")
    )


def detect_and_track(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
) -> DataFrame:
    """Backfill the detector and the tracker that reads its quarantine folder, and return the tracked suspects."""
    output = output_or_scratch(spark, output)
    model_path, log_replay = _prepare_model_and_replay(spark, archive, portions)
    suspect_dir = (Folder(spark, output) / "suspect_log").create().path

    def detect_then_track(lines: DataFrame) -> StreamingQuery:
        live.stream_attack_detection(
            lines, model_path, output, every=None, text_folder=suspect_dir
        ).awaitTermination()
        quarantined = stream_text_dir(spark, suspect_dir, max_files=None)
        return live.stream_suspect_fields(quarantined, output, every=None, echo=False)

    backfill(detect_then_track, log_replay)
    return (
        open_table(spark, output, "tracked_suspects")
        .read()
        .select("line", "ip_address", "ts", "status_code")
    )
