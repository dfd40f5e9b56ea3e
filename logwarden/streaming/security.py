"""Streaming attack detection, suspect tracking, and incremental training of the attack model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logwarden.functions.text import WORD_TOKEN_PATTERN
from logwarden.jobs.quarantine import Quarantine
from logwarden.models.detection import detect_attacks
from logwarden.models.naive_bayes import (
    Classifier,
    NaiveBayesModel,
    count_terms,
    merge_counts,
    save_model,
)
from logwarden.models.vocabulary import labelled_examples
from logwarden.operators.access_log import parse_suspect_log
from logwarden.sinks.console import print_rows
from logwarden.storage.catalog import open_table
from logwarden.storage.folders import Folder
from logwarden.storage.tables import MicroBatch
from logwarden.streaming.runner import start_job


def stream_attack_detection(
    lines: DataFrame,
    model_path: str,
    output: str,
    every: str | None = "5 seconds",
    text_folder: str | None = None,
) -> StreamingQuery:
    """Classify incoming log lines with a saved model and quarantine each distinct suspect line.

    Lines are deduplicated against the quarantine itself, so duplicates are detected however late they
    arrive, and replaying a micro-batch is idempotent.
    """
    spark = lines.sparkSession
    classifier = Classifier(NaiveBayesModel.load(spark, model_path))
    quarantine = Quarantine(spark, output, text_folder)

    def quarantine_attacks(batch_df: DataFrame, _micro_batch: MicroBatch) -> None:
        quarantine.add(detect_attacks(batch_df, classifier))

    return start_job(lines, output, "attack_detection", quarantine_attacks, every)


def stream_suspect_fields(
    lines: DataFrame, output: str, every: str | None = "5 seconds", echo: bool = True
) -> StreamingQuery:
    """Append each quarantined line's client, time and request to ``tracked_suspects``, optionally printing them."""
    suspects_table = open_table(lines.sparkSession, output, "tracked_suspects")

    def append_suspects(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        appended_df = suspects_table.append(batch_df, micro_batch)
        if echo:
            print_rows(appended_df, "suspect")

    return start_job(
        parse_suspect_log(lines), output, "tracked_suspects", append_suspects, every
    )


def _model_versions(spark: SparkSession, output: str) -> Folder:
    return Folder(spark, output) / "attack_model"


def latest_model_path(spark: SparkSession, output: str) -> str | None:
    """Return the path of the latest model saved by ``stream_model_updates``, or ``None`` if there is none."""
    versions_dir = _model_versions(spark, output)
    batch_ids = [int(name) for name in versions_dir.names() if name.isdecimal()]
    return (versions_dir / str(max(batch_ids))).path if batch_ids else None


def stream_model_updates(
    corpus: DataFrame,
    output: str,
    every: str | None = "60 seconds",
    alpha: float = 1.0,
    pattern: str = WORD_TOKEN_PATTERN,
) -> StreamingQuery:
    """Save a new attack model version per micro-batch, adding the new term counts to the previous version's."""
    spark = corpus.sparkSession

    def update_model(examples: DataFrame, micro_batch: MicroBatch) -> None:
        version_dir = _model_versions(spark, output) / str(micro_batch.number)
        if version_dir.exists():
            return
        counts = count_terms(examples, pattern)
        if previous_path := latest_model_path(spark, output):
            counts = merge_counts(
                counts.unionByName(NaiveBayesModel.load(spark, previous_path).counts)
            )
        save_model(counts, version_dir.path, alpha, pattern)

    return start_job(
        labelled_examples(corpus), output, "attack_model", update_model, every
    )
