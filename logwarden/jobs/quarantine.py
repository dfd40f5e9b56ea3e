"""Store deduplicated suspect requests in a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from logwarden.functions.logs import extract_timestamp
from logwarden.functions.text import text_key
from logwarden.jobs.appending import append_new_rows, export_load
from logwarden.models.detection import (
    classify_log,
    deduplicate_classified,
    deduplicate_suspects,
)
from logwarden.models.naive_bayes import Classifier, NaiveBayesModel, naive_bayes_fit
from logwarden.models.splits import SEED, TEST_FRACTION, split_exact
from logwarden.models.vocabulary import labelled_examples
from logwarden.storage.catalog import open_table
from logwarden.storage.folders import Folder


class Quarantine:
    """A table of decoded suspect requests with label, host and arrival position, optionally exported as text."""

    def __init__(
        self, spark: SparkSession, output: str, text_folder: str | None = None
    ) -> None:
        self.table = open_table(spark, output, "quarantine")
        self.text_folder = text_folder

    def adopt(self, lines: DataFrame) -> None:
        """Seed the table with an existing quarantine's decoded, unlabelled lines. No-op if already loaded."""
        if not self.table.next_load():
            self.table.append(
                _with_lookup_columns(lines.withColumnRenamed("line", "decoded"))
            )

    def add(self, suspects: DataFrame) -> DataFrame:
        """Append and return the suspects that are not yet quarantined. The input must be deduplicated."""
        self._export()
        appended = append_new_rows(
            self.table,
            _with_lookup_columns(suspects),
            ["line_key"],
            clustered_by="second",
        )
        self._export()
        return appended

    def _export(self) -> None:
        """Export the latest load as text. Also called before each append, in case the last run failed to export."""
        if self.text_folder and (n_loads := self.table.next_load()):
            export_load(self.table, n_loads - 1, "decoded", self.text_folder)


def _with_lookup_columns(suspects: DataFrame) -> DataFrame:
    """Add the deduplication key and timestamp. Duplicates share a timestamp, so lookups can prune by time range."""
    decoded = col("decoded")
    return suspects.withColumns(
        {
            "line_key": text_key(decoded),
            "second": unix_seconds(extract_timestamp(decoded)),
        }
    )


def load_or_fit_model(
    corpus: DataFrame, path: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> NaiveBayesModel:
    """Load the attack model from ``path``, or fit and save one, holding out ``test_fraction`` of the corpus."""
    if Folder(corpus.sparkSession, path).exists():
        return NaiveBayesModel.load(corpus.sparkSession, path)
    split = split_exact(labelled_examples(corpus), ["example_id"], test_fraction, seed)
    return naive_bayes_fit(split, path, held_out=col("is_test"))


def classify_and_quarantine(
    lines: DataFrame, model: NaiveBayesModel, quarantine: Quarantine
) -> DataFrame:
    """Classify each distinct request in a log, quarantine the new suspects, and return all labelled requests."""
    classified = classify_log(lines, Classifier(model))
    quarantine.add(deduplicate_suspects(classified))
    return deduplicate_classified(classified)
