"""Attack classifier plans: vocabulary building, training, evaluation and incremental updates."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logwarden.functions.text import WORD_TOKEN_PATTERN
from logwarden.models import evaluation
from logwarden.models.naive_bayes import NaiveBayesModel, naive_bayes_fit
from logwarden.models.splits import SEED, TEST_FRACTION, split_exact
from logwarden.models.vocabulary import fit_vocabulary, index_vocabulary
from logwarden.sources.archive import load_examples, load_table
from logwarden.sources.replay import STREAM_CHUNKS, Replay, backfill
from logwarden.storage.catalog import open_table
from logwarden.storage.scratch import output_or_scratch
from logwarden.streaming.security import latest_model_path, stream_model_updates


def payload_vocabulary(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Build, index and save the corpus vocabulary."""
    table = open_table(spark, output_or_scratch(spark, output), "vocabulary")
    table.replace(index_vocabulary(fit_vocabulary(load_examples(spark, archive))))
    return table.read()


def corpus_holdout_split(
    spark: SparkSession, archive: str, test: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random train/test split with an exact ``test`` fraction."""
    return split_exact(
        load_examples(spark, archive).select("example_id", "class_label"),
        ["example_id"],
        test,
        seed,
    )


def attack_model_fit(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    alpha: float = 1.0,
    pattern: str = WORD_TOKEN_PATTERN,
) -> DataFrame:
    """Fit the attack model on all examples, save it to the ``model`` directory and return its parameters."""
    path = posixpath.join(output_or_scratch(spark, output), "model")
    model = naive_bayes_fit(load_examples(spark, archive), path, alpha, pattern)
    return model.parameters().select(
        "class_label", "term", "n", "log_weight", "log_prior"
    )


def attack_holdout_report(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Save the holdout predictions and report precision, recall and F1 per class."""
    examples = load_examples(spark, archive)
    predictions = open_table(
        spark, output_or_scratch(spark, output), "holdout_predictions"
    )
    predictions.replace(evaluation.holdout_predictions(examples))
    return evaluation.holdout_report(examples, predictions.read())


def attack_smoothing_search(spark: SparkSession, archive: str) -> DataFrame:
    """Evaluate several smoothing values with leave-one-out cross-validation."""
    return evaluation.smoothing_search(load_examples(spark, archive))


def attack_telling_terms(spark: SparkSession, archive: str) -> DataFrame:
    """Return the 20 most discriminative terms for each attack class."""
    return evaluation.top_discriminative_terms(
        naive_bayes_fit(load_examples(spark, archive))
    )


def stream_attack_model_update(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
) -> DataFrame:
    """Backfill the streaming model and return its parameters for the observed (class, term) pairs."""
    output = output_or_scratch(spark, output)
    corpus = load_table(spark, archive, "payload_corpus")
    replay = Replay(corpus, portions, order="example_id")
    backfill(
        lambda examples: stream_model_updates(examples, output, every=None), replay
    )
    path = latest_model_path(spark, output)
    model = (
        NaiveBayesModel.load(spark, path) if path else naive_bayes_fit(corpus.limit(0))
    )
    return (
        model.parameters()
        .filter(col("n") > 0)
        .select("class_label", "term", "n", "class_rows", "log_weight")
    )
