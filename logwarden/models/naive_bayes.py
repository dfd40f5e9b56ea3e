"""Multinomial Naive Bayes over payload texts (McCallum and Nigam, 1998).

    score(text, c) = ln(N_c / N) + sum over the text's known tokens t of ln((n_ct + alpha) / (T_c + alpha * V))

N_c is the number of examples of class c, n_ct the count of t in them, T_c their token total and V the
size of the vocabulary. The model is a table of those counts: fitting is one aggregation, models merge
by addition, and scoring is a join. MLlib's version smooths the priors too, and holds the vocabulary
in one process.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from logwarden.functions.text import WORD_TOKEN_PATTERN, text_key, tokenize_payload
from logwarden.operators.joins import size_aware_lookup_join, skew_aware_lookup_join
from logwarden.operators.sizing import deal_out, fits_one_task, row_bytes, total_bytes
from logwarden.storage.folders import Folder
from logwarden.storage.scratch import (
    materialize,
    materialize_and_measure,
    scratch_folder,
)

# Scores within this tolerance are tied; ties resolve to the label that sorts first.
TIE_TOLERANCE = 1e-9
# Sentinel term added once to every example, so its counts give the number of examples per class.
EXAMPLE_TERM = ""

_COUNTS_SCHEMA = "class_label string, term string, n bigint"


@dataclass(frozen=True)
class ClassSize:
    """Example and token counts for one class."""

    n_examples: int
    n_tokens: int


@dataclass(frozen=True)
class NaiveBayesModel:
    """A saved model: a table of term counts and the totals needed to derive weights from them."""

    counts: DataFrame
    classes: Mapping[str, ClassSize]
    n_terms: int
    alpha: float
    pattern: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayesModel":
        """Load the model saved at ``path``."""
        folder = Folder(spark, path)
        summary = json.loads(folder.read_text("summary.json"))
        classes = {
            label: ClassSize(**size)
            for label, size in sorted(summary.pop("classes").items())
        }
        return cls(
            spark.read.schema(_COUNTS_SCHEMA).parquet((folder / "counts").path),
            classes,
            **summary,
        )

    @property
    def n_examples(self) -> int:
        """The number of training examples."""
        return sum(size.n_examples for size in self.classes.values())

    def log_prior(self, label: str) -> float:
        """Return the unsmoothed log prior of a class."""
        return math.log(self.classes[label].n_examples / self.n_examples)

    def weight(self, label: str, n: Column) -> Column:
        """Return the smoothed conditional probability of a term that occurs ``n`` times in the class."""
        n_tokens = self.classes[label].n_tokens if label in self.classes else 0
        return try_divide(n + self.alpha, lit(n_tokens + self.alpha * self.n_terms))

    def counts_by_term(self) -> DataFrame:
        """Return one row per ``term``, with an array of per-class ``counts`` in the order of ``classes``."""
        per_class = [
            F.sum(when(col("class_label") == label, col("n")).otherwise(0))
            for label in self.classes
        ]
        terms = self.counts.filter(col("term") != EXAMPLE_TERM)
        return terms.groupBy("term").agg(
            array(*per_class).cast("array<bigint>").alias("counts")
        )

    def parameters(self) -> DataFrame:
        """Return the model parameters for every class and term, including pairs with a zero count."""
        counts = col("counts")
        per_class = [
            struct(
                lit(label),
                counts[i],
                log(self.weight(label, counts[i])),
                lit(self.log_prior(label)),
                lit(size.n_examples),
            )
            for i, (label, size) in enumerate(self.classes.items())
        ]
        return _explode_structs(
            self.counts_by_term(),
            "term",
            per_class,
            "class_label string, n bigint, log_weight double, log_prior double, class_rows bigint",
        )


def _explode_structs(
    df: DataFrame, key: str, structs: list[Column], struct_schema: str
) -> DataFrame:
    """Explode to one row per key and struct. The schema is explicit to support models with no classes."""
    return df.select(
        key, inline(array(*structs).cast(f"array<struct<{struct_schema}>>"))
    )


def count_terms(
    examples: DataFrame,
    pattern: str = WORD_TOKEN_PATTERN,
    held_out: Column | None = None,
) -> DataFrame:
    """Count term occurrences per class to build a model's counts table.

    Examples marked by ``held_out`` contribute zero counts, but their terms still enter the vocabulary,
    whose size affects the smoothing.
    """
    terms = array_append(
        array_remove(tokenize_payload("payload", pattern), EXAMPLE_TERM), EXAMPLE_TERM
    )
    n = lit(1) if held_out is None else when(held_out, 0).otherwise(1)
    return merge_counts(
        examples.select("class_label", explode(terms).alias("term"), n.alias("n"))
    )


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum counts by class and term, for instance to merge a saved model with newly labelled examples."""
    return counts.groupBy("class_label", "term").agg(F.sum("n").alias("n"))


def save_model(
    counts: DataFrame, path: str, alpha: float = 1.0, pattern: str = WORD_TOKEN_PATTERN
) -> NaiveBayesModel:
    """Save the result of ``count_terms`` as a model at a new ``path`` and return the loaded model."""
    if alpha <= 0:
        raise ValueError("alpha must be positive")
    spark = counts.sparkSession

    def write_model(staging_path: str) -> None:
        folder = Folder(spark, staging_path)
        counts.write.parquet((folder / "counts").path)
        totals = _compute_model_totals(
            spark.read.schema(_COUNTS_SCHEMA).parquet((folder / "counts").path)
        )
        folder.write_text(
            "summary.json", json.dumps({**totals, "alpha": alpha, "pattern": pattern})
        )

    Folder(spark, path).publish(write_model)
    return NaiveBayesModel.load(spark, path)


def _compute_model_totals(counts: DataFrame) -> dict:
    """Compute the sizes of the vocabulary and of each class with training examples. Collects one row per class."""
    is_term = col("term") != EXAMPLE_TERM
    rows = (
        counts.rollup("class_label")
        .agg(
            F.sum(when(is_term, 0).otherwise(col("n"))).alias("n_examples"),
            F.sum(when(is_term, col("n")).otherwise(0)).alias("n_tokens"),
            count_distinct(when(is_term, col("term"))).alias("n_terms"),
        )
        .collect()
    )
    classes = [row for row in rows if row.class_label is not None and row.n_examples]
    return {
        "classes": {
            row.class_label: asdict(ClassSize(row.n_examples, row.n_tokens))
            for row in classes
        },
        "n_terms": max((row.n_terms for row in rows), default=0),
    }


def naive_bayes_fit(
    examples: DataFrame,
    path: str | None = None,
    alpha: float = 1.0,
    pattern: str = WORD_TOKEN_PATTERN,
    held_out: Column | None = None,
) -> NaiveBayesModel:
    """Fit a model on labelled examples and save it at ``path``, by default in a scratch folder."""
    path = path or scratch_folder(examples.sparkSession, "model").path
    return save_model(count_terms(examples, pattern, held_out), path, alpha, pattern)


def best_label(labels: list[str], scores: Column) -> Column:
    """Return the label with the highest entry in ``scores``. Ties resolve to the first of the sorted ``labels``."""
    tie_threshold = array_max(scores) - TIE_TOLERANCE
    candidates = [
        when(scores[i] >= tie_threshold, label) for i, label in enumerate(labels)
    ]
    return coalesce(*candidates, lit(None).cast("string"))


class Classifier:
    """Scores payloads with a model. The log weights are materialized once and reused across DataFrames."""

    def __init__(self, model: NaiveBayesModel) -> None:
        self.model = model
        self.labels = list(model.classes)
        log_weights = [
            log(model.weight(label, col("counts")[i]))
            for i, label in enumerate(self.labels)
        ]
        weights = model.counts_by_term().select(
            "term", array(*log_weights).cast("array<double>").alias("weights")
        )
        self._weights = materialize(weights)

    def verdicts(self, payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Classify distinct payloads, returning ``payload_key``, ``scores`` by label, ``is_informed`` and ``attack_type``.

        If a payload has no known token, ``is_informed`` is false and only the class priors apply. Columns
        in ``keep`` are passed through and should be small, since they are copied to every token row. Tokens
        are materialized, then joined to the weights and summed, with the partition count based on their size.
        """
        terms = explode_outer(tokenize_payload("payload", self.model.pattern))
        scores = [
            self.model.log_prior(label) + coalesce(F.sum(col("weights")[i]), lit(0.0))
            for i, label in enumerate(self.labels)
        ]
        tokens = with_payload_key(payloads).select(
            "payload_key", *keep, terms.alias("term")
        )
        tokens, (n_bytes,) = materialize_and_measure(tokens, total_bytes(tokens))
        weighted_tokens = size_aware_lookup_join(
            tokens, self._weights, "term", self.model.n_terms
        )
        if not fits_one_task(n_bytes):
            weighted_tokens = deal_out(weighted_tokens, "payload_key", n_bytes)
        return (
            weighted_tokens.groupBy("payload_key", *keep)
            .agg(
                array(*scores).cast("array<double>").alias("scores"),
                (count("weights") > 0).alias("is_informed"),
            )
            .withColumn("attack_type", best_label(self.labels, col("scores")))
        )

    def class_scores(self, payloads: DataFrame) -> DataFrame:
        """Return one row per distinct payload and class, with its ``score`` and an ``is_best`` flag."""
        per_class = [
            struct(lit(label), col("scores")[i], col("attack_type") == label)
            for i, label in enumerate(self.labels)
        ]
        predictions = with_payload_key(payloads).join(
            self.verdicts(payloads), "payload_key"
        )
        return _explode_structs(
            predictions,
            "payload",
            per_class,
            "class_label string, score double, is_best boolean",
        )


def with_payload_key(df: DataFrame) -> DataFrame:
    """Add ``payload_key``, the join key between payloads and classifier predictions."""
    return df.withColumn("payload_key", text_key(col("payload")))


def naive_bayes_predict(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Add the predicted ``attack_type``, which is null for rows without a ``payload``.

    The input is materialized, so pass only the columns needed. Each distinct payload is scored once.
    """
    df = materialize(df)
    payloads = df.groupBy("payload").agg(F.sum(row_bytes(df)).alias("_n_bytes"))
    predictions = classifier.verdicts(payloads, keep=["_n_bytes"]).select(
        "payload_key", "attack_type", "_n_bytes"
    )
    classified = skew_aware_lookup_join(
        with_payload_key(df), predictions, "payload_key", weight="_n_bytes"
    )
    return classified.select(*df.columns, "attack_type")
