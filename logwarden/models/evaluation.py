"""Attack classifier evaluation: holdout metrics, smoothing parameter search and discriminative terms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    inline_outer,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from logwarden.models.detection import NORMAL_CLASS
from logwarden.models.naive_bayes import (
    Classifier,
    NaiveBayesModel,
    best_label,
    naive_bayes_fit,
    naive_bayes_predict,
    with_payload_key,
)
from logwarden.models.splits import SEED, TEST_FRACTION, split_exact
from logwarden.models.vocabulary import term_frequencies
from logwarden.operators.frames import union_with_tag
from logwarden.operators.joins import lookup_join
from logwarden.operators.ranking import top_rows

SMOOTHING_CANDIDATES = (0.01, 0.1, 0.5, 1.0, 2.0)


def holdout_predictions(
    examples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Fit a model on the training split and return the held-out examples with their predicted ``attack_type``."""
    split = split_exact(examples, ["example_id"], test_fraction, seed)
    classifier = Classifier(naive_bayes_fit(split, held_out=col("is_test")))
    return naive_bayes_predict(split.filter("is_test").drop("is_test"), classifier)


def holdout_report(examples: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each class in the examples. Division by zero gives 0."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    labels_by_metric = {
        "n_examples": examples.select("class_label"),
        "support": predictions.select("class_label"),
        "n_predicted": predictions.select(
            col("attack_type").alias("class_label")
        ).dropna(),
        "n_correct": predictions.filter(
            col("attack_type") == col("class_label")
        ).select("class_label"),
    }
    correct = col("n_correct")
    predicted = col("n_predicted")
    support = col("support")
    return (
        union_with_tag(labels_by_metric, "role")
        .groupBy("class_label")
        .agg(
            *(
                count_if(col("role") == metric).alias(metric)
                for metric in labels_by_metric
            )
        )
        .withColumns(
            {
                "precision_score": safe_divide(correct, predicted),
                "recall_score": safe_divide(correct, support),
                "f1_score": safe_divide(2 * correct, predicted + support),
            }
        )
    )


def _leave_one_out_scores(
    examples: DataFrame, model: NaiveBayesModel, alphas: Sequence[float]
) -> DataFrame:
    """Return ``scores`` per distinct example and ``alpha``, with one of its ``copies`` left out of training."""
    distinct_examples = examples.groupBy("payload", "class_label").agg(
        count("*").alias("copies")
    )
    group_keys = ["payload_key", "class_label", "copies"]
    n, n_example_tokens = col("n"), F.sum("n")
    class_indicators = [
        (col("class_label") == label).cast("bigint") for label in model.classes
    ]
    leave_one_out_counts = {
        f"_elsewhere_{i}": col("counts")[i] - indicator * n
        for i, indicator in enumerate(class_indicators)
    }

    def score_with_alpha(alpha: float) -> Column:
        scores = []
        for size, indicator, count_column in zip(
            model.classes.values(), class_indicators, leave_one_out_counts, strict=True
        ):
            log_numerator = F.sum(n * log(col(count_column) + alpha))
            log_denominator = n_example_tokens * log(
                size.n_tokens + alpha * model.n_terms - indicator * n_example_tokens
            )
            # The logarithm of 0 is null, which rules out a class that has no other example.
            scores.append(
                log(size.n_examples - indicator)
                + coalesce(log_numerator - log_denominator, lit(0.0))
            )
        return struct(
            lit(float(alpha)).alias("alpha"),
            array(*scores).cast("array<double>").alias("scores"),
        )

    return (
        lookup_join(
            term_frequencies(with_payload_key(distinct_examples), group_keys),
            model.counts_by_term(),
            ["term"],
        )
        .withColumns(leave_one_out_counts)
        .groupBy(*group_keys)
        .agg(array(*map(score_with_alpha, alphas)).alias("trials"))
        .select("class_label", "copies", inline_outer("trials"))
    )


def smoothing_search(
    examples: DataFrame,
    alphas: Sequence[float] = SMOOTHING_CANDIDATES,
    normal_label: str = NORMAL_CLASS,
) -> DataFrame:
    """Evaluate leave-one-out accuracy per alpha. ``is_best`` marks the most accurate, or the largest on a tie.

    No refitting is needed: leaving an example out is equivalent to subtracting its counts from the model.
    A single-example corpus returns no rows, since no training data would remain.
    """
    model = naive_bayes_fit(examples)
    actual = col("class_label")
    predicted = col("attack_type")

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    metrics = (
        _leave_one_out_scores(examples, model, alphas)
        .withColumn("attack_type", best_label(list(model.classes), col("scores")))
        .groupBy("alpha")
        .agg(
            F.sum("copies").alias("n_examples"),
            weighted_count_if(predicted == actual).alias("n_correct"),
            weighted_count_if(
                (actual != normal_label) & (predicted == normal_label)
            ).alias("n_missed"),
            weighted_count_if(
                (actual == normal_label) & (predicted != normal_label)
            ).alias("n_false_alarms"),
        )
        .filter(col("n_examples") > 1)
    )
    ranked = top_rows(metrics, len(alphas), [desc("n_correct"), desc("alpha")])
    return ranked.select(*metrics.columns, (col("place") == 1).alias("is_best"))


def top_discriminative_terms(
    model: NaiveBayesModel, k: int = 20, normal_label: str = NORMAL_CLASS
) -> DataFrame:
    """Return the top ``k`` terms per attack class, ranked by smoothed count ratio against the normal class."""
    label = col("class_label")
    normal_counts = model.counts.filter(label == normal_label).select(
        "term", col("n").alias("n_normal")
    )
    terms = (
        model.parameters()
        .filter((label != normal_label) & (col("n") > 0))
        .join(normal_counts, "term", "left")
        .fillna({"n_normal": 0})
    )
    odds = (col("n") + 1) / (col("n_normal") + 1)
    weight_ratio = exp("log_weight") / model.weight(normal_label, col("n_normal"))
    return top_rows(terms, k, [odds.desc(), "term"], keys=["class_label"]).select(
        "class_label",
        "place",
        "term",
        col("n").alias("n_class"),
        "n_normal",
        weight_ratio.alias("weight_ratio"),
    )
