"""Test dataset splits and models against worked examples, brute-force results and MLlib."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import array_position, col, exp, lit

from logwarden.functions.text import tokenize_payload
from logwarden.models.evaluation import smoothing_search
from logwarden.models.kmeans import cluster
from logwarden.models.naive_bayes import (
    Classifier,
    NaiveBayesModel,
    naive_bayes_fit,
    naive_bayes_predict,
)
from logwarden.models.quantile_line import fit_quantile_lines
from logwarden.models.regression import (
    assemble_features,
    linear_regression_fit,
    linear_regression_predict,
)
from logwarden.models.splits import split_exact, split_random
from logwarden.models.trend_forecast import trend_features
from logwarden.session import settings
from logwarden.sources.archive import SCHEMAS, load_examples
from tests.support import assert_rows, at, collect_column, rows


def corpus(spark, examples):
    return spark.createDataFrame(
        [(i, *example) for i, example in enumerate(examples)], SCHEMAS["payload_corpus"]
    )


def classify(spark, model, texts):
    payloads = spark.createDataFrame(list(enumerate(texts)), ["seq", "payload"])
    return collect_column(
        naive_bayes_predict(payloads, Classifier(model)), "attack_type"
    )


@pytest.mark.parametrize(
    ("n", "share", "held_out"),
    [(112, 0.2, 23), (15, 0.2, 3), (1, 0.2, 1), (50_000, 0.07, 3_500)],
)
def test_split_exact_rounds_test_size_up(spark, n, share, held_out):
    assert (
        split_exact(spark.range(n), ["id"], share).filter("is_test").count() == held_out
    )


def test_split_exact_rejects_duplicate_ids(spark):
    with pytest.raises(ValueError, match="unique"):
        split_exact(spark.range(10).select(lit(1).alias("id")), ["id"])


@pytest.mark.parametrize("split", [split_exact, split_random])
def test_split_depends_on_seed_not_partitioning(spark, split):
    def get_holdout_rows(df, seed):
        return set(rows(split(df, ["id"], seed=seed).filter("is_test")))

    ids = spark.range(2_000)
    holdout = get_holdout_rows(ids, 42)
    assert (
        holdout == get_holdout_rows(ids.repartition(7), 42) != get_holdout_rows(ids, 43)
    )
    assert abs(len(holdout) - 400) <= 2 * math.sqrt(2_000)


def test_naive_bayes_matches_worked_example_with_unsmoothed_priors(spark):
    model = naive_bayes_fit(corpus(spark, [("aa", "A")] * 3 + [("bb", "B")]))
    scores = Classifier(model).class_scores(
        spark.createDataFrame([("bb",)], ["payload"])
    )
    assert_rows(
        scores,
        [("bb", "A", math.log(3 / 20), False), ("bb", "B", math.log(1 / 6), True)],
    )
    assert classify(
        spark, model, ["bb", "BB bb", "zz", "'", "", "aa " * 9_000 + "bb " * 7_000]
    ) == list("BBAAAB")


def test_naive_bayes_breaks_ties_by_lowest_label(spark):
    model = naive_bayes_fit(
        corpus(spark, [("same", "b"), ("same", "a"), ("same", "c")])
    )
    assert classify(spark, model, ["same", "other"]) == ["a", "a"]


def test_holdout_examples_contribute_only_to_vocabulary(spark, tmp_path):
    path = str(tmp_path / "model")
    naive_bayes_fit(
        corpus(spark, [("aa", "A"), ("bb cc", "B")]),
        path,
        alpha=0.5,
        held_out=col("example_id") == 1,
    )
    parameters = (
        NaiveBayesModel.load(spark, path)
        .parameters()
        .select("class_label", "term", exp("log_weight"))
    )
    assert_rows(parameters, [("A", "aa", 0.6), ("A", "bb", 0.2), ("A", "cc", 0.2)])


def test_fit_does_not_overwrite_existing_model_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        naive_bayes_fit(corpus(spark, [("aa", "A")]), str(tmp_path))


def test_term_weights_match_mllib(spark, small_archive):
    examples = load_examples(spark, small_archive)
    model = naive_bayes_fit(examples)
    labels = list(model.classes)
    indexed_df = examples.select(
        tokenize_payload("payload").alias("tokens"),
        (array_position(lit(labels), col("class_label")) - 1.0).alias("label"),
    )
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="features").fit(
        indexed_df
    )
    theta = NaiveBayes().fit(vectorizer.transform(indexed_df)).theta.toArray()
    terms = vectorizer.vocabulary
    expected = [
        (labels[i], terms[j], float(weight)) for (i, j), weight in np.ndenumerate(theta)
    ]
    assert_rows(
        model.parameters().select("class_label", "term", "log_weight"), expected
    )


def test_leave_one_out_matches_refitting_per_example(spark):
    rng = random.Random(6)
    words = {
        "normal_request": ["aa", "bb", "cc"],
        "xss": ["cc", "dd", "ee"],
        "lonely": ["ff"],
    }
    labels = ["lonely", *rng.choices(["normal_request", "xss"], k=25)]
    examples = [
        (rng.choices(words[label] + ["gg"], k=rng.randrange(4)), label)
        for label in labels
    ]
    n_terms = len({token for tokens, _ in examples for token in tokens})

    def is_correct(holdout_index, alpha):
        tokens, true_label = examples[holdout_index]
        train = examples[:holdout_index] + examples[holdout_index + 1 :]
        scores = {}
        for label, class_size in Counter(label for _, label in train).items():
            term_counts = Counter(
                token for doc, doc_label in train if doc_label == label for token in doc
            )
            weights = [
                (term_counts[token] + alpha) / (term_counts.total() + alpha * n_terms)
                for token in tokens
            ]
            scores[label] = math.log(class_size) + sum(map(math.log, weights))
        return true_label == min(
            label
            for label, score in scores.items()
            if score >= max(scores.values()) - 1e-9
        )

    alphas = (0.01, 3.0)
    actual = smoothing_search(
        corpus(spark, [(" ".join(tokens), label) for tokens, label in examples]), alphas
    )
    expected = [
        (alpha, sum(is_correct(i, alpha) for i in range(len(examples))))
        for alpha in alphas
    ]
    assert_rows(actual.select("alpha", "n_correct"), expected)


def test_linear_regression_handles_exact_fit_constant_x_and_large_offsets(spark):
    points = [
        ("exact", 1.0, 3.0),
        ("exact", 2.0, 5.0),
        ("exact", 3.0, 7.0),
        ("flat", 0.1, 2.0),
        ("flat", 0.1, 4.0),
    ]
    points += [("far", 1e9 + step, 2e9 + 2 * step) for step in range(4)]
    coefficients = linear_regression_fit(
        spark.createDataFrame(points, ["key", "x", "y"]), "x", "y", ["key"]
    )
    assert_rows(
        coefficients,
        [("exact", 3, 2.0, 1.0), ("flat", 2, 0.0, 3.0), ("far", 4, 2.0, 0.0)],
    )


def test_ungrouped_weighted_regression_matches_mllib(spark):
    rng = random.Random(7)
    points = [
        (x := rng.uniform(0, 99), x / 2 + rng.gauss(9, 4), rng.randrange(1, 6))
        for _ in range(200)
    ]
    train = spark.createDataFrame(points, ["x", "label", "weight"])
    vectors = assemble_features(train, ["x"]).withColumn(
        "features", array_to_vector(col("features"))
    )
    expected = (
        LinearRegression(weightCol="weight")
        .fit(vectors)
        .transform(vectors)
        .drop("features")
    )
    coefficients = linear_regression_fit(train, "x", "label", weight=col("weight"))
    assert_rows(linear_regression_predict(train, coefficients, "x"), rows(expected))


def test_quantile_regression_converges_on_low_noise_data_and_is_deterministic(spark):
    points = [("site", float(x), 3.0 * x + (x * 7 % 10)) for x in range(0, 20_000, 3)]
    train = spark.createDataFrame(points, ["site", "x", "y"])
    [fit] = rows(fit_quantile_lines(train, "x", "y", "site"))
    assert fit[-1] <= 0.45 * 1.015 + 0.001
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert rows(fit_quantile_lines(train.repartition(5), "x", "y", "site")) == [fit]


@pytest.mark.parametrize(
    ("values", "clusters"),
    [
        ([5.0], [0]),
        ([5.0] * 4 + [1.0], [1] * 4 + [0]),
        ([1.0] * 20 + [50.0, 99.0], [0] * 20 + [1, 2]),
        ([90.0, 1.0, 2.0, 3.0, 4.0, 40.0, 41.0], [2, 0, 0, 0, 0, 1, 1]),
    ],
)
def test_clusters_are_non_empty_and_ordered_by_centroid(spark, values, clusters):
    points = spark.createDataFrame(list(enumerate(values)), ["seq", "value"])
    assert (
        collect_column(
            cluster(points, ["value"], "value", k=3, name="cluster"), "cluster"
        )
        == clusters
    )


def test_trend_features_do_not_leak_current_or_future_values(spark):
    def get_features_at_minute_30(users_from_minute_30):
        samples = [
            (m, "web", at(60 * m), m if m < 30 else users_from_minute_30)
            for m in range(40)
        ]
        features = trend_features(
            spark.createDataFrame(samples, SCHEMAS["online_samples"])
        )
        return rows(
            features.filter(col("second") == at(1_800).timestamp()).select(
                "avg_last", "features"
            )
        )

    assert get_features_at_minute_30(0) == get_features_at_minute_30(500) != []
