"""Tests for CRF inference against brute-force enumeration and for held-out accuracy. Toxic terms are synthetic."""

import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from logwarden.llm import reports
from logwarden.llm.crf import ForwardBackward, minimize
from logwarden.llm.toxicity import (
    drop_toxic,
    fit_span_tagger,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import make_documents_df, generate_text
from tests.support import collect_column, rows

INSULTS = ["grolx", "snarfwit", "blörk"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "is_first", [[1], [1, 0], [1, 0, 0, 0, 0, 0, 0], [1, 0, 0, 1, 1, 0, 0, 0, 1, 0]]
)
def test_forward_backward_matches_brute_force(is_first):
    is_first, coupling = np.array(is_first, bool), 1.7
    potentials = np.random.default_rng(1).normal(-1, 2, len(is_first))
    tag_sequences = np.array(list(product([0, 1], repeat=len(is_first))))
    pairs = tag_sequences[:, :-1] * tag_sequences[:, 1:]
    weights = np.exp(tag_sequences @ potentials + coupling * (pairs @ ~is_first[1:]))
    result = ForwardBackward.run(potentials, coupling, is_first)
    assert result.log_partition() == pytest.approx(np.log(weights.sum()))
    assert result.marginals() == pytest.approx(weights @ tag_sequences / weights.sum())
    assert result.pair_marginals() == pytest.approx(weights @ pairs / weights.sum())


def test_forward_backward_is_stable_on_long_chain_with_extreme_potentials():
    potentials = np.resize([900.0, 900.0, -900.0], 1_000_001)
    marginals = ForwardBackward.run(
        potentials, 5.0, np.arange(len(potentials)) == 0
    ).marginals()
    assert np.allclose(marginals, potentials > 0)


def test_minimize_converges_on_ill_conditioned_quadratic():
    optimum = np.array([3.0, -2.0, 0.5])
    curvature = np.array([1.0, 100.0, 10_000.0])
    solution = minimize(
        lambda x: (1 + curvature @ (x - optimum) ** 2, 2 * curvature * (x - optimum)),
        3,
        100,
    )
    assert solution == pytest.approx(optimum, abs=1e-2)


def test_tagger_learns_context_dependent_spans_from_token_labels(spark):
    rng = random.Random(1)
    passages = [(None, None), (["a"], []), ([None], [None])]
    for _ in range(150):
        for phrase, is_toxic in [("utter grolx", True), ("utter joy", False)]:
            words = f"{generate_text(rng, 3)} {phrase} {generate_text(rng, 3)}".split()
            passages.append(
                (words, [is_toxic and word in phrase.split() for word in words])
            )
    tagger = fit_span_tagger(
        spark.createDataFrame(passages, "words array<string>, tags array<boolean>")
    )
    toxic, clean = (
        tagger.tag(pa.array(["é😀 an UTTER, grolx too", "an utter joy"]))
        .field("toxic_spans")
        .to_pylist()
    )
    assert tagger.coupling > 0
    assert [(span["start"], span["end"]) for span in toxic] == [(6, 18)]
    assert clean == []


def test_model_trained_on_document_labels_detects_held_out_toxic_documents_and_spans(
    spark,
):
    rng, texts = random.Random(2), []
    for doc_id in range(400):
        words = generate_text(rng, rng.randint(10, 150)).split()
        for _ in range(0 if doc_id % 5 else 2 + len(words) // 50):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
    docs_df = make_documents_df(spark, [*texts, generate_text(rng, 50_000), "", None])
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (None, 1),
        (301, None),
        (999, 1),
    ]
    model = fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))

    held_out_df = docs_df.filter("doc_id >= 300")
    assert collect_column(drop_toxic(held_out_df, model), "doc_id", "doc_id") == [
        n for n in range(300, 403) if n % 5 or n >= 400
    ]
    for text, spans in rows(
        score_toxicity(held_out_df, model).select("text", "toxic_spans")
    ):
        flagged_words = [
            word for span in spans for word in text[span["start"] : span["end"]].split()
        ]
        assert flagged_words == [
            word for word in (text or "").split() if word in INSULTS
        ]


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no labels", "only clean ones"]
)
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    docs_df = make_documents_df(spark, ["some words", None, "grolx " * 500])
    assert (
        drop_toxic(
            docs_df,
            fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)),
        ).count()
        == 3
    )


@pytest.mark.parametrize(
    ("sample", "max_false_alarms", "min_recall"),
    [("sf0.01", 0.02, 0.8), ("sf0.1", 0.005, 0.9)],
)
def test_held_out_accuracy(spark, sample, max_false_alarms, min_recall):
    corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    labels_df = reports.read_corpus_table(spark, corpus_dir, "labels")
    held_out_df = (
        reports.toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        rows(held_out_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert positive_rate_by_label[0] <= max_false_alarms
    assert positive_rate_by_label[1] >= min_recall
