"""Tests for language identification: n-gram backoff scoring and accuracy on held-out documents."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, count_if

from logwarden.llm import reports
from logwarden.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import make_documents_df, generate_text
from tests.support import assert_rows, rows

# Two synthetic languages that share some syllables.
SYLLABLES = {"aa": "ka ki ku ta ti na", "bb": "lé mo ré vo ta na"}


def char_ngrams(word, size):
    padded = f" {word} " if size > 1 else word
    return (
        [padded[i : i + size] for i in range(len(padded) - size + 1)]
        if size
        else [word]
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [
        (lang, generate_text(rng, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(5)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    invalid_rows = [(None, "zz zz zz"), ("aa", None), ("cc", "123")]
    return fit_language_model(
        spark.createDataFrame(training + invalid_rows, ["lang", "text"]),
        3,
        max_entries=1_000,
    )


def test_scores_match_reference_backoff(spark, training, model):
    gains = {size: {} for size in (0, 3, 2, 1)}
    for size, gains_by_lang in gains.items():
        counts_by_lang = {
            lang: Counter(
                g
                for label, text in training
                if label == lang
                for w in text.split()
                for g in char_ngrams(w, size)
            )
            for lang in SYLLABLES
        }
        prob_floor = 0.1 / max(counts.total() for counts in counts_by_lang.values())
        for lang, counts in counts_by_lang.items():
            gains_by_lang[lang] = {
                ngram: math.log(n / counts.total() / prob_floor)
                for ngram, n in counts.items()
            }

    def compute_reference_scores(word):
        for size, gains_by_lang in gains.items():
            if known_ngrams := [
                ngram
                for ngram in char_ngrams(word, size)
                if any(ngram in table for table in gains_by_lang.values())
            ]:
                return [
                    sum(table.get(ngram, 0) for ngram in known_ngrams)
                    / len(known_ngrams)
                    for table in gains_by_lang.values()
                ]
        return [0, 0]

    words = [
        *training[0][1].split(),
        *training[-1][1].split(),
        "kakakakalé",
        "xkax",
        "xéx",
        "字",
    ]
    scores_df = model.word_scores(spark.createDataFrame(zip(words), "word string"))
    actual = {(word, language): gain for word, language, gain in scores_df.collect()}
    for word in words:
        assert [
            actual.get((word, language), 0) for language in (0, 1)
        ] == pytest.approx(compute_reference_scores(word))

    texts = [*words, *(" ".join(words[start::20] * 2) for start in range(20))]
    for text, score in (
        identify_languages(make_documents_df(spark, texts), model)
        .select("text", "score")
        .collect()
    ):
        aa_score, bb_score = map(
            sum, zip(*map(compute_reference_scores, text.split()), strict=True)
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(-abs(aa_score - bb_score) / math.sqrt(len(text.split()))))
        )


def test_rare_word_excluded_from_broadcast_still_determines_language(spark):
    # The rare "bb" word has the same character n-grams as the "aa" words.
    texts = [("aa", "kaka kakaka " * 50), ("bb", "momo lélé " * 50 + "kakakaka")]
    training = spark.createDataFrame(texts, ["lang", "text"])
    predictions_df = identify_languages(
        make_documents_df(spark, ["kakakaka"]),
        fit_language_model(training, 3, max_entries=100),
    )
    assert_rows(predictions_df.select("lang_pred"), [("bb",)])


def test_handles_unseen_words_ties_and_texts_without_letters(spark, model):
    texts = ["KIKUKIKUKI!", "vovovovové", "字", "12 - 3 ́", "", None]
    predictions = rows(
        identify_languages(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .select("lang_pred", "score")
    )
    assert [lang for lang, _ in predictions[:2]] == ["aa", "bb"]
    assert all(0.5 < score <= 1 for _, score in predictions[:2])
    assert predictions[2:] == [("aa", 0.5), *[("und", 0)] * 3]


def test_model_without_training_data_predicts_undetermined(spark):
    docs = make_documents_df(spark, ["word"])
    assert_rows(
        identify_languages(docs, fit_language_model(docs.limit(0))).select(
            "lang_pred", "score"
        ),
        [("und", 0)],
    )


def test_held_out_accuracy(spark, medium_archive):
    labels_df = reports.read_corpus_table(spark, medium_archive).select(
        "doc_id", "lang"
    )
    held_out_df = (
        reports.document_languages(spark, medium_archive)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    n_correct, n_total = held_out_df.agg(
        count_if(col("lang") == col("lang_pred")), count("*")
    ).first()
    assert n_total > 200
    assert n_correct >= 0.99 * n_total
