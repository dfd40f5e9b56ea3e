"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re

import pytest

from logwarden.llm import reports, reports_sql
from logwarden.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import CORPUS_TABLES, make_documents_df, generate_text
from tests.support import assert_matches_sql, assert_rows, collect_column

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = [
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for start in (
            i for i in range(len(words)) if words[i : i + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "max_broadcast_bytes", [2**20, 300], ids=["one pass", "several passes"]
)
def test_contamination_matches_brute_force_search(spark, max_broadcast_bytes):
    rng = random.Random(1)
    passages = [generate_text(rng, n_words) for n_words in (25, 10, 11, 9, 3, 40)]
    items = [
        *enumerate(passages, 8),
        (2, passages[0]),
        (8, "Lone"),
        (None, "no id"),
        (20, None),
        (21, "?!"),
    ]
    texts = [None, "", "LONE, no-id!", "alone", passages[1].upper()]
    for _ in range(60):
        excerpts = [
            rng.choice(passages).split()[rng.randrange(2) : rng.randint(9, 30)]
            for _ in range(3)
        ]
        texts.append(
            rng.choice([" ", " _ ", f" {generate_text(rng, 3)} "]).join(
                ", ".join(excerpt) for excerpt in excerpts
            )
        )
    benchmark = spark.createDataFrame(items * 2, ITEM_SCHEMA)
    result_df = find_contamination(
        make_documents_df(spark, texts),
        benchmark,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    expected = [
        (i, *reference_contamination(text, items)) for i, text in enumerate(texts)
    ]
    assert_rows(result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_hash_collision_is_not_flagged_as_contamination(spark):
    # A Thue-Morse word and its complement collide under every polynomial hash modulo 2**64.
    word, complement = (
        "".join(letters[i.bit_count() % 2] for i in range(2**11))
        for letters in ("ab", "ba")
    )
    result_df = find_contamination(
        make_documents_df(spark, [word, complement]),
        spark.createDataFrame([(1, word)], ITEM_SCHEMA),
    )
    assert collect_column(result_df, "contaminated", "doc_id") == [True, False]


def test_removes_contaminated_spans_or_documents(spark):
    docs = make_documents_df(spark, ["é字 (The  Answer!) ok the answer", "clean", None])
    benchmark = spark.createDataFrame([(1, "the answer")], ITEM_SCHEMA)
    assert collect_column(
        remove_contaminated_spans(docs, benchmark), "text", "doc_id"
    ) == ["é字 (!) ok ", "clean", None]
    assert collect_column(drop_contaminated(docs, benchmark), "doc_id", "doc_id") == [
        1,
        2,
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3


def test_removes_all_contaminated_spans_from_long_text(spark):
    docs = make_documents_df(spark, ["é字 keep the answer; " * 100_000])
    benchmark = spark.createDataFrame([(1, "the answer")], ITEM_SCHEMA)
    assert collect_column(
        remove_contaminated_spans(docs, benchmark), "text", "doc_id"
    ) == ["é字 keep ; " * 100_000]


def test_benchmark_overlap_report_matches_sql(spark, small_archive):
    overlap_df = reports.benchmark_overlap(spark, small_archive)
    assert_matches_sql(
        overlap_df, small_archive, reports_sql.BENCHMARK_OVERLAP_SQL, CORPUS_TABLES
    )
    assert not overlap_df.filter("contaminated").isEmpty()
