"""Tests for text quality metrics and per-host boilerplate removal."""

import random

from logwarden.llm import reports, reports_sql
from logwarden.llm.quality import (
    BoilerplateThresholds,
    apply_quality_rules,
    add_quality_metrics,
    remove_frequent_lines,
)
from tests.llm.support import CORPUS_TABLES, make_documents_df, generate_text
from tests.support import assert_matches_sql, assert_rows, collect_column


def test_quality_metrics_match_expected_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0, True),
        " \n \n": (0, 0, 0, 0, 0, True),
        "é😀 x <b>\x0c#": (3, 8, 3, 0, 0, True),
        "a\na\n\n\na \na": (4, 4, 0, 2, 0, True),
        "a a a a a": (5, 5, 0, 0, 0, True),
        "a a a a a a b c d e": (10, 10, 0, 0, 6, True),
        "a b c d e f g h i j": (10, 10, 0, 0, 0, False),
        "a b c d e a b\nc d e "
        + " ".join(map(str, range(10, 50))): (50, 90, 0, 0, 10, False),
        "a b c d e a b\nc d e "
        + " ".join(map(str, range(10, 49))): (49, 88, 0, 0, 10, True),
    }
    metrics_df = add_quality_metrics(
        make_documents_df(spark, expected).select("text").coalesce(1)
    )
    assert_rows(metrics_df, [(text, *metrics) for text, metrics in expected.items()])


def test_normalized_lines_are_counted_once_per_document_within_each_host(spark):
    rng = random.Random(1)
    bodies = [generate_text(rng, 12) for _ in range(6)]
    footers = [
        "Page 1 of 20",
        "PAGE 17, of 3!",
        "page 2 of 5",
        "Page 1 of 20\nPage 1 of 20",
        " page  9 of 9",
        "--",
    ]
    texts = [
        f"{body}\n\n{footer}" for body, footer in zip(bodies, footers, strict=True)
    ]
    docs_df = make_documents_df(spark, texts, sources=[None, "other"])
    cleaned_df = remove_frequent_lines(
        docs_df.union(docs_df), limits=BoilerplateThresholds(max_documents=2)
    )
    expected = [
        (i, text, 0) if i % 2 else (i, bodies[i] + "\n", 1)
        for i, text in enumerate(texts)
    ]
    assert_rows(cleaned_df.select("doc_id", "text", "n_removed_lines"), expected * 2)


def test_rejects_mostly_boilerplate_documents_unless_below_host_ratio_threshold(spark):
    rng = random.Random(2)
    banner = generate_text(rng, 36)
    banner_texts = [
        f"{banner}\n{generate_text(rng, n_words)}" for n_words in (9, 11, 12)
    ]
    assert collect_column(
        apply_quality_rules(make_documents_df(spark, banner_texts)), "kept", "doc_id"
    ) == [False, False, True]
    large_host_df = make_documents_df(
        spark, [*banner_texts, *(generate_text(rng, 10) for _ in range(57))]
    )
    assert all(collect_column(apply_quality_rules(large_host_df), "kept", "doc_id"))


def test_quality_report_matches_reference_sql(spark, medium_archive):
    report_df = reports.quality_verdicts(spark, medium_archive)
    assert_matches_sql(
        report_df, medium_archive, reports_sql.QUALITY_VERDICTS_SQL, CORPUS_TABLES
    )
