"""Tests that every operator handles nulls, duplicate rows, very long texts, column name conflicts and empty input."""

import pytest
from pyspark.sql.functions import col

from logwarden.llm.decontamination import find_contamination
from logwarden.llm.language_id import fit_language_model, identify_languages
from logwarden.llm.licenses import scan_licenses
from logwarden.llm.line_dedup import remove_repeated_lines
from logwarden.llm.packing import pack_pieces
from logwarden.llm.pseudonyms import pseudonymize
from logwarden.llm.quality import apply_quality_rules
from logwarden.llm.reports import checksummed_pieces
from logwarden.llm.simhash import simhash_groups
from logwarden.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns


def contamination(docs):
    return find_contamination(
        docs, docs.filter("doc_id != 4").withColumn("item_id", col("doc_id"))
    )


def toxicity(docs):
    return score_toxicity(
        docs,
        fit_toxicity_model(
            docs, docs.withColumn("toxic", (col("doc_id") == 5).cast("int"))
        ),
    )


# Maps name -> (operator, whether it preserves input columns, subset of the expected output for null text).
OPERATORS = {
    "contamination": (
        contamination,
        True,
        {"n_words": 0, "n_hit": 0, "item_ids": [], "contaminated": False},
    ),
    "quality": (
        apply_quality_rules,
        True,
        {"text": None, "n_words": 0, "is_depleted": True, "kept": False},
    ),
    "licenses": (scan_licenses, True, {"licenses": [], "category": "none"}),
    "packing": (
        lambda docs: pack_pieces(checksummed_pieces(docs)).filter("piece = 0"),
        False,
        {"length": 1},
    ),
    "pseudonyms": (
        lambda docs: pseudonymize(docs, b"made-up key"),
        True,
        {"text": None, "n_pii": 0},
    ),
    "languages": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        True,
        {"lang_pred": "und"},
    ),
    "toxicity": (toxicity, True, {"predicted": 0, "toxic_spans": []}),
    "simhash": (simhash_groups, False, {"fingerprint": "0" * 16, "component_id": 1}),
    "lines": (
        remove_repeated_lines,
        True,
        {"text": None, "n_removed_lines": 0, "removed_lines": []},
    ),
}


@pytest.fixture(scope="module")
def odd_documents(spark):
    invalid_utf8_df = spark.sql("SELECT 9L, string(X'61FF20C3'), 'xx', 'a', 4L")
    return with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA).union(invalid_utf8_df)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_conflicting_columns(odd_documents, name):
    operator, preserves_columns, expected_for_null_text = OPERATORS[name]
    result_df = operator(odd_documents)
    result_rows = [row.asDict() for row in result_df.collect()]
    assert sorted(str(row["doc_id"]) for row in result_rows) == sorted(
        str(row[0]) for row in [*EDGE_CASE_ROWS, (9,)]
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )

    [null_text_row] = [row for row in result_rows if row["doc_id"] == 1]
    assert {
        column: null_text_row[column] for column in expected_for_null_text
    } == expected_for_null_text
    if preserves_columns:
        first_row, duplicate_row = (row for row in result_rows if row["doc_id"] == 5)
        assert first_row == duplicate_row
        assert all(
            first_row[column] == column
            for column in ("_work0", "_WORK1", "_salt", "row", "document", "line")
        )
        assert (first_row["a.b"], first_row["tags"]) == (1, {"k": 1})


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, *_ = OPERATORS[name]
    assert operator(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []
