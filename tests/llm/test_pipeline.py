"""Tests that each pipeline stage removes exactly its target records. The corpus and its toxic terms are synthetic."""

import random

import pytest

import corpus_pipeline
from logwarden.llm.reports import read_corpus_table
from logwarden.storage.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

N_LABELLED = 100
TOXIC, COPY, SHARES_A_LINE, REWRAPPED, LEAK = range(N_LABELLED, N_LABELLED + 5)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random("corpus")
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 15)

    def make_text(is_toxic=False):
        return "\n".join(
            f"{generate_text(rng, 10)} {'grolx ' * is_toxic}{generate_text(rng, 10)}"
            for _ in range(3)
        )

    texts = [make_text(is_toxic=doc_id % 5 == 0) for doc_id in range(N_LABELLED)]
    near_duplicate_line = texts[2].split("\n")[0] + "!"
    texts += [
        make_text(is_toxic=True),
        texts[1],
        f"{near_duplicate_line}\n{make_text()}",
        texts[3].replace("\n", " "),
        f"{make_text()} {benchmark_text}",
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(N_LABELLED)]
    make_documents_df(spark, texts).write.parquet(str(corpus_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    spark.createDataFrame(
        [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def ids(docs_df):
    return {doc_id for (doc_id,) in rows(docs_df.select("doc_id"))}


def test_stages_drop_expected_documents_and_pipeline_packs_remainder(spark, corpus):
    docs_df, dropped_ids = read_corpus_table(spark, corpus), []
    original_texts = dict(rows(docs_df.select("doc_id", "text")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, corpus))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids.append(ids(docs_df) - ids(filtered_df))
        docs_df = filtered_df
    assert dropped_ids == [
        {*range(0, N_LABELLED, 5), TOXIC},
        {COPY},
        {REWRAPPED},
        {LEAK},
    ]
    changed_rows = [
        row
        for row in rows(docs_df.select("doc_id", "text", "n_chars"))
        if row[1] != original_texts[row[0]]
    ]
    expected_text = original_texts[SHARES_A_LINE].partition("\n")[2]
    assert changed_rows == [(SHARES_A_LINE, expected_text, len(expected_text))]
    assert ids(corpus_pipeline.run(spark, corpus)) == ids(docs_df)


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus, name, stage
):
    # Shift IDs past the labelled range so no edge-case row is treated as a toxic training example.
    shifted_rows = [
        (doc_id and doc_id + 1_000, *fields) for doc_id, *fields in EDGE_CASE_ROWS
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(shifted_rows, DOCUMENT_SCHEMA)
    )
    result_df = stage(spark, docs_df, corpus)
    assert stage(spark, docs_df.limit(0), corpus).collect() == []
    if stage is corpus_pipeline.pack:
        assert result_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)
    else:
        # Near-deduplication keeps one of the four blank texts and one of the two duplicate rows.
        n_dropped = 4 if name == "simhash_near_dedup" else 0
        output_rows = rows(result_df)
        input_rows = rows(docs_df)
        assert result_df.dtypes == docs_df.dtypes
        assert len(output_rows) == len(input_rows) - n_dropped
        assert all(row in input_rows for row in output_rows)
