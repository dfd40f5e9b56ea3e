"""Vocabulary fitting on the labelled corpus and count vectorization of documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    get,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from logwarden.functions.text import WORD_TOKEN_PATTERN, tokenize_payload
from logwarden.operators.frames import with_column_once
from logwarden.operators.joins import lookup_join
from logwarden.operators.ordering import with_global_row_number


def labelled_examples(corpus: DataFrame) -> DataFrame:
    """Return the corpus rows that have both a ``payload`` and a ``class_label``."""
    return corpus.dropna(subset=["payload", "class_label"])


def term_frequencies(
    documents: DataFrame, keep_cols: Sequence[str], pattern: str = WORD_TOKEN_PATTERN
) -> DataFrame:
    """Return one row per document and ``term`` in its ``payload``, with the count ``n`` and ``keep_cols``.

    A document without tokens yields one row with a null term. Each document's tokens are sorted and
    run-length encoded, which counts them without a shuffle.
    """
    tokens = col("_tokens")
    run_ends = col("_run_ends")
    run_end_markers = transform(
        tokens, lambda token, i: when(~token.eqNullSafe(get(tokens, i + 1)), i)
    )
    term_counts = transform(
        run_ends,
        lambda end, i: struct(
            get(tokens, end).alias("term"),
            (end - coalesce(get(run_ends, i - 1), lit(-1))).cast("bigint").alias("n"),
        ),
    )
    return (
        with_column_once(
            documents, "_tokens", sort_array(tokenize_payload("payload", pattern))
        )
        .withColumn("_run_ends", array_compact(run_end_markers))
        .select(*keep_cols, inline_outer(term_counts))
    )


def fit_vocabulary(examples: DataFrame, pattern: str = WORD_TOKEN_PATTERN) -> DataFrame:
    """Return every ``term`` with its total count ``n`` and document frequency ``n_examples``, with no cutoff."""
    frequencies = term_frequencies(examples, [], pattern).dropna()
    return frequencies.groupBy("term").agg(
        F.sum("n").alias("n"), count("*").alias("n_examples")
    )


def index_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Add ``term_index``, each term's zero-based index in code-point order."""
    return with_global_row_number(vocabulary, ["term"], "term_index").withColumn(
        "term_index", col("term_index") - 1
    )


def count_vectorize(
    documents: DataFrame,
    vocabulary: DataFrame,
    ids: Sequence[str],
    pattern: str = WORD_TOKEN_PATTERN,
) -> DataFrame:
    """Return each document's ``term_frequencies``, excluding out-of-vocabulary terms."""
    known_terms = lookup_join(
        term_frequencies(documents, ids, pattern),
        vocabulary.select("term"),
        ["term"],
        "left_semi",
    )
    return known_terms.select(*ids, "term", "n")
