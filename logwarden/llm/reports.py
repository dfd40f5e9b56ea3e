"""Reports that run each operator with its production settings on a corpus directory of Parquet tables."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from logwarden.llm.decontamination import find_contamination
from logwarden.llm.language_id import fit_language_model, identify_languages
from logwarden.llm.licenses import scan_licenses
from logwarden.llm.line_dedup import remove_repeated_lines
from logwarden.llm.packing import pack_pieces
from logwarden.llm.pseudonyms import pseudonymize
from logwarden.llm.quality import apply_quality_rules
from logwarden.llm.simhash import simhash_groups
from logwarden.llm.tasks import configure_session
from logwarden.llm.tokens import tokenize_into_pieces
from logwarden.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from logwarden.sources.archive import table_path

TOKENIZER_NAME = "word_bpe_49k.json"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.logwarden.pseudonym.secret"
_DEMO_KEY = "a published key, for trial runs only"


def read_corpus_table(
    spark: SparkSession, corpus: str, name: str = "documents"
) -> DataFrame:
    """Read a table from the corpus directory: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return configure_session(spark).read.parquet(table_path(corpus, name))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Documents with a null ID belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's benchmark overlap, with the count and a hash of the matching item IDs."""
    contamination_df = find_contamination(
        read_corpus_table(spark, corpus), read_corpus_table(spark, corpus, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's quality metrics and whether enough text remains after removing source boilerplate."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = apply_quality_rules(read_corpus_table(spark, corpus))
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "n_removed_lines", "n_kept_words"
    )


def document_licenses(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the licenses declared in each document."""
    return scan_licenses(read_corpus_table(spark, corpus)).select(
        "doc_id", "licenses", "category", "sentence_ids"
    )


def pseudonymized_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key from the Spark session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can restore these pseudonyms",
            stacklevel=2,
        )
    pseudonymized_df = pseudonymize(
        read_corpus_table(spark, corpus), (key or _DEMO_KEY).encode()
    )
    return pseudonymized_df.select("doc_id", "text", "n_pii", "pii_spans")


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` fold."""
    docs = read_corpus_table(spark, corpus)
    is_held_out = _in_fold(2, 4)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def corpus_toxicity_model(docs: DataFrame, corpus: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus labels, excluding the 20% held-out fold."""
    return fit_toxicity_model(
        docs,
        read_corpus_table(docs.sparkSession, corpus, "labels").filter(~_in_fold(0, 5)),
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's toxicity score and toxic spans, using a model trained without ``held_out`` labels."""
    docs = read_corpus_table(spark, corpus)
    scored_df = score_toxicity(docs, corpus_toxicity_model(docs, corpus))
    return scored_df.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted", "toxic_spans"
    )


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(read_corpus_table(spark, corpus))


def deduplicated_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, and report the locations of the retained occurrences."""
    deduplicated_df = remove_repeated_lines(read_corpus_table(spark, corpus))
    return deduplicated_df.select("doc_id", "text", "n_removed_lines", "removed_lines")


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces and add ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return tokenize_into_pieces(docs, tokenizer_file).withColumn(
        "ids_crc32", crc32("token_ids")
    )


def packing_plan(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each piece's sequence ID and offset after packing into 2,048-token training sequences."""
    return pack_pieces(
        checksummed_pieces(read_corpus_table(spark, corpus), tokenizer_dir).drop(
            "token_ids"
        )
    )
