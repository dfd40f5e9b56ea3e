"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and ``sf_dir``, the corpus directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns,
regardless of their names. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from logwarden.llm.decontamination import drop_contaminated
from logwarden.llm.line_dedup import remove_repeated_lines
from logwarden.llm.packing import pack_pieces
from logwarden.llm.reports import (
    checksummed_pieces,
    corpus_toxicity_model,
    read_corpus_table,
)
from logwarden.llm.simhash import drop_near_duplicates
from logwarden.llm.toxicity import drop_toxic
from logwarden.storage.scratch import materialize


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, corpus_toxicity_model(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update ``n_chars`` for modified documents, and drop any that become blank."""
    deduplicated_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    has_removed_lines = col("n_removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(has_removed_lines, length("text")).otherwise(col("row.n_chars")),
        )
    filtered_df = deduplicated_df.filter(~has_removed_lines | col("text").rlike(r"\S"))
    return filtered_df.select(*(row[name].alias(name) for name in docs.columns))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the earliest document per near-duplicate group (SimHash Hamming distance <= 4).

    All blank documents form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its ``token_ids`` and position in a sequence of at most 2,048 tokens."""
    return pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
