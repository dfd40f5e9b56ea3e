"""Quality rules: per-document text metrics and per-host boilerplate removal."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    trim,
    when,
    xxhash64,
)

from logwarden.llm.documents import (
    annotate,
    join_annotations,
    explode_lines,
    sanitized_text,
    remove_lines,
)
from logwarden.llm.spans import (
    NON_WHITESPACE_PATTERN,
    SpanHasher,
    Words,
    extract_substrings,
    find_words,
    lengths_to_parent_indices,
    to_struct_array,
)
from logwarden.llm.tasks import stored, text_udf
from logwarden.operators.frames import with_column_once
from logwarden.operators.joins import salted_join
from logwarden.storage.scratch import materialize

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW_WORDS = 5
_METRICS_SCHEMA = "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long>"


def _dictionary_encode_per_text(
    strings: pa.Array, text_indices: np.ndarray
) -> np.ndarray:
    """Encode strings as integers, with one code per distinct (text, string) pair."""
    return text_indices * len(strings) + strings.dictionary_encode().indices.to_numpy()


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    return pc.is_in(values, pa.array(duplicates)).to_numpy(zero_copy_only=False)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    nonblank = np.flatnonzero(pc.match_substring_regex(lines, NON_WHITESPACE_PATTERN))
    text_indices = lengths_to_parent_indices(lines_per_text.value_lengths().to_numpy())[
        nonblank
    ]
    _, first_indices = np.unique(
        _dictionary_encode_per_text(lines.take(nonblank), text_indices),
        return_index=True,
    )
    return np.bincount(np.delete(text_indices, first_indices), minlength=len(texts))


def _count_repeat_words(words: Words) -> np.ndarray:
    normalized = words.spaced()
    first, last = words.windows(_REPEAT_WINDOW_WORDS)
    starts = normalized.starts[first]
    ends = normalized.ends[last]
    text_indices = words.owner[first]
    candidates = np.flatnonzero(
        _duplicate_mask(SpanHasher(normalized.data)(starts, ends, seed=text_indices))
    )
    ngrams = extract_substrings(normalized.data, starts[candidates], ends[candidates])
    duplicates = candidates[
        _duplicate_mask(_dictionary_encode_per_text(ngrams, text_indices[candidates]))
    ]
    return words.totals(words.covered(first[duplicates], last[duplicates]))


def _compute_quality_metrics(texts: pa.Array) -> pa.StructArray:
    words = find_words(texts, NON_WHITESPACE_PATTERN)
    n_spaces = np.diff(words.offsets) - words.totals(words.ends - words.starts)
    symbol_offsets = np.flatnonzero(np.isin(np.arange(256), list(_SYMBOLS))[words.data])
    return to_struct_array(
        n_words=words.counts,
        word_chars=pc.utf8_length(texts).to_numpy() - n_spaces,
        n_symbols=np.diff(np.searchsorted(symbol_offsets, words.offsets)),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeat_words(words),
    )


def add_quality_metrics(
    docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Add per-document quality metrics. Words are split on ASCII whitespace, and a null text has no words.

    - ``n_words`` and ``word_chars``: number of words and of code points in those words;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line in the text;
    - ``n_repeat_words``: words covered by any 5-gram that occurs more than once in the text;
    - ``base_failed``: true if there are fewer than ``min_words`` words or over ``max_repeat_percent`` are repeated.
    """
    metrics_df = annotate(
        docs,
        text_udf(docs.sparkSession, _compute_quality_metrics, _METRICS_SCHEMA)(
            sanitized_text()
        ),
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting per-host boilerplate and flagging documents with too little remaining text.

    A line is removed if it appears in more than ``max_documents`` of the host's documents, or in more than
    both ``few_documents`` and ``max_share`` of them. A document must retain at least ``min_words`` words
    and ``min_kept_share`` of its words. A value equal to a threshold passes.
    """

    max_documents: int = 20
    few_documents: int = 2
    max_share: float = 0.05
    min_words: int = 10
    min_kept_share: float = 0.25


def _normalise_line(line: Column) -> Column:
    """Lowercase a line, replace each number with 0, and collapse word separators to single spaces."""
    words = regexp_replace(
        lower(line), r"[^\p{L}\p{M}\p{N}]{2,}|[^\p{L}\p{M}\p{N} ]", " "
    )
    return regexp_replace(trim(words), r"\p{N}+", "0")


@stored
def _find_frequent_lines(
    docs: DataFrame, host: str, limits: BoilerplateThresholds
) -> DataFrame:
    """Return ``frequent_lines``, ``n_words`` and ``n_kept_words`` for each ``document`` that contains words."""
    line = col("line")
    lines = materialize(
        with_column_once(
            explode_lines(docs, xxhash64(host).alias("host")),
            "line",
            _normalise_line(line),
        )
        .filter(line != "")
        .withColumns({"line": xxhash64(line), "n_words": size(split(line, " "))})
        .distinct()
    )
    n_documents = col("n_documents")
    n_host_documents = col("n_host_documents")
    candidate_lines = materialize(
        lines.groupBy("host", "line")
        .agg(count_distinct("document").alias("n_documents"))
        .filter(n_documents > min(limits.few_documents, limits.max_documents))
    )
    host_counts = lines.groupBy("host").agg(
        count_distinct("document").alias("n_host_documents")
    )
    frequent_lines = (
        salted_join(candidate_lines, host_counts, ["host"], "line")
        .filter(
            (n_documents > limits.max_documents)
            | (n_documents > limits.max_share * n_host_documents)
        )
        .select("host", "line", lit(True).alias("is_frequent"))
    )
    return (
        salted_join(lines, frequent_lines, ["host", "line"], "document", "left")
        .groupBy("document")
        .agg(
            collect_list(when(col("is_frequent"), col("line_no"))).alias(
                "frequent_lines"
            ),
            F.sum("n_words").alias("n_words"),
            F.sum(when(col("is_frequent"), 0).otherwise(col("n_words"))).alias(
                "n_kept_words"
            ),
        )
    )


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove lines from ``text`` that appear in too many documents from the same ``host``.

    Line comparison ignores case, punctuation and numeric values. Lines without a letter or number are
    never removed. Each document is counted once per line, regardless of duplicate lines or rows. Rows
    with a null host are grouped as one host, and a host's total includes only documents with words.

    Returns all input rows with ``n_removed_lines``, ``n_kept_words`` and ``is_depleted`` added. Texts that
    are null or contain no words are left unchanged and flagged as depleted.
    """

    def build_output_columns(line_stats: Column) -> dict[str, Column]:
        n_removed = coalesce(array_size(line_stats["frequent_lines"]), lit(0))
        n_kept = coalesce(line_stats["n_kept_words"], lit(0))
        has_enough_words = (n_kept >= limits.min_words) & (
            n_kept >= limits.min_kept_share * line_stats["n_words"]
        )
        return {
            "text": remove_lines(when(n_removed > 0, line_stats["frequent_lines"])),
            "n_removed_lines": n_removed,
            "n_kept_words": n_kept,
            "is_depleted": ~coalesce(has_enough_words, lit(False)),
        }

    return join_annotations(
        docs, _find_frequent_lines(docs, host, limits), build_output_columns
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Apply ``add_quality_metrics``, then ``remove_frequent_lines``, and set ``kept`` for documents that pass both."""
    cleaned_df = remove_frequent_lines(add_quality_metrics(docs), host, limits)
    return cleaned_df.withColumn("kept", ~col("base_failed") & ~col("is_depleted"))
