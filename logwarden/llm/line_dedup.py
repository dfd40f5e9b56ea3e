"""Corpus-wide removal of duplicate and near-duplicate lines, matched by edit distance using ``edit_join``."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    endswith,
    every,
    first,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    size,
    sort_array,
    startswith,
    struct,
    unhex,
    when,
)

from logwarden.llm.documents import join_annotations, explode_lines, remove_lines
from logwarden.llm.edit_join import build_line_edges
from logwarden.llm.postings import add_component_representative
from logwarden.llm.tasks import stored
from logwarden.operators.joins import salted_join
from logwarden.storage.scratch import materialize

_TRIM_CHARS = " \t\r"


def _trim_line(line: Column) -> Column:
    """Trim ``_TRIM_CHARS`` from a line, checking its ends first because ``btrim`` scans the whole line."""
    trim_conditions = [
        has_affix(line, lit(char))
        for has_affix in (startswith, endswith)
        for char in _TRIM_CHARS
    ]
    return when(reduce(or_, trim_conditions), btrim(line, lit(_TRIM_CHARS))).otherwise(
        line
    )


@stored
def _find_duplicate_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return one row per ``document`` that has duplicate lines to remove, listed in ``repeats``."""
    lines = (
        explode_lines(docs)
        .select(
            struct("document", "line_no").alias("place"),
            _trim_line(col("line")).alias("line"),
        )
        .filter(col("line") != "")
        .withColumn("digest", unhex(md5("line")))
    )
    # Exact duplicates are combined before the shuffle and enter the similarity join as a single node.
    distinct_lines = materialize(
        lines.groupBy("digest")
        .agg(
            first("line").alias("line"),
            F.min("place").alias("first"),
            count("*").alias("n_copies"),
        )
        .withColumns({"node": monotonically_increasing_id(), "n_chars": length("line")})
    )
    clusters = add_component_representative(
        distinct_lines.drop("line"),
        build_line_edges(distinct_lines, max_edits, full_chars=min_chars),
    )
    n_duplicates = col("n_copies") - (col("first") == col("earliest")).cast("long")
    duplicates = materialize(
        clusters.filter(n_duplicates > 0).select(
            "digest", "earliest", "n_chars", n_duplicates.alias("n")
        )
    )
    duplicates_per_cluster = duplicates.groupBy("earliest").agg(
        F.sum("n").alias("n_in_class")
    )
    flagged_duplicates = salted_join(
        duplicates, duplicates_per_cluster, ["earliest"], "digest"
    ).select(
        "digest",
        "earliest",
        (col("n_in_class") * col("n_chars") < min_chars).alias("may_be_chance"),
    )
    duplicate_struct = struct(
        "place.line_no",
        col("earliest.document.doc_id").alias("kept_doc_id"),
        col("earliest.line_no").alias("kept_line_no"),
    )
    return (
        salted_join(
            materialize(lines.drop("line")), flagged_duplicates, ["digest"], "place"
        )
        .filter(col("place") != col("earliest"))
        .groupBy("place.document")
        .agg(
            sort_array(collect_set(duplicate_struct)).alias("repeats"),
            every("may_be_chance").alias("is_clean"),
        )
        .filter(~col("is_clean"))
        .drop("is_clean")
    )


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 3, min_chars: int = 30
) -> DataFrame:
    """Deduplicate the lines of ``text`` across the corpus, keeping the earliest in each near-duplicate cluster.

    Text is split on line feeds and lines are compared by code point, ignoring leading and trailing spaces, tabs
    and carriage returns. Blank lines are kept. Two lines match if their edit distance is at most ``max_edits``.
    If the shorter has fewer than ``min_chars`` characters, the threshold is scaled proportionally and rounded
    down, so very short lines must match exactly. A cluster is a connected component of matching lines, and its
    first line in its earliest document is kept.

    A duplicate is treated as coincidental if its length times its cluster's corpus-wide duplicate count is below
    ``min_chars``. A document with only coincidental duplicates keeps them; otherwise all its duplicates are removed.

    Adds ``n_removed_lines`` and ``removed_lines``, which holds each removed line's zero-based ``line_no`` and the
    ``kept_doc_id`` and ``kept_line_no`` of its cluster's retained line. All input rows are returned. Text with no
    lines removed, including null text, is unchanged, and duplicate rows are not deduplicated against each other.
    """
    if min_chars <= 2 * max_edits:
        raise ValueError(
            "min_chars must be over twice max_edits, so that no segment is empty"
        )
    duplicate_lines = _find_duplicate_lines(docs, max_edits, min_chars)

    def build_columns(annotation: Column) -> dict[str, Column]:
        removed_lines = coalesce(annotation["repeats"], array())
        text = remove_lines(annotation["repeats"]["line_no"])
        return {
            "text": text,
            "n_removed_lines": size(removed_lines),
            "removed_lines": removed_lines,
        }

    return join_annotations(docs, duplicate_lines, build_columns)
