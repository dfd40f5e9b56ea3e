"""Helpers for keying documents and adding result columns to DataFrames with arbitrary extra columns."""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from logwarden.operators.frames import with_column_once

type Results = Callable[[Column], Mapping[str, Column]]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Return a non-null key that identifies documents and sorts them from earliest to latest."""
    return struct(
        isnull("doc_id").alias("has_no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def annotate(
    docs: DataFrame, annotation: Column, build_columns: Results | None = None
) -> DataFrame:
    """Evaluate a struct once per row and add the columns ``build_columns`` derives from it (default: its fields)."""
    temp_col = unused_column_name(docs)
    annotated_df = with_column_once(docs, temp_col, annotation)
    fields = {
        field: col(temp_col)[field]
        for field in annotated_df.schema[temp_col].dataType.names
    }
    return annotated_df.withColumns(
        build_columns(col(temp_col)) if build_columns else fields
    ).drop(temp_col)


def join_annotations(
    docs: DataFrame, annotations: DataFrame, build_columns: Results
) -> DataFrame:
    """Left join ``annotations`` to ``docs`` and add the columns ``build_columns`` derives from each annotation.

    The annotation struct is null for unmatched documents. ``annotations`` must be materialized and have
    unique document keys in its ``document`` column.
    """
    join_key = unused_column_name(docs)
    keyed_df = docs.withColumn(join_key, document_key())
    temp_col = unused_column_name(keyed_df)
    lookup_df = annotations.select(
        col("document").alias(join_key),
        struct(*annotations.drop("document").columns).alias(temp_col),
    )
    # Use a shuffle hash join built on the narrow side to avoid sorting the document text.
    return (
        keyed_df.join(lookup_df.hint("shuffle_hash"), join_key, "left")
        .withColumns(build_columns(col(temp_col)))
        .drop(join_key, temp_col)
    )


def explode_lines(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Split each ``document`` on line feeds into one row per ``line``, with a zero-based ``line_no``."""
    keyed_df = docs.select(
        document_key().alias("document"), *extra_cols, sanitized_text().alias("text")
    )
    return keyed_df.select(
        *keyed_df.columns[:-1], posexplode(split("text", "\n")).alias("line_no", "line")
    )


def remove_lines(line_numbers: Column) -> Column:
    """Return ``text`` with the given lines removed, or unchanged if ``line_numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Wrap in a single-element array so the text is split once rather than once per remaining line.
    filtered_text = transform(
        array(split(sanitized_text(), "\n")), join_remaining_lines
    )[0]
    return when(line_numbers.isNotNull(), filtered_text).otherwise(col("text"))
