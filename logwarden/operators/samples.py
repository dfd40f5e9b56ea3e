"""Operations common to all typed metric series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, timestamp_seconds, unix_seconds

from logwarden.functions.metrics import is_finite
from logwarden.operators.windows import merge_spans_by_slot


def is_valid_sample(value_col: str) -> Column:
    """Check that a sample has a non-null ``ts`` and a finite value. The result is never null."""
    return (
        col("ts").isNotNull() & col(value_col).isNotNull() & is_finite(col(value_col))
    )


def valid_samples(samples: DataFrame, value_col: str) -> DataFrame:
    """Keep samples with a non-null ``ts`` and a finite value."""
    return samples.filter(is_valid_sample(value_col))


def count_samples(samples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows per key as ``n``, including rows with nulls."""
    return samples.groupBy(*keys).agg(count("*").alias("n"))


def incremental_new_rows(df: DataFrame, after_seq: int | None) -> DataFrame:
    """Return rows with ``seq`` above the high-water mark ``after_seq``, or all rows if it is None."""
    return df if after_seq is None else df.filter(col("seq") > after_seq)


def append_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Append a batch of new records to the history without deduplicating."""
    return history.unionByName(batch.select(*history.columns))


def find_gaps(
    samples: DataFrame, keys: Sequence[str], threshold_s: int = 300
) -> DataFrame:
    """Find gaps longer than ``threshold_s`` seconds between consecutive samples of each series."""
    second = unix_seconds("ts")
    spans = samples.select(
        *keys, second.alias("first_second"), second.alias("last_second")
    )
    return (
        merge_spans_by_slot(spans, keys, threshold_s)
        .select(
            *keys,
            timestamp_seconds("reached").alias("gap_start"),
            timestamp_seconds("first_second").alias("gap_end"),
            (col("first_second") - col("reached")).alias("gap_s"),
        )
        .filter(col("gap_s") > threshold_s)
    )
