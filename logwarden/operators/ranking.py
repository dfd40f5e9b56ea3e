"""Top-k, latest-row and ranking operators, applied globally or per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, struct

from logwarden.functions.metrics import signed_log
from logwarden.operators.joins import lookup_join
from logwarden.operators.ordering import running_total

_BLOCKS_PER_LOG_UNIT = 64


def top_rows(
    df: DataFrame, k: int, order: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per key, with a one-based row number in ``place``.

    Each task keeps at most ``k`` rows per key before the shuffle, so skewed keys cost no more
    than other keys.
    """
    candidates = df if keys else df.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return candidates.withColumn("place", row_number).filter(col("place") <= k)


def tail_rows(
    df: DataFrame, n: int, order: str = "seq", keys: Sequence[str] = ()
) -> DataFrame:
    """Return the last ``n`` rows per key, where ``place`` 1 is the last row."""
    return top_rows(df, n, [desc(order)], keys)


def latest_row(
    df: DataFrame, keys: Sequence[str] = (), order: Sequence[str] = ("ts", "seq")
) -> DataFrame:
    """Return the latest row per key by ``order``, with nulls sorting lowest. Empty input returns no rows."""
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order, *value_cols)).alias("_row"))
        .filter(col("_row").isNotNull())
        .select(*keys, "_row.*")
        .select(*df.columns)
    )


def with_descending_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater ``value_col``, or null for null values.

    Only the distinct values are sorted, in blocks on a logarithmic scale, which suits counts and sizes.
    """
    value_counts = (
        df.dropna(subset=[value_col]).groupBy(value_col).agg(count("*").alias("_ties"))
    )
    block = -floor(signed_log(col(value_col)) * _BLOCKS_PER_LOG_UNIT)
    ranked = running_total(
        value_counts, [], [desc(value_col)], block, {"_through": col("_ties")}
    )
    return lookup_join(
        df,
        ranked.select(value_col, (col("_through") - col("_ties") + 1).alias(rank_col)),
        [value_col],
    )
