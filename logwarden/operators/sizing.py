"""Shuffle partition sizing based on the estimated in-memory size of the rows.

Spark sizes tasks by compressed bytes and never exceeds the session's configured shuffle partition count.
Log lines compress well, so a task that sorts or groups them would need many times its input size in memory.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StringType, StructType

BYTES_PER_TASK = 64 * 2**20
# Per-row memory overhead in a sort or hash table, excluding string data.
_ROW_OVERHEAD_BYTES = 160
_BUCKETS = 4096
# A bucket is skewed if it exceeds the mean bucket size by this factor.
_SKEW_FACTOR = 16


def _string_columns(parent: DataFrame | Column, schema: StructType) -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, StringType):
            yield parent[field.name]
        elif isinstance(field.dataType, StructType):
            yield from _string_columns(parent[field.name], field.dataType)


def row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row, in bytes."""
    string_sizes = map(octet_length, _string_columns(rows, rows.schema))
    return sum(
        (coalesce(size, lit(0)) for size in string_sizes),
        lit(_ROW_OVERHEAD_BYTES).cast("bigint"),
    )


def total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate expression that sums ``row_bytes``; it is 0 for empty input."""
    return coalesce(F.sum(row_bytes(rows)), lit(0))


def fits_one_task(n_bytes: int) -> bool:
    """Check whether ``n_bytes`` fits in a single task, so that no repartitioning is needed."""
    return n_bytes <= BYTES_PER_TASK


def deal_out(rows: DataFrame, key: str | Sequence[str], n_bytes: int) -> DataFrame:
    """Repartition by a non-skewed key into enough partitions for ``n_bytes``, as estimated by ``row_bytes``."""
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / BYTES_PER_TASK),
    )
    return rows.repartition(n_partitions, *([key] if isinstance(key, str) else key))


def aggregate_duplicates(
    rows: DataFrame, key: str, group_cols: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Aggregate rows by ``group_cols``, which must include the high-cardinality column ``key``.

    Map-side aggregation saves little on mostly unique rows and makes each task hold its entire input, so
    rows are repartitioned first. Only skewed hash buckets are aggregated before the shuffle, which avoids
    sending every duplicate of a hot key to one task. The input is scanned several times, so materialize it.
    """
    bucket = pmod(xxhash64(key), lit(_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).agg(total_bytes(rows)).collect())
    n_bytes = sum(bucket_sizes.values())
    if fits_one_task(n_bytes):
        return rows.groupBy(*group_cols).agg(agg_expr)
    is_skewed = bucket.isin(
        [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size * _BUCKETS > _SKEW_FACTOR * n_bytes
        ]
    )
    non_skewed, skewed = (
        subset.groupBy(*group_cols).agg(agg_expr)
        for subset in (
            deal_out(rows.filter(~is_skewed), key, n_bytes),
            rows.filter(is_skewed),
        )
    )
    return non_skewed.union(skewed)


def count_duplicates(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return each distinct row with its occurrence count in column ``name``, using ``aggregate_duplicates``."""
    return aggregate_duplicates(rows, key, rows.columns, count("*").alias(name))
