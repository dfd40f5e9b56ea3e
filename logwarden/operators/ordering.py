"""Ordered window computations that distribute each key across multiple tasks.

A regular window sorts each key in a single task. These operators split the sort order into blocks: one
window runs within each key and block, and a second, small window over per-block summaries carries state
from preceding blocks. ``block`` is any column that is non-decreasing in sort order. Keys must not be null.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    floor,
    from_json,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)

from logwarden.operators.joins import lookup_join
from logwarden.session import shuffle_partitions
from logwarden.storage.scratch import materialize

POSITIONS_PER_BLOCK = 2**18
_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 16_384
_SAMPLES_PER_BLOCK = 20
_MIN_SAMPLES = 500


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _numeric_array_literal(
    numbers: Sequence[float], element_type: str = "double"
) -> Column:
    return from_json(lit(json.dumps(list(numbers))), f"array<{element_type}>")


def quantile_boundaries(
    df: DataFrame, position: Column, n_blocks: int | None = None
) -> list[float]:
    """Return boundaries that split a numeric column into blocks of similar row counts, for any distribution.

    Defaults to a few blocks per shuffle partition. Boundaries are estimated from a sample of bounded
    size; they affect only load balancing, never results.
    """
    n_blocks = n_blocks or min(
        _BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession), _MAX_BLOCKS
    )
    sample_size = max(_SAMPLES_PER_BLOCK * n_blocks, _MIN_SAMPLES)
    sampled = df.select(position.cast("double")).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    values = sorted(value for (value,) in sampled.dropna().collect())
    return (
        [values[len(values) * i // n_blocks] for i in range(1, n_blocks)]
        if values
        else []
    )


def block_number(position: Column, cuts: Sequence[float]) -> Column:
    """Count the sorted boundaries in ``cuts`` that are at or below ``position``, using binary search."""
    position, boundaries = position.cast("double"), _numeric_array_literal(cuts)
    strides = _numeric_array_literal(
        [2**power for power in reversed(range(len(cuts).bit_length()))], "int"
    )

    def search_step(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            position >= try_element_at(boundaries, next_index), next_index
        ).otherwise(index)

    return aggregate(strides, lit(0), search_step)


def quantile_block(df: DataFrame, position: Column) -> Column:
    """Return a column's ``block_number`` based on its own ``quantile_boundaries``."""
    return block_number(position, quantile_boundaries(df, position))


def fixed_width_block(position: Column) -> Column:
    """Assign integers that are unique per key to fixed-width blocks, without scanning the data."""
    return floor(position / POSITIONS_PER_BLOCK)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each named expression in ``amounts``."""
    block_window = _cumulative_frame(
        Window.partitionBy(*keys, "_block").orderBy(*order)
    )
    with_block = df.withColumn("_block", block)
    preceding_blocks = _preceding_frame(Window.partitionBy(*keys).orderBy("_block"))
    offset = struct(
        *(
            coalesce(F.sum(name).over(preceding_blocks), lit(0)).alias(name)
            for name in amounts
        )
    )
    offsets = (
        with_block.groupBy(*keys, "_block")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(*keys, "_block", offset.alias("_offset"))
    )
    totals = {
        name: col("_offset")[name] + F.sum(amount).over(block_window)
        for name, amount in amounts.items()
    }
    return (
        with_block.join(offsets, [*keys, "_block"], "left")
        .withColumns(totals)
        .select(*df.columns, *amounts)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    name: str,
) -> DataFrame:
    """Add a one-based row number within each key."""
    return running_total(df, keys, order, block, {name: lit(1)})


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based row number, globally or within each key, ordered by columns of any type."""
    # Range boundaries are sampled, so materialize the partitions to keep them consistent across both reads.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    return with_row_number(partitioned, keys, order, col("_range"), name).drop("_range")


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column, value: str
) -> DataFrame:
    """Fill each null in ``value`` with the last preceding non-null value for the same key."""
    with_block = df.withColumn("_block", block)
    preceding_blocks = _preceding_frame(Window.partitionBy(*keys).orderBy("_block"))
    block_window = _cumulative_frame(
        Window.partitionBy(*keys, "_block").orderBy(*order)
    )
    carried_values = (
        with_block.groupBy(*keys, "_block")
        .agg(max_by(value, when(col(value).isNotNull(), struct(*order))).alias("_last"))
        .select(
            *keys,
            "_block",
            last("_last", ignorenulls=True).over(preceding_blocks).alias("_inherited"),
        )
    )
    filled = coalesce(last(value, ignorenulls=True).over(block_window), "_inherited")
    return (
        with_block.join(carried_values, [*keys, "_block"], "left")
        .withColumn(value, filled)
        .select(*df.columns)
    )


def running_break_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    state: Column,
    is_break: Callable[[Column, Column], Column],
    name: str,
) -> DataFrame:
    """Add a per-key running count of breaks, including the current row.

    ``is_break(previous, current)`` compares the ``state`` of consecutive rows; ``previous`` is null
    for a key's first row. Rows with a null state are skipped in the comparison.
    """

    def break_flag(previous: Column, current: Column) -> Column:
        return when(current.isNotNull() & is_break(previous, current), 1).otherwise(0)

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    current = col("_state")
    previous = col("_previous")
    with_previous = df.withColumns({"_block": block, "_state": state}).withColumn(
        "_previous",
        last(current, ignorenulls=True).over(_preceding_frame(block_window)),
    )
    # A block's first row has no predecessor in its window, so boundary breaks come from the block summaries.
    inner_break = when(previous.isNotNull(), break_flag(previous, current)).otherwise(0)
    with_counts = materialize(
        with_previous.withColumn(
            "_inner", F.sum(inner_break).over(_cumulative_frame(block_window))
        )
    )
    sort_key = when(current.isNotNull(), struct(*order))
    preceding_blocks = _preceding_frame(Window.partitionBy(*keys).orderBy("_block"))
    boundary_break = col("_opening")
    inner_count = col("_inner")
    offsets = (
        with_counts.groupBy(*keys, "_block")
        .agg(
            min_by(current, sort_key).alias("_first"),
            max_by(current, sort_key).alias("_last"),
            F.max(inner_count).alias("_inner"),
        )
        .withColumn(
            "_opening",
            break_flag(
                last("_last", ignorenulls=True).over(preceding_blocks), col("_first")
            ),
        )
        .select(
            *keys,
            "_block",
            boundary_break,
            F.sum(boundary_break + inner_count)
            .over(preceding_blocks)
            .alias("_earlier"),
        )
    )
    has_state = coalesce(current, previous).isNotNull()
    total = (
        coalesce("_earlier", lit(0))
        + when(has_state, boundary_break).otherwise(0)
        + inner_count
    )
    return with_counts.join(offsets, [*keys, "_block"], "left").select(
        *df.columns, total.alias(name)
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    block: Column,
    percents: Mapping[str, int],
    weight: Column | int = 1,
) -> DataFrame:
    """Compute the count ``n`` and each named percentile per key, using the nearest rank ceil(p * n / 100).

    Per-block counts identify the blocks that contain the target ranks, so only the values in those
    blocks are sorted.
    """
    with_block = df.select(
        *keys, value, block.alias("_block"), lit(weight).alias("_weight")
    )
    n, cumulative_count = col("n"), col("_passed")

    def reaches_percentile(count: Column, percent: int) -> Column:
        return count * 100 >= n * percent

    def contains_percentile(percent: int) -> Column:
        return reaches_percentile(cumulative_count, percent) & ~reaches_percentile(
            cumulative_count - col("_size"), percent
        )

    target_blocks = (
        with_block.groupBy(*keys, "_block")
        .agg(F.sum("_weight").alias("_size"))
        .withColumn("n", F.sum("_size").over(Window.partitionBy(*keys)))
        .withColumn(
            "_passed",
            F.sum("_size").over(
                _cumulative_frame(Window.partitionBy(*keys).orderBy("_block"))
            ),
        )
        .filter(
            array_contains(array(*map(contains_percentile, percents.values())), True)
        )
        .select(
            *keys, "_block", "n", (cumulative_count - col("_size")).alias("_offset")
        )
    )
    block_window = _cumulative_frame(Window.partitionBy(*keys, "_block").orderBy(value))
    return (
        lookup_join(with_block, target_blocks, [*keys, "_block"], "inner")
        .groupBy(*target_blocks.columns, value)
        .agg(F.sum("_weight").alias("_size"))
        .withColumn("_passed", col("_offset") + F.sum("_size").over(block_window))
        .groupBy(*keys, "n")
        .agg(
            *(
                F.min(when(reaches_percentile(cumulative_count, p), col(value))).alias(
                    name
                )
                for name, p in percents.items()
            )
        )
    )
