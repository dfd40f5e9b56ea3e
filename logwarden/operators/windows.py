"""Time-range windows and gap-based sessionization for series of any length.

Callers must pre-aggregate to one row per key and epoch second, in a column named ``second``. Rows are
then bucketed by time, so a window partition holds only a few thousand rows even for a hot key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from logwarden.functions.times import HOUR, time_bucket_index
from logwarden.operators.joins import lookup_join

_BUCKET_TO_WINDOW_RATIO = 6


def with_range_windows(
    per_second_df: DataFrame,
    keys: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``back`` seconds back and ``ahead`` seconds ahead.

    ``build_columns`` receives a window ordered by ``second``. Rows near a bucket boundary are replicated
    into the adjacent bucket to complete its window frames; the replicas are dropped afterwards.
    """
    bucket_width = max(HOUR, _BUCKET_TO_WINDOW_RATIO * (back + ahead))
    second = col("second")
    buckets = sequence(
        time_bucket_index(second - ahead, bucket_width),
        time_bucket_index(second + back, bucket_width),
    )
    window = Window.partitionBy(*keys, "_bucket").orderBy(second)
    return (
        per_second_df.withColumn("_bucket", explode(buckets))
        .withColumns(dict(build_columns(window)))
        .filter(col("_bucket") == time_bucket_index(second, bucket_width))
        .drop("_bucket")
    )


def range_sum(
    value_col: Column | str, window: WindowSpec, start: int, end: int
) -> Column:
    """Sum an integer column over [t + start, t + end], returning 0 for an empty range.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums gives the
    same result in constant time per row.
    """

    def cumulative_sum(offset: int) -> Column:
        return coalesce(
            F.sum(value_col).over(
                window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            lit(0),
        )

    return cumulative_sum(end) - cumulative_sum(start - 1)


def range_mean(
    total_col: str, count_col: str, window: WindowSpec, start: int, end: int
) -> Column:
    """Compute the mean over [t + start, t + end] from per-second totals and counts; null for an empty range."""
    return try_divide(
        range_sum(total_col, window, start, end),
        range_sum(count_col, window, start, end),
    )


def to_spans(events: DataFrame, group_cols: Sequence[str], gap: int) -> DataFrame:
    """Aggregate events by ``ts`` into spans with a count ``n``, ``first_second`` and ``last_second``.

    Events are grouped by ``group_cols`` and a time slot of ``gap`` seconds, so no span can contain
    a gap longer than that.
    """
    second = unix_seconds("ts")
    return (
        events.groupBy(*group_cols, time_bucket_index(second, gap).alias("slot"))
        .agg(
            count("*").alias("n"),
            F.min(second).alias("first_second"),
            F.max(second).alias("last_second"),
        )
        .drop("slot")
    )


def merge_spans_by_slot(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge spans (``first_second``, ``last_second``) into one per key and ``slot`` of ``gap`` seconds.

    Spans that start in the same slot cannot be more than ``gap`` apart, so every longer gap is preserved.
    It extends from a slot's ``reached``, the latest end of all preceding slots, to its ``first_second``.
    The output has one row per key and slot, regardless of input size.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, time_bucket_index(col("first_second"), gap).alias("slot"))
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
        )
        .withColumn("reached", F.max("last_second").over(preceding_window))
    )


def with_run_bounds(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Sessionize spans into runs with no gap over ``gap`` seconds, adding ``run_first`` and ``run_last``."""
    span_start = col("first_second")
    is_run_start = col("reached").isNull() | (span_start - col("reached") > gap)
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    runs = (
        merge_spans_by_slot(spans, keys, gap)
        .withColumn(
            "run_first", F.max(when(is_run_start, span_start)).over(cumulative_window)
        )
        .withColumn(
            "run_last",
            F.max("last_second").over(Window.partitionBy(*keys, "run_first")),
        )
        .select(*keys, "slot", "run_first", "run_last")
    )
    return lookup_join(
        spans.withColumn("slot", time_bucket_index(span_start, gap)),
        runs,
        [*keys, "slot"],
    ).drop("slot")


def run_bound_timestamps(
    start_col: str = "run_first", end_col: str = "run_last"
) -> tuple[Column, Column]:
    """Convert a run's bounds from epoch seconds to the timestamps ``first_ts`` and ``last_ts``."""
    return timestamp_seconds(start_col).alias("first_ts"), timestamp_seconds(
        end_col
    ).alias("last_ts")
