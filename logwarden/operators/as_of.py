"""As-of joins: match each probe row to the latest event with the same key at or before its timestamp.

Probes and events are unioned into one timeline rather than joined pairwise, which keeps the work linear.
Both inputs must have at most one row per key and timestamp, so callers aggregate duplicates first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    last,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from logwarden.functions.times import HOUR, MICROS_PER_SECOND, time_bucket_index
from logwarden.operators.ordering import block_number, forward_fill
from logwarden.storage.scratch import materialize


def _union_probes_and_events(probes: DataFrame, events: DataFrame) -> DataFrame:
    tagged_events = events.withColumn("_is_probe", lit(False))
    return probes.withColumn("_is_probe", lit(True)).unionByName(
        tagged_events, allowMissingColumns=True
    )


def as_of_join(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``value_col`` from the latest event as of each probe's ``second``, with no age limit; null if none exists."""
    timeline = materialize(
        _union_probes_and_events(probes, events.select(*keys, "second", value_col))
    )
    filled = forward_fill(
        timeline,
        keys,
        ["second", "_is_probe"],
        time_bucket_index(col("second"), HOUR),
        value_col,
    )
    return filled.filter("_is_probe").drop("_is_probe")


def bounded_as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_age: int,
    cuts: Sequence[float],
) -> DataFrame:
    """Add ``value_col`` from the latest event as of each probe's ``ts``, if it is at most ``max_age`` seconds old.

    ``cuts`` are the time block boundaries, in epoch microseconds. Each event is replicated to every block
    that its validity interval overlaps, so only one shuffle is needed.
    """
    ts_micros = unix_micros("ts")
    max_age_micros = max_age * MICROS_PER_SECOND
    overlapping_blocks = sequence(
        block_number(ts_micros, cuts), block_number(ts_micros + max_age_micros, cuts)
    )
    replicated_events = events.select(
        *keys,
        "ts",
        struct("ts", value_col).alias("_event"),
        explode(overlapping_blocks).alias("_block")
    )
    expanding_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("ts", "_is_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_fresh = ts_micros - unix_micros("_event.ts") <= max_age_micros
    return (
        _union_probes_and_events(
            probes.withColumn("_block", block_number(ts_micros, cuts)),
            replicated_events,
        )
        .withColumn("_event", last("_event", ignorenulls=True).over(expanding_window))
        .filter("_is_probe")
        .select(
            *probes.columns, when(is_fresh, col("_event")[value_col]).alias(value_col)
        )
    )
