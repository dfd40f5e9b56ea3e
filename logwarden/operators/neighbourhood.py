"""Find the time buckets affected by new rows, so windowed results can be recomputed incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, explode, lit, sequence

from logwarden.functions.times import time_bucket_index
from logwarden.operators.joins import lookup_join
from logwarden.storage.scratch import materialize
from logwarden.storage.tables import Table


class Neighbourhood:
    """The time buckets around each key's new rows. All DataFrames must have an epoch ``second`` column.

    A result depends on rows up to ``back`` buckets before and ``ahead`` buckets after its own. A new row
    therefore affects results up to ``ahead`` buckets before and ``back`` buckets after it, and recomputing
    those requires rows up to ``back + ahead`` buckets away in either direction.
    """

    def __init__(
        self,
        new_rows: DataFrame,
        keys: Sequence[str],
        bucket_seconds: int,
        back: int,
        ahead: int,
    ) -> None:
        self._width = bucket_seconds
        self._slot = time_bucket_index(col("second"), bucket_seconds)
        offset, max_offset = col("_shift"), back + ahead
        self._keys = [*keys, "_slot"]
        self._slots = materialize(
            new_rows.withColumn(
                "_shift", explode(sequence(lit(-max_offset), lit(max_offset)))
            )
            .groupBy(*keys, (self._slot + offset).alias("_slot"))
            .agg(bool_or(offset.between(-ahead, back)).alias("_is_affected"))
        )

    def needed_from(self, table: Table) -> DataFrame:
        """Read the ``needed`` rows from a time-partitioned table, pruning all other partitions."""
        bucket_starts = self._slots.select((col("_slot") * self._width).alias("second"))
        return self.needed(
            table.read(bucket_starts.agg(collect_set(table.partition())).first()[0])
        )

    def needed(self, history: DataFrame) -> DataFrame:
        """Return the rows needed to recompute the affected results, skipping files outside their time range."""
        min_bucket, max_bucket = self._slots.agg(F.min("_slot"), F.max("_slot")).first()
        if min_bucket is None:
            return history.limit(0)
        in_range = history.filter(
            col("second").between(
                min_bucket * self._width, (max_bucket + 1) * self._width
            )
        )
        return self._join(in_range).select(*history.columns)

    def affected(self, df: DataFrame) -> DataFrame:
        """Return the rows in buckets whose results may have changed."""
        return self._join(df).filter("_is_affected").select(*df.columns)

    def _join(self, df: DataFrame) -> DataFrame:
        return lookup_join(
            df.withColumn("_slot", self._slot), self._slots, self._keys, "inner"
        )
