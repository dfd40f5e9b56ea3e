"""Incrementally load metric CSV lines into a typed, timestamped history table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_seconds, when

from logwarden.concurrency import run_concurrently
from logwarden.operators.frames import union_with_tag
from logwarden.operators.joins import lookup_join
from logwarden.operators.metric_lines import (
    MetricLayout,
    classify_lines,
    resolve_sample_timestamps,
    non_sample_kind,
    infer_layout,
)
from logwarden.storage.catalog import open_table
from logwarden.storage.tables import MicroBatch


def _is_after_position(position_col: str) -> Column:
    return col(position_col).isNull() | (col("seq") > col(position_col))


class MetricLoader:
    """Maintains ``<metric>_history``, ``<metric>_rejects`` and the read position of each file.

    A file's lines must be loaded in order. Its position includes the last time of day seen, so
    resolved dates do not depend on batch boundaries. Replayed lines are skipped.
    """

    def __init__(self, spark: SparkSession, output: str, layout: MetricLayout) -> None:
        self.layout = layout
        self.history = open_table(spark, output, f"{layout.metric}_history")
        self.rejects = open_table(spark, output, f"{layout.metric}_rejects")
        self.positions = open_table(spark, output, f"{layout.metric}_positions")

    def load(self, lines: DataFrame, cycle: MicroBatch | None = None) -> DataFrame:
        """Load lines and return the appended samples. Replaying a ``cycle`` returns its original samples."""
        return self.load_and(lambda samples: samples, lines, cycle)

    def load_and[T](
        self,
        callback: Callable[[DataFrame], T],
        lines: DataFrame,
        cycle: MicroBatch | None = None,
    ) -> T:
        """Like ``load``, but run ``callback`` on the appended samples while the positions are saved concurrently."""
        self._save_positions()
        is_sample = col("line_kind") == "sample"
        is_bad = col("line_kind") == "bad"
        new_lines = (
            lookup_join(
                classify_lines(lines, self.layout), self.positions.read(), ["file_id"]
            )
            .filter(
                (is_sample & _is_after_position("last_sample"))
                | (is_bad & _is_after_position("last_reject"))
            )
            .withColumn("line", when(is_bad, col("line")))
        )
        timestamped = resolve_sample_timestamps(
            new_lines, resume=col("last_clock")
        ).withColumn("second", unix_seconds("ts"))
        appended, _ = run_concurrently(
            lines.sparkSession,
            lambda: self.history.append(timestamped.filter(is_sample), cycle),
            lambda: self.rejects.append(timestamped.filter(is_bad), cycle),
        )
        typed_samples = appended.withColumn(
            self.layout.value, col(self.layout.value).cast(self.layout.value_type)
        )
        result, _ = run_concurrently(
            lines.sparkSession, lambda: callback(typed_samples), self._save_positions
        )
        return result

    def _save_positions(self) -> None:
        """Advance the read positions from the last committed rows. This also completes an interrupted load."""
        batch = MicroBatch("loads", self.history.next_load() + self.rejects.next_load())
        if not batch.number or self.positions.has(batch):
            return
        is_sample = col("kind") == "sample"
        seq = col("seq")
        latest_positions = (
            union_with_tag(
                {
                    "sample": self.history.read_last_load(),
                    "bad": self.rejects.read_last_load(),
                },
                "kind",
            )
            .groupBy("file_id")
            .agg(
                F.max(when(is_sample, seq)).alias("last_sample"),
                F.max(when(~is_sample, seq)).alias("last_reject"),
                F.max(
                    when(col("clock").isNotNull(), struct(seq, "clock", "midnights"))
                ).alias("last_clock"),
            )
        )
        self.positions.upsert(latest_positions, batch)


def load_metric_lines(
    lines: DataFrame, output: str, layout: MetricLayout, infer_types: bool = False
) -> DataFrame:
    """Load lines, with or without headers, and return each new line's ``line_kind``, ``ts`` and value."""
    if infer_types:
        layout = infer_layout(lines, layout)
    loader = MetricLoader(lines.sparkSession, output, layout)
    loaded_by_kind = {
        "sample": loader.load(lines),
        "bad": loader.rejects.read_last_load(),
    }
    non_samples = lines.withColumn(
        "line_kind", non_sample_kind(col("line"), layout)
    ).dropna(subset=["line_kind"])
    return (
        union_with_tag(loaded_by_kind, "line_kind")
        .unionByName(non_samples, allowMissingColumns=True)
        .select("seq", layout.key, "line_kind", "ts", layout.value)
    )
