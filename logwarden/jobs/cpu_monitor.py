"""CPU monitoring job that ingests raw lines and emits one alert per out-of-range reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from logwarden.functions.metrics import CPU_NORMAL_RANGE, NormalRange
from logwarden.jobs.appending import append_new_rows
from logwarden.jobs.metric_loader import MetricLoader
from logwarden.operators.cpu import READING_KEYS, cpu_alerts
from logwarden.operators.metric_lines import CPU_CSV
from logwarden.sinks.outbox import Outbox, sink_anomaly_alerts
from logwarden.storage.catalog import open_table
from logwarden.storage.tables import MicroBatch


class CpuMonitor:
    """Maintains the CPU history, the ``cpu_alerts`` table and an outbox."""

    def __init__(
        self, spark: SparkSession, output: str, band: NormalRange = CPU_NORMAL_RANGE
    ) -> None:
        self.output = output
        self.band = band
        self.loader = MetricLoader(spark, output, CPU_CSV)
        self._alerts = open_table(spark, output, "cpu_alerts")
        self.outbox = Outbox(spark, output)

    def poll(self, lines_df: DataFrame, micro_batch: MicroBatch | None = None) -> None:
        """Load new lines and raise alerts for all unprocessed samples, including backfilled ones.

        An interrupted poll is completed by the next one, and replayed lines produce no duplicates.
        """
        self.loader.load_and(
            lambda _: self.raise_alerts(*self.loader.history.unread_by(self._alerts)),
            lines_df,
            micro_batch,
        )

    def skip(self, lines_df: DataFrame, micro_batch: MicroBatch | None = None) -> None:
        """Load new lines and mark all stored samples as processed without raising alerts."""
        self.loader.load(lines_df, micro_batch)
        samples_df, history_offset = self.loader.history.unread_by(self._alerts)
        self._alerts.append(samples_df.limit(0), history_offset)

    def raise_alerts(
        self, samples_df: DataFrame, micro_batch: MicroBatch | None = None
    ) -> None:
        """Store an alert for each new out-of-range reading in the typed samples and enqueue it in the outbox."""
        alerts_df = cpu_alerts(samples_df, self.band).withColumn(
            "second", unix_seconds("ts")
        )
        append_new_rows(
            self._alerts,
            alerts_df,
            READING_KEYS,
            clustered_by="second",
            cycle=micro_batch,
        )
        unpublished_df, alerts_offset = self._alerts.unread_by(self.outbox.messages)
        sink_anomaly_alerts(unpublished_df, self.outbox, alerts_offset)

    def alerts(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read().select(*READING_KEYS)
