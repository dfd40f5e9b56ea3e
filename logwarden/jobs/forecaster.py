"""Forecasting job that publishes one activity level per site from the online-user history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logwarden.functions.metrics import HIGH_ACTIVITY_THRESHOLD
from logwarden.functions.times import HOUR
from logwarden.jobs.histories import append_online_samples
from logwarden.jobs.metric_loader import MetricLoader
from logwarden.models.forecast import forecast_from_summaries, hourly_summaries
from logwarden.models.splits import TEST_FRACTION
from logwarden.operators.metric_lines import ONLINE_CSV
from logwarden.operators.neighbourhood import Neighbourhood
from logwarden.sinks.outbox import Outbox, sink_prediction_publish
from logwarden.storage.catalog import open_table
from logwarden.storage.tables import MicroBatch, Table


class Forecaster:
    """Maintains the sample history, hourly summaries per site, the ``prediction_history`` table and an outbox.

    Each micro-batch appends its input to the history, recomputes the affected hourly summaries, fits
    the linear models on all summaries, and publishes the forecasts. Rerunning a micro-batch completes it
    without publishing duplicates. ``test`` is passed to ``hourly_summaries`` and must not change for a
    given output directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        threshold: float = HIGH_ACTIVITY_THRESHOLD,
        test: float = TEST_FRACTION,
    ) -> None:
        self.spark = spark
        self.output = output
        self.threshold = threshold
        self.test = test
        self.summaries = open_table(spark, output, "activity_hours")
        self.predictions = open_table(spark, output, "prediction_history")
        self.outbox = Outbox(spark, output)

    def refresh_from_lines(
        self, lines_df: DataFrame, micro_batch: MicroBatch | None = None
    ) -> DataFrame:
        """Process a micro-batch of new raw lines and return the forecast for every site."""
        loader = MetricLoader(self.spark, self.output, ONLINE_CSV)
        return loader.load_and(
            lambda _: self._refresh(loader.history, ["file_id", "seq"]),
            lines_df,
            micro_batch,
        )

    def refresh_from_samples(
        self, samples_df: DataFrame, micro_batch: MicroBatch | None = None
    ) -> DataFrame:
        """Process a micro-batch of new typed samples and return the forecast for every site."""
        append_online_samples(samples_df, self.output, "typed", micro_batch)
        return self._refresh(
            open_table(self.spark, self.output, "online_samples"), ["seq"]
        )

    def latest(self) -> DataFrame:
        """Return the forecasts published by the latest micro-batch."""
        return self.predictions.read_last_load()

    def _refresh(self, history: Table, id_cols: Sequence[str]) -> DataFrame:
        new_samples_df, history_offset = history.unread_by(self.summaries)
        self.summaries.upsert(
            self._changed_hours(history, new_samples_df, id_cols), history_offset
        )
        forecasts_df = forecast_from_summaries(self.summaries.read(), self.threshold)
        levels_df = forecasts_df.dropna(subset=["level"]).withColumn(
            "cycle", lit(self.predictions.next_load())
        )
        self.predictions.append(levels_df, history_offset)
        unpublished_df, predictions_offset = self.predictions.unread_by(
            self.outbox.messages
        )
        sink_prediction_publish(unpublished_df, self.outbox, predictions_offset)
        return forecasts_df

    def _changed_hours(
        self, history: Table, new_samples_df: DataFrame, id_cols: Sequence[str]
    ) -> DataFrame:
        if not self.summaries.next_load():
            return hourly_summaries(new_samples_df, self.test, ids=id_cols)
        recompute_scope = Neighbourhood(new_samples_df, ["site"], HOUR, back=1, ahead=1)
        return recompute_scope.affected(
            hourly_summaries(
                recompute_scope.needed_from(history), self.test, ids=id_cols
            )
        )
