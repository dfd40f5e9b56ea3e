"""Forecasts of whether a site's next five minutes will be quiet or busy."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logwarden.jobs.forecaster import Forecaster
from logwarden.models import forecast
from logwarden.models.quantile_line import fit_quantile_lines
from logwarden.models.trend_forecast import forecast_last_day
from logwarden.operators.activity import usable_seconds
from logwarden.sources.archive import load_table
from logwarden.sources.replay import STREAM_CHUNKS, Replay, backfill
from logwarden.storage.catalog import open_table
from logwarden.storage.scratch import output_or_scratch
from logwarden.streaming import metrics as live


def activity_forecast(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Run one forecast cycle: load the raw files, fit, score and publish each site's activity level."""
    forecaster = Forecaster(spark, output_or_scratch(spark, output))
    lines = load_table(spark, archive, "online_csv_lines")
    return forecaster.refresh_from_lines(lines)


def stream_forecast_refresh(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    portions: int = STREAM_CHUNKS,
) -> DataFrame:
    """Backfill the streaming forecaster, which uses no holdout set, and return its latest forecast."""
    forecaster = Forecaster(spark, output_or_scratch(spark, output), test=0)
    replay = Replay(load_table(spark, archive, "online_samples"), portions)
    backfill(
        lambda samples: live.stream_forecast_refresh(samples, forecaster, every=None),
        replay,
    )
    return forecaster.latest().select(
        "site", "n_usable", "ts", "avg_last", "prediction", "level"
    )


def sample_forecast(spark: SparkSession, archive: str) -> DataFrame:
    """Forecast each site's activity from the typed samples with a 20% holdout, without saving or publishing."""
    return forecast.forecast_activity(load_table(spark, archive, "online_samples"))


def activity_training_set(spark: SparkSession, archive: str) -> DataFrame:
    """Build the forecast features and labels with a random train/test split."""
    examples = forecast.training_set(load_table(spark, archive, "online_samples"))
    return examples.select("seq", "site", "features", "avg_next", "is_test")


def activity_regression_fit(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Fit and save a linear regression per site on all its usable samples."""
    model_table = open_table(spark, output_or_scratch(spark, output), "activity_lines")
    model_table.replace(
        forecast.fit_site_regressions(
            usable_seconds(load_table(spark, archive, "online_samples")), col("n")
        )
    )
    return model_table.read()


def activity_holdout_scores(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Fit and save a linear regression per site on the training set, then score the test set with the saved models."""
    examples = forecast.training_set(load_table(spark, archive, "online_samples"))
    model_table = open_table(spark, output_or_scratch(spark, output), "activity_lines")
    model_table.replace(forecast.fit_site_regressions(examples.filter("not is_test")))
    return forecast.score_held_out(examples, model_table.read()).select(
        "seq", "site", "avg_last", "avg_next", "is_test", "prediction", "level"
    )


def activity_forecast_backtest(spark: SparkSession, archive: str) -> DataFrame:
    """Run a daily walk-forward backtest of the forecast against a naive baseline that repeats the last mean."""
    return forecast.backtest_forecast(load_table(spark, archive, "online_samples"))


def activity_forecast_richer(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Forecast the last day from several lookback windows and the time of day; save the model in ``trend_model``."""
    model_path = posixpath.join(output_or_scratch(spark, output), "trend_model")
    forecasts = forecast_last_day(
        load_table(spark, archive, "online_samples"), model_path
    )
    return forecasts.select(
        "seq", "site", "avg_last", "avg_next", "prediction", "level"
    )


def activity_upper_bound_fit(spark: SparkSession, archive: str) -> DataFrame:
    """Fit a quantile regression per site for the 90th percentile of upcoming activity."""
    per_second = usable_seconds(load_table(spark, archive, "online_samples"))
    return fit_quantile_lines(
        per_second, "avg_last", "avg_next", key="site", weight=col("n"), quantile=0.9
    )
