"""Activity forecasting: a per-site linear regression of the next five-minute mean on the previous one.

Samples in the same second share both means, so computations use one row per second, weighted by sample count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from logwarden.functions.metrics import HIGH_ACTIVITY_THRESHOLD, label_activity
from logwarden.functions.times import DAY, HOUR, time_bucket_index
from logwarden.models.regression import (
    assemble_features,
    expanding_regression_fit,
    coefficient_columns,
    linear_prediction,
    linear_regression_fit,
    linear_regression_predict,
    merge_moments,
    with_row_moments,
)
from logwarden.models.splits import SEED, TEST_FRACTION, is_held_out, split_random
from logwarden.operators.activity import HORIZON, join_to_samples, usable_seconds
from logwarden.operators.joins import lookup_join
from logwarden.operators.samples import valid_samples
from logwarden.storage.scratch import materialize


def fit_site_regressions(points: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Fit a least-squares regression of ``avg_next`` on ``avg_last`` for each site."""
    return linear_regression_fit(points, "avg_last", "avg_next", ["site"], weight)


def training_set(
    samples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the samples for which both means exist, adding the means, ``features`` and ``is_test``."""
    means = usable_seconds(samples).select("site", "second", "avg_last", "avg_next")
    usable_samples = join_to_samples(valid_samples(samples, "online"), means, ["site"])
    return split_random(
        assemble_features(usable_samples, ["avg_last"]), ["seq"], test_fraction, seed
    )


def score_held_out(
    examples: DataFrame,
    coefficients: DataFrame,
    threshold: float = HIGH_ACTIVITY_THRESHOLD,
) -> DataFrame:
    """Add ``prediction`` and ``level`` to a ``training_set``; both are null for its training rows."""
    return (
        linear_regression_predict(examples, coefficients, "avg_last", ["site"])
        .withColumn("prediction", when(col("is_test"), col("prediction")))
        .withColumn("level", label_activity(col("prediction"), threshold))
    )


def hourly_summaries(
    samples: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    ids: Sequence[str] = ("seq",),
) -> DataFrame:
    """Aggregate the forecast's sufficient statistics per site and hour, with ``second`` as the hour's start.

    Each row holds ``n_usable``, the moments of the training samples, and the ``latest`` sample to score.
    A ``test_fraction`` of the samples, selected by ``ids``, is held out of the fit, and only those are
    scored. With ``test_fraction=0``, all samples are used for both training and scoring.
    """
    n_test = (
        count_if(is_held_out(ids, test_fraction, seed)) if test_fraction else lit(0)
    )
    seconds = usable_seconds(samples, tallies={"n_test": n_test}).withColumn(
        "hour", time_bucket_index(col("second"), HOUR)
    )
    is_scored = col("n_test") > 0 if test_fraction else lit(True)
    latest = F.max(when(is_scored, struct("second", "avg_last")))
    hourly_stats = merge_moments(
        with_row_moments(
            seconds, "avg_last", "avg_next", weight=col("n") - col("n_test")
        ),
        keys=["site", "hour"],
        order="second",
        extras=[F.sum("n").alias("n_usable"), latest.alias("latest")],
    )
    return hourly_stats.withColumn("second", col("hour") * HOUR).drop("hour")


def forecast_from_summaries(
    summaries: DataFrame, threshold: float = HIGH_ACTIVITY_THRESHOLD
) -> DataFrame:
    """Fit each site's regression and predict from its latest scored sample.

    For a site with no fit or no scored sample, only ``site`` and ``n_usable`` are populated.
    """
    extra_aggs = [F.sum("n_usable").alias("n_usable"), F.max("latest").alias("latest")]
    site_models = merge_moments(summaries, ["site"], "second", extra_aggs).select(
        "site",
        "n_usable",
        *coefficient_columns(),
        timestamp_seconds("latest.second").alias("ts"),
        "latest.avg_last",
    )
    prediction = linear_prediction("avg_last")
    return site_models.select(
        "site",
        "n_usable",
        *(
            when(prediction.isNotNull(), col(name)).alias(name)
            for name in ("slope", "intercept", "ts", "avg_last")
        ),
        prediction.alias("prediction"),
        label_activity(prediction, threshold).alias("level"),
    )


def forecast_activity(
    samples: DataFrame,
    threshold: float = HIGH_ACTIVITY_THRESHOLD,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Compute one forecast per site with usable data from typed samples, without materializing anything."""
    return forecast_from_summaries(
        hourly_summaries(samples, test_fraction, seed), threshold
    )


def backtest_forecast(
    samples: DataFrame,
    threshold: float = HIGH_ACTIVITY_THRESHOLD,
    horizon: int = HORIZON,
) -> DataFrame:
    """Compare the MAE of an expanding-window regression with a naive last-mean baseline, per site and day.

    Labels look ahead, so to avoid leakage a sample enters the training data the day after its label window ends.
    """
    seconds = materialize(usable_seconds(samples, horizon=horizon))
    test_df = seconds.withColumn("day", time_bucket_index(col("second"), DAY))
    train_df = seconds.withColumn(
        "day", time_bucket_index(col("second") + horizon, DAY) + 1
    )
    n = col("n")
    actual = col("avg_next")
    prediction = linear_prediction("avg_last")
    coefficients = expanding_regression_fit(
        train_df, test_df, "avg_last", "avg_next", ["site"], "day", weight=n
    )
    is_level_correct = label_activity(prediction, threshold) == label_activity(
        actual, threshold
    )

    def mean_absolute_error(predicted: Column) -> Column:
        return F.sum(n * F.abs(predicted - actual)) / F.sum(n)

    return (
        lookup_join(
            test_df,
            coefficients.withColumnRenamed("n", "n_train"),
            ["site", "day"],
            "inner",
        )
        .groupBy(
            "site",
            date_from_unix_date(col("day").cast("int")).alias("test_date"),
            "n_train",
        )
        .agg(
            F.sum(n).alias("n_test"),
            mean_absolute_error(prediction).alias("model_mae"),
            mean_absolute_error(col("avg_last")).alias("naive_mae"),
            F.sum(when(is_level_correct, n).otherwise(0)).alias("n_level_right"),
        )
    )
