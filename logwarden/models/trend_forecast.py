"""Activity forecasting from multiple lookback windows and the time of day.

The model predicts the ratio of the forward mean to the trailing mean. The trend features and target are
ratios, so a single regression covers sites of every size and small sites benefit from larger sites' data.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    greatest,
    least,
    lit,
    pmod,
    sin,
    tanh,
)

from logwarden.functions.metrics import (
    HIGH_ACTIVITY_THRESHOLD,
    label_activity,
    signed_exp,
    signed_log,
)
from logwarden.functions.times import DAY
from logwarden.models.regression import assemble_features
from logwarden.operators.activity import (
    HORIZON,
    drop_incomplete_windows,
    forward_mean,
    aggregate_per_second,
    join_to_samples,
    trailing_mean,
)
from logwarden.operators.samples import valid_samples
from logwarden.operators.windows import with_range_windows
from logwarden.storage.scratch import materialize

# Window lengths for the additional trailing means.
LOOKBACK_SECONDS = (60, 120, 600, 1_200, 3_600)
# Clip the target so that unpredictable jumps do not dominate the fit.
_MAX_LOG_CHANGE = 0.5


def _log_change(mean_col: str) -> Column:
    return signed_log(col(mean_col)) - signed_log(col("avg_last"))


def trend_features(samples: DataFrame) -> DataFrame:
    """Build ``features`` per site and usable second from only the time of day and earlier samples."""

    def build_rolling_means(window: WindowSpec) -> dict[str, Column]:
        lookback_means = {
            f"avg_{seconds}": trailing_mean(window, seconds)
            for seconds in LOOKBACK_SECONDS
        }
        return {
            "avg_last": trailing_mean(window),
            "avg_next": forward_mean(window),
            **lookback_means,
        }

    day_angle = pmod("second", lit(DAY)) * (2 * math.pi / DAY)
    feature_cols = {
        **{
            f"trend_{s}": coalesce(tanh(_log_change(f"avg_{s}")), lit(0.0))
            for s in LOOKBACK_SECONDS
        },
        "day_sine": sin(day_angle),
        "day_cosine": cos(day_angle),
    }
    per_second = aggregate_per_second(valid_samples(samples, "online"), ["site"])
    rolling_means = drop_incomplete_windows(
        with_range_windows(
            per_second, ["site"], build_rolling_means, max(LOOKBACK_SECONDS), HORIZON
        )
    )
    return assemble_features(
        rolling_means.withColumns(feature_cols), list(feature_cols)
    ).select("site", "second", "n", "avg_last", "avg_next", "features")


def _with_vectors(features: DataFrame) -> DataFrame:
    return features.withColumn("features", array_to_vector(col("features")))


def fit_trend_model(features: DataFrame) -> LinearRegressionModel:
    """Fit the model on the output of ``trend_features``. A small ridge penalty handles collinear features."""
    clipped_change = least(
        greatest(_log_change("avg_next"), lit(-_MAX_LOG_CHANGE)), lit(_MAX_LOG_CHANGE)
    )
    regression = LinearRegression(
        weightCol="n", predictionCol="change", regParam=1e-4, solver="normal"
    )
    return regression.fit(_with_vectors(features).withColumn("label", clipped_change))


def predict_trend(features: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add ``prediction``, the forecast of ``avg_next``, to the output of ``trend_features``."""
    clipped_change = least(
        greatest("change", lit(-2 * _MAX_LOG_CHANGE)), lit(2 * _MAX_LOG_CHANGE)
    )
    prediction = signed_exp(signed_log(col("avg_last")) + clipped_change)
    return model.transform(_with_vectors(features)).withColumn("prediction", prediction)


def forecast_last_day(
    samples: DataFrame, model_path: str, threshold: float = HIGH_ACTIVITY_THRESHOLD
) -> DataFrame:
    """Train on the data before the latest day, save the model, and forecast that day's samples.

    If there is no training data, no model is saved and the forecast falls back to the trailing mean.
    """
    features = materialize(trend_features(samples))
    min_second, max_second = features.agg(F.min("second"), F.max("second")).first()
    day_start = (max_second or 0) // DAY * DAY
    test_df = features.filter(col("second") >= day_start)
    if min_second is not None and min_second < day_start - HORIZON:
        model = fit_trend_model(features.filter(col("second") < day_start - HORIZON))
        model.save(model_path)
        forecasts = predict_trend(test_df, model)
    else:
        forecasts = test_df.withColumn("prediction", col("avg_last"))
    forecasts = forecasts.select("site", "second", "avg_last", "avg_next", "prediction")
    return join_to_samples(
        valid_samples(samples, "online"), forecasts, ["site"]
    ).withColumn("level", label_activity(col("prediction"), threshold))
