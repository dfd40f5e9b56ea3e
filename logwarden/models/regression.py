"""Weighted least-squares linear regression per key, computed from mergeable moments.

A set of points is summarized by its ``mass`` (total weight), the means of x and y, the variance and
range of x, and the covariance. Partial aggregates are merged using the law of total covariance,
centered on one of their means to avoid losing precision on large values with a small spread.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, first, lit, var_pop, when

from logwarden.operators.joins import lookup_join


def with_row_moments(df: DataFrame, x: str, y: str, weight: Column) -> DataFrame:
    """Add per-row moment columns, which are null unless the row's weight is positive."""
    moments = {
        "mass": weight,
        "x_mean": col(x),
        "y_mean": col(y),
        "x_variance": lit(0.0),
        "covariance": lit(0.0),
        "x_min": col(x),
        "x_max": col(x),
    }
    return df.withColumns(
        {name: when(weight > 0, moment) for name, moment in moments.items()}
    )


def _moments_by_weight(
    df: DataFrame, x: str, y: str, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Aggregate moments per key and integer weight, since Spark's variance and covariance are unweighted."""
    return (
        df.withColumn("_weight", weight.cast("bigint"))
        .groupBy(*keys, "_weight")
        .agg(
            F.sum("_weight").alias("mass"),
            avg(x).alias("x_mean"),
            avg(y).alias("y_mean"),
            var_pop(x).alias("x_variance"),
            covar_pop(x, y).alias("covariance"),
            F.min(x).alias("x_min"),
            F.max(x).alias("x_max"),
        )
    )


def _with_origins(
    moments: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return moments.withColumns(
        {
            f"_{axis}0": first(f"{axis}_mean", ignorenulls=True).over(window)
            for axis in "xy"
        }
    )


def _merged_moment_columns(apply_scope: Callable[[Column], Column]) -> list[Column]:
    """Build the merged moment columns. ``apply_scope`` binds each aggregate to a group or window."""
    total_weight = apply_scope(F.sum("mass"))

    def weighted_mean(value: Column) -> Column:
        return apply_scope(F.sum(col("mass") * value)) / total_weight

    dx = col("x_mean") - col("_x0")
    dy = col("y_mean") - col("_y0")
    x_shift = weighted_mean(dx)
    y_shift = weighted_mean(dy)
    return [
        total_weight.alias("mass"),
        (apply_scope(F.max("_x0")) + x_shift).alias("x_mean"),
        (apply_scope(F.max("_y0")) + y_shift).alias("y_mean"),
        (weighted_mean(col("x_variance") + dx * dx) - x_shift * x_shift).alias(
            "x_variance"
        ),
        (weighted_mean(col("covariance") + dx * dy) - x_shift * y_shift).alias(
            "covariance"
        ),
        apply_scope(F.min("x_min")).alias("x_min"),
        apply_scope(F.max("x_max")).alias("x_max"),
    ]


def merge_moments(
    moments: DataFrame, keys: Sequence[str], order: str, extras: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial moments into one row per key, including any ``extras`` aggregates.

    Each key's rows are sorted by ``order`` in a single task, so merge in stages if a key can have very many.
    """
    return (
        _with_origins(moments, keys, [order])
        .groupBy(*keys)
        .agg(*_merged_moment_columns(lambda aggregate: aggregate), *extras)
    )


def coefficient_columns() -> list[Column]:
    """Derive ``n``, ``slope`` and ``intercept`` from moments. A constant x gives slope 0 and the mean of y."""
    x_varies = (col("x_min") < col("x_max")) & (col("x_variance") > 0)
    slope = when(x_varies, col("covariance") / col("x_variance")).otherwise(0.0)
    intercept = col("y_mean") - slope * col("x_mean")
    return [col("mass").alias("n"), slope.alias("slope"), intercept.alias("intercept")]


def linear_regression_fit(
    train_df: DataFrame,
    x: str,
    y: str,
    keys: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Regress ``y`` on ``x`` per key, returning the total weight ``n``, ``slope`` and ``intercept``.

    Weights are integers, such as frequency counts. Keys with no positive weight are omitted.
    """
    weight = lit(weight)
    moments = _moments_by_weight(
        train_df.dropna(subset=[x, y]).filter(weight > 0), x, y, keys, weight
    )
    return (
        merge_moments(moments, keys, "_weight")
        .select(*keys, *coefficient_columns())
        .dropna(subset=["n"])
    )


def expanding_regression_fit(
    train_df: DataFrame,
    requested_periods: DataFrame,
    x: str,
    y: str,
    keys: Sequence[str],
    period: str,
    weight: Column,
) -> DataFrame:
    """Like ``linear_regression_fit``, but over an expanding window up to and including each ``period``.

    Returns coefficients for the periods in ``train_df`` and ``requested_periods``, once the key has training data.
    """
    points = train_df.unionByName(
        requested_periods.select(*keys, period), allowMissingColumns=True
    )
    expanding_window = Window.partitionBy(*keys).orderBy(period)
    return (
        _with_origins(
            _moments_by_weight(points, x, y, [*keys, period], weight),
            keys,
            [period, "_weight"],
        )
        .select(
            *keys,
            period,
            *_merged_moment_columns(lambda aggregate: aggregate.over(expanding_window)),
        )
        .select(*keys, period, *coefficient_columns())
        .dropna(subset=["n"])
        .distinct()
    )


def linear_prediction(x: str) -> Column:
    """Return the prediction for ``x`` using the ``slope`` and ``intercept`` columns."""
    return col("intercept") + col("slope") * col(x)


def linear_regression_predict(
    df: DataFrame, coefficients: DataFrame, x: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a ``prediction`` column, which is null for keys without fitted coefficients."""
    joined = lookup_join(df, coefficients.select(*keys, "slope", "intercept"), keys)
    return joined.select(*df.columns, linear_prediction(x).alias("prediction"))


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``features``, an array of doubles that ``pyspark.ml.functions.array_to_vector`` accepts."""
    return df.withColumn("features", array(*columns).cast("array<double>"))
