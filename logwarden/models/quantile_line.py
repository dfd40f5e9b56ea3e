"""Per-key linear quantile regression with a guaranteed optimality tolerance.

Spark aggregates a key's points into the centroids of a bounded number of grid cells, and the small weighted
problem is solved in one task. The loss is convex, so the minimum loss on the centroids is a lower bound for
any line on the points. A fit has converged when its exact loss is close to that bound. Otherwise the cells
are split along the line and the fit is repeated (Park and Klabjan, "An aggregate and iterative disaggregate
algorithm with proven optimality in machine learning", 2016). One iteration is usually enough.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    col,
    floor,
    greatest,
    least,
    lit,
    signum,
    struct,
    transform,
    try_divide,
)

from logwarden.functions.metrics import signed_log
from logwarden.operators.joins import lookup_join
from logwarden.storage.scratch import materialize

_CELLS_PER_AXIS = 128
_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_SEARCH_STEPS = 72
_SOLUTION_SCHEMA = "key string, slope double, intercept double, bound double"


def _minimize_pinball_loss(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, quantile: float
) -> tuple[float, float, float]:
    """Return the loss, slope and intercept of the optimal line for a small set of weighted points.

    For a given slope the optimal intercept is a quantile of the residuals, and the resulting loss is
    convex in the slope. A golden-section search over the line's angle covers every slope.
    """
    normalized_weight = weight / weight.sum()

    def fit_at_angle(angle: float) -> tuple[float, float, float]:
        slope = math.tan(angle)
        offsets = y - slope * x
        order = np.argsort(offsets, kind="stable")
        intercept = offsets[
            order[np.searchsorted(np.cumsum(normalized_weight[order])[:-1], quantile)]
        ]
        residuals = offsets - intercept
        return (
            float(
                (
                    normalized_weight
                    * np.maximum(quantile * residuals, (quantile - 1) * residuals)
                ).sum()
            ),
            slope,
            intercept,
        )

    if x.min() == x.max():
        return fit_at_angle(0.0)
    low, high = -math.pi / 2, math.pi / 2
    for _ in range(_SEARCH_STEPS):
        step = _GOLDEN_RATIO * (high - low)
        if fit_at_angle(high - step)[0] <= fit_at_angle(low + step)[0]:
            high = low + step
        else:
            low = high - step
    return fit_at_angle((low + high) / 2)


def _fit_group(cells: pd.DataFrame, quantile: float) -> pd.DataFrame:
    cells = cells.sort_values(["x", "y", "weight"])
    lower_bound, slope, intercept = _minimize_pinball_loss(
        *(cells[name].to_numpy(float) for name in ("x", "y", "weight")), quantile
    )
    return pd.DataFrame(
        {
            "key": cells["key"].iloc[:1],
            "slope": slope,
            "intercept": intercept,
            "bound": lower_bound,
        }
    )


def _cell_index(axis: str) -> Column:
    """Return the cell index along one axis. Bins are logarithmic for wide ranges and nearly uniform for narrow ones."""
    low = signed_log(col(f"{axis}_min"))
    high = signed_log(col(f"{axis}_max"))
    return floor(try_divide(signed_log(col(axis)) - low, high - low) * _CELLS_PER_AXIS)


def _weighted_mean(value: Column) -> Column:
    """Return the weighted mean, summing as decimals so the result does not depend on row order."""
    return F.sum((value * col("weight")).cast("decimal(38, 12)")).cast(
        "double"
    ) / F.sum("weight")


def _centroid(axis: str) -> Column:
    return least(greatest(_weighted_mean(col(axis)), F.min(axis)), F.max(axis)).alias(
        axis
    )


def _residual(line: Column) -> Column:
    return col("y") - (line.intercept + line.slope * col("x"))


def _initial_grids(points: DataFrame) -> DataFrame:
    """Return each key's bounding box and an empty ``tried`` array for the fitted lines that will split its cells."""
    return points.groupBy("key").agg(
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        F.min("y").alias("y_min"),
        F.max("y").alias("y_max"),
        array().cast("array<struct<slope: double, intercept: double>>").alias("tried"),
    )


def _fit_on_centroids(
    points: DataFrame, grids: DataFrame, quantile: float
) -> DataFrame:
    """Fit a line to each key's cell centroids, returning its loss on those centroids as the lower ``bound``."""
    residual_signs = transform("tried", lambda line: signum(_residual(line)))
    return (
        lookup_join(points, grids, ["key"], "inner")
        .groupBy("key", _cell_index("x"), _cell_index("y"), residual_signs)
        .agg(_centroid("x"), _centroid("y"), F.sum("weight").alias("weight"))
        .select("key", "x", "y", "weight")
        .groupBy("key")
        .applyInPandas(lambda cells: _fit_group(cells, quantile), _SOLUTION_SCHEMA)
    )


def _with_exact_loss(points: DataFrame, fits: DataFrame, quantile: float) -> DataFrame:
    residual = _residual(struct("slope", "intercept"))
    loss = greatest(quantile * residual, (quantile - 1) * residual)
    return (
        lookup_join(points, fits, ["key"], "inner")
        .groupBy(*fits.columns)
        .agg(F.sum("weight").alias("n"), _weighted_mean(loss).alias("mean_loss"))
    )


def fit_quantile_lines(
    df: DataFrame,
    x: str,
    y: str,
    key: str,
    weight: Column | int = 1,
    quantile: float = 0.9,
    relative_tolerance: float = 0.015,
    absolute_tolerance: float = 0.0005,
) -> DataFrame:
    """Fit the ``quantile`` regression of ``y`` on ``x`` per string ``key``, returning ``n`` and the coefficients.

    ``mean_loss`` is the line's pinball loss over all rows. It exceeds the minimum possible loss by at
    most the relative and absolute tolerances combined.
    """
    if not 0 < quantile < 1 or relative_tolerance <= 0 or absolute_tolerance <= 0:
        raise ValueError(
            "the quantile must lie between 0 and 1, and both tolerances above 0"
        )
    points = materialize(
        df.select(key, x, y, lit(weight)).toDF("key", "x", "y", "weight")
    )
    line = struct("slope", "intercept")
    is_within_tolerance = (
        col("mean_loss") <= col("bound") * (1 + relative_tolerance) + absolute_tolerance
    )
    # A repeated line splits no further cells, so any remaining gap to its lower bound is floating-point error.
    is_converged = is_within_tolerance | array_contains("tried", line)

    pending_grids = _initial_grids(points)
    converged_fits = []
    while not converged_fits or not pending_grids.isEmpty():
        grids = materialize(pending_grids)
        fits = _fit_on_centroids(points, grids, quantile)
        evaluated_fits = materialize(
            _with_exact_loss(points, fits, quantile).join(grids, "key")
        )
        converged_fits.append(evaluated_fits.where(is_converged))
        refined_grids = evaluated_fits.where(~is_converged).withColumn(
            "tried", array_append("tried", line)
        )
        pending_grids = refined_grids.select(*grids.columns)
    return reduce(DataFrame.union, converged_fits).select(
        col("key").alias(key), "n", "slope", "intercept", "mean_loss"
    )
