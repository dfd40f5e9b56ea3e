"""Deterministic k-means.

MLlib's random initial centroids depend on how the rows are partitioned. This implementation starts
from equal-sized groups along one dimension, which Lloyd iterations can only improve. Each iteration
is one aggregation that returns ``k`` rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    struct,
)

from logwarden.operators.ordering import with_row_number, quantile_block
from logwarden.storage.scratch import materialize

type Centre = tuple[float, ...]

# Coordinates and centroids are rounded to this many decimals to mask differences caused by summation order.
_DECIMALS = 9


def _squared_distances(centroids: Sequence[Centre]) -> Column:
    """Return the squared distance from the array ``_point`` to each centroid."""

    def squared_distance(centroid: Centre) -> Column:
        deltas = [
            col("_point")[i] - coordinate for i, coordinate in enumerate(centroid)
        ]
        return sum(delta * delta for delta in deltas)

    return array(*map(squared_distance, centroids))


def _nearest_centroid(centroids: Sequence[Centre]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _clamped_mean(value: Column) -> Column:
    """Return the rounded mean clamped to the value range, so identical points equal their centroid exactly."""
    return least(greatest(F.round(avg(value), _DECIMALS), F.min(value)), F.max(value))


def _update_centroids(
    points: DataFrame, assignment: Column, previous_assignment: Column, n_dims: int
) -> tuple[list[Centre], int]:
    """Return the centroids of the non-empty clusters and the number of reassigned points."""
    centroid = array(*(_clamped_mean(col("_point")[i]) for i in range(n_dims)))
    clusters = (
        points.select(
            "_point", assignment.alias("group"), previous_assignment.alias("former")
        )
        .groupBy("group")
        .agg(
            centroid.alias("centre"),
            count_if(col("group") != col("former")).alias("moved"),
        )
        .collect()
    )
    return [tuple(row.centre) for row in sorted(clusters)], sum(
        row.moved for row in clusters
    )


def _farthest_point(points: DataFrame, centroids: Sequence[Centre]) -> Centre | None:
    """Return the point farthest from its nearest centroid, or None if every point is a centroid."""
    squared_distance, point = points.agg(
        F.max(struct(array_min(_squared_distances(centroids)), "_point"))
    ).first()[0]
    return tuple(point) if squared_distance > 0 else None


def _run_lloyd_iterations(
    points: DataFrame, centroids: list[Centre], k: int, max_reassigned: float
) -> tuple[Column, list[Centre]]:
    """Iterate until at most ``max_reassigned`` points would change cluster; return the assignment and centroids."""
    assignment = None
    while True:
        nearest = _nearest_centroid(centroids)
        new_centroids, n_reassigned = _update_centroids(
            points,
            nearest,
            nearest if assignment is None else assignment,
            len(centroids[0]),
        )
        if len(new_centroids) < k and (
            farthest := _farthest_point(points, new_centroids)
        ):
            centroids = [*new_centroids, farthest]
            assignment = None
        elif len(new_centroids) < len(centroids):
            centroids, assignment = new_centroids, None
        elif assignment is None or n_reassigned > max_reassigned:
            centroids, assignment = new_centroids, nearest
        else:
            return assignment, centroids


def cluster(
    df: DataFrame,
    dimensions: Sequence[str],
    order_by: str,
    k: int,
    name: str,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add each row's cluster ID as column ``name``, numbered from 0 by the mean of the dimension ``order_by``.

    Produces ``k`` non-empty clusters, or one per distinct point if there are fewer. Iteration stops when the
    fraction of points closer to another cluster's centroid than to their own is at most ``tolerance``.
    """
    points = materialize(
        df.withColumn(
            "_point", array(*(F.round(column, _DECIMALS) for column in dimensions))
        )
    )
    n_points = points.count()
    if not n_points:
        return df.withColumn(name, lit(0))

    axis = list(dimensions).index(order_by)
    sort_value = col("_point")[axis]
    ranked = with_row_number(
        points, [], [sort_value, "_point"], quantile_block(points, sort_value), "_place"
    )
    initial_assignment = floor((col("_place") - 1) * k / n_points)
    initial_centroids, _ = _update_centroids(
        ranked, initial_assignment, initial_assignment, len(dimensions)
    )
    assignment, centroids = _run_lloyd_iterations(
        points, initial_centroids, k, tolerance * n_points
    )

    sorted_centroids = sorted(
        centroids, key=lambda centroid: (centroid[axis], centroid)
    )
    cluster_ids = lit([sorted_centroids.index(centroid) for centroid in centroids])
    return points.select(*df.columns, get(cluster_ids, assignment).alias(name))
