"""General-purpose DataFrame helpers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit


def with_column_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Like ``withColumn``, but a downstream filter on the column does not re-evaluate it.

    Predicate pushdown through a projection copies the projected expression into the filter. A generator
    blocks that pushdown, which halves the cost of parsing a line and then filtering on the result.
    """
    return df.withColumn(name, column).withColumn(name, explode(array(name)))


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union the DataFrames, storing each one's name in ``tag_col`` and filling missing columns with nulls."""
    tagged_dfs = (df.withColumn(tag_col, lit(name)) for name, df in dfs.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def exclude_keys(
    df: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys do not occur in ``exclusions``.

    Uses a left outer join because Spark may push an anti join below an aggregation in ``df``. All
    duplicates of a row would then be shuffled to one task before being aggregated.
    """
    excluded_keys = (
        exclusions.select(*keys).distinct().withColumn("_is_present", lit(True))
    )
    return (
        df.join(excluded_keys, list(keys), "left")
        .filter(col("_is_present").isNull())
        .select(*df.columns)
    )
