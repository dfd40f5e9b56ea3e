"""Run batch functions in Spark tasks with bounded memory and materialize their results."""

import pickle
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from logwarden.llm.spans import lengths_to_offsets
from logwarden.session import configure, settings
from logwarden.storage.scratch import scratch_folder, scratch_scope

# Bytes of text processed per call. The index arrays need roughly a dozen times as much memory.
SLICE_BYTES = 2**20
_ARROW_MAX_BATCH_BYTES = 8 * 2**20
# A step's shuffle files can be cleaned up once its result is materialized.
_STORAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure a session for corpus processing, so long texts reach Python in small Arrow batches."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_MAX_BATCH_BYTES)
    return configure(spark)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes``, keeping each text whole.

    An empty batch yields one empty slice.
    """
    start_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(start_offsets // target_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of non-null texts and any additional columns."""
    configure_session(spark)
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in text_slices(columns[0])
        )
        return pa.concat_arrays([result.cast(arrow_type) for result in results])

    return arrow_udf(apply_in_slices, return_type)


class _SelfContainedPickle:
    """Unpickles as the wrapped value, even where this package is not installed."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it once and reuses it across tasks."""
    return configure_session(spark).sparkContext.broadcast(_SelfContainedPickle(model))


def stored(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to eagerly materialize its result and delete its intermediate tables."""

    @wraps(build)
    def build_and_materialize(
        df: DataFrame, *args: object, **kwargs: object
    ) -> DataFrame:
        spark = configure_session(df.sparkSession)
        path = scratch_folder(spark, "result").path
        with scratch_scope(spark), settings(spark, _STORAGE_SETTINGS):
            result = build(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return build_and_materialize
