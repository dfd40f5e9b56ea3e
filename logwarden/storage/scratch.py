"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are materialized there as Parquet. Unlike cached DataFrames, they
survive executor loss, and their size is known before the next query is planned.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from logwarden.session import is_local_mode
from logwarden.storage.folders import Folder, OwnFolder

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logwarden-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> Folder:
    root = shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        folder = OwnFolder.temporary(Folder(spark, root), "logwarden")
        folder.remove_on_exit()
        _application_folders[cache_key] = folder.path
    return Folder(spark, _application_folders[cache_key])


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` (or, if none, the application) exits."""
    scope_path = _scope_folder.get()
    parent = Folder(spark, scope_path) if scope_path else _application_folder(spark)
    return parent / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so it does not accumulate in long-running jobs."""
    folder = OwnFolder.temporary(_application_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and return a DataFrame that reads it back."""
    path = scratch_folder(df.sparkSession, "table").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_measure(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like ``materialize``, but also return the values of small aggregates observed during the write."""
    observation = Observation()
    metrics = [aggregate.alias(f"value_{i}") for i, aggregate in enumerate(aggregates)]
    return materialize(df.observe(observation, *metrics)), list(
        observation.get.values()
    )


def output_or_scratch(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch path."""
    return output_dir or scratch_folder(spark, "output").path
