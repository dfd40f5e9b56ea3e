"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently so that straggler tasks do not leave the cluster idle.

    Each action inherits the caller's job group and scratch scope. Errors propagate only after all actions finish.
    """
    with_local_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, with_local_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
