"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run ``actions`` in parallel threads to reduce idle time, and return their results.

    Each action inherits the caller's job group, scheduler pool and scratch scope. If any fail, the
    first exception in argument order is raised after all have finished.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
    return [future.result() for future in futures]
