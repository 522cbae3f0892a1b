"""Submit independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 12


def run_in_parallel(spark: SparkSession, func: Callable, *iterables: Iterable) -> list:
    """Map ``func`` over ``iterables`` in a thread pool, inheriting the caller's job group.

    Waits for all calls to finish before raising any error.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Copy the caller's local properties for each call, because Spark mutates them per job.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), *args)
            for args in zip(*iterables, strict=True)
        ]
    return [future.result() for future in futures]
