"""Concurrent execution of independent Spark jobs, so stragglers and commits do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run a few jobs concurrently in the caller's job group. All jobs finish before the first error is raised."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, items: Iterable[Item], fn: Callable[[Item], Result]
) -> list[Result]:
    """Apply ``fn`` to a few items concurrently using ``run_in_parallel``."""
    return run_in_parallel(spark, *(partial(fn, item) for item in items))
