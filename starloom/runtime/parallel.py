"""Submit independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def map_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item in a thread pool and return the results in input order.

    Worker threads inherit the caller's job group, tags and context variables.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using `map_in_parallel`."""
    return map_in_parallel(spark, lambda func: func(), funcs)
