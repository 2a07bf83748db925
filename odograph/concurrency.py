"""Run independent Spark actions concurrently so that small jobs can use idle executors."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Key, Item], Result],
    items: Iterable[tuple[Key, Item]],
    threads: int = 8,
) -> dict[Key, Result]:
    """Submit ``action(key, item)`` as soon as each item is yielded and return the results by key.

    Actions inherit the caller's job group and scratch scope. The first failure in submission order
    is raised after all actions have finished.
    """
    futures = {}
    with ThreadPoolExecutor(threads) as pool:
        for key, item in items:
            thread_target = inheritable_thread_target(spark)(action)
            futures[key] = pool.submit(copy_context().run, thread_target, key, item)
    return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent ``steps`` in a thread pool. See `map_concurrently`."""
    map_concurrently(spark, lambda _, step: step(), enumerate(steps))
