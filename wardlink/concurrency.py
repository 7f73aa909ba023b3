"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12


def submit(
    spark: SparkSession,
    pool: ThreadPoolExecutor,
    action: Callable[..., Result],
    *arguments
) -> Future[Result]:
    """Submit `action` to the pool under the caller's job group, so cancelling the group also cancels it."""
    return pool.submit(inheritable_thread_target(spark)(action), *arguments)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to the items concurrently, so one job's straggler tasks overlap with other jobs."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [submit(spark, pool, action, item) for item in items]
        return [future.result() for future in futures]
