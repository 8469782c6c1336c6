"""Run independent Spark actions concurrently, so small jobs can use cores that large jobs leave idle."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item, Result = TypeVar("Item"), TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Map `action` over `items` concurrently, preserving order. All actions finish before the first error is raised."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Each thread gets its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
