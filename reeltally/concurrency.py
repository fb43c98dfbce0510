"""Run a few independent Spark actions concurrently so that small jobs do not leave executors idle."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions in a thread pool and return their results in order.

    Each action inherits the caller's job group and context. All actions finish before any exception is re-raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Collection[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``action`` to each item using :func:`run_concurrently` and return the results keyed by item."""
    return dict(
        zip(
            items,
            run_concurrently(spark, *(partial(action, item) for item in items)),
            strict=True,
        )
    )
