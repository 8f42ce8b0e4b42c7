"""Helpers for running independent Spark actions concurrently."""

from collections import deque
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Submit all actions at once to improve executor utilization.

    Results are returned in input order. Each action inherits the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_with_max_concurrency(
    spark: SparkSession, actions: Iterable[Callable[[], object]], workers: int
) -> None:
    """Run up to ``workers`` actions at a time. On failure, running actions finish and pending ones are skipped."""
    pending = deque(actions)

    def worker() -> None:
        while True:
            try:
                action = pending.popleft()
            except IndexError:
                return
            action()

    with ThreadPoolExecutor(workers) as pool:
        try:
            for future in as_completed(
                [
                    pool.submit(inheritable_thread_target(spark)(worker))
                    for _ in range(workers)
                ]
            ):
                future.result()
        finally:
            pending.clear()
