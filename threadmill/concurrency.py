"""Submit independent Spark jobs concurrently, so that short or skewed stages do not leave executors idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_THREADS = 16


@contextmanager
def background(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Result]], Future[Result]]]:
    """Yield a function that submits jobs to a thread pool. On exit, wait for all jobs and raise the first failure.

    Jobs inherit the caller's job group, scheduler pool and scratch scope.
    """
    futures = []
    with ThreadPoolExecutor(_MAX_THREADS) as pool:

        def submit(job: Callable[[], Result]) -> Future[Result]:
            futures.append(
                pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run ``jobs`` concurrently and return their results in input order."""
    with background(spark) as submit:
        futures = [submit(job) for job in jobs]
    return [future.result() for future in futures]
